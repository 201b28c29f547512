"""Partial dependence: how a saved detector's scores change as one feature varies across its range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sigwatch.functions.expressions import derive, to_aliased_columns
from sigwatch.functions.numbers import is_finite
from sigwatch.functions.scores import is_flagged, sigmoid
from sigwatch.model.registry import ModelRegistry
from sigwatch.operators.encoding import build_input_exprs, get_categorical_columns
from sigwatch.operators.ranks import get_rows_at_ranks
from sigwatch.operators.series import Series
from sigwatch.sources.scratch import materialize
from sigwatch.sources.tables import ensure_parallelism

PERCENTILES = (5, 25, 50, 75, 95)


def compute_partial_dependence(
    registry: ModelRegistry,
    features: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Return the mean score and flagged count per detector, numeric feature and percentile.

    The feature is set to the percentile's ``value`` in every row; derived features are not recomputed. All grid points
    are scored in one pass, and only partial sums are shuffled. Features with no finite values are omitted.
    """
    materialized = materialize(features)
    numeric_features = {
        name for names in registry.manifests.values() for name in names
    } - {None, *get_categorical_columns(materialized)}
    grid = compute_input_percentiles(
        materialized, sorted(numeric_features), percentiles
    )
    overrides_by_model, points = {}, []
    for model_id, names in registry.manifests.items():
        model_grid = [(name, pct, value) for name, pct, value in grid if name in names]
        overrides_by_model[model_id] = [
            (names.index(name), value) for name, _, value in model_grid
        ]
        points += [
            (model_id, point_no, *point)
            for point_no, point in enumerate(model_grid, start=1)
        ]

    scored = registry.score_changed(
        registry.inputs(ensure_parallelism(materialized)), overrides_by_model
    )
    point_scores = derive(
        scored.selectExpr("model_id", "posexplode(log_odds) AS (point, moved)"),
        p=sigmoid("moved"),
    )
    metrics = {
        "n_rows": "count(*)",
        "mean_p": "avg(p)",
        "n_flagged": f"count_if({is_flagged()})",
    }
    aggregated = point_scores.groupBy("model_id", "point").agg(
        *to_aliased_columns(**metrics)
    )
    schema = "model_id bigint, point int, feature string, pct int, value float"
    curves = aggregated.join(
        features.sparkSession.createDataFrame(points, schema), ["model_id", "point"]
    )
    return curves.select("model_id", "feature", "pct", "value", *metrics)


def compute_input_percentiles(
    df: DataFrame, feature_names: Sequence[str], percentiles: Sequence[int]
) -> list[tuple[str, int, float]]:
    """Return ``(feature, percentile, value)`` for the nearest-rank percentiles of each feature's finite values."""
    if not feature_names:
        return []
    input_exprs = ", ".join(
        f"double({expr})" for expr in build_input_exprs(feature_names, dict(df.dtypes))
    )
    finite_values = df.selectExpr(
        "row_id", f"posexplode(array({input_exprs})) AS (input, value)"
    ).where(is_finite("value"))
    pct_array = f"array({', '.join(map(str, percentiles))})"
    rank_expr = "greatest((pct * n_rows + 99) div 100, 1)"
    percentile_rows = get_rows_at_ranks(
        Series.of(finite_values, ["input"], ["value", "row_id"]),
        f"transform({pct_array}, pct -> {rank_expr})",
    )
    points = percentile_rows.selectExpr(
        "input", f"explode(filter({pct_array}, pct -> {rank_expr} = rank))", "value"
    )
    return sorted(
        (feature_names[feature_idx], pct, value)
        for feature_idx, pct, value in points.collect()
    )
