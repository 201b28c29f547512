"""Exact rank statistics and approximate percentiles of whole columns.

Frequent values are pre-aggregated before sorting to avoid skewed blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from sigwatch.functions.expressions import derive, to_aliased_columns
from sigwatch.functions.moments import precise_mean
from sigwatch.functions.numbers import is_finite, ratio_or_zero
from sigwatch.operators.blocks import BLOCK_COLUMN, RangeBoundaries, deal_blocks
from sigwatch.operators.lookup import join_lookup
from sigwatch.operators.series import Series, preceding_rows_frame, through, whole
from sigwatch.sources.scratch import checkpoint

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def unpivot_finite_values(
    df: DataFrame, features: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot to one row per finite ``value``, with ``id_columns`` and ``feature_no`` (the index in ``features``)."""
    unpivoted_df = df.selectExpr(
        *id_columns, f"posexplode(array({', '.join(features)})) AS (feature_no, value)"
    )
    return unpivoted_df.where(is_finite("value"))


def compute_ranking_metrics(
    materialized_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the exact ROC AUC and average precision of the scores ``p`` against the label ``spoofed``, per key."""
    value_counts = _count_by_value(
        materialized_df, keys, "p", authentic="spoofed = 0", attacked="spoofed = 1"
    )
    cumulative_df = value_counts.with_running_sums(
        authentic="n_authentic", attacked="n_attacked"
    ).rows
    true_positives = "(attacked_total - attacked + n_attacked)"
    precision = f"{true_positives} / ({true_positives} + authentic_total - authentic + n_authentic)"
    return cumulative_df.groupBy(*keys).agg(
        *to_aliased_columns(
            n_rows="sum(n_authentic + n_attacked)",
            n_spoofed="sum(n_attacked)",
            roc_auc=_auc_expr(
                "n_attacked * (authentic - n_authentic / 2)",
                "n_attacked",
                "n_authentic",
            ),
            average_precision=f"try_divide(sum(n_attacked * ({precision})), sum(n_attacked))",
        )
    )


def thresholds_within_budget(
    materialized_df: DataFrame, keys: Sequence[str], budgets: Sequence[float]
) -> DataFrame:
    """Return, per key and ``budget``, the lowest score threshold whose false positive rate is within the budget.

    ``threshold`` is null if even the highest score exceeds the budget, in which case nothing is flagged.
    """
    value_counts = _count_by_value(
        materialized_df, keys, "p", authentic="spoofed = 0", attacked="spoofed = 1"
    )
    cumulative_df = (
        value_counts.reversed()
        .with_running_sums(fp="n_authentic", tp="n_attacked")
        .rows
    )
    candidates_df = cumulative_df.withColumn(
        "budget", F.explode(F.lit([float(budget) for budget in budgets]))
    )
    is_within_budget = f"{ratio_or_zero('fp', 'fp_total')} <= budget"
    return candidates_df.groupBy(*keys, "budget").agg(
        *to_aliased_columns(
            threshold=f"min(if({is_within_budget}, p, NULL))",
            false_alarm_rate=f"try_divide(max(if({is_within_budget}, fp, 0)), max(fp_total))",
            detection_rate=f"try_divide(max(if({is_within_budget}, tp, 0)), max(tp_total))",
        )
    )


def class_separation(materialized_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's per-class count, mean and standard deviation, and its signed and absolute-value ROC AUC."""
    values_df = unpivot_finite_values(materialized_df, features, "spoofed")
    class_exprs = {
        "authentic": "if(spoofed = 0, value, NULL)",
        "spoofed": "if(spoofed = 1, value, NULL)",
    }
    agg_exprs = {f"n_{name}": f"count({value})" for name, value in class_exprs.items()}
    for name, value in class_exprs.items():
        agg_exprs[f"mean_{name}"] = precise_mean(value)
        agg_exprs[f"std_{name}"] = f"stddev_samp({value})"
    metrics_df = (
        values_df.groupBy("feature_no")
        .agg(*to_aliased_columns(**agg_exprs))
        .join(_compute_roc_auc(values_df), "feature_no")
    )
    return _fill_missing_features(metrics_df, features, ["n_authentic", "n_spoofed"])


def distribution_drift(
    materialized_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each feature's Kolmogorov-Smirnov distance between training and test rows, split by ``is_test``.

    ``n_outside`` counts test values outside the training range, where tree models cannot extrapolate.
    """
    values_df = unpivot_finite_values(materialized_df, features, "is_test")
    train_value = "if(is_test, NULL, value)"
    stats_df = values_df.groupBy("feature_no").agg(
        *to_aliased_columns(
            all_train="count_if(NOT is_test)",
            all_test="count_if(is_test)",
            lowest=f"min({train_value})",
            highest=f"max({train_value})",
        )
    )
    stats_df = checkpoint(stats_df)
    value_counts = _count_by_value(
        values_df, ["feature_no"], "value", train="NOT is_test", test="is_test"
    )
    steps_df = derive(
        join_lookup(value_counts.blocked, stats_df, ["feature_no"], spread_by="value"),
        step="try_divide(n_train, all_train) - try_divide(n_test, all_test)",
        n_outside="if(value < lowest OR value > highest, n_test, 0)",
    )

    # The difference between the two CDFs is a running sum, so each block only needs to emit its total, min and max.
    cdf_diffs = value_counts.holding(
        steps_df.withColumn("gap", F.sum("step").over(through(value_counts.within)))
    )
    blocks_df = cdf_diffs.summarise(
        step="sum(step)", least="min(gap)", most="max(gap)", n_outside="sum(n_outside)"
    )
    blocks_df = blocks_df.withColumn(
        "start",
        F.coalesce(
            F.sum("step").over(preceding_rows_frame(value_counts.across)), F.lit(0.0)
        ),
    )
    distances_df = blocks_df.groupBy("feature_no").agg(
        *to_aliased_columns(
            distance="max(greatest(abs(start + least), abs(start + most)))",
            n_outside="sum(n_outside)",
        )
    )
    metrics_df = stats_df.join(distances_df, "feature_no").selectExpr(
        "feature_no",
        "all_train AS n_train",
        "all_test AS n_test",
        "if(distance > 1, 1d, distance) AS ks_distance",
        "if(distance IS NULL, NULL, n_outside) AS n_outside",
    )
    return _fill_missing_features(metrics_df, features, ["n_train", "n_test"])


def approximate_percentiles(
    df: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the percentile ``estimate`` and the exact count of finite values per key, ``feature`` and ``pct``."""
    percentiles_expr = f"array({', '.join(map(str, percentiles))})"
    quantiles_expr = (
        f"array({', '.join(f'{percentile / 100}d' for percentile in percentiles)})"
    )
    aggregates = to_aliased_columns(
        n_values="count(*)",
        estimates=f"percentile_approx(value, {quantiles_expr}, {PERCENTILE_ACCURACY})",
    )
    return (
        unpivot_finite_values(df, features, *keys)
        .groupBy(*keys, "feature_no")
        .agg(*aggregates)
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .withColumn("feature", F.expr(f"{_feature_array_expr(features)}[feature_no]"))
        .selectExpr(
            *keys,
            "feature",
            f"{percentiles_expr}[place] AS pct",
            "n_values",
            "estimate",
        )
    )


def _compute_roc_auc(values_df: DataFrame) -> DataFrame:
    """Compute ROC AUC by counting concordant (spoofed > authentic) pairs, first within blocks and then across them.

    A single sort by magnitude serves both the signed and the absolute AUC: among negative values the smaller
    magnitude ranks higher, and every non-negative value ranks above every negative one.
    """
    groups = {
        "authentic_plus": "spoofed = 0 AND value >= 0",
        "authentic_minus": "spoofed = 0 AND value < 0",
        "attacked_plus": "spoofed = 1 AND value >= 0",
        "attacked_minus": "spoofed = 1 AND value < 0",
    }
    authentic_groups = ["authentic_plus", "authentic_minus"]
    n_attacked = "(n_attacked_plus + n_attacked_minus)"
    n_authentic = "(n_authentic_plus + n_authentic_minus)"

    def build_concordance_exprs(tie_weight: float) -> tuple[str, str]:
        n_non_negative, n_negative = (
            f"({group} - {1 - tie_weight}d * n_{group})" for group in authentic_groups
        )
        return (
            f"n_attacked_plus * {n_non_negative} - n_attacked_minus * {n_negative}",
            f"{n_attacked} * ({n_non_negative} + {n_negative})",
        )

    value_counts = _count_by_value(
        derive(values_df, magnitude="abs(value)"), ["feature_no"], "magnitude", **groups
    )
    signed_expr, absolute_expr = build_concordance_exprs(tie_weight=0.5)
    blocks_df = value_counts.holding(
        _add_window_sums(
            value_counts.blocked, authentic_groups, through(value_counts.within)
        )
    ).summarise(
        signed=f"sum({signed_expr})",
        absolute=f"sum({absolute_expr})",
        **{f"n_{group}": f"sum(n_{group})" for group in groups},
    )
    blocks_df = _add_window_sums(
        _add_window_sums(blocks_df, authentic_groups, through(value_counts.across)),
        authentic_groups,
        whole(value_counts.across),
        "_total",
    )
    signed_expr, absolute_expr = build_concordance_exprs(tie_weight=0.0)
    return blocks_df.groupBy("feature_no").agg(
        *to_aliased_columns(
            auc=_auc_expr(
                f"signed + {signed_expr} + double({n_attacked}) * authentic_minus_total",
                n_attacked,
                n_authentic,
            ),
            auc_abs=_auc_expr(f"absolute + {absolute_expr}", n_attacked, n_authentic),
        )
    )


def _count_by_value(
    materialized_df: DataFrame, keys: Sequence[str], value: str, /, **conditions: str
) -> Series:
    """Return the sorted distinct values, with a count ``n_<name>`` of the rows matching each named condition.

    Any value frequent enough to fill a block is a range boundary, so only boundary values are aggregated before the
    shuffle. The rest are aggregated within their blocks, so no task builds a hash table of every value it reads.
    """
    columns = [*keys, value]
    boundaries = RangeBoundaries.of(materialized_df, columns)
    indicator_exprs = {
        f"n_{name}": f"if({condition}, 1L, 0L)"
        for name, condition in conditions.items()
    }
    indicators_df = materialized_df.select(
        *columns, *to_aliased_columns(**indicator_exprs)
    )
    sums = to_aliased_columns(**{name: f"sum({name})" for name in indicator_exprs})
    boundaries_df = F.broadcast(boundaries.table(materialized_df.sparkSession))
    join_condition = [
        indicators_df[name].eqNullSafe(boundaries_df[name]) for name in columns
    ]
    boundary_counts_df = (
        indicators_df.join(boundaries_df, join_condition, "left_semi")
        .groupBy(*columns)
        .agg(*sums)
    )
    blocked_df = boundaries.assign(
        indicators_df.join(boundaries_df, join_condition, "left_anti").unionByName(
            boundary_counts_df
        )
    )
    counts_df = (
        deal_blocks(blocked_df, keys, boundaries.n_rows)
        .groupBy(*keys, BLOCK_COLUMN, value)
        .agg(*sums)
    )
    return Series(counts_df, tuple(keys), (value,), n_rows=boundaries.n_rows)


def _add_window_sums(
    df: DataFrame, groups: Sequence[str], window: WindowSpec, suffix: str = ""
) -> DataFrame:
    return df.withColumns(
        {group + suffix: F.sum(f"n_{group}").over(window) for group in groups}
    )


def _auc_expr(n_concordant: str, n_attacked: str, n_authentic: str) -> str:
    return f"try_divide(sum({n_concordant}), double(sum({n_attacked})) * sum({n_authentic}))"


def _feature_array_expr(features: Sequence[str]) -> str:
    return f"array({', '.join(map(repr, features))})"


def _fill_missing_features(
    metrics_df: DataFrame, features: Sequence[str], count_columns: list[str]
) -> DataFrame:
    """Replace ``feature_no`` with the feature name, adding zero-count rows for features with no finite values."""
    names_df = metrics_df.sparkSession.sql(
        f"SELECT posexplode({_feature_array_expr(features)}) AS (feature_no, feature)"
    )
    return (
        names_df.join(metrics_df, "feature_no", "left")
        .drop("feature_no")
        .fillna(0, count_columns)
    )
