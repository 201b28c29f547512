"""Pairwise comparison of detectors on their shared observations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sigwatch.functions.expressions import to_aliased_columns
from sigwatch.functions.scores import confusion_counts, weighted_f1


def compare_model_pairs(predictions_df: DataFrame) -> DataFrame:
    """Return, for each pair of models, how often both, one or neither was correct, and each model's weighted F1.

    ``predictions_df`` has one row per ``model_id`` and ``row_id``, with label ``spoofed`` and prediction ``flagged``.
    Observations are pre-aggregated by prediction pattern, so pairs are generated per pattern rather than per row.
    """
    patterns_df = (
        predictions_df.groupBy("row_id", "spoofed")
        .agg(
            *to_aliased_columns(
                votes="sort_array(collect_list(struct(model_id, flagged)))"
            )
        )
        .groupBy("spoofed", "votes")
        .agg(*to_aliased_columns(n="count(*)"))
    )
    pairs_df = patterns_df.selectExpr(
        "*", "posexplode(votes) AS (position, a)"
    ).selectExpr(
        "spoofed", "n", "a", "explode(slice(votes, position + 2, size(votes))) AS b"
    )
    a_correct = "(int(a.flagged) = spoofed)"
    b_correct = "(int(b.flagged) = spoofed)"
    agreement_exprs = {
        "n_shared": "sum(n)",
        "n_both_right": f"sum(if({a_correct} AND {b_correct}, n, 0))",
        "n_only_a_right": f"sum(if({a_correct} AND NOT {b_correct}, n, 0))",
        "n_only_b_right": f"sum(if(NOT {a_correct} AND {b_correct}, n, 0))",
        "n_both_wrong": f"sum(if(NOT {a_correct} AND NOT {b_correct}, n, 0))",
    }
    counts_df = pairs_df.groupBy(
        *to_aliased_columns(model_a="a.model_id", model_b="b.model_id")
    ).agg(
        *to_aliased_columns(
            **agreement_exprs,
            **confusion_counts("a.flagged", "n", "_a"),
            **confusion_counts("b.flagged", "n", "_b"),
        )
    )
    return counts_df.selectExpr(
        "model_a",
        "model_b",
        *agreement_exprs,
        f"{weighted_f1('_a')} AS f1_a",
        f"{weighted_f1('_b')} AS f1_b",
    )
