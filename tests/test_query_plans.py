"""Tests for physical plan properties that affect scalability, such as shuffles, column pruning and filter pushdown."""

from __future__ import annotations

import re

import pytest
from sigwatch.operators.features import engineer
from sigwatch.operators.ranks import assign_ids
from sigwatch.plans import features, quality, tracking, trials
from sigwatch.sources.tables import read_log


@pytest.fixture
def plan_of(capsys):
    def get_plan(df) -> str:
        df.explain()
        plan = capsys.readouterr().out
        assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)
        return plan

    return get_plan


def test_features_use_one_shuffle_partitioned_by_prn_and_block(
    spark, tiny_dir, plan_of
):
    plan = plan_of(engineer(read_log(spark, tiny_dir, "train")))
    assert len(re.findall(r"\bExchange ", plan)) == 1
    assert re.search(r"Exchange hashpartitioning\(prn#\w+, _block#", plan)


def test_assign_ids_uses_one_shuffle_and_returns_rows_in_order(
    spark, tiny_dir, plan_of, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = assign_ids(engineer(read_log(spark, tiny_dir, "test")))
    assert len(re.findall(r"\bExchange ", plan_of(numbered_df))) == 1
    assert [row.id for row in numbered_df.collect()] == list(range(numbered_df.count()))


def test_running_statistics_share_one_shuffle_between_join_and_window(
    spark, tiny_dir, plan_of
):
    post_join_plan = plan_of(features.causal_features(spark, tiny_dir)).split(
        "ShuffledHashJoin"
    )[0]
    assert "Window" in post_join_plan and "Exchange" not in post_join_plan


def test_validity_report_prunes_unused_columns(spark, tiny_dir, plan_of):
    scans = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(quality.validity_report(spark, tiny_dir))
    )
    assert len(scans) == 2
    assert all(
        set(re.findall(r"(\w+):", scan)) <= {"row_id", "cn0", "pseudorange_m"}
        for scan in scans
    )


def test_largest_residuals_applies_partial_top_k_before_shuffle(
    spark, tiny_dir, plan_of
):
    assert re.search(
        r"WindowGroupLimit .* 20, Partial",
        plan_of(tracking.largest_residuals(spark, tiny_dir)),
    )


def test_threshold_sweep_scans_scores_once_with_filter_pushdown(
    spark, tiny_dir, plan_of
):
    plan = plan_of(trials.threshold_sweep(spark, tiny_dir))
    assert plan.count("FileScan") == 1 and "GreaterThanOrEqual(p,0.0)" in plan
