"""Test thresholds, intervals, percentiles, calibration, clipping and correlation against brute-force results."""

from __future__ import annotations

import statistics
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sigwatch.operators import blocks, distributions
from sigwatch.operators.calibration import calibrate, pool_violators
from sigwatch.operators.clipping import sigma_clip
from sigwatch.operators.correlation import (
    compute_column_correlations,
    compute_satellite_correlations,
)
from sigwatch.operators.distributions import distribution_drift
from sigwatch.operators.thresholds import (
    apply_threshold,
    best_thresholds,
    log_loss,
    sweep_thresholds,
)
from sigwatch.plans.profiles import approx_alarm_limits, approx_feature_quantiles
from sigwatch.plans.profiles_sql import unpivot_finite_values
from sigwatch.plans.shared_sql import TRAIN_FEATURES
from sigwatch.plans.trials import bootstrap_f1_interval
from sigwatch.schema import SIGNAL_INPUTS
from tests.brute_force import isotonic_fit, weighted_f1
from tests.comparison import assert_same_rows, run_sql

SCORES = [
    (0, 0.02),
    (0, 0.05),
    (0, 0.10),
    (0, 0.17),
    (0, 0.29),
    (0, 0.55),
    (1, 0.18),
    (1, 0.90),
]


@pytest.fixture
def scores(spark):
    return spark.createDataFrame(SCORES, "spoofed int, p double")


def test_threshold_metrics_and_log_loss_match_known_values(scores):
    metrics_by_k = {row.k: row[2:] for row in sweep_thresholds(scores, []).collect()}
    assert metrics_by_k[1] == pytest.approx((0, 6, 0, 2, 0.1))
    assert metrics_by_k[18] == pytest.approx((4, 2, 0, 2, 0.766667), abs=1e-6)
    assert metrics_by_k[29] == pytest.approx((4, 2, 1, 1, 0.645455), abs=1e-6)
    assert best_thresholds(scores, []).first() == pytest.approx(
        (0.56, 0.858974, 6, 0, 1, 1, 0.766667), abs=1e-6
    )
    assert log_loss(scores, []).first() == pytest.approx((8, 2, 0.415543), abs=1e-6)
    assert [row.spoofed for row in apply_threshold(scores).collect()] == [
        0,
        0,
        0,
        0,
        1,
        1,
        1,
        1,
    ]


def test_sweep_classifies_scores_exactly_at_threshold_boundaries(spark):
    values = [
        float(np.nextafter(k / 100, towards))
        for k in range(101)
        for towards in (0, k / 100, 1)
    ]
    sweep_df = sweep_thresholds(
        spark.createDataFrame([(1, p) for p in values], "spoofed int, p double"), []
    )
    assert {row.k: row.tp for row in sweep_df.collect()} == {
        k: sum(p >= k / 100 for p in values) for k in range(1, 61)
    }


def test_best_threshold_falls_back_to_default_when_all_candidates_score_zero(spark):
    assert best_thresholds(
        spark.createDataFrame([(0, 0.9)], "spoofed int, p double"), []
    ).first()[:2] == (0.5, 0.0)


def assert_rank_error_is_small(
    values: list[float], pct: int, n_values: int, estimate: float
) -> None:
    values = np.array(values)
    assert n_values == len(values) and values.min() <= estimate <= values.max()
    assert np.sum(values < estimate - 1e-7) <= (pct / 100 + 0.001) * n_values + 1
    assert np.sum(values <= estimate + 1e-7) >= (pct / 100 - 0.001) * n_values - 1


def test_approx_quantiles_stay_within_rank_error_bound(spark, sample_dir):
    values = defaultdict(list)
    for feature, value in run_sql(
        f"SELECT * FROM {unpivot_finite_values(TRAIN_FEATURES, list(SIGNAL_INPUTS))}",
        sample_dir,
    )[1]:
        values[feature].append(round(value, 7))
    actual = approx_feature_quantiles(spark, sample_dir).collect()
    assert len(actual) == 28 * 99
    for row in actual:
        assert_rank_error_is_small(
            values[row.feature], row.pct, row.n_values, round(row.estimate, 7)
        )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.integers(0, 4)).filter(any),
        min_size=1,
        max_size=12,
    )
)
def test_pool_violators_matches_isotonic_fit(counts):
    n_spoofed = [spoofed for spoofed, _ in counts]
    n_rows = [sum(pair) for pair in counts]
    pools = pool_violators(
        pd.DataFrame(
            {"p": range(len(counts)), "n_rows": n_rows, "n_spoofed": n_spoofed}
        )
    )
    rates = (
        (pools.n_spoofed / pools.n_rows)
        .set_axis(pools.p)
        .reindex(range(len(counts)))
        .ffill()
    )
    assert rates.tolist() == pytest.approx(isotonic_fit(n_rows, n_spoofed))


def test_calibration_pools_across_blocks_and_levels(spark):
    # Spoofed rates increase with the score, but many authentic rows at the top score force most into a single pool.
    points = [
        (step / 100, int(row < step // 8)) for step in range(80) for row in range(10)
    ] + [(0.9, 0)] * 900
    df = spark.createDataFrame(
        [(1, *point) for point in points], "model int, p double, spoofed int"
    )
    actual = calibrate(df, ["model"], fan_in=3).orderBy("p").toPandas()
    assert actual.calibrated_p.tolist() == pytest.approx(
        isotonic_fit(actual.n_rows.tolist(), actual.n_spoofed.tolist())
    )


@pytest.mark.parametrize("max_values_per_task", [1000, 58, 5])
def test_single_task_and_distributed_sigma_clip_match_reference(
    spark, max_values_per_task
):
    baseline = np.linspace(40, 41, 57).tolist()
    samples = {
        1: [*baseline, 60.0, 300.0, 9000.0],
        2: [0.1] * 30 + [5.0],
        3: [7.0],
        4: [1.0, 2.0],
    }
    expected = []
    for key, values in samples.items():
        retained, passes = values, 0
        while len(set(retained)) > 1:
            inliers = [
                x
                for x in retained
                if abs(x - statistics.mean(retained)) <= 3 * statistics.stdev(retained)
            ]
            if inliers == retained:
                break
            retained, passes = inliers, passes + 1
        stddev = statistics.stdev(retained) if len(retained) > 1 else 0.0
        expected.append(
            (key, len(values), len(retained), passes, statistics.mean(retained), stddev)
        )
    df = spark.createDataFrame(
        [(key, x) for key, values in samples.items() for x in values],
        "key int, x double",
    )
    assert_same_rows(
        sigma_clip(df, "key", "x", max_values_per_task=max_values_per_task).collect(),
        expected,
    )


def test_column_correlations_handle_large_offsets_and_constant_columns(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    noise = np.random.default_rng(0).normal(size=(200, 2)).round(3)
    pdf = pd.DataFrame(
        {"a": 2e7 + noise[:, 0], "b": 1e-9 * noise.sum(axis=1), "c": 0.1}
    )
    actual = compute_column_correlations(
        spark.createDataFrame(pdf).repartition(3), ["c", "b", "a"]
    ).collect()
    assert_same_rows(
        actual,
        [
            ("a", "b", 200, pdf.a.corr(pdf.b)),
            ("a", "c", 200, None),
            ("b", "c", 200, None),
        ],
    )


@pytest.mark.parametrize("cells_per_task", [1000, 20])
def test_satellite_correlations_use_only_shared_epochs(spark, cells_per_task):
    cn0_by_prn = {
        1: [1e12, *range(11)],
        2: [None, *range(11, 0, -1)],
        3: [3, *[40.1] * 11],
        4: [None] * 3 + [*range(9)],
    }
    rows = [
        (prn, float(time), float(cn0), 100 * prn + time)
        for prn, values in cn0_by_prn.items()
        for time, cn0 in enumerate(values, start=1)
        if cn0 is not None
    ]
    df = spark.createDataFrame(
        rows, "prn bigint, rx_time double, cn0 double, row_id bigint"
    )
    actual = compute_satellite_correlations(df, cells_per_task=cells_per_task)
    assert_same_rows(
        actual.collect(),
        [(0, 1, 2, 11, -1.0), (0, 1, 3, 12, -1.0), (0, 2, 3, 11, None)],
    )


def test_drift_finds_max_cdf_distance_inside_block(spark):
    rng = np.random.default_rng(3)
    train = np.sort(rng.normal(size=20_000))
    test = np.sort(rng.normal(scale=1.02, size=9_000))
    pdf = pd.DataFrame(
        {"x": [*train, *test], "is_test": [False] * len(train) + [True] * len(test)}
    )
    ecdfs = [
        np.searchsorted(split, pdf.x, "right") / len(split) for split in (train, test)
    ]
    n_out_of_range = int(np.sum((test < train[0]) | (test > train[-1])))
    actual = distribution_drift(
        spark.createDataFrame(pdf.assign(never=np.inf)), ["x", "never"]
    ).collect()
    expected = [
        ("x", 20_000, 9_000, np.abs(ecdfs[0] - ecdfs[1]).max(), n_out_of_range),
        ("never", 0, 0, None, None),
    ]
    assert_same_rows(actual, expected)


def test_drift_is_exact_with_bounded_partitions_on_skewed_data(spark, monkeypatch):
    partitioned_dfs = []

    def deal_blocks_spy(*args):
        partitioned_dfs.append(blocks.deal_blocks(*args))
        return partitioned_dfs[-1]

    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 400)
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(distributions, "deal_blocks", deal_blocks_spy)
    value_expr = "CASE id % 4 WHEN 0 THEN 0d WHEN 1 THEN double('-0.0') ELSE double(hash(id) % 900) END AS x"
    df = spark.range(8000).selectExpr("id % 3 = 0 AS is_test", value_expr)
    actual = distribution_drift(df, ["x"]).first()
    pdf = df.toPandas()
    train = np.sort(pdf.x[~pdf.is_test])
    test = np.sort(pdf.x[pdf.is_test])
    ecdfs = [
        np.searchsorted(split, pdf.x, "right") / len(split) for split in (train, test)
    ]
    assert (actual.n_train, actual.n_test) == (len(train), len(test))
    assert actual.ks_distance == pytest.approx(
        np.abs(ecdfs[0] - ecdfs[1]).max(), abs=1e-12
    )
    assert (
        partitioned_dfs[0]
        .selectExpr("spark_partition_id() AS task")
        .toPandas()
        .task.value_counts()
        .max()
        < 1200
    )
