"""Tests for detector training, early stopping, persistence and analysis, evaluated on held-out data."""

from __future__ import annotations

import inspect
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from sigwatch.model.explanations import explain
from sigwatch.model.signatures import cluster_attack_signatures
from sigwatch.operators.features import engineer
from sigwatch.sources.scratch import materialize
from sigwatch.sources.tables import read_log
from tests.brute_force import f1_from_counts


@pytest.fixture(scope="module")
def unlabelled(spark, sample_dir):
    return materialize(engineer(read_log(spark, sample_dir, "test")))


def assert_consistent_and_useful(metrics) -> None:
    assert metrics.weighted_f1 == pytest.approx(
        f1_from_counts(metrics.tn, metrics.fp, metrics.fn, metrics.tp)
    )
    assert metrics.weighted_f1 > f1_from_counts(
        metrics.tn + metrics.fp, 0, metrics.fn + metrics.tp, 0
    )
    assert metrics.threshold in [k / 100 for k in range(1, 61)]


def test_three_distinct_points_form_three_clusters(spark):
    cn0_zscores = [0.0] * 500 + [1.0] * 2 + [900.0, float("inf")]
    df = spark.createDataFrame(
        list(enumerate(cn0_zscores)), "row_id bigint, cn0_zscore double"
    )
    features = df.selectExpr(
        "*",
        "1 AS spoofed",
        "0d AS residual_pd",
        "0d AS doppler_delta",
        "0d AS correlator_diff",
    )
    cluster_sizes = cluster_attack_signatures(features).groupBy("cluster_no").count()
    assert sorted(row["count"] for row in cluster_sizes.collect()) == [1, 2, 500]
