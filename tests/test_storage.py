"""Test versioned outputs, stored tables, intermediate results and CSV files."""

from __future__ import annotations

import math
from types import SimpleNamespace

import pytest

from sigwatch.sources import files
from sigwatch.sources.scratch import checkpoint_folder, materialize, scratch_scope
from sigwatch.sources.stored_table import StoredTable


def make_failing_df(spark):
    return spark.range(4, numPartitions=4).selectExpr(
        "if(id = 3, raise_error('stopped'), id) AS id"
    )


def test_append_skips_failed_batch_without_listing_previous_batches(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(spark, str(tmp_path))
    table.append(spark.range(1))
    monkeypatch.delattr(files, "names_descending")
    with pytest.raises(Exception, match="stopped"):
        table.append(make_failing_df(spark))
    for batch in range(1, 4):
        table.append(spark.range(batch, batch + 1))
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3]
    assert (
        len({marker.stat().st_size for marker in tmp_path.glob("*/_version.json")}) == 1
    )


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_path = materialize(outer_df).inputFiles()[0]
        assert files.exists(spark, inner_path)
    assert not files.exists(spark, inner_path) and outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    cluster_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(cluster_spark)
