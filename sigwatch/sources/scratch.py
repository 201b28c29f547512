"""Intermediate results, stored in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from sigwatch.sources.files import get_fs_and_path

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)
_app_folders: dict[str, str] = {}


def checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave that setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(
            configured_dir
            or _register_exit_cleanup(
                spark, Path(tempfile.mkdtemp(prefix="sigwatch-")).as_uri()
            )
        )
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, deleted when its scope or the application exits."""
    checkpoint_dir = checkpoint_folder(spark)
    if checkpoint_dir not in _app_folders:
        _app_folders[checkpoint_dir] = _register_exit_cleanup(
            spark, f"{checkpoint_dir}/scratch-{uuid.uuid4().hex}"
        )
    path = f"{_app_folders[checkpoint_dir]}/{prefix}-{uuid.uuid4().hex}"
    tracked_paths = _scoped_paths.get()
    if tracked_paths is not None:
        tracked_paths.append(path)
    return path


def _register_exit_cleanup(spark: SparkSession, new_dir: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, new_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return new_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch paths created inside the block and delete only those on exit.

    Results must be written or collected before the block exits.
    """
    tracked_paths: list[str] = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in tracked_paths:
            fs, hadoop_path = get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Materialize a large DataFrame as Parquet, so later passes get column pruning and cheap counts.

    ``target_session`` reads the result back and defaults to the DataFrame's own session.
    """
    spark = target_session or df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_parquet_scan(df: DataFrame) -> bool:
    """Return whether the DataFrame is a plain Parquet scan, in which case materializing it is redundant."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its partitioning and row order."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


class RollingCheckpoint:
    """Keep only the latest checkpoint of an iterative job. An instance only deletes checkpoints it created."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: str | None = None

    @contextmanager
    def storing(self, rdd: RDD) -> Iterator[None]:
        """Checkpoint a cached RDD on its first action, which must run inside the block."""
        checkpoint_folder(self._spark)
        rdd.checkpoint()
        yield
        self.discard()
        self._made = rdd.getCheckpointFile()

    def discard(self) -> None:
        """Delete the latest checkpoint. Call this only when it is no longer in use."""
        if self._made:
            fs, hadoop_path = get_fs_and_path(self._spark, self._made)
            fs.delete(hadoop_path, True)
            self._made = None
