"""A versioned Parquet table that supports partition-level updates."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sigwatch.sources import files
from sigwatch.sources.versions import (
    Version,
    list_committed_versions,
    latest_version,
    new_version,
)

_PARTITION_COLUMN = "table_part"
ROWS_PER_PARTITION_SETTING = "spark.sigwatch.rowsPerPart"
DEFAULT_ROWS_PER_PARTITION = 2_000_000
MAX_ID_PARTITIONS = 16_384


def get_rows_per_partition(spark: SparkSession) -> int:
    """Return the target row count per partition, which is roughly how many rows a single update rewrites."""
    return int(
        spark.conf.get(ROWS_PER_PARTITION_SETTING, str(DEFAULT_ROWS_PER_PARTITION))
    )


@dataclass(frozen=True)
class StoredTable:
    """A versioned, partitioned table.

    Each version writes only the partitions it changes; its commit marker lists every current partition's directory.
    ``part_by`` is an integer SQL expression with bounded cardinality. It is not required for reads.
    """

    spark: SparkSession
    path: str
    part_by: str = "0"
    pinned: Version | None = None

    @classmethod
    def by_row_id(cls, df: DataFrame, path: str) -> StoredTable:
        """Return a table range-partitioned by ``row_id``, with ranges sized from the ID density of the initial load."""
        spark = df.sparkSession
        version = latest_version(spark, path)
        if version and version.notes["parts"]:
            return cls(spark, path, version.notes["part_by"])
        n_rows, id_span = df.selectExpr(
            "count(*)", "double(max(row_id)) - min(row_id) + 1"
        ).first()
        range_width = (
            max(
                id_span * get_rows_per_partition(spark) / n_rows,
                id_span / MAX_ID_PARTITIONS,
                1,
            )
            if id_span
            else 1
        )
        return cls(
            spark,
            path,
            f"pmod(coalesce(row_id, 0) div {int(min(range_width, 2**62))}L, {MAX_ID_PARTITIONS})",
        )

    def at(self, version: Version) -> StoredTable:
        """Return a snapshot of the table pinned to the given version, ignoring later writes."""
        return StoredTable(self.spark, self.path, self.part_by, version)

    def version(self) -> Version | None:
        """Return the pinned or latest version, or ``None`` if the table has not been written."""
        return self.pinned or latest_version(self.spark, self.path)

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"no table at {self.path}")
        schema = StructType.fromJson(version.notes["schema"])
        if version.notes.get("appended"):
            subdirs = [
                name
                for name in list_committed_versions(self.spark, self.path)
                if name <= version.name
            ]
        else:
            subdirs = [
                subdir
                for part, subdir in version.notes["parts"].items()
                if parts is None or int(part) in parts
            ]
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{subdir}" for subdir in subdirs)
        )

    def parts_changed_since(self, version: Version) -> set[int]:
        """Return the partitions written or removed since the given version."""
        return {
            int(part)
            for part, _ in self._folders().items() ^ version.notes["parts"].items()
        }

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the table partitions that the rows of ``df`` belong to."""
        return {part for (part,) in df.selectExpr(self.part_by).distinct().collect()}

    def replace(
        self,
        df: DataFrame,
        parts: Collection[int] | None = None,
        rebalance: bool = True,
        **notes: Any,
    ) -> Version:
        """Overwrite the given partitions, or the whole table, with ``df``.

        ``rebalance`` shuffles each small partition into one file and splits large ones across tasks. It can be
        disabled if the rows are already clustered by partition.
        """
        manifest = (
            {}
            if parts is None
            else {
                part: subdir
                for part, subdir in self._folders().items()
                if int(part) not in parts
            }
        )
        output_df = df.withColumn(_PARTITION_COLUMN, F.expr(self.part_by))
        output_df = (
            output_df.hint("rebalance", _PARTITION_COLUMN) if rebalance else output_df
        )
        notes |= {"schema": df.schema.jsonValue(), "part_by": self.part_by}
        with new_version(self.spark, self.path, parts=manifest, **notes) as version:
            output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
                version.path, mode="append"
            )
            for name in files.names_descending(
                self.spark, f"{version.path}/{_PARTITION_COLUMN}=*"
            ):
                manifest[name.removeprefix(f"{_PARTITION_COLUMN}=")] = (
                    f"{version.name}/{name}"
                )
        return version

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Add rows to an append-only table. Reads union all committed versions, so the marker does not list them."""
        notes |= {"schema": df.schema.jsonValue(), "appended": True}
        with new_version(self.spark, self.path, parts={}, **notes) as version:
            df.write.parquet(version.path, mode="append")

    def upsert(self, updates_df: DataFrame, keys: Sequence[str], **notes: Any) -> None:
        """Insert rows, replacing those with the same keys. ``updates_df`` is evaluated multiple times."""
        parts = self.parts_of(updates_df)
        if self.version():
            updates_df = updates_df.unionByName(
                self.read(parts).join(updates_df, list(keys), "left_anti")
            )
        self.replace(updates_df, parts, **notes)

    def _folders(self) -> dict[str, str]:
        version = self.version()
        return version.notes["parts"] if version else {}
