"""Ordered window functions over partitions that are too large for a single task.

A constellation has only a few dozen satellites, so a window partitioned by satellite would leave most of a cluster
idle and send terabytes to single tasks. A ``Series`` instead range-partitions each key's rows into blocks and computes
a window in three steps: aggregate each block, run a prefix scan over the key's block aggregates, and combine that with
a window inside each block. The result matches a plain window, and the rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sigwatch.functions.expressions import derive, to_aliased_columns
from sigwatch.operators.blocks import (
    BLOCK_COLUMN,
    IS_OVERLAP_COLUMN,
    MAX_BLOCKS,
    RangeBoundaries,
    deal_blocks,
)
from sigwatch.sources.scratch import materialize


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def through(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(window: WindowSpec) -> WindowSpec:
    """Set the window frame to the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Series:
    """Rows grouped by ``keys``, ordered by ``order`` and range-partitioned into blocks.

    The ordering must have no ties. Rows with a null key belong to no series: nothing propagates between their blocks.
    ``n_rows`` is the input row count, if known, and is used to size the shuffle.
    """

    blocked: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    descending: bool = False
    n_rows: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        max_blocks: int = MAX_BLOCKS,
    ) -> Series:
        """Split a DataFrame into blocks. It is scanned more than once, so it should be materialized."""
        boundaries = RangeBoundaries.of(df, [*keys, *order_by], max_blocks)
        return cls(
            boundaries.assign(df),
            tuple(keys),
            tuple(order_by),
            n_rows=boundaries.n_rows,
        )

    @classmethod
    def paired(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        lag_cols: Sequence[str],
        sort: bool = False,
    ) -> Series:
        """Split a materialized DataFrame into blocks and add a ``previous`` struct with the prior row's ``lag_cols``.

        The struct is null for each key's first row and for null keys. Blocks overlap by one row while the lag is
        computed, so no block aggregates are needed. With ``sort``, the same shuffle also sorts the rows by ``keys``
        and ``order_by``.
        """
        boundaries = RangeBoundaries.of(df, [*keys, *order_by])
        blocked_df = deal_blocks(
            boundaries.assign(df, overlap=True), keys, boundaries.n_rows, in_order=sort
        )
        series = cls(blocked_df, tuple(keys), tuple(order_by), n_rows=boundaries.n_rows)
        has_key = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys) or "true")
        lagged_df = blocked_df.withColumn(
            "previous", F.when(has_key, F.lag(F.struct(*lag_cols)).over(series.within))
        )
        return series.holding(
            lagged_df.where(f"{IS_OVERLAP_COLUMN} = 0").drop(IS_OVERLAP_COLUMN)
        )

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame without the block column."""
        return self.blocked.drop(BLOCK_COLUMN)

    @property
    def within(self) -> WindowSpec:
        """The window spec over the rows within a block."""
        return Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(
            *map(self._direction, self.order)
        )

    @property
    def across(self) -> WindowSpec:
        """The window spec over a key's block aggregates (at most ``MAX_BLOCKS`` rows)."""
        return Window.partitionBy(*self.keys).orderBy(self._direction(BLOCK_COLUMN))

    @property
    def _direction(self) -> Callable:
        return F.desc if self.descending else F.asc

    def reversed(self) -> Series:
        """Return a series with the same blocks and the opposite sort direction."""
        return replace(self, descending=not self.descending)

    def holding(self, blocked_df: DataFrame) -> Series:
        """Return a copy backed by ``blocked_df``, which must preserve the key, sort and block columns."""
        return replace(self, blocked=blocked_df)

    def derive(self, /, **exprs: str) -> Series:
        """Add or replace columns."""
        return self.holding(derive(self.blocked, **exprs))

    def where(self, condition: str) -> Series:
        """Filter rows by a SQL condition."""
        return self.holding(self.blocked.where(condition))

    def stored(self, *columns: str) -> Series:
        """Materialize the given columns so that later windows do not recompute earlier ones."""
        return self.holding(
            materialize(
                self.blocked.select(*self.keys, BLOCK_COLUMN, *self.order, *columns)
            )
        )

    def summarise(self, /, **agg_exprs: str) -> DataFrame:
        """Aggregate to one row per key and block."""
        return self.blocked.groupBy(*self.keys, BLOCK_COLUMN).agg(
            *to_aliased_columns(**agg_exprs)
        )

    def attach(self, block_aggs_df: DataFrame) -> DataFrame:
        """Join each block's aggregates to its rows. The join shares its shuffle with the ``within`` window."""
        partitioned_df = deal_blocks(self.blocked, self.keys, self.n_rows)
        return partitioned_df.join(
            block_aggs_df.hint("shuffle_hash"), [*self.keys, BLOCK_COLUMN], "left"
        )

    def with_running_sums(self, /, **exprs: str) -> Series:
        """Add each expression's running sum, including the current row, and its per-key total as ``<name>_total``."""
        preceding = preceding_rows_frame(self.across)
        unbounded = whole(self.across)
        running = through(self.within)
        prefix_df = self.summarise(
            **{name: f"sum({expr})" for name, expr in exprs.items()}
        ).select(
            *self.keys,
            BLOCK_COLUMN,
            *(
                F.coalesce(F.sum(name).over(preceding), F.lit(0)).alias(name)
                for name in exprs
            ),
            *(F.sum(name).over(unbounded).alias(f"{name}_total") for name in exprs),
        )
        running_sums = {
            name: F.col(name) + F.expr(f"sum({expr})").over(running)
            for name, expr in exprs.items()
        }
        return self.holding(self.attach(prefix_df).withColumns(running_sums))

    def with_running_max(self, /, **exprs: str) -> Series:
        """Add each expression's running maximum, including the current row."""
        return self._with_max(through(self.within), exprs)

    def with_earlier_max(self, /, **exprs: str) -> Series:
        """Add each expression's maximum over the preceding rows, which is null for a key's first row."""
        return self._with_max(preceding_rows_frame(self.within), exprs)

    def _with_max(self, frame: WindowSpec, exprs: dict[str, str]) -> Series:
        max_exprs = {name: f"max({expr})" for name, expr in exprs.items()}
        preceding = preceding_rows_frame(self.across)
        prefix_df = self.summarise(**max_exprs).withColumns(
            {name: F.max(name).over(preceding) for name in exprs}
        )
        running_maxes = {
            name: F.greatest(name, F.expr(max_expr).over(frame))
            for name, max_expr in max_exprs.items()
        }
        return self.holding(self.attach(prefix_df).withColumns(running_maxes))
