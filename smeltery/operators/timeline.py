"""Ordered window functions that stay parallel when the partition key is skewed or absent.

A plain window sends all rows of a key to one task. This module splits hot keys into slices of
consecutive rows at sampled split points and evaluates the window within each slice. Values needed
from other slices, such as their sum or last value, come from a summary with one row per slice.
The number of slices is fixed in advance, so the summary is safe to broadcast.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from smeltery.operators.joins import join_null_safe
from smeltery.operators.skew import (
    HOT_KEY_MIN_SAMPLES,
    HOT_KEY_MIN_SLICES,
    SAMPLES_PER_SLICE,
    key_hash,
    sample_for_slicing,
)
from smeltery.session import choose_task_count

# Approximate number of rows that a task can sort without spilling to disk.
MAX_ROWS_PER_SORT = 1_000_000

_SLICE_COLUMN = "_slice"
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class WindowScan:
    """A window function decomposed for slice-by-slice evaluation.

    ``look`` applies the function to a value over an ordered window of rows or slice summaries.
    ``summarize`` aggregates a slice's values, given their sort positions, into a single value.
    ``merge`` combines the result within a slice with the result over the other slices.
    """

    value: Column
    look: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def last_non_null_before(value: Column) -> WindowScan:
    """Build a scan for the last non-null ``value`` in the preceding rows."""
    return WindowScan(
        value,
        lambda v, window: F.last(v, ignorenulls=True).over(
            _preceding_rows_window(window)
        ),
        lambda v, position: F.max_by(v, F.when(v.isNotNull(), position)),
        F.coalesce,
    )


def next_value(value: Column) -> WindowScan:
    """Build a scan for the next row's ``value``, which must not be null. The last row gets null."""
    return WindowScan(
        value, lambda v, window: F.lead(v).over(window), F.min_by, F.coalesce
    )


def first_non_null_after(value: Column) -> WindowScan:
    """Build a scan for the first non-null ``value`` in the following rows."""

    def lead_ignore_nulls(v: Column, window: WindowSpec) -> Column:
        # Use ``lead`` because ``first`` over a shrinking frame would be recomputed for every row.
        offset = F.lit(1)
        default = F.lit(None)
        ignore_nulls = F.lit(True)
        return F.call_function("lead", v, offset, default, ignore_nulls).over(window)

    return WindowScan(
        value,
        lead_ignore_nulls,
        lambda v, position: F.min_by(v, F.when(v.isNotNull(), position)),
        F.coalesce,
    )


def max_before(value: Column) -> WindowScan:
    """Build a scan for the maximum ``value`` in the preceding rows."""
    return WindowScan(
        value,
        lambda v, window: F.max(v).over(_preceding_rows_window(window)),
        lambda v, _: F.max(v),
        F.greatest,
    )


def sum_before(value: Column) -> WindowScan:
    """Build a scan that sums ``value`` over the preceding rows. The first row gets 0."""
    return WindowScan(
        value,
        lambda v, window: F.coalesce(
            F.sum(v).over(_preceding_rows_window(window)), F.lit(0)
        ),
        lambda v, _: F.sum(v),
        lambda slice_sum, other_slices_sum: slice_sum
        + F.coalesce(other_slices_sum, F.lit(0)),
    )


def sum_after(value: Column) -> WindowScan:
    """Build a scan that sums ``value`` over the following rows. The last row gets 0.

    ``value`` must not be null.
    """

    def sum_following(v: Column, window: WindowSpec) -> Column:
        # Subtract the running total because a shrinking frame would be re-summed for every row.
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(v).over(full_window) - F.sum(v).over(running_window)

    return replace(sum_before(value), look=sum_following)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and sorted ascending, nulls first. Chained steps share one shuffle.

    Rows that tie on the key and order columns cannot be split across slices. Unless the order
    is unique, call ``collapse`` before the first scan.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_hot: Column | None = None
    has_heavy_ties: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        count: int | None = None,
    ) -> "Timeline":
        """Create a timeline of ``rows``, partitioned by ``keys`` and sorted by ``order``.

        The input is sampled eagerly, so it should be cheap to read. A known ``count`` saves a pass.
        """
        sort_columns = {"_key": key_hash(keys), **{name: F.col(name) for name in order}}
        positions_df = rows.select(
            *(value.alias(name) for name, value in sort_columns.items())
        )
        hot_keys, split_points = _choose_split_points(positions_df, count)
        if not split_points:
            return cls(rows.withColumn(_SLICE_COLUMN, F.lit(0)), keys, order)
        is_hot = key_hash(keys).isin(hot_keys)
        slice_index = _find_slice_index(
            sort_columns, split_points, ArrayType(positions_df.schema)
        )
        sliced_df = rows.withColumn(
            _SLICE_COLUMN, F.when(is_hot, slice_index).otherwise(0)
        )
        has_heavy_ties = max(Counter(split_points).values()) >= HOT_KEY_MIN_SLICES
        return cls(sliced_df, keys, order, is_hot, has_heavy_ties)

    def collapse(
        self, reducer: Callable[[DataFrame, list[str]], DataFrame]
    ) -> "Timeline":
        """Aggregate tied rows into one with ``reducer(df, columns)``, which groups by ``columns``.

        If a group of ties is itself hot, this uses a separate shuffle to allow map-side partial
        aggregation. Otherwise it reuses the shuffle that the scans already require.
        """
        df = (
            self.sliced
            if self.has_heavy_ties
            else self.sliced.repartition(*self.keys, _SLICE_COLUMN)
        )
        return replace(
            self, sliced=reducer(df, [*self.keys, _SLICE_COLUMN, *self.order])
        )

    def in_key_order(
        self,
        count: int,
        reducer: Callable[[DataFrame, list[str]], DataFrame] | None = None,
    ) -> "Timeline":
        """Range-partition by key, reusing the shuffle that the scans already require.

        ``count`` is the approximate row count. ``reducer`` aggregates ties as in ``collapse``.
        """
        if reducer and self.has_heavy_ties:
            return self.collapse(reducer).in_key_order(count)
        # Spark constant-folds a literal slice column, and would then reshuffle and sort each step.
        partition_by_slice = self.is_hot is not None or not self.keys
        partition_columns = (
            [*self.keys, _SLICE_COLUMN] if partition_by_slice else list(self.keys)
        )
        # By default Spark sizes partitions by compressed bytes, which can mean far more rows
        # than a task can sort in memory.
        min_partitions = math.ceil(count / MAX_ROWS_PER_SORT)
        partition_args = (
            [max(min_partitions, choose_task_count(self.sliced.sparkSession, count))]
            if min_partitions > 1
            else []
        )
        df = self.sliced.repartitionByRange(*partition_args, *partition_columns)
        if reducer:
            df = reducer(df, [*partition_columns, *self.order])
        return replace(
            self,
            sliced=df if partition_by_slice else df.withColumn(_SLICE_COLUMN, F.lit(0)),
        )

    def without_hot_keys(self) -> "Timeline":
        """Filter out hot keys. The other keys are not sliced, so their scans need no summaries."""
        if self.is_hot is None:
            return self
        df = self.sliced.where(~self.is_hot).withColumn(_SLICE_COLUMN, F.lit(0))
        return Timeline(df, self.keys, self.order)

    def hot_slices(
        self, count: int, reducer: Callable[[DataFrame, list[str]], DataFrame]
    ) -> "Timeline":
        """Keep only the hot keys and assign their slices to partitions round-robin.

        Requires at least one hot key. No further sampling is needed, and the scans share the
        shuffle with their summaries. See ``in_key_order`` for ``count`` and ``reducer``.
        """
        hot_df = self.sliced.where(self.is_hot)
        columns = [*self.keys, _SLICE_COLUMN, *self.order]
        num_partitions = max(
            math.ceil(count / MAX_ROWS_PER_SORT),
            choose_task_count(hot_df.sparkSession, count),
        )
        if self.has_heavy_ties:
            return replace(
                self,
                sliced=reducer(hot_df, columns).repartitionById(
                    num_partitions, _SLICE_COLUMN
                ),
            )
        return replace(
            self,
            sliced=reducer(
                hot_df.repartitionById(num_partitions, _SLICE_COLUMN), columns
            ),
        )

    def aggregate_ties(self, *agg_exprs: Column) -> "Timeline":
        """Collapse tied rows into their key columns, order columns and the given aggregates."""
        return self.collapse(lambda df, columns: df.groupBy(*columns).agg(*agg_exprs))

    def scan(self, **scans: WindowScan) -> "Timeline":
        """Evaluate each scan and add its result as a column named after the keyword argument."""
        window = Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(*self.order)
        df = self.sliced.withColumns(
            {n: s.look(s.value, window) for n, s in scans.items()}
        )
        if self.is_hot is not None:
            cross_slice_df = F.broadcast(self._scan_slices(scans))
            merged_columns = {
                n: s.merge(F.col(n), F.col("_outside")[n]) for n, s in scans.items()
            }
            df = join_null_safe(df, cross_slice_df, [*self.keys, _SLICE_COLUMN], "left")
            df = df.withColumns(merged_columns).drop("_outside")
        return replace(self, sliced=df)

    def where(self, condition: Column) -> "Timeline":
        """Filter rows by ``condition``. Later scans see only the remaining rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def rows(self) -> DataFrame:
        """Return the DataFrame with all scan results, without the internal slice column."""
        return self.sliced.drop(_SLICE_COLUMN)

    def _scan_slices(self, scans: dict[str, WindowScan]) -> DataFrame:
        position = F.struct(*self.order)
        summaries_df = (
            self.sliced.where(self.is_hot)
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(*(s.summarize(s.value, position).alias(n) for n, s in scans.items()))
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        results = [s.look(F.col(n), window).alias(n) for n, s in scans.items()]
        return summaries_df.select(
            *self.keys, _SLICE_COLUMN, F.struct(*results).alias("_outside")
        )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _choose_split_points(
    positions_df: DataFrame, count: int | None
) -> tuple[list[int], list[str]]:
    """Return the hot key hashes and their JSON-encoded split points in ascending order."""
    position_json = F.to_json(F.struct("*"), _JSON_TIMESTAMP_OPTIONS)
    sample_df = (
        sample_for_slicing(positions_df, count)
        .select("_key", position_json)
        .toDF("key", "text")
    )
    hot_keys, split_points = [], []
    for key, group in groupby(sample_df.collect(), key=lambda row: row.key):
        sampled_positions = [row.text for row in group]
        if len(sampled_positions) >= HOT_KEY_MIN_SAMPLES:
            hot_keys.append(key)
            split_points += sampled_positions[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
    return hot_keys, split_points


def _find_slice_index(
    sort_columns: dict[str, Column], split_points: list[str], schema: ArrayType
) -> Column:
    """Count the ascending ``split_points`` at or before a row's position, using binary search."""
    split_array = F.from_json(
        F.lit(f"[{','.join(split_points)}]"), schema, _JSON_TIMESTAMP_OPTIONS
    )
    strides = [2**power for power in reversed(range(len(split_points).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        # Comparing field by field is several times faster than comparing structs.
        is_at_or_after = F.lit(True)
        for name, value in reversed(sort_columns.items()):
            boundary = F.get(split_array[name], index + stride - 1)
            is_at_or_after = F.when(
                boundary.eqNullSafe(value), is_at_or_after
            ).otherwise((boundary < value) | boundary.isNull())
        return F.when(
            (index + stride <= len(split_points)) & is_at_or_after, index + stride
        ).otherwise(index)

    return F.aggregate(F.lit(strides), F.lit(0), advance)
