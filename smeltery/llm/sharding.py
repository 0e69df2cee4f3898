"""Size-balanced sharding that clusters rows by metadata, using a DataFrame-only k-d tree.

Each node covers a contiguous range of shards and is split along its widest dimension, at the
weighted quantile that gives each child bytes in proportion to its shard count (the median for an
even count). All nodes in a level are split together. Quantiles are found by radix selection over
partially aggregated histograms, so a node's rows are never sorted or collected, and only one row
per node is broadcast.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from smeltery.llm.copies import salt_hot_keys
from smeltery.llm.frames import PassthroughColumns, hash_bucket
from smeltery.operators.joins import MAX_BROADCAST_ROWS, join_sized_lookup
from smeltery.session import choose_task_count
from smeltery.sources.scratch import Steps, materialize, materialize_and_count

MAX_SHARDS = MAX_BROADCAST_ROWS
# Groups larger than this fraction of a shard may be split to avoid skewing shard sizes.
MAX_WHOLE_GROUP_SHARE = 0.05

# A row's radix key on an axis has three digits: its cell index and two tie-breaking hash digits.
_DIGIT_BITS = 12
_CELLS = 2**_DIGIT_BITS
_TIE_BITS = 2 * _DIGIT_BITS
_SLOT_BUCKETS_PER_TASK = 8


def assign_shards(
    df: DataFrame,
    size: Column,
    dimensions: Sequence[str],
    shards: int | None = None,
    target_bytes: int | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot`` numbered consecutively from 0 within each shard.

    Pass either the number of ``shards`` or the ``target_bytes`` per shard, measured by ``size``.
    Numeric and temporal ``dimensions`` are ordered by value; other types cluster by equality. Rows
    with the same ``group`` share a shard unless the group exceeds ``MAX_WHOLE_GROUP_SHARE`` of one.
    Each split deviates from its target quantile by at most half a row or half a colocated group.

    Nulls and non-finite numbers sort first, and a null size counts as 0. Ties on an axis are broken
    by a hash of the group or ``doc_id``, so a single value may span many shards. Duplicate rows
    each get a slot, and share a shard unless they exceed ``copies.MAX_ROWS_PER_ID``.
    With fewer rows than shards, some shards stay empty.
    """
    if (shards is None) == (target_bytes is None) or not dimensions:
        raise ValueError("give dimensions, and either shards or target_bytes")
    axes = {f"axis_{i}": _get_coordinate(df, name) for i, name in enumerate(dimensions)}
    row_hash = F.xxhash64(
        "doc_id", size, *dimensions, *([] if group is None else [group])
    )
    passthrough = PassthroughColumns(
        df,
        id=F.xxhash64("doc_id"),
        weight=F.greatest(size.cast("long"), F.lit(0)),
        identity=row_hash,
        group=row_hash if group is None else F.xxhash64(group),
        **axes,
    )
    min_max_aggs = [agg_fn(axis) for axis in axes for agg_fn in (F.min, F.max)]
    total_bytes, *ranges = (
        passthrough.rows.agg(F.sum("weight"), *min_max_aggs).fillna(0).first()
    )
    shards = max(math.ceil(total_bytes / target_bytes), 1) if shards is None else shards
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"there must be between 1 and {MAX_SHARDS} shards")

    cells = [
        _cell(axis, low, high)
        for axis, low, high in zip(axes, ranges[::2], ranges[1::2])
    ]
    points = salt_hot_keys(passthrough.rows, "id", "identity")
    points = points.withColumns({"cells": F.array(*cells), "tie": F.col("identity")})
    if group is not None:
        points = _colocate_small_groups(
            points, MAX_WHOLE_GROUP_SHARE * total_bytes / shards
        )
    points = points.withColumns({"shard": F.lit(0), "span": F.lit(shards)})

    with Steps(df.sparkSession) as steps:
        slim_points = steps.store(
            points.select("weight", "identity", "cells", "tie", "shard", "span")
        )
        for _ in range((shards - 1).bit_length()):
            splits = materialize(_find_cuts(slim_points.where(F.col("span") > 1)))
            slim_points, points = _apply_cuts(slim_points, splits), _apply_cuts(
                points, splits
            )
        return passthrough.restore(
            _assign_slots(points, slim_points, shards), "shard", "slot"
        )


def write_shards(sharded: DataFrame, uri: str) -> None:
    """Write ``assign_shards`` output to a new directory, one file per shard, sorted by slot."""
    sorted_df = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(uri)


def _get_coordinate(df: DataFrame, col_name: str) -> Column:
    value = F.col(col_name)
    data_type = df.select(value).schema[0].dataType
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return (value - F.lit("1970-01-01").cast(data_type)).cast("long").cast("double")
    if isinstance(data_type, NumericType):
        return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
    return F.when(value.isNotNull(), F.xxhash64(value).cast("double"))


def _cell(axis: str, low: float, high: float) -> Column:
    # Halve before subtracting so that even the widest range of doubles cannot overflow.
    scaled = (F.col(axis) / 2 - low / 2) / ((high / 2 - low / 2) or 1)
    return F.coalesce(1 + F.floor(scaled * (_CELLS - 2)), F.lit(0))


def _colocate_small_groups(points: DataFrame, max_weight: float) -> DataFrame:
    """Give all rows in each group up to ``max_weight`` the coordinates of a representative row."""
    groups = points.groupBy("group").agg(
        F.min_by("cells", "identity").alias("group_cells"),
        ((F.count("*") > 1) & (F.sum("weight") <= max_weight)).alias("stays_whole"),
    )
    small_groups = materialize_and_count(groups.where("stays_whole"))
    return join_sized_lookup(points, small_groups, ["group"], "left").withColumns(
        {
            "cells": F.coalesce("group_cells", "cells"),
            "tie": F.when(F.col("stays_whole"), F.col("group")).otherwise(F.col("tie")),
        }
    )


def _place() -> Column:
    return F.shiftleft(F.get("cells", "axis"), _TIE_BITS) + F.pmod(
        "tie", F.lit(2**_TIE_BITS)
    )


def _left_span() -> Column:
    return F.shiftright("span", 1)


def _find_cuts(points: DataFrame) -> DataFrame:
    """Find the split ``axis`` and ``cut`` per node (its first ``shard``); keys >= cut go right."""
    exploded = points.select(
        "shard", "span", "weight", F.posexplode("cells").alias("axis", "cell")
    )
    extents = exploded.groupBy("shard", "span", "axis").agg(
        (F.max("cell") - F.min("cell")).alias("width"), F.sum("weight").alias("weight")
    )
    state = extents.groupBy("shard").agg(
        F.max_by("axis", F.struct("width", -F.col("axis"))).alias("axis"),
        F.lit(0).cast("long").alias("digits"),
        F.max(F.col("weight") / F.col("span") * _left_span()).alias("wanted"),
    )
    for shift in range(_TIE_BITS, -1, -_DIGIT_BITS):
        histograms = (
            points.join(F.broadcast(state.drop("weight")), "shard")
            .where(F.shiftright(_place(), shift + _DIGIT_BITS) == F.col("digits"))
            .groupBy(
                "shard", "axis", "wanted", F.shiftright(_place(), shift).alias("digits")
            )
            .agg(F.sum("weight").alias("weight"))
            .groupBy("shard", "axis", "wanted")
            .agg(
                F.sort_array(F.collect_list(F.struct("digits", "weight"))).alias("bins")
            )
        )
        target_bins = histograms.select(
            "shard", "axis", _find_bin_at_weight(F.col("wanted")).alias("bin")
        )
        state = target_bins.select("shard", "axis", "bin.*")
    goes_left = F.col("wanted") >= F.col("weight") / 2
    return state.select(
        "shard", "axis", (F.col("digits") + goes_left.cast("long")).alias("cut")
    )


def _find_bin_at_weight(wanted: Column) -> Column:
    """Return the bin where cumulative weight reaches ``wanted``, and the weight needed from it."""

    def make_state(digits: Column, weight: Column, remaining: Column) -> Column:
        return F.struct(
            digits.alias("digits"), weight.alias("weight"), remaining.alias("wanted")
        )

    def advance(acc: Column, next_bin: Column) -> Column:
        next_state = make_state(
            next_bin.digits, next_bin.weight, acc.wanted - acc.weight
        )
        return F.when(acc.wanted > acc.weight, next_state).otherwise(acc)

    zero = F.lit(0).cast("long")
    return F.aggregate("bins", make_state(zero, zero, wanted), advance)


def _apply_cuts(points: DataFrame, splits: DataFrame) -> DataFrame:
    is_right = _place() >= F.col("cut")
    child_cols = {
        "shard": F.col("shard") + F.when(is_right, _left_span()).otherwise(0),
        "span": F.when(~is_right, _left_span()).otherwise(F.col("span") - _left_span()),
    }
    return (
        points.join(F.broadcast(splits), "shard", "left")
        .withColumns(child_cols)
        .drop("axis", "cut")
    )


def _assign_slots(points: DataFrame, slim_points: DataFrame, shards: int) -> DataFrame:
    """Number each shard's rows within hash buckets, offset by the row count of earlier buckets."""
    num_buckets = math.ceil(
        _SLOT_BUCKETS_PER_TASK * choose_task_count(points.sparkSession) / shards
    )
    bucket = hash_bucket(num_buckets, "identity").alias("bucket")
    keys = ["shard", "bucket"]
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("bucket")) - F.col(
        "count"
    )
    offsets = (
        slim_points.groupBy("shard", bucket)
        .count()
        .select(*keys, offset.alias("first_slot"))
    )
    bucketed = join_sized_lookup(
        points.select("*", bucket), materialize_and_count(offsets), keys
    )
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("identity"))
    return bucketed.withColumn("slot", F.col("first_slot") + rank - 1)
