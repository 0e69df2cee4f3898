"""Operators based on fixed-size sketches, which are built per task and merged in the shuffle."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.sketches import (
    QUANTILE_PRECISION,
    quantile_sketch,
    get_sketch_quantiles,
)

# Per-partition sketches are merged in up to this many groups before the final single-task merge.
_SKETCH_MERGE_GROUPS = 512


def compute_balanced_ranges(
    df: DataFrame, key: str, offset: int, parts: int
) -> DataFrame:
    """Split the keys above ``offset`` into ``parts`` consecutive ranges of nearly equal row counts.

    Boundaries are existing keys taken from a quantile sketch, so gaps in the keys do not
    skew the ranges. A second pass computes each range's exact ``row_count``.
    """
    keys_df = df.select(F.col(key).cast("long").alias("key")).where(
        F.col("key") > offset
    )
    ranks = [part / parts for part in range(1, parts + 1)]
    merged_sketch = F.kll_merge_agg_bigint("sketch", QUANTILE_PRECISION)
    summary_df = (
        keys_df.withColumn(
            "merger", F.pmod(F.spark_partition_id(), F.lit(_SKETCH_MERGE_GROUPS))
        )
        .groupBy("merger")
        .agg(
            quantile_sketch(F.col("key")).alias("sketch"),
            F.max("key").alias("greatest"),
        )
        .agg(
            F.when(F.count("*") > 0, get_sketch_quantiles(merged_sketch, ranks)),
            F.max("greatest"),
        )
    )
    quantiles, max_key = summary_df.collect()[0]
    boundaries = [offset, *quantiles[:-1], max_key] if quantiles else [offset, offset]
    range_structs = [
        F.struct(
            F.lit(range_no).alias("range_no"),
            F.lit(start).cast("long").alias("start_offset"),
            F.lit(end).cast("long").alias("end_offset"),
            F.expr(f"count_if(key > {start:d} AND key <= {end:d})").alias("row_count"),
        )
        for range_no, (start, end) in enumerate(pairwise(boundaries), start=1)
    ]
    ranges_df = keys_df.agg(F.array(*range_structs).alias("ranges")).select(
        F.inline("ranges")
    )
    return ranges_df if quantiles else ranges_df.limit(0)


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return each column's non-null values with a relative frequency of at least ``min_support``.

    The first pass finds at most ``2 / min_support`` candidates per column and the second counts
    only those, so the long tail of rare values is never shuffled. Values are returned as strings.
    """
    strings_df = df.select(*(F.col(name).cast("string") for name in columns))
    candidates_df = (
        strings_df.freqItems(list(columns), min_support / 2)
        .toDF(*columns)
        .unpivot([], list(columns), "column_name", "values")
        .select("column_name", F.explode("values").alias("value"))
    )
    return (
        strings_df.unpivot([], list(columns), "column_name", "value")
        .join(F.broadcast(candidates_df), ["column_name", "value"], "left_semi")
        .groupBy("column_name", "value")
        .count()
        .where(F.col("count") / df.agg(F.count("*")).scalar() >= min_support)
    )
