"""Operations on integer key ranges, defined by ``start_offset < key <= end_offset``.

Keys may be arbitrarily sparse, so these operators never enumerate a range or use a non-equi join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.timeline import Timeline, max_before, next_value, sum_before


def rows_above(df: DataFrame, key: str, offset: int | Column) -> DataFrame:
    """Return rows with a key strictly above ``offset``. The filter is pushed down to the source."""
    return df.where(F.col(key) > offset)


def get_next_chunk(df: DataFrame, key: str, offset: int, chunk_size: int) -> DataFrame:
    """Return the next ``chunk_size`` rows above ``offset`` in key order; empty if none remain."""
    return rows_above(df, key, offset).orderBy(key).limit(chunk_size)


def compute_chunk_ranges(
    df: DataFrame, key: str, offset: int, chunk_size: int, row_count: int | None = None
) -> DataFrame:
    """Split the rows above ``offset`` into consecutive ranges of ``chunk_size`` rows.

    Computes in one parallel job the chunks that repeated ``get_next_chunk`` calls would return.
    Rows with the same key stay together, so a range can exceed ``chunk_size``.
    Passing a known ``row_count`` avoids an extra pass over the data.
    """
    keys_df = rows_above(df, key, offset).select(F.col(key).cast("long").alias("key"))
    return (
        Timeline.of(keys_df, [], ["key"], row_count)
        .aggregate_ties(F.count("*").alias("count"))
        .scan(earlier=sum_before(F.col("count")), previous=max_before(F.col("key")))
        .rows()
        .groupBy(F.expr(f"earlier div {chunk_size:d}").alias("chunk"))
        .agg(
            F.min(F.coalesce("previous", F.lit(offset))).alias("start_offset"),
            F.max("key").alias("end_offset"),
            F.sum("count").alias("row_count"),
        )
        .drop("chunk")
    )


def count_in_ranges(ranges_df: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Count the rows (``range_rows``) and distinct keys (``range_keys``) in each distinct range.

    Ranges may overlap. Keys and range endpoints are sorted together, and each count is the
    difference between the running totals at the range's two endpoints.
    """
    keys_df = df.select(F.col(key).cast("long").alias("at")).dropna()
    # Keys get a null ``spread``, so they sort before range endpoints at the same offset.
    endpoints_df = ranges_df.select(
        F.struct("*").alias("range"),
        F.xxhash64("*").alias("spread"),
        _explode_endpoints(-1),
    )
    is_key = F.col("spread").isNull()
    running_totals = {
        "range_rows": sum_before(F.when(is_key, F.col("count"))),
        "range_keys": sum_before(is_key.cast("long")),
    }
    return (
        Timeline.of(
            keys_df.unionByName(endpoints_df, allowMissingColumns=True),
            [],
            ["at", "spread"],
        )
        .collapse(
            lambda tied_df, columns: tied_df.groupBy(*columns, "range", "sign").count()
        )
        .scan(**running_totals)
        .rows()
        .where(~is_key)
        .groupBy("range")
        .agg(
            *(
                F.greatest(F.sum(F.col("sign") * F.col(n)), F.lit(0)).alias(n)
                for n in running_totals
            )
        )
        .select("range.*", *running_totals)
    )


def find_gaps_and_overlaps(ranges_df: DataFrame, start: int, end: int) -> DataFrame:
    """Return the maximal ranges in ``(start, end]`` that are uncovered or covered more than once.

    The ``finding`` column is 'gap' or 'overlap'. Empty and reversed input ranges are ignored.
    """
    clipped_df = ranges_df.select(
        F.greatest("start_offset", F.lit(start)).alias("start_offset"),
        F.least("end_offset", F.lit(end)).alias("end_offset"),
    ).where("start_offset < end_offset")
    bounds_df = ranges_df.sparkSession.range(
        1 if start < end else 0, numPartitions=1
    ).select(
        F.explode(F.lit([start, end]).cast("array<long>")).alias("at"),
        F.lit(0).alias("sign"),
    )
    endpoints_df = clipped_df.select(_explode_endpoints(1)).unionByName(bounds_df)

    def classify_coverage(depth: Column) -> Column:
        return F.when(depth == 0, "gap").when(depth > 1, "overlap").otherwise("covered")

    status_before = classify_coverage(F.col("depth"))
    status_after = classify_coverage(F.col("depth") + F.col("step"))
    return (
        Timeline.of(endpoints_df, [], ["at"])
        .aggregate_ties(F.sum("sign").alias("step"))
        .scan(depth=sum_before(F.col("step")))
        .where((status_before != status_after) | F.col("at").isin(start, end))
        .scan(end_offset=next_value(F.col("at")))
        .rows()
        .where((F.col("at") < end) & (status_after != "covered"))
        .select(
            F.col("at").alias("start_offset"),
            "end_offset",
            status_after.alias("finding"),
        )
    )


def _explode_endpoints(start_sign: int) -> Column:
    """Explode a range into a start row with ``start_sign`` and an end row with its negation."""
    signs = {"start_offset": start_sign, "end_offset": -start_sign}
    endpoints = [
        F.struct(F.col(name).alias("at"), F.lit(s).alias("sign"))
        for name, s in signs.items()
    ]
    return F.inline(F.array(*endpoints))
