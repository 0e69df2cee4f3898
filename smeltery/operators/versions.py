"""Deduplication, ranking and as-of joins for versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.nested import row_hash
from smeltery.operators.timeline import Timeline, last_non_null_before, sum_after
from smeltery.session import choose_task_count

# Duplicate rows are numbered in blocks of this size to limit how many rows one task explodes.
DUPLICATES_PER_BLOCK = 10_000


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the whole row with the greatest ``order_by`` (nulls lowest).

    Null keys form one group. Uses an aggregation rather than a window, so each task reduces
    a hot key to one row before the shuffle.
    """
    sort_key = F.struct(*order_by)
    payload_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_row = (
        F.max_by(F.struct(*order_by, *payload_columns), sort_key)
        if payload_columns
        else F.max(sort_key)
    )
    latest_df = df.groupBy(*keys).agg(latest_row.alias("_winner"))
    return latest_df.select(*keys, "_winner.*").select(*df.columns)


def rank_versions(
    df: DataFrame, keys: Sequence[str], time: str, rank_column: str = "version_no"
) -> DataFrame:
    """Assign row numbers within each key, starting at 1 and ordered by ``time`` descending.

    Null times come last, and ties are broken arbitrarily.
    """
    timeline = Timeline.of(
        df.withColumn("_spread", row_hash(df)), keys, [time, "_spread"]
    )
    if not timeline.has_heavy_ties:
        counts_df = timeline.scan(_newer=sum_after(F.lit(1))).rows()
        return counts_df.select(*df.columns, (F.col("_newer") + 1).alias(rank_column))

    # Rank each heavily duplicated row once, then explode its duplicates across many tasks.
    def count_duplicates(tied_df: DataFrame, columns: list[str]) -> DataFrame:
        grouped = tied_df.groupBy(*dict.fromkeys(columns + df.columns))
        return grouped.agg(F.count("*").alias("_copies"))

    first_rank = F.col("_newer") + 1
    last_rank = F.col("_newer") + F.col("_copies")
    block_end = F.least(F.col("_block") + (DUPLICATES_PER_BLOCK - 1), last_rank)
    return (
        timeline.collapse(count_duplicates)
        .scan(_newer=sum_after(F.col("_copies")))
        .rows()
        .withColumn(
            "_block",
            F.explode(F.sequence(first_rank, last_rank, F.lit(DUPLICATES_PER_BLOCK))),
        )
        .repartition(choose_task_count(df.sparkSession), "_spread", "_block")
        .select(
            *df.columns, F.explode(F.sequence("_block", block_end)).alias(rank_column)
        )
    )


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    row_time: str,
    version_time: str,
    tie_break: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Join each distinct row to the ``values`` of its key's latest version at or before its time.

    Ties on version time are resolved by the greatest ``tie_break``. A version with a null time
    is the fallback for every row of its key. Null keys never match. Rows and versions are
    unioned into one timeline, which avoids a per-key cross product.
    """
    left_df = df.withColumns({"_time": F.col(row_time), "_spread": row_hash(df)})
    # Versions get a null ``_spread``, so they sort before rows with the same time.
    right_df = versions_df.dropna(subset=list(keys)).select(
        *keys,
        F.col(version_time).alias("_time"),
        F.struct(*dict.fromkeys([*tie_break, *values])).alias("_version"),
    )

    def deduplicate_ties(tied_df: DataFrame, columns: list[str]) -> DataFrame:
        version = F.max("_version")
        version_values = F.when(
            version.isNotNull(), F.struct(*(version[n].alias(n) for n in values))
        )
        return tied_df.groupBy(*dict.fromkeys(columns + df.columns)).agg(
            version_values.alias("_version")
        )

    combined_df = left_df.unionByName(right_df, allowMissingColumns=True)
    return (
        Timeline.of(combined_df, keys, ["_time", "_spread"])
        .collapse(deduplicate_ties)
        .scan(_match=last_non_null_before(F.col("_version")))
        .rows()
        .where(F.col("_spread").isNotNull())
        .select(*df.columns, "_match.*")
    )
