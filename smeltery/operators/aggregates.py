"""Counts, running totals and rankings for summary tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Count rows per key, treating null as its own group."""
    return df.groupBy(*keys).agg(F.count("*").alias(count_col))


def get_max_value(df: DataFrame, column: str, default=None):
    """Return the maximum of a column, or ``default`` if it has no non-null values."""
    value = df.agg(F.max(column)).collect()[0][0]
    return default if value is None else value


def merge_totals(
    totals: DataFrame, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum the non-key columns of both inputs per key. A column missing on one side counts as 0."""
    combined = totals.unionByName(increments, allowMissingColumns=True)
    measures = [name for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(
        *(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures)
    )


def add_rank_and_share(
    totals: DataFrame, group_col: str, member_col: str, measure_col: str
) -> DataFrame:
    """Add each member's ``rank``, ``share`` and ``running_total`` within its group.

    ``totals`` must have one row per member. Ties share a rank and are added to the running total
    in ``member_col`` order.
    """
    group_window = Window.partitionBy(group_col)
    running_window = group_window.orderBy(F.desc(measure_col), member_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return totals.withColumns(
        {
            "rank": F.rank()
            .over(group_window.orderBy(F.desc(measure_col)))
            .cast("long"),
            "share": F.try_divide(measure_col, F.sum(measure_col).over(group_window)),
            "running_total": F.sum(measure_col).over(running_window),
        }
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number in ``place``.

    Spark also applies the limit before the shuffle, so a large group shuffles few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)
