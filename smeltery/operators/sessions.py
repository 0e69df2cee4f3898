"""Incremental sessionization that supports out-of-order events."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.time import period_start


def preaggregate_events(
    events_df: DataFrame,
    keys: Sequence[str],
    time: str,
    gap: timedelta,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Sum ``measures`` per key over tumbling windows of length ``gap``.

    A key's events within one window always belong to the same session. Even a hot key is
    reduced to at most one row per window, spanning ``first_at`` to ``last_at``.
    """
    return (
        events_df.dropna(subset=[*keys, time])
        .groupBy(*keys, period_start(F.col(time), gap).alias("_period"))
        .agg(
            F.min(time).alias("first_at"),
            F.max(time).alias("last_at"),
            *(F.sum(value).alias(name) for name, value in measures.items()),
        )
        .drop("_period")
    )


def merge_sessions(
    intervals_df: DataFrame, key: str, gap: timedelta, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Merge each key's sessions and pre-aggregated events that are at most ``gap`` apart.

    ``agg_exprs`` are computed per merged session. Both kinds of input have at most one row per
    key and period of length ``gap``, so the time span bounds the size of a window partition.
    """
    window = Window.partitionBy(key).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "_opens", F.col("first_at") > max_previous_end + F.lit(gap)
        )
        .withColumn("_session", F.count_if("_opens").over(window))
        .groupBy(key, "_session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *agg_exprs,
        )
        .drop("_session")
    )
