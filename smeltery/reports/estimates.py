"""Sketch-based approximate metrics, for when an exact result does not justify a full shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.sketches import (
    approx_distinct,
    distinct_sketch,
    quantile_sketch,
    get_sketch_quantiles,
)
from smeltery.functions.time import micros_between, month_start

LAG_PERCENTILES = (50, 95, 99)


def estimate_distinct_counts_by_country(bronze: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct ids and emails per country from bronze."""
    return bronze.groupBy("country").agg(
        F.count("*").alias("row_count"),
        approx_distinct(F.col("id")).alias("approx_ids"),
        approx_distinct(F.col("email")).alias("approx_emails"),
    )


def build_daily_activity_sketches(events: DataFrame) -> DataFrame:
    """Build one bounded-size HyperLogLog ``sketch`` of active customers per ``day``."""
    return (
        events.dropna(subset=["customer_id", "occurred_at"])
        .groupBy(F.col("occurred_at").cast("date").alias("day"))
        .agg(distinct_sketch(F.col("customer_id")).alias("sketch"))
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct customers by ``grain``: 'day', 'month', 'all'."""
    day = F.col("day")
    period_starts = {
        "day": day,
        "month": month_start(day),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select(F.inline(F.array(*periods)), "sketch")
        .groupBy("grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"))
    )


def estimate_arrival_lag(events: DataFrame) -> DataFrame:
    """Return approximate lag percentiles and the maximum lag per arrival date, in microseconds."""
    lag = micros_between(F.col("occurred_at"), F.col("arrived_at"))
    probabilities = [percentile / 100 for percentile in LAG_PERCENTILES]
    percentile_columns = [
        F.col("lags")[i].alias(f"p{p}_lag") for i, p in enumerate(LAG_PERCENTILES)
    ]
    return (
        events.where(F.col("occurred_at").isNotNull())
        .select(
            F.col("arrived_at").cast("date").alias("arrival_date"), lag.alias("lag")
        )
        .groupBy("arrival_date")
        .agg(
            F.count("*").alias("row_count"),
            get_sketch_quantiles(quantile_sketch(F.col("lag")), probabilities).alias(
                "lags"
            ),
            F.max("lag").alias("max_lag"),
        )
        .select("arrival_date", "row_count", *percentile_columns, "max_lag")
    )
