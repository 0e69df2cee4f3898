"""Data quality and timeliness reports for incoming data."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.customers import KEY_COLUMNS, distinct_events
from smeltery.functions import records
from smeltery.operators.quality import find_orphan_keys
from smeltery.operators.timeline import Timeline, max_before


def find_unmatched_keys(
    events: DataFrame, bronze: DataFrame, countries: DataFrame
) -> DataFrame:
    """Find the customer and country keys that would have no match in gold-layer joins."""
    unknown_customers = find_orphan_keys(
        distinct_events(events, "customer_id"), "customer_id", bronze, "id"
    )
    unknown_countries = find_orphan_keys(bronze, "country", countries, "country")
    return unknown_customers.select(
        F.lit("unknown_customer").alias("check_name"), "*"
    ).unionByName(
        unknown_countries.select(F.lit("unknown_country").alias("check_name"), "*")
    )


def compute_null_email_trend(
    bronze: DataFrame, baseline_days: int = 7, alert_factor: int = 2
) -> DataFrame:
    """Compare each day's null email rate with the rate over the preceding ``baseline_days``.

    ``alert`` is true if the daily rate is more than ``alert_factor`` times the baseline.
    """
    is_current_day = F.col("age") == 0
    row_count = F.col("rows")
    null_count = F.col("nulls")
    daily_counts = (
        bronze.where(F.col("updated_at").isNotNull())
        .groupBy(F.col("updated_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("email").isNull()).alias("nulls"),
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(baseline_days))))
        .groupBy(F.date_add("day", "age").alias("change_date"))
        .agg(
            F.sum(F.when(is_current_day, row_count)).alias("row_count"),
            F.sum(F.when(is_current_day, null_count)).alias("null_emails"),
            F.sum(F.when(~is_current_day, row_count)).alias("earlier_rows"),
            F.sum(F.when(~is_current_day, null_count)).alias("earlier_nulls"),
        )
        .where(F.col("row_count").isNotNull())
    )
    # Compare the rates by cross-multiplying, using decimals to avoid overflow.
    scaled_current = F.col("null_emails").cast("decimal(18)") * F.col("earlier_rows")
    scaled_baseline = F.col("earlier_nulls").cast("decimal(18)") * F.col("row_count")
    return daily_counts.select(
        "change_date",
        "row_count",
        "null_emails",
        (F.col("null_emails") / F.col("row_count")).alias("null_rate"),
        (F.col("earlier_nulls") / F.col("earlier_rows")).alias("baseline_rate"),
        F.coalesce(scaled_current > scaled_baseline * alert_factor, F.lit(False)).alias(
            "alert"
        ),
    )


def compute_feed_lateness(
    feed: DataFrame, tolerance: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count deliveries and distinct, late and out-of-order changes per arrival date.

    A change is late if its arrival delay exceeds ``tolerance``, and out of order if a newer change
    for the same customer arrived strictly before it.
    """
    # Sort simultaneous arrivals oldest change first, so they never mark each other as out of order.
    arrival_order = ["arrived_at", "updated_at", "change_id"]
    updated_at = F.col("updated_at")
    arrived_at = F.col("arrived_at")
    return (
        Timeline.of(feed, KEY_COLUMNS, arrival_order)
        .aggregate_ties(F.count("*").alias("count"))
        .scan(newest=max_before(updated_at))
        .rows()
        .groupBy(arrived_at.cast("date").alias("arrival_date"))
        .agg(
            F.sum("count").alias("deliveries"),
            F.count("*").alias("changes"),
            F.count_if(arrived_at > updated_at + F.lit(tolerance)).alias(
                "late_changes"
            ),
            F.count_if(F.col("newest") > updated_at).alias("out_of_order"),
        )
    )


def profile_json_fields(lines: DataFrame, declared_fields: Sequence[str]) -> DataFrame:
    """Profile the top-level fields and types found in JSON lines, with line and file counts.

    ``lines`` must have ``file_name`` and ``raw_line``. Lines that are not a single JSON object are
    ignored.
    """
    members = F.col("members")
    field_name = F.col("field_name")
    json_type = records.json_type(records.get_json_field(members, field_name)).alias(
        "json_type"
    )
    return (
        lines.select(
            "file_name", records.parse_json_object(F.col("raw_line")).alias("members")
        )
        .withColumn("field_name", F.explode(records.get_json_keys(members)))
        .groupBy(field_name, json_type, "file_name")
        .count()
        .groupBy(field_name, "json_type")
        .agg(
            F.sum("count").alias("line_count"),
            F.count("*").alias("file_count"),
            F.min("file_name").alias("first_file"),
        )
        .withColumn("declared", field_name.isin(*declared_fields))
    )
