"""Customer usage reports. Events are delivered at least once, but each is counted only once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.customers import TIE_BREAK_COLUMNS, billed_cents, distinct_events
from smeltery.functions.time import calendar_months_between, month_start
from smeltery.operators.aggregates import top_n_per_group
from smeltery.operators.versions import as_of_join


def aggregate_usage_by_customer(events: DataFrame) -> DataFrame:
    """Aggregate ``events`` and ``total_cents`` per customer ``id``, including the null id.

    Reports join this aggregate instead of the raw events to avoid skew from high-volume customers.
    """
    return (
        distinct_events(events, "customer_id", "amount_cents")
        .groupBy(F.col("customer_id").alias("id"))
        .agg(F.count("*").alias("events"), F.sum(billed_cents()).alias("total_cents"))
    )


def usage_by_country(events: DataFrame, silver: DataFrame) -> DataFrame:
    """Aggregate events, distinct customers and billed cents per country.

    Unknown customers are grouped under a null country.
    """
    return (
        aggregate_usage_by_customer(events)
        .join(silver.select("id", "country"), "id", "left")
        .groupBy("country")
        .agg(
            F.sum("events").alias("events"),
            F.count("id").alias("customers"),
            F.sum("total_cents").alias("total_cents"),
        )
    )


def top_customers(events: DataFrame, silver: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers per country by billed amount, breaking ties by lowest id."""
    customer_usage = aggregate_usage_by_customer(events).join(
        silver.select("id", "name", "country"), "id"
    )
    ranked = top_n_per_group(
        customer_usage, ["country"], [F.desc("total_cents"), F.asc("id")], n
    )
    return ranked.select("country", "place", "id", "name", "events", "total_cents")


def attributed_events(events: DataFrame, bronze: DataFrame) -> DataFrame:
    """Add the customer's ``country`` and ``version_at`` to each event, as of the event time."""
    return as_of_join(
        events.select("event_id", "customer_id", "occurred_at", "amount_cents"),
        bronze.withColumnsRenamed(
            {"id": "customer_id", "updated_at": "version_at"}
        ).dropna(subset=["version_at"]),
        keys=["customer_id"],
        row_time="occurred_at",
        version_time="version_at",
        tie_break=TIE_BREAK_COLUMNS,
        values=["country", "version_at"],
    )


def active_customers(events: DataFrame, spans: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Count rolling active customers and new customers for each day with events.

    ``spans`` gives the trailing window lengths in days. Each active day is carried forward until
    the customer's next one, so a customer is counted once per date, by their most recent activity.
    This replaces distinct counts with sums.
    """
    window = Window.partitionBy("customer_id").orderBy("day")
    days_covered = F.least(
        F.datediff(F.lead("day").over(window), "day"), F.lit(max(spans))
    )
    age, customer_count = F.col("age"), F.col("count")
    return (
        events.select("customer_id", F.col("occurred_at").cast("date").alias("day"))
        .dropna()
        .distinct()
        .select(
            "day",
            days_covered.alias("reach"),
            F.lag("day").over(window).isNull().alias("is_first"),
        )
        .groupBy("day", "reach", "is_first")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("reach") - 1)))
        .groupBy(F.date_add("day", age).alias("activity_date"))
        .agg(
            F.min(age).alias("freshest"),
            *(
                F.sum(F.when(age < span, customer_count)).alias(f"active_{span}d")
                for span in spans
            ),
            F.sum(
                F.when(F.col("is_first") & (age == 0), customer_count).otherwise(0)
            ).alias("new_customers"),
        )
        .where("freshest = 0")
        .drop("freshest")
    )


def cohort_retention(events: DataFrame, bronze: DataFrame) -> DataFrame:
    """Compute monthly retention per cohort, defined by a customer's first month in bronze."""
    cohorts = (
        bronze.dropna(subset=["id", "updated_at"])
        .groupBy("id")
        .agg(month_start(F.min("updated_at")).alias("cohort_month"))
    )
    # The collected set stays small: at most one entry per calendar month for each customer.
    activity = events.groupBy(F.col("customer_id").alias("id")).agg(
        F.collect_set(month_start(F.col("occurred_at"))).alias("months")
    )
    # Append a null sentinel month for every customer, so the null group gives the cohort size.
    months = F.array_append(F.coalesce("months", F.array()), None)
    months_since = calendar_months_between(F.col("cohort_month"), F.col("month")).alias(
        "months_since"
    )
    cohort_size = F.when(F.col("months_since").isNull(), F.col("active_customers"))
    return (
        cohorts.join(activity, "id", "left")
        .select("cohort_month", F.explode(months).alias("month"))
        .groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size", F.max(cohort_size).over(Window.partitionBy("cohort_month"))
        )
        .where("months_since >= 0")
        .select("cohort_month", "months_since", "cohort_size", "active_customers")
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )
