"""Purge usage events past their retention period while preserving their daily totals."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.customers import billed_cents, distinct_events
from smeltery.jobs.bronze import require_finished_ingest
from smeltery.operators.aggregates import merge_totals
from smeltery.sources.lake import PURGED_EVENT_IDS, PURGED_USAGE, USAGE, Lake


def purge_usage(lake: Lake, retention: timedelta, run_date: date) -> int:
    """Roll up events dated before ``run_date - retention`` into daily totals and delete them.

    Event ids are recorded first, then the totals are updated, and only then are rows deleted. A
    purge is therefore safe to interrupt, and an event redelivered after its purge is not counted
    twice. Returns the number of newly purged events.
    """
    require_finished_ingest(lake, USAGE)
    usage_table = lake[USAGE]
    purged_ids_table = lake[PURGED_EVENT_IDS]
    totals_table = lake[PURGED_USAGE]
    usage_df = usage_table.read_stored()
    is_expired = (_usage_date() < F.lit(run_date - retention)).eqNullSafe(True)
    expired_df = usage_df.where(is_expired)

    ids_df = expired_df.select("event_id").distinct()
    run = purged_ids_table.append(
        ids_df.join(
            purged_ids_table.read_or_empty(ids_df.schema), "event_id", "left_anti"
        )
    )
    pending_ids_df = purged_ids_table.read_runs(totals_table.last_run(), run.number)
    new_totals_df = _aggregate_daily_totals(
        expired_df.join(pending_ids_df, "event_id", "left_semi"), "purged"
    )
    existing_totals_df = totals_table.read_or_empty(new_totals_df.schema)
    totals_table.replace(
        merge_totals(existing_totals_df, new_totals_df, ["usage_date"]), run.number
    )

    if not expired_df.isEmpty():
        usage_table.rewrite(usage_df.where(~is_expired))
    usage_table.clear_previous()
    return run.rows


def summarize_usage_retention(lake: Lake) -> DataFrame:
    """Return daily event counts and billed cents, separately for purged and retained events."""
    retained_totals_df = _aggregate_daily_totals(lake[USAGE].read(), "kept")
    return merge_totals(lake[PURGED_USAGE].read(), retained_totals_df, ["usage_date"])


def _usage_date() -> Column:
    return F.coalesce("occurred_at", "arrived_at").cast("date")


def _aggregate_daily_totals(events_df: DataFrame, prefix: str) -> DataFrame:
    dated_df = events_df.withColumn("usage_date", _usage_date())
    return (
        distinct_events(dated_df, "usage_date", "amount_cents")
        .groupBy("usage_date")
        .agg(
            F.count("*").alias(f"{prefix}_events"),
            F.sum(billed_cents()).alias(f"{prefix}_cents"),
        )
    )
