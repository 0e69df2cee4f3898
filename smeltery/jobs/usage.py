"""Incremental usage aggregations over the deduplicated events table, including late arrivals.

Each job reads only the runs of that table that it has not processed yet, so events are
deduplicated once for all jobs, and each job can be started, stopped or rerun independently.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.customers import billed_cents
from smeltery.functions.time import period_start
from smeltery.operators.aggregates import merge_totals
from smeltery.operators.sessions import preaggregate_events, merge_sessions
from smeltery.sources.lake import (
    DAILY_USAGE,
    EVENTS,
    LATE_EVENTS,
    ROLLING_USAGE,
    SESSION_PROGRESS,
    SESSIONS,
    SILVER,
    Lake,
)
from smeltery.sources.table import RUN_COLUMN, RunTable


@dataclass(frozen=True)
class _SessionProgress:
    event_run: int = -1


def update_rolling_usage(
    lake: Lake, slide: timedelta = timedelta(hours=6), slides_per_window: int = 4
) -> None:
    """Update event counts and billed cents per country over sliding windows (one day by default).

    Events are pre-aggregated by customer and slide before the join with the matching key ranges
    of silver, and by country before they are exploded into windows.
    """
    usage_table = lake[ROLLING_USAGE]
    silver_table = lake[SILVER]
    if not (unprocessed := _read_unprocessed_events(lake, usage_table)):
        return
    events, latest_run = unprocessed
    valid_events = events.dropna(subset=["occurred_at"]).withColumnRenamed(
        "customer_id", "id"
    )
    customer_countries = silver_table.read_parts(
        silver_table.parts_of(valid_events), silver_table.schema()
    ).select("id", "country")
    increments = (
        valid_events.groupBy(
            "id", period_start(F.col("occurred_at"), slide).alias("slide")
        )
        .agg(*_build_usage_aggregates("events", "total_cents"))
        .join(
            customer_countries.join(
                valid_events.select("id").distinct(), "id", "left_semi"
            ),
            "id",
            "left",
        )
        .groupBy("slide", "country")
        .agg(*(F.sum(name).alias(name) for name in ("events", "total_cents")))
        .withColumn(
            "back", F.explode(F.sequence(F.lit(0), F.lit(slides_per_window - 1)))
        )
        .select(
            (F.col("slide") - F.col("back") * F.lit(slide)).alias("window_start"), "*"
        )
        .drop("slide", "back")
    )
    _merge_totals(usage_table, increments, ["window_start", "country"], latest_run)


def update_daily_usage(
    lake: Lake, grace_period: timedelta = timedelta(hours=2)
) -> None:
    """Update daily totals, accepting each day's events until ``grace_period`` after midnight.

    Lateness is based on the event's ``arrived_at``, so it does not depend on when the job
    runs. Late events and events with a null timestamp are routed to the late-events table.
    """
    closes_at = F.date_add(_usage_date(), 1).cast("timestamp_ntz") + F.lit(grace_period)
    is_on_time = (F.col("arrived_at") < closes_at).eqNullSafe(True)
    if unprocessed := _read_unprocessed_events(lake, lake[LATE_EVENTS]):
        events, latest_run = unprocessed
        lake[LATE_EVENTS].append(events.where(~is_on_time), number=latest_run)
    if unprocessed := _read_unprocessed_events(lake, lake[DAILY_USAGE]):
        events, latest_run = unprocessed
        events_by_day = events.where(is_on_time).groupBy(
            _usage_date().alias("usage_date")
        )
        increments = events_by_day.agg(
            *_build_usage_aggregates("events", "total_cents")
        )
        _merge_totals(lake[DAILY_USAGE], increments, ["usage_date"], latest_run)


def daily_usage_with_diverted(lake: Lake) -> DataFrame:
    """Return the totals from ``update_daily_usage`` alongside each day's late-event totals."""
    late_by_day = lake[LATE_EVENTS].read().groupBy(_usage_date().alias("usage_date"))
    late_totals = late_by_day.agg(
        *_build_usage_aggregates("diverted_events", "diverted_cents")
    )
    return merge_totals(lake[DAILY_USAGE].read(), late_totals, ["usage_date"])


def update_sessions(lake: Lake, gap: timedelta = timedelta(minutes=30)) -> None:
    """Sessionize new events per customer, ending a session after more than ``gap`` of inactivity.

    A late event can extend a session or merge two sessions. Only the key ranges of active
    customers are read and written. Each session stores the last run it includes, so repeating
    an update or retrying an interrupted one never double-counts events.
    """
    checkpoint_run = lake.read_record(SESSION_PROGRESS, _SessionProgress).event_run
    latest_run = lake[EVENTS].last_run()
    if checkpoint_run == latest_run:
        return
    sessions_table = lake[SESSIONS]
    key = "customer_id"
    events = (
        lake[EVENTS]
        .read_runs(checkpoint_run, latest_run, with_run=True)
        .dropna(subset=[key, "occurred_at"])
    )
    measures = {"events": F.lit(1), "total_cents": billed_cents()}
    new_sessions = preaggregate_events(
        events, [key, RUN_COLUMN], "occurred_at", gap, measures
    )
    affected_parts = sessions_table.parts_of(events)
    existing_sessions = sessions_table.read_parts(affected_parts, new_sessions.schema)
    applied_runs = (
        existing_sessions.where(F.col(RUN_COLUMN) > checkpoint_run)
        .groupBy(key)
        .agg(F.max(RUN_COLUMN).alias("included"))
    )
    new_sessions = new_sessions.join(applied_runs, key, "left").where(
        F.col(RUN_COLUMN) > F.coalesce("included", F.lit(checkpoint_run))
    )
    aggregates = [
        *(F.sum(name).alias(name) for name in measures),
        F.max(RUN_COLUMN).alias(RUN_COLUMN),
    ]
    partial_sessions = existing_sessions.unionByName(new_sessions.drop("included"))
    sessions_table.overwrite(
        merge_sessions(partial_sessions, key, gap, aggregates), affected_parts
    )
    lake.write_record(SESSION_PROGRESS, _SessionProgress(latest_run))


def _read_unprocessed_events(
    lake: Lake, target: RunTable
) -> tuple[DataFrame, int] | None:
    checkpoint_run = target.last_run() if target.exists() else -1
    latest_run = lake[EVENTS].last_run()
    return (
        (lake[EVENTS].read_runs(checkpoint_run, latest_run), latest_run)
        if checkpoint_run < latest_run
        else None
    )


def _usage_date() -> Column:
    return F.col("occurred_at").cast("date")


def _build_usage_aggregates(count_alias: str, cents_alias: str) -> list[Column]:
    return [F.count("*").alias(count_alias), F.sum(billed_cents()).alias(cents_alias)]


def _merge_totals(
    target: RunTable, increments: DataFrame, keys: Sequence[str], run: int
) -> None:
    target.replace(
        merge_totals(target.read_or_empty(increments.schema), increments, keys), run
    )
