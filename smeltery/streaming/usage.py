"""Streaming jobs for usage events, which are delivered at least once and may be arbitrarily late.

No watermark is set because it would drop late events, so the state holds every event ID seen. Each
lake has a single event stream. Totals and sessions are derived from its deduplicated events table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from smeltery.customers import EVENT_SCHEMA
from smeltery.jobs.usage import (
    update_daily_usage,
    update_rolling_usage,
    update_sessions,
)
from smeltery.sources.lake import EVENTS, Lake
from smeltery.streaming.inbox import Inbox


def store_distinct_events(
    lake: Lake, inbox: Inbox, downstream_jobs: Sequence[Callable[[Lake], None]] = ()
) -> StreamingQuery:
    """Append deduplicated events to the events table and run ``downstream_jobs`` after each batch."""
    events_table = lake[EVENTS]

    def run_downstream_jobs() -> None:
        for job in downstream_jobs:
            job(lake)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        if events_table.has_run(batch_name):
            # A replayed batch must still be consumed, or the stream's state would not advance.
            batch_df.count()
        else:
            events_table.append(batch_df, batch_name)
        run_downstream_jobs()

    if events_table.exists():
        run_downstream_jobs()
    deduplicated_df = inbox.read(lake.spark, EVENT_SCHEMA).dropDuplicates(["event_id"])
    return inbox.start(deduplicated_df, lake.checkpoint_uri("events"), process_batch)


def keep_rolling_usage(lake: Lake, inbox: Inbox) -> StreamingQuery:
    """Ingest events and update usage per country over sliding windows."""
    return store_distinct_events(lake, inbox, [update_rolling_usage])


def keep_daily_usage(lake: Lake, inbox: Inbox) -> StreamingQuery:
    """Ingest events and update the daily totals and the late events table."""
    return store_distinct_events(lake, inbox, [update_daily_usage])


def keep_sessions(lake: Lake, inbox: Inbox) -> StreamingQuery:
    """Ingest events and update sessions."""
    return store_distinct_events(lake, inbox, [update_sessions])


def keep_all_usage(lake: Lake, inbox: Inbox) -> StreamingQuery:
    """Ingest events and update rolling usage, daily usage and sessions."""
    downstream_jobs = [update_rolling_usage, update_daily_usage, update_sessions]
    return store_distinct_events(lake, inbox, downstream_jobs)
