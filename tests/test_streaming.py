"""Streaming jobs under late rows, crashes and replays. All rows are made up for the tests."""

import os
import time
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from smeltery.customers import CHANGE_SCHEMA, CUSTOMER_SCHEMA, EVENT_SCHEMA
from smeltery.jobs.history import rebuild_history
from smeltery.jobs.maintenance import erase_deleted_customers
from smeltery.sources import lake as tables
from smeltery.streaming import layers, usage
from smeltery.streaming.inbox import Inbox
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    at,
    to_multiset,
    find_files_containing,
    create_df,
    outage,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return Inbox(str(tmp_path / "inbox"), state_partitions=2)


def write_input_file(inbox, rows, schema):
    path = Path(inbox.uri) / f"{uuid4().hex}.parquet"
    hidden = path.with_name(f".{path.name}")
    pq.write_table(create_arrow_table(rows, schema), hidden)
    return hidden.rename(path)


def make_event(number, minutes, delay_hours=0):
    occurred_at = at(1, minutes=minutes)
    return (
        number,
        1,
        "view",
        10,
        occurred_at,
        at(1, minutes=minutes, hours=delay_hours),
    )


def make_change(number, op, day):
    return (number, op, 1, "n", None, f"c{number}", at(day), at(9))


def version(number):
    return (1, "n", None, f"c{number}", at(number))


def delete_last_commit(lake):
    """Leave the checkpoint as a crash between a batch's writes and its commit would."""
    (commits,) = Path(lake.root).glob("control/checkpoints/*/commits")
    last = max(int(path.name) for path in commits.glob("[0-9]*"))
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)


JOBS = {
    layers.ingest_files: (CHANGE_SCHEMA, lambda n: make_change(n, "U", n)),
    layers.keep_silver_current: (CHANGE_SCHEMA, lambda n: make_change(n, "U", n)),
    layers.keep_history_current: (CHANGE_SCHEMA, lambda n: make_change(n, "U", n)),
    layers.monitor_feed_quality: (CHANGE_SCHEMA, lambda n: make_change(n, "U", n)),
    layers.keep_layers_current: (CUSTOMER_SCHEMA, version),
    usage.store_distinct_events: (EVENT_SCHEMA, lambda n: make_event(n, n)),
    usage.keep_rolling_usage: (EVENT_SCHEMA, lambda n: make_event(n, n)),
    usage.keep_daily_usage: (EVENT_SCHEMA, lambda n: make_event(n, n, 30 * (n % 2))),
    usage.keep_sessions: (EVENT_SCHEMA, lambda n: make_event(n, n)),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_replayed_batch_changes_no_table(lake, inbox, job):
    def contents():
        results = set(lake.table_names()) - {tables.MOVEMENTS}
        return {name: to_multiset(lake[name].read()) for name in results}

    schema, row = JOBS[job]
    lake[tables.SILVER].declare(CUSTOMER_SCHEMA)
    if job is layers.keep_history_current:
        lake[tables.BRONZE].declare(CUSTOMER_SCHEMA)
        rebuild_history(lake)
    for numbers in ([1, 2], [3, 4]):
        write_input_file(inbox, map(row, numbers), schema)
        job(lake, inbox).awaitTermination()
    before = contents()
    delete_last_commit(lake)
    rerun = job(lake, inbox)
    rerun.awaitTermination()
    assert rerun.recentProgress[0].batchId == 1
    assert contents() == before


def test_copies_are_dropped_even_after_their_first_batch_was_replayed(lake, inbox):
    for numbers in ([1, 1, 2], [2, 3], [1, 3, 4]):
        write_input_file(inbox, [make_event(n, n) for n in numbers], EVENT_SCHEMA)
        usage.store_distinct_events(lake, inbox).awaitTermination()
        delete_last_commit(lake)
    assert_rows_equal(
        lake[tables.EVENTS].read(), [make_event(n, n) for n in (1, 2, 3, 4)]
    )


def test_an_old_change_does_not_bring_a_deleted_customer_back(lake, inbox):
    steps = [
        (make_change(1, "I", 1), [("c1",)]),
        (make_change(3, "D", 5), []),
        (make_change(2, "U", 5), []),
        (make_change(4, "I", 5), [("c4",)]),
    ]
    for row, expected in steps:
        write_input_file(inbox, [row], CHANGE_SCHEMA)
        layers.keep_silver_current(lake, inbox).awaitTermination()
        assert_rows_equal(lake[tables.SILVER].read().select("country"), expected)


def test_an_erasure_reaches_all_that_the_silver_stream_remembers(lake, inbox):
    insert = (1, "I", 1, "Zelda Quux", "zelda@x.example", "DE", at(1), at(9))
    write_input_file(inbox, [insert], CHANGE_SCHEMA)
    layers.keep_silver_current(lake, inbox).awaitTermination()
    assert find_files_containing("zelda@x.example", lake.root)
    erase_deleted_customers(lake, create_df([make_change(2, "D", 2)], CHANGE_SCHEMA))
    assert (
        find_files_containing("zelda@x.example", lake.root)
        == find_files_containing("Zelda", lake.root)
        == []
    )


def test_all_usage_tables_follow_one_stream_and_count_an_event_once_after_a_crash(
    lake, inbox
):
    lake[tables.SILVER].declare(CUSTOMER_SCHEMA)
    write_input_file(inbox, [make_event(1, 0), make_event(1, 0)], EVENT_SCHEMA)
    with outage(tables.SESSION_PROGRESS), pytest.raises(StreamingQueryException):
        usage.keep_all_usage(lake, inbox).awaitTermination()
    write_input_file(inbox, [make_event(1, 0), make_event(2, 5)], EVENT_SCHEMA)
    query = usage.keep_all_usage(lake, inbox)
    query.awaitTermination()
    for name in (tables.SESSIONS, tables.DAILY_USAGE, tables.ROLLING_USAGE):
        assert_rows_equal(
            lake[name].read().select("events", "total_cents").distinct(), [(2, 20)]
        )
    assert len(list(Path(lake.root).glob("control/checkpoints/*"))) == 1
    assert "Arrow" not in query._jsq.explainInternal(False)


def test_a_late_event_joins_two_sessions(lake, inbox):
    write_input_file(
        inbox, [make_event(1, 0), make_event(2, 60), make_event(3, 91)], EVENT_SCHEMA
    )
    usage.keep_sessions(lake, inbox).awaitTermination()
    assert lake[tables.SESSIONS].count() == 3
    write_input_file(inbox, [make_event(4, 30)], EVENT_SCHEMA)
    usage.keep_sessions(lake, inbox).awaitTermination()
    last = at(1, minutes=91)
    expected = [(1, at(1), at(1, minutes=60), 3, 30), (1, last, last, 1, 10)]
    assert_rows_equal(lake[tables.SESSIONS].read(), expected)


@pytest.mark.parametrize("broken", [tables.NET_CHANGES, tables.SILVER, tables.GOLD])
def test_a_crash_between_the_layers_of_a_batch_is_made_good(lake, inbox, broken):
    write_input_file(inbox, [version(1)], CUSTOMER_SCHEMA)
    layers.keep_layers_current(lake, inbox).awaitTermination()
    write_input_file(inbox, [version(2)], CUSTOMER_SCHEMA)
    with outage(broken), pytest.raises(StreamingQueryException):
        layers.keep_layers_current(lake, inbox).awaitTermination()
    layers.keep_layers_current(lake, inbox).awaitTermination()
    assert_rows_equal(lake[tables.BAD_RECORDS].read(), [version(1), version(2)])
    assert_rows_equal(lake[tables.GOLD].read(), [("c2", 1)])


def test_a_file_that_was_written_long_ago_is_still_taken(lake, inbox):
    for number, age_days in ((1, 0), (2, 400)):
        path = write_input_file(inbox, [make_change(number, "I", 1)], CHANGE_SCHEMA)
        os.utime(path, (time.time() - age_days * 86_400,) * 2)
        layers.ingest_files(lake, inbox).awaitTermination()
    assert lake[tables.CHANGE_FEED].count() == 2


def test_a_job_with_an_interval_keeps_running(spark, lake, inbox):
    settings = spark.conf.getAll
    query = usage.store_distinct_events(
        lake, Inbox(inbox.uri, interval="50 milliseconds")
    )
    try:
        for number in (1, 2):
            write_input_file(inbox, [make_event(number, 0)], EVENT_SCHEMA)
            query.processAllAvailable()
        assert query.isActive and lake[tables.EVENTS].count() == 2
    finally:
        query.stop()
    assert spark.conf.getAll == settings
