"""Tests for bronze ingestion: watermarks, audit logs, restarts and time travel."""

from dataclasses import replace
from pathlib import Path

import pytest

from smeltery.customers import CUSTOMER_SCHEMA
from smeltery.errors import SchemaDriftError, TableError
from smeltery.jobs import bronze
from smeltery.jobs.maintenance import compact_bronze
from smeltery.retry import IO_RETRY, NO_RETRY
from smeltery.sources.lake import (
    BRONZE,
    audit_log_of,
    bronze_table_name,
    control_of,
    time_control_of,
)
from smeltery.sources.operational import SourceTable
from tests.support import (
    InjectedFailure,
    assert_rows_equal,
    at,
    list_files,
    create_df,
    outage,
)

CONTROL = control_of("customers")
AUDIT_LOG = audit_log_of("customers")


def source(*ids, updated=None):
    """Build a customer source table. ``updated`` maps ids to their last update day (default 1)."""
    rows = [(n, f"name {n}", None, "DE", at((updated or {}).get(n, 1))) for n in ids]
    return SourceTable(create_df(rows, CUSTOMER_SCHEMA))


def ingest(lake, table, job=bronze.ingest):
    return job(lake, table, clock=at(9), chunk_rows=2, retry=NO_RETRY)


def ids(df):
    return sorted(row.id for row in df.collect())


def read_audit_log(lake):
    return sorted(tuple(row) for row in lake[AUDIT_LOG].read().drop("ts").collect())


def test_ingest_resumes_from_watermark_and_skips_rows_below_it(lake):
    assert ingest(lake, source(0, 1, 2, 5, 6, 9)).rows == 5
    assert read_audit_log(lake) == [(0, 2, 2), (2, 6, 2), (6, 9, 1)]
    updated_source = source(0, 1, 2, 4, 5, 6, 9, 12, updated={1: 2})
    assert ids(ingest(lake, updated_source).read(lake)) == [12]
    assert read_audit_log(lake)[3:] == [(9, 12, 1)]
    assert bronze.stored_mark(lake, updated_source) == 12
    assert {row.ts for row in lake[AUDIT_LOG].read().collect()} == {
        "2025-01-09T00:00:00.000000"
    }


def test_backlog_can_be_ingested_in_batches(lake):
    backlog = source(1, 2, 5, 9)
    assert [bronze.ingest(lake, backlog, until=key).rows for key in (4, 5, None)] == [
        2,
        1,
        1,
    ]
    assert read_audit_log(lake) == [(0, 2, 2), (2, 5, 1), (5, 9, 1)]


def test_rerun_writes_no_files(lake):
    ingest(lake, source(1, 2, 3))
    files_before = list_files(lake.root)
    assert ingest(lake, source(1, 2, 3)).rows == 0
    assert list_files(lake.root) == files_before


def test_empty_source_creates_empty_bronze_with_schema(lake):
    ingest(lake, source())
    assert lake[BRONZE].read().schema == CUSTOMER_SCHEMA
    assert not lake[CONTROL].exists()


@pytest.mark.parametrize("broken", [BRONZE, AUDIT_LOG, CONTROL])
def test_restart_after_write_failure_ingests_exactly_once(lake, broken):
    ingest(lake, source(1, 2, 3))
    with outage(broken), pytest.raises(InjectedFailure):
        ingest(lake, source(1, 2, 3, 4, 5))
    assert bronze.stored_mark(lake, source()) == 3
    assert ingest(lake, source(1, 2, 3, 4, 5, 8)).rows == 3
    assert ids(lake[BRONZE].read()) == [1, 2, 3, 4, 5, 8]
    assert read_audit_log(lake) == [(0, 2, 2), (2, 3, 1), (3, 5, 2), (5, 8, 1)]


def test_ingest_makes_five_attempts_with_exponential_backoff(lake):
    delays = []
    retry_policy = replace(IO_RETRY, sleep=delays.append)
    with outage(BRONZE, times=4):
        assert bronze.ingest(lake, source(1), retry=retry_policy).rows == 1
    assert [int(delay) for delay in delays] == [2, 4, 8, 16]
    with outage(BRONZE, times=5), pytest.raises(InjectedFailure):
        bronze.ingest(lake, source(2), retry=retry_policy)


def test_schema_drift_fails_without_retry(lake):
    ingest(lake, source(1))
    delays = []
    with pytest.raises(SchemaDriftError, match="updated_at"):
        drifted_source = SourceTable(source(2).rows.drop("updated_at"))
        bronze.ingest(
            lake, drifted_source, retry=replace(IO_RETRY, sleep=delays.append)
        )
    assert delays == []


def test_rejects_non_integer_key(lake):
    with pytest.raises(SchemaDriftError, match="integer column name"):
        ingest(lake, replace(source(1), key="name"))


def test_corrupt_control_table_raises_instead_of_triggering_initial_load(lake):
    ingest(lake, source(1))
    for path in Path(lake[CONTROL].uri).rglob("*.parquet"):
        # Deliberately corrupt the file.
        path.write_bytes(b"not a parquet file")
    with pytest.raises(Exception, match="FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER"):
        ingest(lake, source(1, 2))
    assert lake[BRONZE].count() == 1


def test_changed_rows_are_captured_by_monotonic_timestamp_watermark(lake):
    ingest(lake, source(1, 2, updated={2: 5}))
    updated_source = source(1, 2, 3, updated={1: 6, 2: 5})
    assert ids(ingest(lake, updated_source, bronze.ingest_changes).read(lake)) == [1, 3]
    assert ingest(lake, updated_source, bronze.ingest_changes).rows == 0
    assert ingest(lake, source(4), bronze.ingest_changes).rows == 1
    assert ingest(lake, source(2, updated={2: 7}), bronze.ingest_changes).rows == 1
    assert_rows_equal(
        lake[time_control_of("customers")].read(), [(at(6),), (at(6),), (at(7),)]
    )
    assert_rows_equal(lake[CONTROL].read(), [(2,), (3,), (4,), (4,)])


def test_interrupted_change_ingest_resumes_without_duplicates(lake):
    ingest(lake, source(1, 2))
    updated_source = source(1, 2, updated={1: 6})
    with outage(time_control_of("customers")), pytest.raises(InjectedFailure):
        ingest(lake, updated_source, bronze.ingest_changes)
    ingest(lake, updated_source, bronze.ingest_changes)
    assert ids(lake[BRONZE].read()) == [1, 1, 2]


def test_backfill_ingests_late_commits_once_and_preserves_watermark(lake):
    ingest(lake, source(1, 5))
    updated_source = source(0, 1, 3, 5, 8)
    assert ids(bronze.backfill(lake, updated_source).read(lake)) == [3]
    assert bronze.backfill(lake, updated_source).rows == 0
    assert bronze.stored_mark(lake, updated_source) == 5


def test_snapshots_are_immutable_and_latest_matches_bronze(lake):
    jobs = [
        lambda: ingest(lake, source(1, 2, 5)),
        lambda: bronze.backfill(lake, source(3)),
        lambda: ingest(lake, source(1, 7, updated={1: 4}), bronze.ingest_changes),
        lambda: compact_bronze(lake),
        lambda: ingest(lake, source(8)),
    ]
    snapshots = {0: []}
    for job in jobs:
        job()
        bronze_ids = ids(lake[BRONZE].read())
        assert snapshots.setdefault(lake[BRONZE].last_run(), bronze_ids) == bronze_ids
        assert {
            run: ids(bronze.read_as_of(lake, run)) for run in snapshots
        } == snapshots
    assert [
        bronze.find_run_at_watermark(lake, watermark) for watermark in (4, 5, 7, 99)
    ] == [0, 1, 3, 4]


def test_bronze_schema_evolution_is_opt_in(lake):
    ingest(lake, source(1))
    evolved_source = SourceTable(source(2).rows.selectExpr("*", "7 AS tier"))
    with pytest.raises(SchemaDriftError, match="tier"):
        ingest(lake, evolved_source)
    bronze.ingest(lake, evolved_source, allow_new_columns=True)
    assert_rows_equal(lake[BRONZE].read().select("id", "tier"), [(1, None), (2, 7)])


def test_each_source_has_its_own_table_watermark_and_audit_log(lake):
    orders_df = create_df([(0, [1.5]), (0, None)], "n int, v array<double>")
    orders = SourceTable(orders_df, "n", "orders", initial_mark=-1)
    sources = [source(4), orders]
    assert [report.rows for report in bronze.ingest_all(lake, sources)] == [1, 2]
    assert [report.rows for report in bronze.ingest_all(lake, sources)] == [0, 0]
    assert lake[bronze_table_name("orders")].read().dtypes == orders.rows.dtypes
    assert_rows_equal(lake[audit_log_of("orders")].read().drop("ts"), [(-1, 0, 2)])
    with pytest.raises(ValueError):
        bronze.ingest_all(lake, [orders, orders])


def test_compaction_deduplicates_and_reduces_files_but_keeps_all_versions(lake):
    versions_df = source(None, 1, 2).rows.union(source(1, updated={1: 2}).rows)
    for _ in range(3):
        lake[BRONZE].append(versions_df.repartition(2))
    report = compact_bronze(lake)
    assert (report.rows_before, report.rows_after) == (12, 4)
    assert report.files_after < report.files_before
    compact_bronze(lake)
    assert_rows_equal(lake[BRONZE].read(), versions_df)


def test_compaction_fails_until_interrupted_ingest_completes(lake):
    with outage(CONTROL), pytest.raises(InjectedFailure):
        ingest(lake, source(1))
    with pytest.raises(TableError, match="interrupted"):
        compact_bronze(lake)
    ingest(lake, source(1))
    compact_bronze(lake)
    ingest(lake, source(1, 2))
    assert ids(lake[BRONZE].read()) == [1, 2]
