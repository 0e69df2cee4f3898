"""Tests for the silver and gold layers and related jobs, using synthetic customer data."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from smeltery.customers import CHANGE_SCHEMA, CUSTOMER_SCHEMA, EVENT_SCHEMA
from smeltery.errors import LayerError, SchemaDriftError, TableError
from smeltery.jobs import gold, history, quality, silver
from smeltery.jobs.maintenance import (
    ErasureReport,
    compact_bronze,
    compact_files,
    erase_deleted_customers,
)
from smeltery.jobs.refresh import (
    process_pending_runs,
    refresh,
    refresh_incrementally,
    get_row_counts,
)
from smeltery.operators.changes import to_change_rows
from smeltery.operators.quality import Rule
from smeltery.retry import LAYER_RETRY, NO_RETRY
from smeltery.sources import lake as tables
from smeltery.sources.lake import (
    BAD_RECORDS,
    BRONZE,
    GOLD,
    NET_CHANGES,
    SILVER,
    VIOLATIONS,
)
from smeltery.sources.operational import SourceTable
from tests.support import (
    InjectedFailure,
    assert_rows_equal,
    at,
    to_multiset,
    create_df,
    outage,
)

VERSIONS = [
    (1, "a", "a@x.example", "US", at(1)),
    (1, "a", "a@x.example", "DE", at(2)),
    (2, "b", "b@x.example", "FR", at(1)),
    (2, "b", None, "US", at(3)),
    (3, "c", None, "US", None),
    (3, "c", "", "DE", at(1)),
    (5, "e", "e@x.example", None, at(1)),
    (5, "e", "e@x.example", None, at(1)),
]
CURRENT_VERSIONS = [VERSIONS[i] for i in (1, 3, 5, 6)]
NEW_CUSTOMER = (9, "i", None, "FR", at(4))


@pytest.fixture
def lake(lake):
    lake[BRONZE].append(create_df(VERSIONS, CUSTOMER_SCHEMA))
    return lake


def feed(*changes):
    """Build a change feed from (op, id, country, day) tuples, sequenced in argument order."""
    rows = [
        (seq, op, key, "n", f"{key}@x.example", country, at(day), at(20))
        for seq, (op, key, country, day) in enumerate(changes)
    ]
    return create_df(rows, CHANGE_SCHEMA)


def make_new_customer_source():
    return SourceTable(create_df([NEW_CUSTOMER], CUSTOMER_SCHEMA))


def test_silver_rebuild_includes_quarantined_rows_and_rerun_adds_no_duplicates(lake):
    for _ in range(2):
        assert silver.rebuild_silver(lake) == silver.SilverReport(
            8, 4, {"null_email": 2}
        )
    assert_rows_equal(lake[SILVER].read(), CURRENT_VERSIONS)
    assert_rows_equal(lake[BAD_RECORDS].read(), VERSIONS[3:5])
    assert_rows_equal(
        lake[VIOLATIONS].read().select("check", "count"), [("null_email", 2)] * 2
    )
    assert gold.rebuild_gold(lake) == gold.GoldReport(4, 3)
    assert_rows_equal(lake[GOLD].read(), [("DE", 2), ("US", 1), (None, 1)])


def test_valid_input_logs_no_violations(lake):
    assert silver.rebuild_silver(lake, [Rule("negative_id", "id < 0")]).violations == {}
    assert silver.rebuild_silver(lake, []).violations == {}
    assert not lake[VIOLATIONS].exists()


def test_cleansed_rebuild_keeps_latest_valid_row_and_quarantines_raw_records(lake):
    silver.rebuild_cleansed_silver(lake)
    assert_rows_equal(lake[SILVER].read(), [VERSIONS[i] for i in (1, 2, 6)])
    assert_rows_equal(lake[BAD_RECORDS].read(), VERSIONS[3:6])
    lake[BRONZE].replace(lake[BRONZE].read().drop("updated_at"))
    with pytest.raises(SchemaDriftError):
        silver.rebuild_cleansed_silver(lake)


def test_refresh_retries_failed_layer_once_then_aborts(lake):
    delays = []
    retry_policy = replace(LAYER_RETRY, sleep=delays.append)
    with outage(SILVER, times=2), pytest.raises(LayerError, match="silver"):
        refresh(lake, make_new_customer_source(), retry=retry_policy)
    assert delays == [20] and not lake[GOLD].exists()
    with outage(SILVER):
        refresh(lake, make_new_customer_source(), retry=retry_policy)
    expected_counts = {
        "bronze": 9,
        "ingest_logs": 1,
        "bad_records": 3,
        "silver": 5,
        "gold": 4,
    }
    assert_rows_equal(get_row_counts(lake), expected_counts.items())
    # Violations are logged once per refresh, regardless of retries.
    assert_rows_equal(lake[VIOLATIONS].read(), [("null_email", 3)] * 2)


@pytest.mark.parametrize(
    "broken", [BAD_RECORDS, NET_CHANGES, SILVER, GOLD, tables.SILVER_PROGRESS]
)
def test_resumed_incremental_refresh_matches_full_refresh(lake, broken):
    process_pending_runs(lake)
    lake[BRONZE].append(
        create_df([(1, "a", None, "NL", at(9)), VERSIONS[2]], CUSTOMER_SCHEMA)
    )
    with outage(broken), pytest.raises(LayerError):
        refresh_incrementally(lake, make_new_customer_source(), retry=NO_RETRY)
    refresh_incrementally(lake, make_new_customer_source())
    assert_rows_equal(lake[VIOLATIONS].read().select("count"), [(2,), (2,)])
    incremental_rows = [
        to_multiset(lake[name].read()) for name in (BAD_RECORDS, SILVER, GOLD)
    ]
    refresh(lake, make_new_customer_source())
    assert incremental_rows == [
        to_multiset(lake[name].read()) for name in (BAD_RECORDS, SILVER, GOLD)
    ]


def test_preserves_source_schema_with_int_keys_and_extra_columns(spark, tmp_path):
    lake = tables.Lake(spark, str(tmp_path / "other"), "orc")
    schema = "id int, name string, email string, country string, updated_at timestamp, tier int"
    df = create_df([(n, "n", "n@x.example", "DE", None, n) for n in (1, 2, 3)], schema)
    for max_id in (2, 3):
        refresh_incrementally(
            lake, SourceTable(df.where(df.id <= max_id)), retry=NO_RETRY
        )
    assert_rows_equal(lake[GOLD].read(), [("DE", 3)])
    silver.rebuild_cleansed_silver(lake, schema=df.schema)
    assert lake[SILVER].read().dtypes == df.dtypes


def test_compacted_bronze_rows_are_not_reprocessed(lake):
    process_pending_runs(lake)
    compact_bronze(lake)
    process_pending_runs(lake)
    assert lake[BAD_RECORDS].count() == 2


def test_changes_apply_in_timestamp_order_and_gold_updates_incrementally(lake):
    process_pending_runs(lake)
    changes_df = feed(
        ("U", 1, "XX", 1),
        ("D", 2, None, 3),
        ("D", 7, None, 3),
        ("D", 8, None, 3),
        ("I", 8, "FR", 3),
    )
    net_changes_df = to_change_rows(silver.apply_changes(lake, changes_df)).select(
        "change_type", "id", "country"
    )
    assert_rows_equal(net_changes_df, [("delete", 2, "US"), ("insert", 8, "FR")])
    assert_rows_equal(silver.apply_changes(lake, changes_df), [])
    expected_movements = [
        ("DE", 2, 0, 0, 2),
        ("US", 1, 0, 1, 0),
        ("FR", 0, 1, 0, 1),
        (None, 1, 0, 0, 1),
    ]
    assert_rows_equal(gold.update_gold(lake), expected_movements)
    gold.update_gold(lake)
    assert_rows_equal(lake[GOLD].read(), [("DE", 2), ("FR", 1), (None, 1)])
    silver.rebuild_silver(lake)
    with pytest.raises(TableError, match="rebuild"):
        gold.update_gold(lake)


def test_gold_sync_applies_all_changes_after_change_table_compaction(lake):
    process_pending_runs(lake)
    for key in (1, 2):
        silver.upsert(lake, feed(("U", key, "NL", 9)))
    assert compact_files(lake, NET_CHANGES).files_after == 1
    silver.upsert(lake, feed(("U", 3, "NL", 9)))
    gold.sync_gold(lake)
    assert_rows_equal(lake[GOLD].read(), [("NL", 3), (None, 1)])


def test_failed_upsert_leaves_silver_readable_and_is_recovered_by_next_upsert(lake):
    silver.rebuild_silver(lake)
    with outage(SILVER), pytest.raises(InjectedFailure):
        silver.upsert(lake, feed(("U", 1, "NL", 9)))
    assert_rows_equal(lake[SILVER].read(), CURRENT_VERSIONS)
    silver.upsert(lake, feed(("U", 2, "SE", 9), ("D", 3, None, 9)))
    assert_rows_equal(
        lake[SILVER].read().select("country"), [("NL",), ("SE",), ("DE",), (None,)]
    )


def test_late_change_splits_history_interval_with_repeated_values(lake):
    repeated_versions = [(1, "n", "1@x.example", "DE", at(day)) for day in (1, 5)]
    lake[BRONZE].replace(create_df(repeated_versions, CUSTOMER_SCHEMA))
    assert history.rebuild_history(lake) == 1
    history.merge_feed_into_history(lake, feed(("D", 1, None, 8)))
    history.merge_feed_into_history(lake, feed(("U", 1, "FR", 3)))
    expected = [("DE", at(1), at(3)), ("FR", at(3), at(5)), ("DE", at(5), at(8))]
    interval_columns = ["country", "valid_from", "valid_to"]
    assert_rows_equal(lake[tables.HISTORY].read().select(interval_columns), expected)
    history.merge_feed_into_history(lake, feed(("U", 1, "FR", 3)))
    assert_rows_equal(lake[tables.HISTORY].read().select(interval_columns), expected)
    history.rebuild_history(lake)
    assert_rows_equal(lake[tables.HISTORY].read().select(interval_columns), expected)


def test_repair_moves_rows_out_of_quarantine_exactly_once(lake):
    lake[BRONZE].append(create_df([NEW_CUSTOMER], CUSTOMER_SCHEMA))
    silver.rebuild_silver(lake)
    source_df = create_df([(3, "c", "c@x.example", "DE", at(9))], CUSTOMER_SCHEMA)
    with outage(BAD_RECORDS), pytest.raises(InjectedFailure):
        quality.repair_missing_emails(lake, source_df)
    assert quality.repair_missing_emails(lake, source_df) == 2
    assert quality.repair_missing_emails(lake, source_df) == 0
    silver.rebuild_silver(lake)
    quality.repair_missing_emails(lake, source_df)
    repaired_df = lake[tables.REPAIRED].read().select("email", "repaired_from")
    assert_rows_equal(
        repaired_df, [("b@x.example", "history"), ("c@x.example", "source")]
    )
    assert_rows_equal(lake[BAD_RECORDS].read(), [NEW_CUSTOMER])


@pytest.mark.parametrize(
    "broken", [tables.LOAD_VERDICTS, tables.PUBLISHED_LOADS, tables.HELD_LOADS]
)
def test_quality_gate_publishes_or_holds_entire_loads_exactly_once(lake, broken):
    def make_load(day, row_count):
        emails = [None, *[""] * (row_count - 1)]
        return [
            (100 * day + i, "U", i, "", email, "", None, at(day))
            for i, email in enumerate(emails)
        ]

    with outage(broken), pytest.raises(InjectedFailure):
        quality.publish_with_quality_gate(
            lake, create_df(make_load(1, 10) + make_load(2, 9), CHANGE_SCHEMA)
        )
    input_df = create_df(
        make_load(1, 10) + make_load(2, 9) + make_load(3, 11) * 2, CHANGE_SCHEMA
    )
    for _ in range(2):
        quality.publish_with_quality_gate(lake, input_df)
    assert_rows_equal(
        lake[tables.PUBLISHED_LOADS].read().drop("load_date"),
        make_load(1, 10) + make_load(3, 11),
    )
    assert_rows_equal(lake[tables.HELD_LOADS].read().drop("load_date"), make_load(2, 9))
    assert lake[tables.LOAD_VERDICTS].count() == 3


def test_erasure_removes_customer_from_all_lake_files(lake):
    lake[tables.USAGE].append(
        create_df([(n, n, None, 1, at(5), at(5)) for n in (1, 2)], EVENT_SCHEMA)
    )
    country_schema = "country string, country_name string, region_name string"
    lake[tables.COUNTRIES].append(create_df([("US", "U-land", "West")], country_schema))
    for _ in range(2):
        silver.rebuild_silver(lake)
        history.rebuild_history(lake)
    silver.upsert(lake, feed(("U", 2, "US", 8)))
    assert gold.publish_marts(lake)["customers_enriched"] == 4

    changes_df = feed(
        ("D", 1, None, 9), ("I", 1, "DE", 1), ("U", 2, "US", 9), ("D", 2, None, 1)
    )
    assert erase_deleted_customers(lake, changes_df)[BRONZE] == ErasureReport(8, 2, 6)
    for path in Path(lake.root).rglob("*.parquet"):
        columns = pq.ParquetFile(path).read().to_pydict()
        assert 2 not in columns.get("id", []) + columns.get("customer_id", []), path
    assert_rows_equal(lake[GOLD].read(), [("DE", 2), (None, 1)])
    assert not any(
        report.rows_erased
        for report in erase_deleted_customers(lake, changes_df).values()
    )
