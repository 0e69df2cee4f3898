"""Integration tests for jobs run in sequence on the same lake. All customers are synthetic."""

from dataclasses import replace
from datetime import date, timedelta

import pytest

from smeltery.customers import CHANGE_SCHEMA, CUSTOMER_SCHEMA, CUSTOMERS, EVENT_SCHEMA
from smeltery.errors import TableError
from smeltery.jobs import bronze, history, quality, refresh, silver, usage
from smeltery.jobs.maintenance import compact_bronze
from smeltery.jobs.migration import migrate
from smeltery.jobs.retention import purge_usage, summarize_usage_retention
from smeltery.operators.quality import not_null_rule
from smeltery.operators.versions import as_of_join, rank_versions
from smeltery.refinement import Refinement
from smeltery.retry import NO_RETRY
from smeltery.sources import lake as tables
from smeltery.sources.lake import BRONZE, GOLD, SILVER, Lake
from smeltery.sources.operational import SourceTable
from smeltery.sources.table import KEYS_PER_RANGE
from tests.support import (
    InjectedFailure,
    assert_rows_equal,
    at,
    list_files,
    find_files_containing,
    create_df,
    outage,
)
from tests.test_layers import feed

DISTANT_KEY = 3 * KEYS_PER_RANGE


def customers(*ids, day=1):
    return create_df(
        [(n, "n", f"{n}@x.example", "DE", at(day)) for n in ids], CUSTOMER_SCHEMA
    )


def read_by_path(lake, table_name, *columns):
    return lake.spark.read.load(f"{lake.root}/{table_name}", lake.file_format).select(
        *columns
    )


def test_later_jobs_preserve_merged_updates_and_deletes(lake):
    lake[BRONZE].append(customers(1, 2, 3))
    refresh.process_pending_runs(lake)
    source = SourceTable(customers(1, 2, 3, day=2))
    for job in (
        lambda: refresh.merge_feed(lake, feed(("U", 1, "FR", 5), ("D", 2, None, 5))),
        lambda: refresh.merge_feed(lake, feed(("U", 2, "SE", 4))),
        lambda: compact_bronze(lake),
        lambda: refresh.refresh_incrementally(lake, source, retry=NO_RETRY),
        lambda: refresh.refresh(lake, source, retry=NO_RETRY),
    ):
        job()
        assert_rows_equal(
            read_by_path(lake, SILVER, "id", "country"), [(1, "FR"), (3, "DE")]
        )
        assert_rows_equal(read_by_path(lake, GOLD, "*"), [("FR", 1), ("DE", 1)])
    assert silver.read_silver_progress(lake).builds == 2


def test_merges_do_not_read_or_rewrite_unaffected_partitions(lake):
    def add_event(event_id, customer_id):
        lake[tables.EVENTS].append(
            create_df([(event_id, customer_id, None, 1, at(1), at(1))], EVENT_SCHEMA)
        )
        usage.update_sessions(lake)

    lake[BRONZE].append(customers(1, DISTANT_KEY))
    refresh.process_pending_runs(lake)
    history.rebuild_history(lake)
    add_event(1, DISTANT_KEY)
    unaffected_files = [
        path for path in list_files(lake.root) if path.match("lake_part=3/*.parquet")
    ]
    for path in unaffected_files:
        # Deliberately corrupt the file so that any read of it fails.
        path.write_bytes(b"unreadable")
    refresh.merge_feed(lake, feed(("U", 1, "FR", 5)))
    history.merge_feed_into_history(lake, feed(("U", 1, "FR", 5)))
    add_event(2, 1)
    assert [path.read_bytes() for path in unaffected_files] == [b"unreadable"] * 4
    assert_rows_equal(lake[GOLD].read(), [("FR", 1), ("DE", 1)])


def test_silver_stays_cleansed_after_upsert_and_refresh(lake):
    lake[BRONZE].append(customers(1))
    silver.rebuild_cleansed_silver(lake)
    raw_rows = [(2, "b", None, "DE", at(2)), (3, "c", " C@X.example", " de ", at(2))]
    source = SourceTable(create_df(raw_rows, CUSTOMER_SCHEMA))
    silver.upsert(lake, feed(("I", 4, " fr", 3)))
    for job in (refresh.refresh_incrementally, refresh.refresh):
        job(lake, source, retry=NO_RETRY)
        assert_rows_equal(
            lake[SILVER].read().select("id", "country"),
            [(1, "DE"), (3, "DE"), (4, "FR")],
        )
        assert_rows_equal(lake[tables.BAD_RECORDS].read(), raw_rows[:1])


def test_ranking_and_merges_preserve_extra_nested_columns(lake):
    tags_expr = "map('k', array(map(1, id))) AS tags"
    df = customers(1, 2).selectExpr("*", tags_expr)
    assert rank_versions(df, ["id"], "updated_at").where("id = 1").first().tags == {
        "k": [{1: 1}]
    }
    countries_df = df.selectExpr("id", "updated_at", "country AS home")
    assert (
        as_of_join(
            df, countries_df, ["id"], "updated_at", "updated_at", [], ["home"]
        ).count()
        == 2
    )
    lake[BRONZE].append(df.union(df))
    assert compact_bronze(lake).rows_after == 2
    silver.rebuild_silver(lake)
    noop_and_insert_df = feed(("U", 1, "DE", 1), ("I", 3, "DE", 1)).selectExpr(
        "*", tags_expr
    )
    assert silver.upsert(lake, noop_and_insert_df).count() == 1
    silver.upsert(lake, feed(("U", 2, "FR", 5)))
    assert_rows_equal(
        lake[SILVER].read().selectExpr("id", "tags.k[0][1]"),
        [(1, 1), (2, None), (3, 3)],
    )


def test_new_source_column_propagates_to_silver_and_later_merges(lake):
    lake[BRONZE].append(customers(1))
    silver.rebuild_silver(lake)
    silver.upsert(lake, feed(("U", 1, "FR", 5)))
    lake[BRONZE].append(
        customers(2).selectExpr("*", "7 AS tier"), allow_new_columns=True
    )
    silver.merge_bronze_into_silver(lake)
    silver.upsert(lake, feed(("I", 3, "SE", 5)).selectExpr("*", "8 AS tier"))
    expected = [(1, "FR", None), (2, "DE", 7), (3, "SE", 8)]
    assert_rows_equal(read_by_path(lake, SILVER, "id", "country", "tier"), expected)


def test_refinement_spec_supports_custom_keys_rules_and_sums(lake):
    schema = "order_no long, line int, day int, state string, price long"
    keys = ["order_no", "line"]
    rules = [not_null_rule("price")]
    spec = Refinement("lines", keys, ["day"], rules, ["state"], sums={"total": "price"})
    versions = [(1, 1, 1, "open", 5), (1, 1, 2, "sent", 6)]
    df = create_df([*versions, (1, 2, 1, "open", None), (2, 1, 1, "sent", 1)], schema)
    refresh.refresh(lake, SourceTable(df, "order_no", "lines"), spec, retry=NO_RETRY)
    assert_rows_equal(lake[spec.gold].read(), [("open", 1, 0), ("sent", 2, 7)])
    changes = [(1, 2, 3, None, None, "D", 1), (2, 1, 3, "sent", 4, "U", 2)]
    refresh.merge_feed(
        lake, create_df(changes, f"{schema}, op string, change_id long"), spec
    )
    assert_rows_equal(lake[spec.gold].read(), [("sent", 2, 10)])
    assert_rows_equal(lake[spec.violations].read(), [("null_price", 1)])


def test_silver_supports_string_keys(lake):
    schema = "entry long, sku string, state string"
    spec = Refinement(
        "stock", keys=["sku"], order_by=["entry"], rules=[], groups=["state"]
    )
    rows = [(1, "a-1", "new"), (2, "a-1", "sold"), (3, "b/2", "new"), (4, None, "new")]
    refresh.refresh(
        lake,
        SourceTable(create_df(rows, schema), "entry", "stock"),
        spec,
        retry=NO_RETRY,
    )
    changes = [(5, "b/2", None, "D", 1), (6, "c 3", "sold", "I", 2)]
    refresh.merge_feed(
        lake, create_df(changes, f"{schema}, op string, change_id long"), spec
    )
    assert_rows_equal(
        read_by_path(lake, spec.silver, "sku", "entry"),
        [("a-1", 2), (None, 4), ("c 3", 6)],
    )
    assert_rows_equal(lake[spec.gold].read(), [("new", 1), ("sold", 2)])


def test_quality_gate_evaluates_all_batches_of_a_day_together(lake):
    def publish_batch(ids, email):
        rows = [(n, "U", n, "", email, "", None, at(1)) for n in ids]
        result = quality.publish_with_quality_gate(
            lake, create_df(rows, CHANGE_SCHEMA)
        ).first()
        table_counts = (
            lake[name].count() for name in (tables.PUBLISHED_LOADS, tables.HELD_LOADS)
        )
        return result.row_count, result.passed, *table_counts

    assert publish_batch(range(1), "a") == (1, True, 1, 0)
    assert publish_batch(range(1, 10), None) == (10, False, 0, 10)
    assert publish_batch(range(10, 90), "a") == (90, True, 90, 0)


def test_rollback_reverts_all_layers_after_compaction_and_crash(lake):
    for max_id in (2, 4):
        source = SourceTable(customers(*range(1, max_id + 1)))
        refresh.refresh(lake, source, retry=NO_RETRY)
    compact_bronze(lake)
    with outage(SILVER), pytest.raises(InjectedFailure):
        refresh.rollback_run(lake, 2)
    refresh.rollback_run(lake, 2)
    assert bronze.stored_mark(lake, source) == 2
    assert_rows_equal(lake[GOLD].read(), [("DE", 2)])
    files_before = list_files(lake.root)
    refresh.rollback_run(lake, 2)
    assert list_files(lake.root) == files_before
    refresh.refresh_incrementally(lake, source, retry=NO_RETRY)
    assert_rows_equal(lake[GOLD].read(), [("DE", 4)])


def test_jobs_resume_after_migration_and_lossy_format_is_rejected(
    spark, lake, tmp_path
):
    spec = replace(CUSTOMERS, name="vendors")
    initial_source, updated_source = (
        SourceTable(customers(*ids), name="vendors") for ids in ([1, 2], [1, 2, 3])
    )
    refresh.refresh(lake, initial_source, retry=NO_RETRY)
    refresh.merge_feed(lake, feed(("D", 1, None, 5)), spec)
    assert not lake[SILVER].exists()
    files_before = list_files(lake.root)
    migrated_lake = Lake(spark, str(tmp_path / "moved"), "orc")
    assert migrate(lake, migrated_lake)[spec.bronze] == 2
    assert (
        refresh.refresh_incrementally(
            migrated_lake, updated_source, retry=NO_RETRY
        ).rows
        == 1
    )
    assert_rows_equal(read_by_path(migrated_lake, spec.silver, "id"), [(2,), (3,)])
    assert list_files(lake.root) == files_before

    bronze_only_lake = replace(lake, root=str(tmp_path / "plain"))
    bronze_only_lake[BRONZE].append(customers(1))
    with pytest.raises(TableError, match=BRONZE):
        migrate(bronze_only_lake, Lake(spark, str(tmp_path / "text"), "json"))


@pytest.mark.parametrize("broken", [tables.PURGED_USAGE, tables.USAGE])
def test_purge_counts_each_event_once_despite_crashes_and_redeliveries(lake, broken):
    def append_events(*event_ids):
        rows = [
            (n, 1, f"kind-{n}", 10, at(1 if n < 9 else 2), at(3)) for n in event_ids
        ]
        lake[tables.USAGE].append(create_df(rows, EVENT_SCHEMA))

    def purge():
        purge_usage(lake, timedelta(days=10), date(2025, 1, 12))

    append_events(1, 1, 9)
    with outage(broken), pytest.raises(InjectedFailure):
        purge()
    purge()
    append_events(1, 2)
    purge()
    expected = [(date(2025, 1, 1), 2, 20, 0, 0), (date(2025, 1, 2), 0, 0, 1, 10)]
    assert_rows_equal(summarize_usage_retention(lake), expected)
    assert find_files_containing("kind-1", lake.root) == []
