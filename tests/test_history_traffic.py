"""Tests for the read and shuffle volume of the history jobs, using synthetic customers."""

import random

import pytest
from pyspark.sql import functions as F

from smeltery.customers import CHANGE_SCHEMA, CUSTOMER_SCHEMA
from smeltery.errors import TableError
from smeltery.jobs import history
from smeltery.operators import timeline
from smeltery.operators.changes import DELETED_COLUMN
from smeltery.operators.history import compute_validity_intervals
from smeltery.sources.lake import BRONZE, HISTORY, HISTORY_STATES
from smeltery.streaming.inbox import Inbox
from smeltery.streaming.layers import keep_history_current
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    get_physical_plan,
    get_rows_read,
    get_shuffle_bytes_written,
)

# Random names do not compress, so shuffle bytes show how many times the rows are shuffled.
CUSTOMERS = [
    (n, random.Random(n).randbytes(500).hex(), "e", "DE", at(1)) for n in range(2000)
]
NAME_BYTES = sum(len(row[1]) for row in CUSTOMERS)
CHANGES = [
    (1, "U", 0, "n", "e", "FR", at(3), at(4)),
    (2, "D", 1, None, None, None, at(2), at(4)),
]
MERGED = [
    (*CUSTOMERS[0], at(3)),
    (0, "n", "e", "FR", at(3), None),
    (*CUSTOMERS[1], at(2)),
    *((*row, None) for row in CUSTOMERS[2:]),
]


def test_micro_batch_does_not_shuffle_unchanged_customers(spark, lake, tmp_path):
    lake[BRONZE].replace(create_df(CUSTOMERS, CUSTOMER_SCHEMA))
    history.rebuild_history(lake)
    stream_source = Inbox(str(tmp_path / "inbox"))
    create_df(CHANGES, CHANGE_SCHEMA).write.parquet(stream_source.uri)
    bytes_before = get_shuffle_bytes_written(spark)
    keep_history_current(lake, stream_source).awaitTermination()
    assert 0 < get_shuffle_bytes_written(spark) - bytes_before < NAME_BYTES / 10
    assert_rows_equal(lake[HISTORY].read(), MERGED)


def test_rebuild_and_merge_shuffle_each_row_at_most_once_per_table(spark, lake):
    lake[BRONZE].replace(create_df(CUSTOMERS, CUSTOMER_SCHEMA))
    bytes_before = get_shuffle_bytes_written(spark)
    history.rebuild_history(lake)
    assert history.merge_feed_into_history(lake, create_df(CHANGES, CHANGE_SCHEMA)) == 2
    assert 0 < get_shuffle_bytes_written(spark) - bytes_before < 2.5 * NAME_BYTES
    assert_rows_equal(lake[HISTORY].read(), MERGED)


def test_rebuild_shuffles_each_version_once_across_both_tables(spark, lake):
    lake[BRONZE].replace(create_df(CUSTOMERS, CUSTOMER_SCHEMA))
    bytes_before = get_shuffle_bytes_written(spark)
    assert history.rebuild_history(lake) == len(CUSTOMERS)
    assert 0 < get_shuffle_bytes_written(spark) - bytes_before < 1.25 * NAME_BYTES
    assert_rows_equal(lake[HISTORY].read(), [(*row, None) for row in CUSTOMERS])


def test_merge_shuffles_each_change_once_across_both_tables(spark, lake):
    initial_rows = [(row[0], "n", "e", "FR", at(0)) for row in CUSTOMERS]
    lake[BRONZE].replace(create_df(initial_rows, CUSTOMER_SCHEMA))
    history.rebuild_history(lake)
    feed_df = create_df(
        [(row[0], "U", *row, at(2)) for row in CUSTOMERS], CHANGE_SCHEMA
    )
    bytes_before = get_shuffle_bytes_written(spark)
    history.merge_feed_into_history(lake, feed_df)
    assert 0 < get_shuffle_bytes_written(spark) - bytes_before < 1.25 * NAME_BYTES
    expected = [(*row, at(1)) for row in initial_rows] + [
        (*row, None) for row in CUSTOMERS
    ]
    assert_rows_equal(lake[HISTORY].read(), expected)


def test_compressible_rows_are_not_coalesced_into_one_sort_partition(
    spark, monkeypatch
):
    monkeypatch.setattr(timeline, "MAX_ROWS_PER_SORT", 2000)
    df = spark.range(8000).withColumn("time", F.lit(0))
    sorted_df = timeline.Timeline.of(df, ["id"], ["time"]).in_key_order(8000).rows()
    partition_sizes = [
        size for _, size in sorted_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) <= 2000


def test_versions_without_hot_keys_are_sorted_once():
    versions_df = create_df(CUSTOMERS, CUSTOMER_SCHEMA).withColumn(
        DELETED_COLUMN, F.lit(False)
    )
    plan = get_physical_plan(
        compute_validity_intervals(
            versions_df, ["id"], "updated_at", ["name"], ["name"]
        )
    )
    assert (plan.count("Exchange "), plan.count("Sort [")) == (1, 1)


def test_merge_supports_states_without_interval_columns(lake):
    lake[BRONZE].replace(create_df(CUSTOMERS, CUSTOMER_SCHEMA))
    history.rebuild_history(lake)
    states_table = lake[HISTORY_STATES]
    states_table.replace(states_table.read().drop("opens_interval", "valid_to"))
    history.merge_feed_into_history(lake, create_df(CHANGES, CHANGE_SCHEMA))
    assert_rows_equal(lake[HISTORY].read(), MERGED)


def test_hot_key_interval_spans_time_slices_without_changes(lake):
    versions = [(1, f"n{n // 1000}", "e", "DE", at(1, seconds=n)) for n in range(3000)]
    lake[BRONZE].replace(create_df(versions, CUSTOMER_SCHEMA))
    history.rebuild_history(lake)
    deletion = (1, "D", 1, None, None, None, at(1, seconds=1500), at(2))
    history.merge_feed_into_history(lake, create_df([deletion], CHANGE_SCHEMA))
    intervals = [("n0", 0, 1000), ("n1", 1000, 1500), ("n1", 1501, 2000)]
    closed_rows = [
        (1, name, "e", "DE", at(1, seconds=start), at(1, seconds=end))
        for name, start, end in intervals
    ]
    assert_rows_equal(lake[HISTORY].read(), [*closed_rows, (*versions[2000], None)])


def test_merge_reads_unchanged_customers_at_most_three_times(spark, lake):
    lake[BRONZE].replace(create_df(CUSTOMERS, CUSTOMER_SCHEMA))
    history.rebuild_history(lake)
    rows_read_before = get_rows_read(spark)
    history.merge_feed_into_history(lake, create_df(CHANGES, CHANGE_SCHEMA))
    assert 0 < get_rows_read(spark) - rows_read_before < 3.5 * len(CUSTOMERS)
    assert_rows_equal(lake[HISTORY].read(), MERGED)


@pytest.mark.parametrize("copies", [1, 1000])
def test_hot_key_versions_are_not_sampled_twice(spark, lake, copies):
    versions = [(1, "n", "e", "DE", at(1, seconds=n // copies)) for n in range(3000)]
    lake[BRONZE].replace(create_df(versions, CUSTOMER_SCHEMA))
    bronze_df = lake[BRONZE].read().withColumn(DELETED_COLUMN, F.lit(False))
    states_df = compute_validity_intervals(
        bronze_df, ["id"], "updated_at", ["name"], ["name"]
    )
    rows_read_before = get_rows_read(spark)
    actual = states_df.collect()
    assert 0 < get_rows_read(spark) - rows_read_before <= 3 * len(versions)
    assert len(actual) == len(versions) // copies
    assert [row.updated_at for row in actual if row.opens_interval] == [at(1)]


def test_merge_ignores_duplicates_null_ids_null_timestamps_and_empty_feed(lake):
    lake[BRONZE].replace(create_df(CUSTOMERS, CUSTOMER_SCHEMA))
    history.rebuild_history(lake)
    invalid_changes = [
        (3, "U", None, "n", "e", "FR", at(3), at(4)),
        (4, "D", 5, *[None] * 4, at(4)),
    ]
    assert (
        history.merge_feed_into_history(
            lake, create_df(CHANGES * 2 + invalid_changes, CHANGE_SCHEMA)
        )
        == 2
    )
    assert history.merge_feed_into_history(lake, create_df([], CHANGE_SCHEMA)) == 0
    assert_rows_equal(lake[HISTORY].read(), MERGED)


def test_merge_fails_when_history_has_no_states_table(lake):
    lake[HISTORY].replace(create_df([(7,)], "id long"))
    with pytest.raises(TableError, match="customer_states"):
        history.merge_feed_into_history(lake, create_df(CHANGES, CHANGE_SCHEMA))
    assert_rows_equal(lake[HISTORY].read(), [(7,)])
