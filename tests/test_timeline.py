"""Sliced windows and skewed joins must match native Spark results while balancing the load."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from smeltery.operators.joins import join_dimension, join_skewed
from smeltery.operators.timeline import (
    Timeline,
    last_non_null_before,
    max_before,
    next_value,
    sum_after,
    sum_before,
)
from smeltery.operators.versions import as_of_join, latest_per_key, rank_versions
from smeltery.session import overridden_settings
from tests.support import assert_rows_equal, create_df, get_physical_plan

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Skewed data with a hot key (7, a third of the rows), null keys, and tied or null times."""
    return spark.range(NUM_ROWS, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 5 > 0 THEN id % 400 END AS key",
        "nullif(pmod(hash(id), 50), 0) AS time",
        "CASE WHEN pmod(hash(id, 1), 300) = 0 THEN id END AS rare",
    )


@pytest.mark.parametrize("keys", [["key"], [], ["id"]])
def test_scans_match_native_window_functions(skewed, keys):
    window = Window.partitionBy(*keys).orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = skewed.select(
        "*",
        F.last("rare", ignorenulls=True).over(preceding_window),
        F.max("rare").over(preceding_window),
        F.coalesce(F.sum("rare").over(preceding_window), F.lit(0)),
        F.coalesce(F.sum("id").over(following_window), F.lit(0)),
        F.lead("id").over(window),
    )
    rare_col, id_col = F.col("rare"), F.col("id")
    scanned_timeline = Timeline.of(skewed, keys, ["time", "id"]).scan(
        last=last_non_null_before(rare_col),
        greatest=max_before(rare_col),
        earlier=sum_before(rare_col),
        later=sum_after(id_col),
        following=next_value(id_col),
    )
    assert_rows_equal(scanned_timeline.rows(), expected_df)


def test_scan_skips_slices_emptied_by_filter(skewed):
    timeline = Timeline.of(skewed, ["key"], ["id"]).where(F.col("rare").isNotNull())
    next_id = F.lead("id").over(Window.partitionBy("key").orderBy("id"))
    expected_df = skewed.dropna(subset="rare").select("*", next_id)
    assert_rows_equal(
        timeline.scan(following=next_value(F.col("id"))).rows(), expected_df
    )


def test_hot_key_is_split_into_small_slices(skewed):
    timeline = Timeline.of(skewed, ["key"], ["time", "id"])
    max_slice_rows = (
        timeline.sliced.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows < NUM_ROWS / 40
    assert not timeline.has_heavy_ties


def test_heavy_ties_are_partially_aggregated_before_shuffle(skewed):
    timeline = Timeline.of(skewed, ["key"], ["rare"])
    assert timeline.has_heavy_ties
    counts_df = timeline.aggregate_ties(F.count("*")).rows()
    plan = get_physical_plan(counts_df)
    assert plan.index("Exchange") < plan.index("partial_count")
    assert_rows_equal(counts_df, skewed.groupBy("key", "rare").count())


@pytest.mark.parametrize("copies", [0, 25_000])
def test_rank_versions_numbers_latest_first_without_gaps(spark, skewed, copies):
    df = skewed.select("key", "time", "rare").union(
        spark.range(copies).selectExpr("7", "3", "1")
    )
    ranked_df = rank_versions(df, ["key"], "time")
    latest_first = Window.partitionBy("key").orderBy(F.desc_nulls_last("time"))
    assert_rows_equal(
        ranked_df.drop("rare"),
        df.select("key", "time", F.row_number().over(latest_first)),
    )
    assert_rows_equal(ranked_df.drop("version_no"), df)
    assert ranked_df.dtypes[-1] == ("version_no", "bigint")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_matches_native_join(spark, skewed, how):
    lookup_df = create_df(
        [(key, f"v{key}") for key in [None, *range(1, 300, 2)]], "key long, v string"
    )
    assert_rows_equal(
        join_skewed(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_skewed_join_handles_mixed_int_and_long_keys(skewed):
    lookup_df = create_df([(7, "hot"), (8, "cold")], "key int, v string")
    assert_rows_equal(
        join_skewed(skewed, lookup_df, ["key"]), skewed.join(lookup_df, "key", "left")
    )


def test_dimension_is_broadcast_only_within_size_limit(spark, skewed):
    dimension_df = spark.range(400).selectExpr("id AS key", "repeat('x', 100) AS v")
    with overridden_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_join_df = join_dimension(skewed, dimension_df, ["key"])
        shuffle_join_df = join_dimension(
            skewed, dimension_df, ["key"], max_broadcast_bytes=1000
        )
        assert "SortMergeJoin" not in get_physical_plan(broadcast_join_df)
        assert "SortMergeJoin" in get_physical_plan(shuffle_join_df)
    assert_rows_equal(shuffle_join_df, broadcast_join_df)


def test_latest_per_key_preserves_non_orderable_columns(spark):
    df = spark.range(4).selectExpr(
        "1 AS key", "nullif(id, 3) AS time", "map('n', id) AS payload"
    )
    assert latest_per_key(df, ["key"], ["time"]).collect() == [(1, 2, {"n": 2})]


small = st.none() | st.integers(0, 3)


@given(
    st.lists(st.tuples(small, small), min_size=20, max_size=90),
    st.lists(st.tuples(small, small, small), max_size=40),
)
def test_as_of_join_matches_brute_force_lookup(rows, versions):
    def nulls_first_key(value):
        return -1 if value is None else value

    def find_version_as_of(key, time):
        key_versions = [v for v in versions if key is not None and v[0] == key]
        candidates = [
            v for v in key_versions if nulls_first_key(v[1]) <= nulls_first_key(time)
        ]
        return max(
            candidates,
            key=lambda v: (nulls_first_key(v[1]), nulls_first_key(v[2])),
            default=(None,) * 3,
        )[1:]

    left_df = create_df(rows, "key int, time int")
    versions_df = create_df(versions, "key int, since int, value int")
    joined_df = as_of_join(
        left_df, versions_df, ["key"], "time", "since", ["value"], ["since", "value"]
    )
    assert_rows_equal(
        joined_df, [(*row, *find_version_as_of(*row)) for row in set(rows)]
    )
