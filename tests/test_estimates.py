"""Tests that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

from smeltery.jobs.gold import add_activity_sketches
from smeltery.operators.sketches import compute_balanced_ranges, find_frequent_values
from smeltery.plans import estimates, inputs
from smeltery.reports.estimates import estimate_active_customers
from tests.support import assert_rows_equal, run_sql


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def assert_balanced(ranges, keys, num_ranges):
    assert [row.range_no for row in ranges] == list(
        range(1, num_ranges + 1) if keys else []
    )
    cumulative_rows, start = 0, 0
    for row in ranges:
        cumulative_rows += row.row_count
        assert row.start_offset == start and row.end_offset == keys[cumulative_rows - 1]
        assert (
            abs(cumulative_rows - row.range_no * len(keys) / num_ranges)
            <= len(keys) / 200 + 1
        )
        start = row.end_offset
    assert cumulative_rows == len(keys)


def test_distinct_counts_per_country(spark, any_tables):
    sql = """SELECT country, count(*), count(DISTINCT id), count(DISTINCT email)
        FROM bronze_customers GROUP BY country"""
    exact = {
        country: counts for country, *counts in run_sql(sql, any_tables).fetchall()
    }
    actual = estimates.approx_country_distincts(spark, any_tables).collect()
    assert len(actual) == len(exact)
    for row in actual:
        row_count, id_count, email_count = exact[row.country]
        assert row.row_count == row_count
        assert is_close(row.approx_ids, id_count) and is_close(
            row.approx_emails, email_count
        )


def test_key_splits(spark, any_tables):
    sql = "SELECT id FROM source_customers WHERE id > 0 ORDER BY id"
    keys = [key for (key,) in run_sql(sql, any_tables).fetchall()]
    assert_balanced(
        sorted(estimates.approx_key_splits(spark, any_tables).collect()), keys, 32
    )


def test_key_splits_with_many_keys_beyond_double_precision(spark):
    keys = range(2**62 + 1, 2**62 + 900_000, 3)
    df = spark.range(keys.start, keys.stop, keys.step, numPartitions=16)
    assert_balanced(
        sorted(compute_balanced_ranges(df, "id", 0, 10).collect()), keys, 10
    )


def test_hot_keys(spark, any_tables):
    sql = " UNION ALL ".join(
        f"""SELECT '{column}', {column}::VARCHAR, count(*) FROM bronze_customers
            WHERE {column} IS NOT NULL GROUP BY {column}
            HAVING 100 * count(*) >= (SELECT count(*) FROM bronze_customers)"""
        for column in ("id", "email", "country")
    )
    assert_rows_equal(
        estimates.approx_hot_keys(spark, any_tables),
        run_sql(sql, any_tables).fetchall(),
    )


def test_finds_frequent_value_at_exact_threshold(spark):
    df = spark.range(200_000, numPartitions=40).selectExpr(
        "if(id % 100 = 0, -1, id) AS v"
    )
    assert_rows_equal(find_frequent_values(df, ["v"], 0.01), [("v", "-1", 2000)])


def test_active_customers_at_three_grains(spark, any_tables):
    sql = """SELECT grain, start, count(DISTINCT customer_id) FROM (
        SELECT customer_id, unnest(['day', 'month', 'all']) AS grain,
            unnest([occurred_at::DATE, date_trunc('month', occurred_at)::DATE, NULL]) AS start
        FROM usage_events WHERE customer_id IS NOT NULL AND occurred_at IS NOT NULL) GROUP BY ALL"""
    exact = {
        (grain, start): n for grain, start, n in run_sql(sql, any_tables).fetchall()
    }
    actual = estimates.approx_active_customers(spark, any_tables).collect()
    assert len(actual) == len(exact)
    assert all(
        is_close(estimate, exact[grain, start]) for grain, start, estimate in actual
    )


def test_stored_sketches_handle_late_and_duplicate_events(spark, lake, small_tables):
    events_df = inputs.read_usage_events(spark, small_tables)
    add_activity_sketches(lake, events_df.where("event_id % 3 > 0"))
    sketches_df = add_activity_sketches(lake, events_df.where("event_id % 3 < 2"))
    expected_df = estimates.approx_active_customers(spark, small_tables)
    assert_rows_equal(estimate_active_customers(sketches_df), expected_df)


def test_arrival_lag_percentiles(spark, any_tables):
    sql = """SELECT arrived_at::DATE, list_sort(list(epoch_us(arrived_at) - epoch_us(occurred_at)))
        FROM usage_events WHERE occurred_at IS NOT NULL GROUP BY 1"""
    exact = dict(run_sql(sql, any_tables).fetchall())
    actual = estimates.approx_arrival_lag(spark, any_tables).collect()
    assert len(actual) == len(exact)
    for day, count, *percentiles, max_lag in actual:
        lags = exact[day]
        assert (count, max_lag) == (len(lags), lags[-1])
        for quantile, lag in zip((0.5, 0.95, 0.99), percentiles):
            min_rank = bisect_left(lags, lag) + 1
            max_rank = bisect_right(lags, lag)
            tolerance = count / 200 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
