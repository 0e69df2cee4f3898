"""Tests for cluster execution: efficient physical plans and recovery from executor loss."""

import re

import pytest

from smeltery.plans import gold, identity, ingest, monitoring, quality, silver, steps
from tests.support import assert_matches_sql, losing_shuffle_output, get_physical_plan
from tests.test_plans import SQL_BY_JOB


def test_keyset_chunk_pushes_down_watermark_filter_and_avoids_full_sort(
    spark, small_tables
):
    plan = get_physical_plan(ingest.keyset_chunk(spark, small_tables))
    assert re.search(r"PushedFilters: \[.*GreaterThan\(id,\d+\)", plan)
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_deduplication_partially_aggregates_before_single_shuffle(spark, small_tables):
    plan = get_physical_plan(steps.dedup_latest(spark, small_tables))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_max")


def test_cohort_retention_prunes_unused_columns(spark, small_tables):
    plan = get_physical_plan(gold.gold_cohort_retention(spark, small_tables))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "id:bigint,updated_at:timestamp_ntz",
        "customer_id:bigint,occurred_at:timestamp_ntz",
    }


@pytest.mark.parametrize(
    "query",
    [
        gold.gold_usage_point_in_time,
        gold.gold_active_customers,
        gold.gold_country_moves,
        gold.gold_top_customers,
        monitoring.ingest_log_reconcile,
        monitoring.feed_lateness_report,
        quality.column_profile,
        silver.version_rank,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_avoids_cartesian_joins_nested_loops_and_python_udfs(
    spark, sample_tables, query
):
    plan = get_physical_plan(query(spark, sample_tables))
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)


@pytest.mark.parametrize(
    "query",
    [ingest.layer_row_counts, silver.silver_history_merge, identity.identity_clusters],
    ids=lambda query: query.__name__,
)
def test_results_are_correct_after_shuffle_output_loss(spark, sample_tables, query):
    with losing_shuffle_output(spark, 0.5, 1.0, 1.6):
        assert_matches_sql(
            query(spark, sample_tables), SQL_BY_JOB[query], sample_tables
        )


def test_is_empty_limits_scan_to_one_row(spark, small_tables):
    assert "LocalLimit 1" in get_physical_plan(steps.is_empty(spark, small_tables))
