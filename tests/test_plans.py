"""Compare each named query with its reference SQL on typical and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from smeltery.plans import (
    gold,
    identity,
    ingest,
    inputs,
    landing,
    loading,
    monitoring,
    quality,
    silver,
    steps,
    upkeep,
)
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    ingest.bronze_ingest: ingest.FIRST_LOAD_SQL,
    ingest.bronze_ingest_incremental: steps.PENDING_ROWS_SQL,
    ingest.bronze_ingest_changed_rows: ingest.CHANGED_ROWS_SQL,
    ingest.bronze_backfill_missed: ingest.MISSED_ROWS_SQL,
    ingest.keyset_chunk: ingest.NEXT_CHUNK_SQL,
    ingest.ingest_audit_log: ingest.AUDIT_LOG_SQL,
    ingest.multi_table_ingest: ingest.INGESTED_SOURCES_SQL,
    ingest.append_schema_evolution: ingest.LEGACY_AND_SOURCE_SQL,
    ingest.layer_refresh: ingest.REFRESHED_GOLD_SQL,
    ingest.layer_refresh_incremental: ingest.REFRESHED_GOLD_SQL,
    ingest.layer_row_counts: ingest.REFRESHED_ROW_COUNTS_SQL,
    ingest.multi_table_refresh: ingest.REFINED_SOURCES_SQL,
    upkeep.lake_publish_cycle: upkeep.PUBLISHED_SILVER_SQL,
    upkeep.lake_format_migrate: upkeep.ALL_LAKE_ROWS_SQL,
    upkeep.ingest_rollback: upkeep.ROLLBACK_STAGES_SQL,
    upkeep.usage_retention_purge: upkeep.PURGED_AND_RETAINED_USAGE_SQL,
    loading.insert_if_absent: loading.INSERT_OUTCOMES_SQL,
    loading.source_load: loading.LOADED_SOURCE_SQL,
    loading.column_defaults: loading.CONFORMED_CUSTOMERS_SQL,
    landing.enforce_schema_csv: landing.TYPED_CSV_LINES_SQL,
    landing.enforce_schema_json: landing.TYPED_JSON_LINES_SQL,
    landing.enforce_schema: landing.TYPED_LINES_SQL,
    landing.landing_schema_drift: landing.JSON_FIELD_PROFILE_SQL,
    quality.quarantine_bad_records: steps.NULL_EMAIL_ROWS_SQL,
    quality.check_row_constraints: quality.CONSTRAINT_FAILURES_SQL,
    quality.dq_violation_log: quality.VIOLATION_COUNTS_SQL,
    quality.check_unique_keys: quality.KEY_VIOLATIONS_SQL,
    quality.check_references: quality.UNMATCHED_KEYS_SQL,
    quality.column_profile: quality.COLUMN_PROFILE_SQL,
    quality.handle_nulls: quality.NULL_POLICY_SQL,
    quality.normalize_text: quality.NORMALIZED_BRONZE_SQL,
    quality.quarantine_repair: quality.REPAIRED_EMAILS_SQL,
    quality.dq_gated_publish: quality.LOAD_VERDICTS_SQL,
    monitoring.ingest_daily_volume: monitoring.DAILY_VOLUME_SQL,
    monitoring.ingest_log_coverage: monitoring.LOG_COVERAGE_SQL,
    monitoring.ingest_log_reconcile: monitoring.LOG_BRONZE_RECONCILIATION_SQL,
    monitoring.source_silver_reconcile: monitoring.SILVER_SOURCE_RECONCILIATION_SQL,
    monitoring.dq_daily_trend: monitoring.NULL_EMAIL_TREND_SQL,
    monitoring.feed_lateness_report: monitoring.FEED_LATENESS_SQL,
    silver.silver_transform: inputs.SILVER_SQL,
    silver.silver_cleansed: silver.CLEANSED_SILVER_SQL,
    silver.upsert_latest: silver.UPSERTED_SILVER_SQL,
    silver.silver_apply_changes: silver.NET_CHANGES_SQL,
    silver.silver_history: silver.HISTORY_SQL,
    silver.silver_history_merge: silver.MERGED_HISTORY_SQL,
    silver.erase_customers: silver.ERASURE_COUNTS_SQL,
    gold.gold_aggregate: steps.CUSTOMERS_BY_COUNTRY_SQL,
    gold.gold_incremental_update: gold.COUNTRY_MOVEMENTS_SQL,
    gold.sql_over_layers: gold.ROWS_PER_LAYER_SQL,
    gold.gold_enrich: gold.ENRICHED_CUSTOMERS_SQL,
    gold.gold_rank_share: gold.COUNTRY_RANKING_SQL,
    gold.gold_region_rollup: gold.REGION_ROLLUP_SQL,
    gold.gold_month_end_counts: gold.MONTH_END_CUSTOMERS_SQL,
    gold.gold_country_moves: gold.COUNTRY_MOVES_SQL,
    gold.gold_usage_stats: gold.USAGE_BY_COUNTRY_SQL,
    gold.gold_top_customers: gold.TOP_CUSTOMERS_SQL,
    gold.gold_usage_point_in_time: gold.ATTRIBUTED_EVENTS_SQL,
    gold.gold_active_customers: gold.ACTIVE_CUSTOMERS_SQL,
    gold.gold_cohort_retention: gold.COHORT_RETENTION_SQL,
    identity.identity_clusters: identity.EMAIL_CLUSTERS_SQL,
    identity.merge_confirmed_duplicates: identity.CONFIRMED_DUPLICATES_SQL,
    steps.table_scan: steps.BRONZE_SQL,
    steps.append_sink: steps.BRONZE_AND_SOURCE_SQL,
    steps.overwrite_sink: steps.SOURCE_SQL,
    steps.literal_rows: steps.BACKLOG_SQL,
    steps.filter_above_offset: steps.PENDING_ROWS_SQL,
    steps.is_empty: steps.DRAINED_SQL,
    steps.filter_is_null: steps.NULL_EMAIL_ROWS_SQL,
    steps.filter_equals: steps.FEED_INSERTS_SQL,
    steps.project_columns: steps.DEIDENTIFIED_SOURCE_SQL,
    steps.max_key: steps.MAX_ID_SQL,
    steps.null_count: steps.NULL_COUNTS_SQL,
    steps.dedup_latest: inputs.SILVER_SQL,
    steps.customers_by_country: steps.CUSTOMERS_BY_COUNTRY_SQL,
    steps.assign_serial_ids: steps.NUMBERED_REQUESTS_SQL,
    steps.top_one_desc: steps.LATEST_CONTROL_ROW_SQL,
    steps.first_n_by_key: steps.FIRST_CHUNK_SQL,
    steps.iso_timestamp: steps.NORMALIZED_LOG_TIMES_SQL,
    steps.cast_offsets: steps.LINE_OFFSETS_SQL,
    steps.read_high_water_mark: steps.STORED_WATERMARK_SQL,
    steps.advance_high_water_mark: steps.ADVANCED_CONTROL_SQL,
}


@pytest.fixture(scope="module")
def comparisons(spark, any_tables, request):
    """Run the selected comparisons concurrently, since each query is too small to use all cores."""

    def compare(query):
        assert_matches_sql(
            query(spark.newSession(), any_tables), SQL_BY_JOB[query], any_tables
        )

    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    selected_queries = dict.fromkeys(
        test.callspec.params["query"] for test in module_tests
    )
    with ThreadPoolExecutor(6) as pool:
        yield {query: pool.submit(compare, query) for query in selected_queries}


@pytest.mark.parametrize("query", SQL_BY_JOB, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
