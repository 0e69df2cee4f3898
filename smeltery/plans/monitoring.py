"""Queries that monitor ingestion and data feeds."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans import inputs
from smeltery.plans.inputs import WATERMARK_SQL, SILVER_SQL
from smeltery.plans.steps import LOG_TIME_SQL
from smeltery.reports import ingest, quality
from smeltery.sources.files import read_dataset


def ingest_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ingest volume and freshness."""
    return ingest.compute_daily_volume(read_dataset(spark, data_dir, "ingest_logs"))


DAILY_VOLUME_SQL = f"""
    SELECT run_date, count(*) AS chunks, sum(row_count)::BIGINT AS rows_ingested,
        (sum(sum(row_count)) OVER so_far)::BIGINT AS rows_to_date,
        max(max(end_offset)) OVER so_far AS mark_to_date,
        (run_date - lag(run_date) OVER so_far - 1)::INTEGER AS idle_days
    FROM (SELECT DISTINCT *, ({LOG_TIME_SQL})::DATE AS run_date FROM ingest_logs)
    WHERE run_date IS NOT NULL GROUP BY run_date WINDOW so_far AS (ORDER BY run_date)"""


def ingest_log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps in the audit log's id ranges up to the watermark."""
    audit_log_df = read_dataset(spark, data_dir, "ingest_logs")
    watermark = inputs.read_exported_watermark(spark, data_dir)
    return ingest.check_log_coverage(
        audit_log_df, inputs.source_rows(spark, data_dir), watermark
    )


LOG_COVERAGE_SQL = f"""
    WITH entries AS (SELECT DISTINCT * FROM ingest_logs),
    borders AS (
        SELECT start_offset AS low FROM entries UNION SELECT end_offset FROM entries
        UNION SELECT 0 UNION SELECT {WATERMARK_SQL}),
    pieces AS (
        SELECT low, lead(low) OVER (ORDER BY low) AS high, least(2,
            (SELECT count(*) FROM entries WHERE start_offset <= low AND low < end_offset)) AS claims
        FROM borders WHERE low BETWEEN 0 AND {WATERMARK_SQL}),
    numbered AS (
        SELECT *, row_number() OVER (ORDER BY low)
            - row_number() OVER (PARTITION BY claims ORDER BY low) AS run
        FROM pieces WHERE high IS NOT NULL),
    runs AS (
        SELECT min(low) + 1 AS first_id, max(high) AS last_id,
            CASE claims WHEN 0 THEN 'gap' ELSE 'overlap' END AS finding
        FROM numbered WHERE claims <> 1 GROUP BY claims, run)
    SELECT *,
        (SELECT count(*) FROM source_customers WHERE id BETWEEN first_id AND last_id) AS source_rows
    FROM runs"""


def ingest_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each chunk's logged row count with the bronze rows in its id range."""
    audit_log_df = read_dataset(spark, data_dir, "ingest_logs")
    return ingest.reconcile_log_with_bronze(
        audit_log_df, inputs.bronze_rows(spark, data_dir)
    )


LOG_BRONZE_RECONCILIATION_SQL = """
    SELECT start_offset, end_offset, row_count, count(id) AS bronze_rows,
        count(DISTINCT id) AS bronze_ids,
        CASE WHEN bronze_ids < row_count THEN 'short'
            WHEN bronze_ids > row_count THEN 'extra' ELSE 'ok' END AS status
    FROM (SELECT DISTINCT start_offset, end_offset, row_count FROM ingest_logs)
    LEFT JOIN bronze_customers ON start_offset < id AND id <= end_offset
    GROUP BY start_offset, end_offset, row_count"""


def source_silver_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver with the source to find pending, missed, stale and deleted customers."""
    silver_df = inputs.silver_rows(spark, data_dir)
    source_df = inputs.source_rows(spark, data_dir)
    return ingest.reconcile_silver_with_source(
        silver_df, source_df, inputs.read_exported_watermark(spark, data_dir)
    )


SILVER_SOURCE_RECONCILIATION_SQL = f"""
    SELECT coalesce(kept.id, live.id) AS id,
        CASE WHEN live.id IS NULL THEN 'deleted' WHEN kept.id IS NOT NULL THEN 'stale'
            WHEN live.id > {WATERMARK_SQL} THEN 'pending' ELSE 'missed' END AS finding,
        CASE WHEN kept.id = live.id THEN concat_ws(',',
            CASE WHEN kept.name IS DISTINCT FROM live.name THEN 'name' END,
            CASE WHEN kept.email IS DISTINCT FROM live.email THEN 'email' END,
            CASE WHEN kept.country IS DISTINCT FROM live.country THEN 'country' END,
            CASE WHEN kept.updated_at IS DISTINCT FROM live.updated_at THEN 'updated_at' END)
        END AS changed_columns
    FROM (SELECT * FROM ({SILVER_SQL}) WHERE id IS NOT NULL) kept
    FULL JOIN source_customers live ON kept.id = live.id
    WHERE changed_columns IS DISTINCT FROM ''"""


def dq_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily null email rate and flag days above twice the previous 7 days' rate."""
    return quality.compute_null_email_trend(inputs.bronze_rows(spark, data_dir))


NULL_EMAIL_TREND_SQL = """
    SELECT *, null_emails / row_count AS null_rate,
        sum(null_emails) OVER week_before / sum(row_count) OVER week_before AS baseline_rate,
        coalesce(null_emails * sum(row_count) OVER week_before
            > 2 * row_count * sum(null_emails) OVER week_before, false) AS alert
    FROM (SELECT updated_at::DATE AS change_date, count(*) AS row_count,
              count(*) - count(email) AS null_emails
          FROM bronze_customers WHERE updated_at IS NOT NULL GROUP BY change_date)
    WINDOW week_before AS (
        ORDER BY change_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)"""


def feed_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered, late and out-of-order change feed records per day."""
    return quality.compute_feed_lateness(inputs.read_change_feed(spark, data_dir))


FEED_LATENESS_SQL = """
    SELECT arrived_at::DATE AS arrival_date, count(*) AS deliveries,
        count(DISTINCT change_id) AS changes,
        count(DISTINCT change_id) FILTER (arrived_at > updated_at + INTERVAL 1 HOUR)
            AS late_changes,
        count(DISTINCT change_id) FILTER (newest_before > updated_at) AS out_of_order
    FROM (SELECT *, max(updated_at) OVER (PARTITION BY id ORDER BY arrived_at
              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS newest_before
          FROM customer_feed)
    GROUP BY arrival_date"""
