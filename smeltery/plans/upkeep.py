"""Queries that run a sequence of jobs on one lake: merges, compaction, rollback and migration."""

from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.customers import CUSTOMER_SCHEMA
from smeltery.functions.time import timestamp_literal
from smeltery.jobs import refresh
from smeltery.jobs.bronze import stored_mark
from smeltery.jobs.maintenance import compact_bronze
from smeltery.jobs.migration import migrate
from smeltery.jobs.quality import VIOLATION_SCHEMA
from smeltery.jobs.retention import purge_usage, summarize_usage_retention
from smeltery.operators.joins import join_null_safe
from smeltery.plans import inputs
from smeltery.plans.inputs import (
    CUSTOMER_COLUMNS_SQL,
    DISTINCT_EVENTS_SQL,
    LATEST_PER_ID_SQL,
    WATERMARK_SQL,
    SILVER_SQL,
)
from smeltery.plans.steps import (
    BRONZE_SQL,
    CUSTOMERS_BY_COUNTRY_SQL,
    NULL_EMAIL_ROWS_SQL,
    PENDING_ROWS_SQL,
)
from smeltery.session import run_concurrently
from smeltery.sources import files
from smeltery.sources import lake as tables

RETENTION = timedelta(days=90)


def lake_publish_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two merges, a compaction and an ingest, then join silver and gold, read by path."""
    lake = inputs.create_lake_with_datasets(
        spark, data_dir, "bronze_customers", "ingest_control"
    )
    feed = inputs.read_change_feed(spark, data_dir)
    before_cutoff = F.col("arrived_at") < timestamp_literal(datetime(2025, 6, 15))
    refresh.process_pending_runs(lake)
    refresh.merge_feed(lake, feed.where(before_cutoff))
    compact_bronze(lake)
    refresh.refresh_incrementally(lake, inputs.get_customer_source(spark, data_dir))
    refresh.merge_feed(lake, feed.where(~before_cutoff))

    silver = spark.read.parquet(files.join_uri(lake.root, tables.SILVER))
    gold = spark.read.parquet(files.join_uri(lake.root, tables.GOLD))
    joined = join_null_safe(silver, gold, ["country"], "left")
    return joined.select(
        *CUSTOMER_SCHEMA.names, F.col("customers").alias("country_customers")
    )


_LOADED_BRONZE_SQL = f"({BRONZE_SQL} UNION ALL {PENDING_ROWS_SQL})"
PUBLISHED_SILVER_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY country) AS country_customers
    FROM (SELECT {CUSTOMER_COLUMNS_SQL}
          FROM (SELECT *, NULL AS change_id, 'S' AS op FROM {_LOADED_BRONZE_SQL} {LATEST_PER_ID_SQL}
                UNION ALL SELECT {CUSTOMER_COLUMNS_SQL}, change_id, op FROM customer_feed)
          QUALIFY op <> 'D' AND 1 = row_number() OVER (
              PARTITION BY id ORDER BY updated_at DESC NULLS LAST, change_id DESC NULLS LAST))"""


def ingest_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark and table row counts after each stage: refresh, rollback and reload."""
    lake = inputs.create_ingested_lake(spark, data_dir)
    source = inputs.get_customer_source(spark, data_dir)
    stages = {
        "loaded": lambda: refresh.refresh(lake, source),
        "withdrawn": lambda: refresh.rollback_run(lake, lake[tables.BRONZE].last_run()),
        "reloaded": lambda: refresh.refresh(lake, source),
    }
    rows = []
    for stage, job in stages.items():
        job()
        counts_by_table = dict(refresh.get_row_counts(lake).collect())
        row_counts = map(
            counts_by_table.get,
            ("bronze", "ingest_logs", "bad_records", "silver", "gold"),
        )
        rows.append((stage, stored_mark(lake, source), *row_counts))
    schema_ddl = """stage string, last_offset long, bronze_rows long, log_rows long, bad_rows long,
        silver_rows long, gold_rows long"""
    return files.create_literal_df(spark, rows, StructType.fromDDL(schema_ddl))


ROLLBACK_STAGES_SQL = " UNION ALL ".join(
    f"""(
    WITH added AS ({PENDING_ROWS_SQL} AND {is_loaded}),
    bronze AS ({BRONZE_SQL} UNION ALL SELECT * FROM added),
    silver AS (SELECT * FROM bronze {LATEST_PER_ID_SQL})
    SELECT '{stage}' AS stage, coalesce(max(id), {WATERMARK_SQL}) AS last_offset,
        (SELECT count(*) FROM bronze) AS bronze_rows,
        (SELECT count(*) FROM ingest_logs) + (count(*) + 999) // 1000 AS log_rows,
        (SELECT count(*) FROM bronze WHERE email IS NULL) AS bad_rows,
        (SELECT count(*) FROM silver) AS silver_rows,
        (SELECT count(*) FROM (SELECT DISTINCT country FROM silver)) AS gold_rows
    FROM added)"""
    for stage, is_loaded in (("loaded", True), ("withdrawn", False), ("reloaded", True))
)


def lake_format_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a lake from Parquet to ORC and return the union of its seven main tables."""
    parquet_lake = inputs.create_empty_lake(spark)
    orc_lake = inputs.create_empty_lake(spark, "orc")
    seed_lake = inputs.create_ingested_lake(spark, data_dir)
    run_concurrently(
        spark,
        lambda name: seed_lake[name].copy_to(parquet_lake[name]),
        seed_lake.inherited,
    )
    refresh.process_pending_runs(parquet_lake)
    migrate(parquet_lake, orc_lake)

    violations = orc_lake[tables.VIOLATIONS].read_or_empty(VIOLATION_SCHEMA)
    table_dfs = {
        "bronze": orc_lake[tables.BRONZE].read(),
        "bad_records": orc_lake[tables.BAD_RECORDS].read(),
        "silver": orc_lake[tables.SILVER].read(),
        "gold": orc_lake[tables.GOLD].read(),
        "ingest_control": orc_lake[tables.control_of("customers")].read(),
        "ingest_logs": orc_lake[tables.audit_log_of("customers")].read(),
        "dq_violations": violations.toDF("check_name", "violations"),
    }
    labeled_dfs = [
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in table_dfs.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs)


ALL_LAKE_ROWS_SQL = f"""
    SELECT 'bronze' AS table_name, * FROM bronze_customers
    UNION ALL BY NAME SELECT 'bad_records' AS table_name, * FROM ({NULL_EMAIL_ROWS_SQL})
    UNION ALL BY NAME SELECT 'silver' AS table_name, * FROM ({SILVER_SQL})
    UNION ALL BY NAME SELECT 'gold' AS table_name, * FROM ({CUSTOMERS_BY_COUNTRY_SQL})
    UNION ALL BY NAME SELECT 'ingest_control' AS table_name, * FROM ingest_control
    UNION ALL BY NAME SELECT 'ingest_logs' AS table_name, * FROM ingest_logs
    UNION ALL BY NAME
    SELECT 'dq_violations' AS table_name, 'null_email' AS check_name, count(*) AS violations
    FROM ({NULL_EMAIL_ROWS_SQL}) HAVING count(*) > 0"""


def usage_retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily purged and retained usage after two monthly loads, each followed by a purge."""
    lake = inputs.create_empty_lake(spark)
    events = inputs.read_usage_events(spark, data_dir)
    before_cutoff = F.col("arrived_at") < timestamp_literal(datetime(2025, 6, 1))
    for batch_filter, run_date in (
        (before_cutoff, date(2025, 6, 1)),
        (~before_cutoff, date(2025, 7, 1)),
    ):
        lake[tables.USAGE].append(events.where(batch_filter))
        purge_usage(lake, RETENTION, run_date)
    return summarize_usage_retention(lake)


PURGED_AND_RETAINED_USAGE_SQL = f"""
    SELECT usage_date, count(*) FILTER (purged) AS purged_events,
        coalesce(sum(amount_cents) FILTER (purged), 0)::BIGINT AS purged_cents,
        count(*) FILTER (NOT purged) AS kept_events,
        coalesce(sum(amount_cents) FILTER (NOT purged), 0)::BIGINT AS kept_cents
    FROM (SELECT amount_cents, coalesce(occurred_at, arrived_at)::DATE AS usage_date,
              usage_date < DATE '2025-07-01' - {RETENTION.days} AS purged
          FROM ({DISTINCT_EVENTS_SQL}))
    GROUP BY usage_date"""
