"""Queries that build and update the silver and customer history tables."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smeltery.customers import KEY_COLUMNS
from smeltery.jobs import history, silver
from smeltery.jobs.maintenance import erase_deleted_customers
from smeltery.operators.changes import to_change_rows
from smeltery.operators.versions import rank_versions
from smeltery.plans import inputs
from smeltery.plans.inputs import (
    CUSTOMER_COLUMNS_SQL,
    LATEST_PER_ID_SQL,
    SILVER_SQL,
    VERSIONS_SQL,
)
from smeltery.plans.quality import NORMALIZED_BRONZE_SQL
from smeltery.sources.files import create_literal_df
from smeltery.sources.lake import BAD_RECORDS, BRONZE, HISTORY, SILVER, USAGE


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from bronze and return the result."""
    lake = inputs.create_lake_with_datasets(spark, data_dir, "bronze_customers")
    silver.rebuild_silver(lake)
    return lake[SILVER].read()


def silver_cleansed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return silver, normalizing text and rejecting invalid rows."""
    lake = inputs.create_lake_with_datasets(spark, data_dir, "bronze_customers")
    silver.rebuild_cleansed_silver(lake)
    return lake[SILVER].read()


CLEANSED_SILVER_SQL = f"""
    SELECT * FROM ({NORMALIZED_BRONZE_SQL})
    WHERE id IS NOT NULL AND email IS NOT NULL {LATEST_PER_ID_SQL}"""


def version_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``version_no`` that ranks each customer's bronze rows from newest to oldest."""
    return rank_versions(inputs.bronze_rows(spark, data_dir), KEY_COLUMNS, "updated_at")


def upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed's inserts and updates into silver and return the result."""
    lake = inputs.create_silver_lake(spark, data_dir)
    silver.upsert(lake, inputs.read_change_feed(spark, data_dir))
    return lake[SILVER].read()


_SILVER_AND_FEED_SQL = f"""(
    SELECT *, NULL AS change_id, 'S' AS op FROM ({SILVER_SQL})
    UNION ALL SELECT {CUSTOMER_COLUMNS_SQL}, change_id, op FROM customer_feed)"""
_IS_LATEST_SQL = """row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, change_id DESC NULLS LAST) = 1"""
UPSERTED_SILVER_SQL = f"SELECT {CUSTOMER_COLUMNS_SQL} FROM {_SILVER_AND_FEED_SQL} WHERE op <> 'D' QUALIFY {_IS_LATEST_SQL}"
CHANGED_SILVER_SQL = f"SELECT {CUSTOMER_COLUMNS_SQL} FROM {_SILVER_AND_FEED_SQL} QUALIFY {_IS_LATEST_SQL} AND op <> 'D'"


def silver_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to silver, including deletes, and return each customer's net change."""
    lake = inputs.create_silver_lake(spark, data_dir)
    return to_change_rows(
        silver.apply_changes(lake, inputs.read_change_feed(spark, data_dir))
    )


NET_CHANGES_SQL = f"""
    WITH earlier AS ({SILVER_SQL}), later AS ({CHANGED_SILVER_SQL})
    SELECT if(id IN (SELECT id FROM earlier), 'update', 'insert') AS change_type, *
    FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
    UNION ALL SELECT 'delete', * FROM earlier ANTI JOIN later USING (id) WHERE id IS NOT NULL"""


def silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the SCD Type 2 customer history from the versions in bronze."""
    lake = inputs.create_lake_with_datasets(spark, data_dir, "bronze_customers")
    history.rebuild_history(lake)
    return lake[HISTORY].read()


_VALIDITY_INTERVALS_SQL = """
    SELECT id, name, email, country, updated_at AS valid_from,
        lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to
    FROM (SELECT * FROM states
          WINDOW by_time AS (PARTITION BY id ORDER BY updated_at)
          QUALIFY deleted OR lag(deleted, 1, true) OVER by_time
              OR name IS DISTINCT FROM lag(name) OVER by_time
              OR email IS DISTINCT FROM lag(email) OVER by_time
              OR country IS DISTINCT FROM lag(country) OVER by_time)
    QUALIFY NOT deleted"""
HISTORY_SQL = f"""
    WITH states AS (SELECT *, false AS deleted FROM ({VERSIONS_SQL})) {_VALIDITY_INTERVALS_SQL}"""


def silver_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer history from bronze, merge in the change feed and return the result."""
    lake = inputs.create_lake_with_datasets(spark, data_dir, "bronze_customers")
    history.rebuild_history(lake)
    history.merge_feed_into_history(lake, inputs.read_change_feed(spark, data_dir))
    return lake[HISTORY].read()


MERGED_HISTORY_SQL = f"""
    WITH states AS (
        SELECT * FROM (
            SELECT *, NULL AS change_id, false AS deleted FROM ({VERSIONS_SQL})
            UNION ALL SELECT {CUSTOMER_COLUMNS_SQL}, change_id, op = 'D' FROM customer_feed)
        WHERE updated_at IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY id, updated_at ORDER BY change_id DESC NULLS LAST) = 1)
    {_VALIDITY_INTERVALS_SQL}"""


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers deleted in the change feed and return erasure counts for four lake tables."""
    lake = inputs.create_lake_with_datasets(
        spark, data_dir, "bronze_customers", "usage_events"
    )
    silver.rebuild_silver(lake)
    erasure_counts = erase_deleted_customers(
        lake, inputs.read_change_feed(spark, data_dir)
    )
    tables = {
        "bronze": BRONZE,
        "bad_records": BAD_RECORDS,
        "usage": USAGE,
        "silver": SILVER,
    }
    rows = [(label, *astuple(erasure_counts[name])) for label, name in tables.items()]
    schema_ddl = (
        "table_name string, rows_before long, rows_erased long, rows_after long"
    )
    return create_literal_df(spark, rows, StructType.fromDDL(schema_ddl))


ERASURE_COUNTS_SQL = f"""
    WITH erased AS (SELECT id FROM customer_feed GROUP BY id HAVING arg_max(op, change_id) = 'D'),
    stored AS (
        SELECT 'bronze' AS place, id FROM bronze_customers
        UNION ALL SELECT 'bad_records', id FROM bronze_customers WHERE email IS NULL
        UNION ALL SELECT 'usage', customer_id FROM usage_events
        UNION ALL SELECT 'silver', id FROM ({SILVER_SQL}))
    SELECT table_name, count(place) AS rows_before, count(erased.id) AS rows_erased,
        rows_before - rows_erased AS rows_after
    FROM (SELECT unnest(['bronze', 'bad_records', 'usage', 'silver']) AS table_name)
    LEFT JOIN stored ON place = table_name LEFT JOIN erased ON erased.id = stored.id
    GROUP BY table_name"""
