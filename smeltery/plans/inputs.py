"""Shared query inputs and their SQL equivalents."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery.customers import get_latest_customers
from smeltery.jobs.bronze import get_high_water_mark
from smeltery.sources.files import dataset_uri, read_dataset
from smeltery.sources.lake import BRONZE, SILVER, USAGE, Lake, audit_log_of, control_of
from smeltery.sources.operational import SourceTable
from smeltery.sources.scratch import create_scratch_folder

# Use a fixed current time so that query results are reproducible.
FIXED_NOW = datetime(2025, 7, 1)

SOURCE = "source/customers"

# Maps datasets exported from a previous lake to their lake table names.
_LAKE_TABLES = {
    "bronze_customers": BRONZE,
    "usage_events": USAGE,
    "source_customers": SOURCE,
    "ingest_control": control_of("customers"),
    "ingest_logs": audit_log_of("customers"),
}

CUSTOMER_COLUMNS_SQL = "id, name, email, country, updated_at"
WATERMARK_SQL = "(SELECT coalesce(max(last_offset), 0) FROM ingest_control)"
TIE_BREAK_ORDER_SQL = (
    "email DESC NULLS LAST, name DESC NULLS LAST, country DESC NULLS LAST"
)
LATEST_PER_ID_SQL = f"""
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updated_at DESC NULLS LAST, {TIE_BREAK_ORDER_SQL}) = 1"""
SILVER_SQL = f"SELECT {CUSTOMER_COLUMNS_SQL} FROM bronze_customers {LATEST_PER_ID_SQL}"
VERSIONS_SQL = f"""
    SELECT {CUSTOMER_COLUMNS_SQL} FROM bronze_customers WHERE id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY {TIE_BREAK_ORDER_SQL}) = 1"""
DISTINCT_EVENTS_SQL = "SELECT DISTINCT * FROM usage_events"


def create_empty_lake(spark: SparkSession, file_format: str = "parquet") -> Lake:
    """Create an empty lake in a scratch directory."""
    return Lake(spark, create_scratch_folder(spark, "lake"), file_format)


def create_lake_with_datasets(
    spark: SparkSession, data_dir: str, *datasets: str
) -> Lake:
    """Create a scratch lake that references exported datasets without copying or modifying them."""
    table_uris = {_LAKE_TABLES[name]: dataset_uri(data_dir, name) for name in datasets}
    return replace(create_empty_lake(spark), inherited=table_uris)


def create_ingested_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with the bronze table, watermarks and audit log of previous ingests."""
    return create_lake_with_datasets(
        spark, data_dir, "bronze_customers", "ingest_control", "ingest_logs"
    )


def create_silver_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake containing only a silver table built from the exported bronze."""
    lake = create_empty_lake(spark)
    lake[SILVER].replace(silver_rows(spark, data_dir))
    return lake


def write_and_read_back(table_name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` to ``table_name`` in a new scratch lake and read it back."""
    table = create_empty_lake(df.sparkSession)[table_name]
    table.replace(df)
    return table.read()


def source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the operational customer table."""
    return read_dataset(spark, data_dir, "source_customers")


def get_customer_source(spark: SparkSession, data_dir: str) -> SourceTable:
    """Return the operational customer table as an ingest source keyed by id."""
    return SourceTable(source_rows(spark, data_dir))


def bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all customer versions written to bronze by previous ingests."""
    return read_dataset(spark, data_dir, "bronze_customers")


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bronze record for each customer."""
    return get_latest_customers(bronze_rows(spark, data_dir))


def read_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw change feed, including redeliveries."""
    return read_dataset(spark, data_dir, "customer_feed")


def read_usage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw usage events, including redeliveries."""
    return read_dataset(spark, data_dir, "usage_events")


def read_exported_watermark(spark: SparkSession, data_dir: str) -> int:
    """Read the id watermark reached by previous ingests."""
    return get_high_water_mark(read_dataset(spark, data_dir, "ingest_control"))
