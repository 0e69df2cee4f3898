"""Individual steps of the layer jobs, as standalone queries for debugging and benchmarking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.customers import CUSTOMER_SCHEMA, EMAIL_REQUIRED
from smeltery.functions.time import format_iso_timestamp, parse_timestamp
from smeltery.jobs.bronze import (
    CHUNK_ROWS,
    CONTROL_SCHEMA,
    build_control_row,
    stored_mark,
)
from smeltery.operators.aggregates import get_max_value
from smeltery.operators.inserts import with_serial_ids
from smeltery.operators.quality import (
    fails_any_rule,
    failure_count_exprs,
    not_null_rule,
)
from smeltery.operators.ranges import get_next_chunk, rows_above
from smeltery.plans import inputs
from smeltery.plans.inputs import CUSTOMER_COLUMNS_SQL, WATERMARK_SQL, SILVER_SQL
from smeltery.reports import countries
from smeltery.sources import files
from smeltery.sources.files import read_dataset
from smeltery.sources.lake import BRONZE, control_of
from smeltery.sources.table import Table


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a lake table by URI."""
    return Table(spark, files.dataset_uri(data_dir, "bronze_customers")).read()


BRONZE_SQL = f"SELECT {CUSTOMER_COLUMNS_SQL} FROM bronze_customers"


def append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all source rows to bronze and return the result."""
    bronze = inputs.create_lake_with_datasets(spark, data_dir, "bronze_customers")[
        BRONZE
    ]
    bronze.append(inputs.source_rows(spark, data_dir))
    return bronze.read()


SOURCE_SQL = f"SELECT {CUSTOMER_COLUMNS_SQL} FROM source_customers"
BRONZE_AND_SOURCE_SQL = f"{BRONZE_SQL} UNION ALL {SOURCE_SQL}"


def overwrite_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite bronze with a full snapshot of the source and return the result."""
    bronze = inputs.create_lake_with_datasets(spark, data_dir, "bronze_customers")[
        BRONZE
    ]
    bronze.replace(inputs.source_rows(spark, data_dir))
    return bronze.read()


def literal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the watermark and the pending source row count to a one-row table and read it back."""
    watermark = inputs.read_exported_watermark(spark, data_dir)
    pending_count = inputs.get_customer_source(spark, data_dir).read(watermark).count()
    schema = StructType().add("last_offset", "long").add("pending_rows", "long")
    return inputs.write_and_read_back(
        "logs/backlog",
        files.create_literal_df(spark, [(watermark, pending_count)], schema),
    )


BACKLOG_SQL = f"""
    SELECT {WATERMARK_SQL} AS last_offset, count(*) AS pending_rows
    FROM source_customers WHERE id > {WATERMARK_SQL}"""


def filter_above_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows above the watermark, which the next ingest would load."""
    watermark = inputs.read_exported_watermark(spark, data_dir)
    return rows_above(inputs.source_rows(spark, data_dir), "id", watermark)


PENDING_ROWS_SQL = f"{SOURCE_SQL} WHERE id > {WATERMARK_SQL}"


def is_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ``drained`` flag that is true if the source has no rows above the watermark."""
    return (
        filter_above_offset(spark, data_dir)
        .limit(1)
        .agg((F.count("*") == 0).alias("drained"))
    )


DRAINED_SQL = f"SELECT NOT EXISTS ({PENDING_ROWS_SQL}) AS drained"


def filter_is_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze rows with a null email. Empty strings do not count as null."""
    return inputs.bronze_rows(spark, data_dir).where(fails_any_rule(EMAIL_REQUIRED))


NULL_EMAIL_ROWS_SQL = f"{BRONZE_SQL} WHERE email IS NULL"


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insert events from the change feed."""
    return inputs.read_change_feed(spark, data_dir).where(F.col("op") == "I")


FEED_INSERTS_SQL = "SELECT * FROM customer_feed WHERE op = 'I'"


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove PII from the source with a projection that drops, renames and derives columns."""
    return inputs.source_rows(spark, data_dir).select(
        F.col("id").alias("customer_id"),
        "country",
        F.col("email").isNotNull().alias("has_email"),
    )


DEIDENTIFIED_SOURCE_SQL = """
    SELECT id AS customer_id, country, email IS NOT NULL AS has_email FROM source_customers"""


def max_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum source id, which a complete ingest would store as its watermark."""
    return inputs.source_rows(spark, data_dir).agg(F.max("id").alias("max_id"))


MAX_ID_SQL = "SELECT max(id) AS max_id FROM source_customers"


def null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each bronze column in a single pass."""
    rules = [not_null_rule(column) for column in CUSTOMER_SCHEMA.names]
    return inputs.bronze_rows(spark, data_dir).agg(*failure_count_exprs(rules))


NULL_COUNTS_SQL = """
    SELECT count(*) - count(id) AS null_id, count(*) - count(name) AS null_name,
        count(*) - count(email) AS null_email, count(*) - count(country) AS null_country,
        count(*) - count(updated_at) AS null_updated_at
    FROM bronze_customers"""


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze to the latest row per customer, without writing the result."""
    return inputs.silver_rows(spark, data_dir)


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per country using each customer's latest row, without writing the result."""
    return countries.customers_by_country(inputs.silver_rows(spark, data_dir))


CUSTOMERS_BY_COUNTRY_SQL = (
    f"SELECT country, count(*) AS customers FROM ({SILVER_SQL}) GROUP BY 1"
)


def assign_serial_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential ids to the sign-up requests, continuing the source's id sequence."""
    last_id = max(get_max_value(inputs.source_rows(spark, data_dir), "id", 0), 0)
    requests = read_dataset(spark, data_dir, "signup_requests")
    return with_serial_ids(requests, "request_no", last_id, "id")


NUMBERED_REQUESTS_SQL = """
    SELECT *, (SELECT greatest(max(id), 0) FROM source_customers)
        + row_number() OVER (ORDER BY request_no) AS id
    FROM signup_requests"""


def top_one_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control row with the highest offset, avoiding a full sort."""
    return (
        read_dataset(spark, data_dir, "ingest_control")
        .orderBy(F.desc("last_offset"))
        .limit(1)
    )


LATEST_CONTROL_ROW_SQL = (
    "SELECT last_offset FROM ingest_control ORDER BY 1 DESC LIMIT 1"
)


def first_n_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first chunk of an initial load: the source rows with the lowest positive ids."""
    return get_next_chunk(inputs.source_rows(spark, data_dir), "id", 0, CHUNK_ROWS)


FIRST_CHUNK_SQL = f"{SOURCE_SQL} WHERE id > 0 ORDER BY id LIMIT {CHUNK_ROWS}"


def iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format audit log timestamps as ISO 8601 with microseconds; invalid values become null."""
    audit_log = read_dataset(spark, data_dir, "ingest_logs")
    return audit_log.withColumn(
        "ts", format_iso_timestamp(parse_timestamp(F.col("ts"), separators="T"))
    )


LOG_TIME_SQL = r"""
    CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
    THEN try_cast(ts AS TIMESTAMP) END"""
NORMALIZED_LOG_TIMES_SQL = f"""
    SELECT strftime({LOG_TIME_SQL}, '%Y-%m-%dT%H:%M:%S.%f') AS ts,
        start_offset, end_offset, row_count
    FROM ingest_logs"""


def cast_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's line count and max line number, cast from int to long as a log offset."""
    lines_by_order = read_dataset(spark, data_dir, "lineitem").groupBy("l_orderkey")
    max_line_number = F.max("l_linenumber").cast("long")
    return lines_by_order.agg(
        max_line_number.alias("end_offset"), F.count("*").alias("row_count")
    )


LINE_OFFSETS_SQL = """
    SELECT l_orderkey, max(l_linenumber)::BIGINT AS end_offset, count(*) AS row_count
    FROM lineitem GROUP BY l_orderkey"""


def read_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest stored offset, or 0 before the first ingest."""
    lake = inputs.create_lake_with_datasets(spark, data_dir, "ingest_control")
    watermark = stored_mark(lake, inputs.get_customer_source(spark, data_dir))
    return files.create_literal_df(spark, [(watermark,)], CONTROL_SCHEMA)


STORED_WATERMARK_SQL = f"SELECT {WATERMARK_SQL} AS last_offset"


def advance_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a watermark covering the pending source rows and return the control table."""
    control_table = inputs.create_lake_with_datasets(spark, data_dir, "ingest_control")[
        control_of("customers")
    ]
    watermark = inputs.read_exported_watermark(spark, data_dir)
    control_table.append(
        build_control_row(
            inputs.get_customer_source(spark, data_dir).read(watermark), "id", watermark
        )
    )
    return control_table.read()


ADVANCED_CONTROL_SQL = f"""
    SELECT last_offset FROM ingest_control
    UNION ALL SELECT greatest(max(id), {WATERMARK_SQL}) FROM source_customers"""
