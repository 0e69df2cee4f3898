"""Queries that validate, profile, conform and repair customer records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery import customers
from smeltery.jobs import quality as jobs
from smeltery.operators.conform import apply_null_policy
from smeltery.operators.profile import profile_columns
from smeltery.operators.quality import find_key_violations
from smeltery.plans import inputs
from smeltery.plans.inputs import CUSTOMER_COLUMNS_SQL, DISTINCT_EVENTS_SQL
from smeltery.reports.quality import find_unmatched_keys
from smeltery.sources import lake as tables
from smeltery.sources.files import read_dataset


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bronze rows with a null email and return the bad-records table."""
    lake = inputs.create_empty_lake(spark)
    jobs.rebuild_quarantine(lake, inputs.bronze_rows(spark, data_dir))
    return lake[tables.BAD_RECORDS].read()


def check_row_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze rows that violate the source's not-null or length constraints, with reasons."""
    lake = inputs.create_empty_lake(spark)
    bronze = inputs.bronze_rows(spark, data_dir)
    jobs.quarantine_with_reasons(lake, bronze, customers.SOURCE_CONSTRAINTS)
    return lake[tables.CONSTRAINT_FAILURES].read()


CONSTRAINT_FAILURES_SQL = f"""
    SELECT {CUSTOMER_COLUMNS_SQL}, concat_ws(',',
        CASE WHEN length(country) > 10 THEN 'long_country' END,
        CASE WHEN length(email) > 100 THEN 'long_email' END,
        CASE WHEN length(name) > 100 THEN 'long_name' END,
        CASE WHEN country IS NULL THEN 'null_country' END,
        CASE WHEN email IS NULL THEN 'null_email' END,
        CASE WHEN id IS NULL THEN 'null_id' END,
        CASE WHEN name IS NULL THEN 'null_name' END) AS failed_checks
    FROM bronze_customers WHERE failed_checks <> ''"""


def dq_violation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate bronze against the source's constraints and return the violation log."""
    lake = inputs.create_empty_lake(spark)
    jobs.log_violations(
        lake, inputs.bronze_rows(spark, data_dir), customers.SOURCE_CONSTRAINTS
    )
    violations = lake[tables.VIOLATIONS].read_or_empty(jobs.VIOLATION_SCHEMA)
    return violations.toDF("check_name", "violations")


VIOLATION_COUNTS_SQL = f"""
    SELECT check_name, count(*) AS violations
    FROM (SELECT unnest(split(failed_checks, ',')) AS check_name FROM ({CONSTRAINT_FAILURES_SQL}))
    GROUP BY check_name"""


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids and emails in bronze, and whether their rows are identical or differ."""
    return find_key_violations(
        inputs.bronze_rows(spark, data_dir), "id", unique=["email"]
    )


KEY_VIOLATIONS_SQL = f"""
    SELECT 'id' AS key_name, id::VARCHAR AS key_value, count(*) AS row_count,
        count(DISTINCT ({CUSTOMER_COLUMNS_SQL})) AS distinct_rows
    FROM bronze_customers GROUP BY id HAVING count(*) > 1 OR id IS NULL
    UNION ALL SELECT 'email', email, count(*), count(DISTINCT ({CUSTOMER_COLUMNS_SQL}))
    FROM bronze_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1"""


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity of customer ids in usage events and country codes in bronze."""
    events = inputs.read_usage_events(spark, data_dir)
    bronze = inputs.bronze_rows(spark, data_dir)
    return find_unmatched_keys(
        events, bronze, read_dataset(spark, data_dir, "countries")
    )


UNMATCHED_KEYS_SQL = f"""
    SELECT 'unknown_customer' AS check_name, customer_id::VARCHAR AS missing_value,
        count(*) AS row_count
    FROM ({DISTINCT_EVENTS_SQL}) ANTI JOIN bronze_customers ON id = customer_id
    WHERE customer_id IS NOT NULL GROUP BY customer_id
    UNION ALL SELECT 'unknown_country', country, count(*)
    FROM bronze_customers ANTI JOIN countries USING (country)
    WHERE country IS NOT NULL GROUP BY country"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze column for nulls, blanks, distinct values, skew and string lengths."""
    return profile_columns(inputs.bronze_rows(spark, data_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(rf"""
    SELECT '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
        (SELECT coalesce(max(n), 0)
         FROM (SELECT count({column}) AS n FROM bronze_customers GROUP BY {column})) AS top_count,
        CASE WHEN {column in customers.ATTRIBUTE_COLUMNS}
            THEN count(*) FILTER (regexp_full_match(text, '[ \t\r\n]*')) END AS blank_count,
        min(length(text)) AS min_length, max(length(text)) AS max_length
    FROM (SELECT *, CASE WHEN {column in customers.ATTRIBUTE_COLUMNS} THEN {column}::VARCHAR END AS text
          FROM bronze_customers)""" for column in customers.CUSTOMER_SCHEMA.names)


def handle_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop bronze rows with a null id or email; fill null names and countries with 'unknown'."""
    fill_values = {"name": "unknown", "country": "unknown"}
    return apply_null_policy(
        inputs.bronze_rows(spark, data_dir), ["id", "email"], fill_values
    )


NULL_POLICY_SQL = """
    SELECT id, coalesce(name, 'unknown') AS name, email, coalesce(country, 'unknown') AS country,
        updated_at
    FROM bronze_customers WHERE id IS NOT NULL AND email IS NOT NULL"""


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the free-text columns in bronze so that equivalent values compare equal."""
    return customers.normalized(inputs.bronze_rows(spark, data_dir))


NORMALIZED_BRONZE_SQL = """
    SELECT id,
        nullif(regexp_replace(trim(name, white), '[' || white || ']+', ' ', 'g'), '') AS name,
        nullif(translate(trim(email, white), upper(letters), letters), '') AS email,
        nullif(translate(trim(country, white), letters, upper(letters)), '') AS country,
        updated_at
    FROM (SELECT *, ' ' || chr(9) || chr(13) || chr(10) || chr(160) AS white,
              'abcdefghijklmnopqrstuvwxyz' AS letters
          FROM bronze_customers)"""


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill emails and return each distinct quarantined row with its repair source or 'none'."""
    lake = inputs.create_lake_with_datasets(spark, data_dir, "bronze_customers")
    jobs.rebuild_quarantine(lake, lake[tables.BRONZE].read())
    jobs.repair_missing_emails(lake, inputs.source_rows(spark, data_dir))
    unrepaired = (
        lake[tables.BAD_RECORDS].read().withColumn("repaired_from", F.lit("none"))
    )
    return lake[tables.REPAIRED].read().unionByName(unrepaired)


REPAIRED_EMAILS_SQL = """
    WITH options AS (
        SELECT bad.*, source.email AS current_email,
            (SELECT old.email FROM bronze_customers old
             WHERE old.id = bad.id AND old.email IS NOT NULL AND old.updated_at <= bad.updated_at
             ORDER BY old.updated_at DESC, old.email DESC LIMIT 1) AS earlier_email
        FROM (SELECT DISTINCT * FROM bronze_customers WHERE email IS NULL) bad
        LEFT JOIN source_customers source ON source.id = bad.id)
    SELECT id, name, coalesce(earlier_email, current_email) AS email, country, updated_at,
        CASE WHEN earlier_email IS NOT NULL THEN 'history'
            WHEN current_email IS NOT NULL THEN 'source' ELSE 'none' END AS repaired_from
    FROM options"""


def dq_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate result and published row count for each daily change feed load."""
    lake = inputs.create_empty_lake(spark)
    gate_results = jobs.publish_with_quality_gate(
        lake, inputs.read_change_feed(spark, data_dir)
    )
    published_counts = lake[tables.PUBLISHED_LOADS].read().groupBy("load_date").count()
    return gate_results.join(published_counts, "load_date", "left").select(
        *gate_results.columns, F.coalesce("count", F.lit(0)).alias("published_rows")
    )


LOAD_VERDICTS_SQL = """
    SELECT arrived_at::DATE AS load_date, count(*) AS row_count,
        count(*) - count(email) AS null_emails, null_emails * 10 <= row_count AS passed,
        CASE WHEN passed THEN row_count ELSE 0 END AS published_rows
    FROM (SELECT DISTINCT * FROM customer_feed WHERE op <> 'D') GROUP BY load_date"""
