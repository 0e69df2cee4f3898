"""Queries that load sign-ups into the operational customer table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.customers import CUSTOMER_SCHEMA
from smeltery.functions.time import timestamp_literal
from smeltery.jobs.loading import load_signups
from smeltery.operators.conform import conform_to_schema
from smeltery.operators.inserts import insert_outcomes
from smeltery.plans import inputs
from smeltery.plans.steps import NUMBERED_REQUESTS_SQL, SOURCE_SQL
from smeltery.sources.files import read_dataset
from smeltery.sources.generator import generate_signups


def generate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many synthetic sign-ups as there are pending sign-up requests."""
    return generate_signups(
        spark, _read_signup_requests(spark, data_dir).count(), seed=42
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sign-up by email as insertable, already in the source or a repeat request."""
    requests_df = _read_signup_requests(spark, data_dir).select("request_no", "email")
    return insert_outcomes(
        requests_df, inputs.source_rows(spark, data_dir), "email", "request_no"
    )


INSERT_OUTCOMES_SQL = """
    SELECT request_no, email, CASE
        WHEN email IS NULL THEN 'inserted'
        WHEN email IN (SELECT email FROM source_customers) THEN 'exists'
        WHEN request_no > min(request_no) OVER (PARTITION BY email) THEN 'repeat'
        ELSE 'inserted' END AS outcome
    FROM signup_requests"""


def source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending sign-ups and return the updated customer table."""
    target_table = inputs.create_lake_with_datasets(
        spark, data_dir, "source_customers"
    )[inputs.SOURCE]
    load_signups(_read_signup_requests(spark, data_dir), target_table, inputs.FIXED_NOW)
    return target_table.read()


LOADED_SOURCE_SQL = f"""
    {SOURCE_SQL} UNION ALL
    SELECT id, name, numbered.email, country, TIMESTAMP '2025-07-01'
    FROM ({NUMBERED_REQUESTS_SQL}) numbered JOIN ({INSERT_OUTCOMES_SQL}) USING (request_no)
    WHERE outcome = 'inserted'"""


def column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union legacy and current customers, defaulting ``updated_at`` for legacy rows only."""

    def read_and_conform(origin: str) -> DataFrame:
        customers_df = read_dataset(spark, data_dir, f"{origin}_customers")
        conformed_df = conform_to_schema(
            customers_df,
            CUSTOMER_SCHEMA,
            {"updated_at": timestamp_literal(inputs.FIXED_NOW)},
        )
        return conformed_df.select(F.lit(origin).alias("origin"), "*")

    return read_and_conform("legacy").unionByName(read_and_conform("source"))


CONFORMED_CUSTOMERS_SQL = """
    SELECT 'legacy' AS origin, *, TIMESTAMP '2025-07-01' AS updated_at FROM legacy_customers
    UNION ALL SELECT 'source', * FROM source_customers"""


def _read_signup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "signup_requests")
