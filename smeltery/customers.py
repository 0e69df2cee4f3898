"""Customer schemas, data quality rules and deduplication logic shared by the jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.functions.text import (
    ascii_lower,
    ascii_upper,
    collapse_whitespace,
    trim_to_null,
)
from smeltery.operators.quality import max_length, not_null_rule
from smeltery.operators.versions import latest_per_key
from smeltery.refinement import Refinement
from smeltery.sources.jdbc import TableRules


def build_change_schema(row_schema: StructType) -> StructType:
    """Build the change feed (CDC) schema for rows with the given schema."""
    cdc_fields = StructType().add("change_id", "long").add("op", "string")
    return StructType([*cdc_fields, *row_schema]).add("arrived_at", "timestamp_ntz")


CUSTOMER_SCHEMA = (
    StructType()
    .add("id", "long")
    .add("name", "string")
    .add("email", "string")
    .add("country", "string")
    .add("updated_at", "timestamp_ntz")
)
CHANGE_SCHEMA = build_change_schema(CUSTOMER_SCHEMA)
EVENT_SCHEMA = (
    StructType()
    .add("event_id", "long")
    .add("customer_id", "long")
    .add("event_type", "string")
    .add("amount_cents", "integer")
    .add("occurred_at", "timestamp_ntz")
    .add("arrived_at", "timestamp_ntz")
)

KEY_COLUMNS = ("id",)
ATTRIBUTE_COLUMNS = ("name", "email", "country")
# Break timestamp ties on the attribute values so that rebuilds are deterministic.
TIE_BREAK_COLUMNS = ("email", "name", "country")
VERSION_ORDER = ("updated_at", *TIE_BREAK_COLUMNS)

# Maximum column lengths in the operational table, in code points.
TEXT_LIMITS = {"name": 100, "email": 100, "country": 10}
OPERATIONAL_RULES = TableRules(
    "id",
    is_serial=True,
    required=ATTRIBUTE_COLUMNS,
    unique="email",
    insert_time="updated_at",
)

EMAIL_REQUIRED = (not_null_rule("email"),)
ID_AND_EMAIL_REQUIRED = (not_null_rule("id"), not_null_rule("email"))
SOURCE_CONSTRAINTS = (
    *(not_null_rule(column) for column in (*KEY_COLUMNS, *ATTRIBUTE_COLUMNS)),
    *(max_length(column, limit) for column, limit in TEXT_LIMITS.items()),
)


def get_latest_customers(versions_df: DataFrame) -> DataFrame:
    """Return the latest record per id, as stored in silver. Null ids are treated as one key."""
    return latest_per_key(versions_df, KEY_COLUMNS, VERSION_ORDER)


def normalized(rows: DataFrame) -> DataFrame:
    """Collapse name whitespace, lowercase emails, uppercase countries and trim each to null."""
    return rows.withColumns(
        {
            "name": trim_to_null(collapse_whitespace(F.col("name"))),
            "email": trim_to_null(ascii_lower(F.col("email"))),
            "country": trim_to_null(ascii_upper(F.col("country"))),
        }
    )


CUSTOMERS = Refinement(
    "customers",
    KEY_COLUMNS,
    VERSION_ORDER,
    EMAIL_REQUIRED,
    ["country"],
    "customers",
    normalize=normalized,
)


def is_deletion() -> Column:
    """Return a predicate that matches delete operations in the change feed."""
    return F.col("op").eqNullSafe("D")


def distinct_events(events_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate redelivered usage events and return the given columns."""
    return events_df.select("event_id", *columns).distinct().drop("event_id")


def billed_cents() -> Column:
    """Return a usage event's billed amount in cents, treating null as 0."""
    return F.coalesce(F.col("amount_cents").cast("long"), F.lit(0))
