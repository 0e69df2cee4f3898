"""Data lake layout: table locations and partitioning."""

from collections.abc import Mapping
from dataclasses import astuple, dataclass, field, fields
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from smeltery.sources import files
from smeltery.sources.table import (
    PARTITION_COLUMN,
    PartitionedTable,
    RunTable,
    Table,
    key_partition,
)

Record = TypeVar("Record")

LAYERS = ("bronze", "silver", "gold", "logs", "control")

BRONZE = "bronze/customers"
CHANGE_FEED = "bronze/customer_feed"
USAGE = "bronze/usage_events"
COUNTRIES = "bronze/countries"
LANDED = "bronze/landed_customers"
BAD_LINES = "bronze/bad_lines"

SILVER = "silver/customers"
BAD_RECORDS = "silver/bad_records"
CONSTRAINT_FAILURES = "silver/constraint_failures"
REPAIRED = "silver/repaired_records"
FEED_LATEST = "silver/customers_feed_winners"
NET_CHANGES = "silver/customers_changes"
HISTORY = "silver/customer_history"
HISTORY_STATES = "silver/customer_states"
PUBLISHED_LOADS = "silver/published_loads"
HELD_LOADS = "silver/held_loads"
EVENTS = "silver/distinct_events"
LATE_EVENTS = "silver/late_events"
SESSIONS = "silver/usage_sessions"

GOLD = "gold/customers_summary"
MOVEMENTS = "logs/customers_movements"
ACTIVITY_SKETCHES = "gold/activity_sketches"
DAILY_USAGE = "gold/daily_usage"
ROLLING_USAGE = "gold/rolling_usage"
PURGED_USAGE = "gold/purged_usage"

VIOLATIONS = "logs/dq_violations"
LOAD_VERDICTS = "logs/load_verdicts"
FEED_QUALITY = "logs/feed_quality"

SILVER_PROGRESS = "control/customers_silver_progress"
SESSION_PROGRESS = "control/session_progress"
PURGED_EVENT_IDS = "control/purged_event_ids"
CHECKPOINTS = "control/checkpoints"

# Tables that receive row-level updates, mapped to their range partition key.
_RANGE_PARTITION_KEYS = {
    SILVER: "id",
    FEED_LATEST: "id",
    HISTORY: "id",
    HISTORY_STATES: "id",
    SESSIONS: "customer_id",
}
_DATE_PARTITIONED_TABLES = (PUBLISHED_LOADS, HELD_LOADS)
# Running totals, stored with the number of the last run they include.
_RUNNING_TOTAL_TABLES = (DAILY_USAGE, ROLLING_USAGE, PURGED_USAGE)
_FULL_REFRESH_TABLES = (CONSTRAINT_FAILURES, LOAD_VERDICTS, FEED_QUALITY)

_PYTHON_TO_SPARK_TYPES = {int: LongType(), bool: BooleanType(), str: StringType()}


def bronze_table_name(source_name: str) -> str:
    """Return the name of the bronze table for a source's ingested rows."""
    return f"bronze/{source_name}"


def control_of(source_name: str) -> str:
    """Return the name of the control table for a source's high-water marks."""
    return f"control/{source_name}_ingest_control"


def time_control_of(source_name: str) -> str:
    """Return the name of the control table for a source's update-time high-water marks."""
    return f"control/{source_name}_time_control"


def audit_log_of(source_name: str) -> str:
    """Return the name of a source's audit log table, which has one row per ingested chunk."""
    return f"logs/{source_name}_ingest_logs"


@dataclass(frozen=True)
class Lake:
    """A catalog of tables under one root, named ``<layer>/<table>``.

    The root is any URI that Spark can write to. A bare ``s3a://`` uses one bucket per layer. The
    format and its ``options`` are passed to Spark. ``inherited`` maps tables to external read-only
    files holding their initial rows, so jobs can be tested on exported tables without copying them.
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    inherited: Mapping[str, str] = field(default_factory=dict)

    def __getitem__(self, name: str) -> Table:
        table_args = self._place(name)
        if name in _RANGE_PARTITION_KEYS:
            return self.ranged(name, _RANGE_PARTITION_KEYS[name])
        if name in _DATE_PARTITIONED_TABLES:
            date_partition = F.coalesce(F.col("load_date").cast("string"), F.lit("0"))
            return PartitionedTable(*table_args, date_partition)
        if _is_full_refresh(name):
            return Table(*table_args)
        if name.startswith("silver/") and files.glob_exists(
            self.spark, f"{table_args[1]}/{PARTITION_COLUMN}=*"
        ):
            return PartitionedTable(*table_args)
        compacted_runs = Table(
            *self._place(f"control/{name.replace('/', '_')}_folded_runs")
        )
        return RunTable(*table_args, compacted_runs, self.inherited.get(name))

    def ranged(self, name: str, key: str) -> PartitionedTable:
        """Return a table range-partitioned by ``key``, or hash-partitioned for non-integer keys."""
        return PartitionedTable(*self._place(name), key_partition(key))

    def table_names(self) -> list[str]:
        """List the names of existing tables, layer by layer."""
        folders = [
            f"{layer}/{name}"
            for layer in LAYERS
            for name in files.list_visible_names(
                self.spark, files.join_uri(self.root, layer)
            )
        ]
        names = dict.fromkeys([*self.inherited, *folders])
        return [name for name in names if name != CHECKPOINTS and self[name].exists()]

    def read_record(self, name: str, record_type: type[Record]) -> Record:
        """Read a single-row control table as a dataclass, with defaults if the table is missing."""
        if not self[name].exists():
            return record_type()
        return record_type(
            *self[name].read_or_empty(_schema_from_dataclass(record_type)).collect()[0]
        )

    def write_record(self, name: str, record: object) -> None:
        """Overwrite a control table with a single row built from a dataclass."""
        self[name].replace(
            files.create_literal_df(
                self.spark, [astuple(record)], _schema_from_dataclass(record)
            )
        )

    def checkpoint_uri(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this lake."""
        return files.join_uri(self.root, f"{CHECKPOINTS}/{stream_name}")

    def register_views(self) -> None:
        """Register each table's current contents as a temp view such as ``silver_customers``."""
        for name in self.table_names():
            self._register_view(name)

    def sql(self, query: str) -> DataFrame:
        """Run SQL against the ``register_views`` views, registering only those it mentions."""
        for name in self.table_names():
            if _view_name(name).lower() in query.lower():
                self._register_view(name)
        return self.spark.sql(query)

    def _register_view(self, name: str) -> None:
        self[name].read().createOrReplaceTempView(f"`{_view_name(name)}`")

    def _place(self, name: str) -> tuple:
        return (
            self.spark,
            files.join_uri(self.root, name),
            self.file_format,
            self.options,
        )


def _is_full_refresh(name: str) -> bool:
    if name.startswith("control/"):
        return name.endswith(("_progress", "_folded_runs"))
    return name in _FULL_REFRESH_TABLES or (
        name.startswith("gold/") and name not in _RUNNING_TOTAL_TABLES
    )


def _schema_from_dataclass(record: object) -> StructType:
    return StructType(
        [StructField(f.name, _PYTHON_TO_SPARK_TYPES[f.type]) for f in fields(record)]
    )


def _view_name(table_name: str) -> str:
    return table_name.replace("/", "_")
