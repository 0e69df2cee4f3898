"""Streaming jobs that keep the customer layers up to date. Late rows are never dropped.

These jobs store customer state in lake tables rather than checkpoints, so it is covered by erasure
requests.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from smeltery import customers
from smeltery.jobs.history import merge_feed_into_history
from smeltery.jobs.refresh import process_pending_runs
from smeltery.jobs.silver import apply_changes
from smeltery.refinement import Refinement
from smeltery.sources.lake import CHANGE_FEED, FEED_QUALITY, SILVER, Lake
from smeltery.streaming.inbox import Inbox

_NULL_COUNT_COLUMNS = {
    "null_names": "name",
    "null_emails": "email",
    "null_countries": "country",
}


def ingest_files(
    lake: Lake,
    inbox: Inbox,
    table: str = CHANGE_FEED,
    schema: StructType = customers.CHANGE_SCHEMA,
) -> StreamingQuery:
    """Append all rows from incoming files to a bronze table, unchanged and exactly once.

    Each micro-batch becomes one run of the table. Spark's file sink gives the same guarantee, but
    its metadata log would prevent the table from being compacted or purged.
    """
    checkpoint = lake.checkpoint_uri(f"ingest_{table.replace('/', '_')}")
    return inbox.start(inbox.read(lake.spark, schema), checkpoint, lake[table].append)


def keep_silver_current(lake: Lake, inbox: Inbox) -> StreamingQuery:
    """Apply a CDC stream to silver, handling late, duplicate and out-of-order changes."""
    if not lake[SILVER].exists():
        lake[SILVER].declare(customers.CUSTOMER_SCHEMA)
    changes_df = inbox.read(
        lake.spark, customers.build_change_schema(lake[SILVER].schema())
    )

    def merge_batch(batch_df: DataFrame, _batch_name: str) -> None:
        apply_changes(lake, batch_df)

    return inbox.start(changes_df, lake.checkpoint_uri("silver"), merge_batch)


def keep_history_current(lake: Lake, inbox: Inbox) -> StreamingQuery:
    """Apply a CDC stream to the history table, splitting, merging or deleting validity intervals."""

    def merge_batch(batch_df: DataFrame, _batch_name: str) -> None:
        merge_feed_into_history(lake, batch_df)

    changes_df = inbox.read(lake.spark, customers.CHANGE_SCHEMA)
    return inbox.start(changes_df, lake.checkpoint_uri("history"), merge_batch)


def keep_layers_current(
    lake: Lake,
    inbox: Inbox,
    table: Refinement = customers.CUSTOMERS,
    schema: StructType = customers.CUSTOMER_SCHEMA,
) -> StreamingQuery:
    """Append incoming rows to bronze and propagate each batch to quarantine, silver and gold."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        lake[table.bronze].append(batch_df, batch_name)
        process_pending_runs(lake, table)

    checkpoint = lake.checkpoint_uri(f"layers_{table.name}")
    return inbox.start(inbox.read(lake.spark, schema), checkpoint, process_batch)


def monitor_feed_quality(
    lake: Lake, inbox: Inbox, window: str = "1 hour"
) -> StreamingQuery:
    """Compute row and null counts for delivered inserts and updates per arrival-time window.

    The state and the table hold one row per window, so they grow with time, not data volume.
    """
    counts_df = (
        inbox.read(lake.spark, customers.CHANGE_SCHEMA)
        .where(~customers.is_deletion())
        .groupBy(F.window("arrived_at", window)["start"].alias("window_start"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(F.isnull(column)).alias(name)
                for name, column in _NULL_COUNT_COLUMNS.items()
            ),
        )
    )

    def write_metrics(metrics_df: DataFrame, _batch_name: str) -> None:
        lake[FEED_QUALITY].replace(metrics_df)

    return inbox.start(
        counts_df, lake.checkpoint_uri("feed_quality"), write_metrics, "complete"
    )
