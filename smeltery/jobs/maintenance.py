"""Table maintenance jobs: compaction and erasure of deleted customers."""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.customers import is_deletion
from smeltery.jobs.bronze import require_finished_ingest
from smeltery.jobs.gold import rebuild_gold
from smeltery.jobs.silver import resume_pending_merge
from smeltery.operators.changes import DELETED_COLUMN
from smeltery.operators.joins import join_sized_lookup
from smeltery.session import run_concurrently, choose_task_count
from smeltery.sources import lake as tables
from smeltery.sources.lake import Lake
from smeltery.sources.scratch import Steps
from smeltery.sources.table import RUN_COLUMN, Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 512 * 2**20

# Maps each table with customer-level rows to its customer id column.
CUSTOMER_ID_COLUMNS = {
    tables.BRONZE: "id",
    tables.CHANGE_FEED: "id",
    tables.USAGE: "customer_id",
    tables.LANDED: "id",
    tables.SILVER: "id",
    tables.BAD_RECORDS: "id",
    tables.CONSTRAINT_FAILURES: "id",
    tables.REPAIRED: "id",
    tables.FEED_LATEST: "id",
    tables.NET_CHANGES: "id",
    tables.HISTORY: "id",
    tables.HISTORY_STATES: "id",
    tables.PUBLISHED_LOADS: "id",
    tables.HELD_LOADS: "id",
    tables.EVENTS: "customer_id",
    tables.LATE_EVENTS: "customer_id",
    tables.SESSIONS: "customer_id",
    "gold/customers_enriched": "id",
    "gold/top_customers": "id",
    "gold/attributed_events": "customer_id",
}


@dataclass(frozen=True)
class CompactionReport:
    """File and row counts of a table before and after compaction."""

    files_before: int
    files_after: int
    rows_before: int
    rows_after: int


@dataclass(frozen=True)
class ErasureReport:
    """Row counts from erasing customers from one table."""

    rows_before: int
    rows_erased: int
    rows_after: int


def compact_bronze(
    lake: Lake, source_name: str = "customers", key: str = "id"
) -> CompactionReport:
    """Deduplicate and compact a bronze table, sorting each file by key.

    Each row keeps its earliest run number, so earlier snapshots and silver's progress are
    unaffected. The old files stay readable until the new ones are complete.
    """
    require_finished_ingest(lake, tables.bronze_table_name(source_name))

    def deduplicate_and_sort(df: DataFrame, file_count: int) -> DataFrame:
        deduplicated_df = df.groupBy(*df.drop(RUN_COLUMN).columns).agg(
            F.min(RUN_COLUMN).alias(RUN_COLUMN)
        )
        return deduplicated_df.coalesce(file_count).sortWithinPartitions(key)

    return _compact_table(
        lake[tables.bronze_table_name(source_name)], deduplicate_and_sort
    )


def compact_files(lake: Lake, table_name: str) -> CompactionReport:
    """Compact the files of any table, keeping every row."""
    require_finished_ingest(lake, table_name)
    return _compact_table(
        lake[table_name], lambda df, file_count: df.coalesce(file_count)
    )


def erase_deleted_customers(lake: Lake, feed_df: DataFrame) -> dict[str, ErasureReport]:
    """Erase all rows of customers whose latest change in the feed is a delete, and rebuild gold.

    All ``CUSTOMER_ID_COLUMNS`` tables are rewritten and their previous copies cleared. A merged
    delete is retained as a tombstone (id and timestamp), so a late change cannot restore the
    customer. Inherited files are not modified, nor are quarantined export lines, which have no id.
    """
    table_names = [name for name in CUSTOMER_ID_COLUMNS if lake[name].exists()]
    require_finished_ingest(lake, *table_names)
    resume_pending_merge(lake)
    latest_changes_df = feed_df.groupBy("id").agg(
        F.max_by(is_deletion(), "change_id").alias("deleted")
    )
    non_feed_names = [name for name in table_names if name != tables.CHANGE_FEED]

    with Steps(lake.spark) as steps:
        ids_with_count = steps.store_counted(
            latest_changes_df.where("deleted").select("id")
        )
        results = run_concurrently(
            lake.spark,
            lambda name: _erase_from_table(lake, name, ids_with_count),
            non_feed_names,
        )
        reports = dict(zip(non_feed_names, results))
        if tables.SILVER in table_names:
            rebuild_gold(lake)
        # Erase from the stored feed last, since a rerun may need it to find the deleted ids.
        if tables.CHANGE_FEED in table_names:
            reports[tables.CHANGE_FEED] = _erase_from_table(
                lake, tables.CHANGE_FEED, ids_with_count
            )
    return reports


def _compact_table(
    table: Table, transform: Callable[[DataFrame, int], DataFrame]
) -> CompactionReport:
    """Rewrite a table with the result of ``transform(stored_df, file_count)``."""
    stored_df = table.read_stored()
    rows_before = table.count()
    files_before = len(stored_df.inputFiles())
    min_file_count = math.ceil(table.stored_bytes() / TARGET_FILE_BYTES)
    # Write small tables in parallel too, provided the file count is at least halved.
    file_count = max(
        min_file_count,
        min(choose_task_count(table.spark, rows_before), files_before // 2),
        1,
    )
    rows_written = table.rewrite(transform(stored_df, file_count))
    return CompactionReport(
        files_before, len(table.read().inputFiles()), rows_before, rows_written
    )


def _erase_from_table(
    lake: Lake, table_name: str, ids_with_count: tuple[DataFrame, int]
) -> ErasureReport:
    table = lake[table_name]
    id_col = CUSTOMER_ID_COLUMNS[table_name]
    if table_name in lake.inherited:
        log.warning(
            "%s no longer reads %s; its owner has to purge it",
            table_name,
            lake.inherited[table_name],
        )
    stored_df = table.read_stored()
    rows_before = table.count()
    is_tombstone = (
        F.col(DELETED_COLUMN) if table_name == tables.FEED_LATEST else F.lit(False)
    )
    retained_df = join_sized_lookup(
        stored_df.where(~is_tombstone),
        (ids_with_count[0].toDF(id_col), ids_with_count[1]),
        [id_col],
        "left_anti",
    )
    rows_erased = rows_before - table.rewrite(
        stored_df.where(is_tombstone).unionByName(retained_df)
    )
    table.clear_previous()
    return ErasureReport(rows_before, rows_erased, table.count())
