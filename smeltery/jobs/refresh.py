"""Orchestrate and roll back pipeline runs from a source through bronze, silver and gold."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.customers import CUSTOMERS
from smeltery.errors import LayerError
from smeltery.jobs import silver
from smeltery.jobs.bronze import IngestReport, ingest, require_finished_ingest
from smeltery.jobs.gold import GoldReport, sync_gold, rebuild_gold
from smeltery.jobs.history import rebuild_history
from smeltery.refinement import Refinement
from smeltery.retry import LAYER_RETRY, Result, RetryPolicy
from smeltery.session import run_concurrently
from smeltery.sources.lake import (
    BRONZE,
    HISTORY,
    Lake,
    audit_log_of,
    control_of,
    time_control_of,
)
from smeltery.sources.operational import SourceTable


@dataclass(frozen=True)
class RefreshReport:
    """Per-layer results of a refresh."""

    bronze: IngestReport
    silver: silver.SilverReport
    gold: GoldReport


def refresh(
    lake: Lake,
    source: SourceTable,
    table: Refinement | None = None,
    *,
    clock: datetime | None = None,
    retry: RetryPolicy = LAYER_RETRY,
) -> RefreshReport:
    """Ingest a source's new rows into bronze, then rebuild silver and gold.

    If ``table`` is omitted, the customer spec is used with the source's name, key and the rules
    from its last build. Layers share data only through stored tables. A failed layer is retried
    according to ``retry``; once retries are exhausted, ``LayerError`` is raised and downstream
    layers keep their last successful output.
    """
    table, check_name = _resolve_table_config(lake, source, table), uuid4().hex
    return RefreshReport(
        _run_layer("bronze", lambda: ingest(lake, source, clock=clock), retry),
        _run_layer(
            "silver",
            lambda: silver.rebuild_silver(lake, None, table, check_name),
            retry,
        ),
        _run_layer("gold", lambda: rebuild_gold(lake, table), retry),
    )


def refresh_all(
    lake: Lake, tables: Sequence[tuple[SourceTable, Refinement]], **options
) -> list[RefreshReport]:
    """Run ``refresh`` for multiple sources concurrently. Each source has its own tables."""
    if len({source.name for source, _ in tables}) < len(tables):
        raise ValueError("every source needs a name of its own")
    return run_concurrently(
        lake.spark,
        lambda source_and_spec: refresh(lake, *source_and_spec, **options),
        tables,
    )


def refresh_incrementally(
    lake: Lake,
    source: SourceTable,
    table: Refinement | None = None,
    *,
    clock: datetime | None = None,
    retry: RetryPolicy = LAYER_RETRY,
) -> IngestReport:
    """Produce the same silver, gold and quarantine as ``refresh``, using only new bronze rows."""
    table = _resolve_table_config(lake, source, table)
    ingest_report = _run_layer(
        "bronze", lambda: ingest(lake, source, clock=clock), retry
    )
    _run_layer("silver", lambda: silver.merge_bronze_into_silver(lake, table), retry)
    _run_layer("gold", lambda: sync_gold(lake, table), retry)
    return ingest_report


def process_pending_runs(lake: Lake, table: Refinement = CUSTOMERS) -> None:
    """Propagate unprocessed bronze runs to the quarantine, silver and gold tables."""
    silver.merge_bronze_into_silver(lake, table)
    sync_gold(lake, table)


def merge_feed(lake: Lake, feed_df: DataFrame, table: Refinement = CUSTOMERS) -> None:
    """Apply a change feed to silver, then sync gold."""
    silver.apply_changes(lake, feed_df, table)
    sync_gold(lake, table)


def rollback_run(lake: Lake, run: int, table: Refinement = CUSTOMERS) -> None:
    """Remove a faulty run from bronze, the audit log and watermarks, and rebuild downstream tables.

    If it was the latest run, the next ingest reloads its rows; otherwise a backfill is needed.
    Run 0 is the lake's initial data and is never removed. Watermarks are rolled back first, so a
    failure loses no rows.
    """
    require_finished_ingest(lake, table.bronze)
    metadata_names = [
        get_name(table.name) for get_name in (control_of, time_control_of, audit_log_of)
    ]
    affected_tables = [
        lake[name]
        for name in (*metadata_names, table.bronze)
        if run > 0 and lake[name].exists()
    ]
    affected_tables = [
        lake_table
        for lake_table in affected_tables
        if not lake_table.read_run(run).isEmpty()
    ]
    progress = (
        silver.mark_stale(lake, table)
        if affected_tables
        else silver.read_silver_progress(lake, table)
    )
    for lake_table in affected_tables:
        lake_table.remove_run(run)
    if affected_tables or progress.is_stale:
        if table.bronze == BRONZE and lake[HISTORY].exists():
            rebuild_history(lake)
        silver.rebuild_silver(
            lake, None, silver.with_last_build_config(table, progress), f"without-{run}"
        )
    if lake[table.silver].exists():
        sync_gold(lake, table)


def get_row_counts(lake: Lake, table: Refinement = CUSTOMERS) -> DataFrame:
    """Return the ``row_count`` of each table that a refresh writes, or 0 if it does not exist."""
    table_names = {
        "bronze": table.bronze,
        "ingest_logs": audit_log_of(table.name),
        "bad_records": table.bad_records,
        "silver": table.silver,
        "gold": table.gold,
    }
    count_dfs = [
        lake[name]
        .read_or_empty(StructType())
        .agg(F.lit(label).alias("table_name"), F.count("*").alias("row_count"))
        for label, name in table_names.items()
    ]
    return reduce(DataFrame.unionByName, count_dfs)


def _resolve_table_config(
    lake: Lake, source: SourceTable, table: Refinement | None
) -> Refinement:
    if table is None:
        table = replace(CUSTOMERS, name=source.name, keys=(source.key,))
        return silver.with_last_build_config(
            table, silver.read_silver_progress(lake, table)
        )
    if table.name != source.name:
        raise ValueError(
            f"the source {source.name} cannot fill the tables of {table.name}"
        )
    return table


def _run_layer(layer: str, job: Callable[[], Result], retry: RetryPolicy) -> Result:
    try:
        return retry.run(job, f"the {layer} layer")
    except Exception as error:
        raise LayerError(layer) from error
