"""Gold layer jobs: a summary of each silver table, and data marts built on demand."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from smeltery.customers import CUSTOMERS
from smeltery.errors import TableError
from smeltery.jobs.silver import SilverProgress, resume_pending_merge
from smeltery.operators.aggregates import merge_totals
from smeltery.operators.changes import compute_group_deltas
from smeltery.operators.conform import conform_to_schema
from smeltery.refinement import Refinement
from smeltery.reports import countries, estimates, usage
from smeltery.session import run_concurrently
from smeltery.sources.lake import (
    ACTIVITY_SKETCHES,
    BRONZE,
    COUNTRIES,
    SILVER,
    USAGE,
    Lake,
)

log = logging.getLogger(__name__)

# Maps each mart to its report function and input tables, in argument order.
MARTS: dict[str, tuple[Callable[..., DataFrame], Sequence[str]]] = {
    "customers_enriched": (countries.enriched_customers, [SILVER, COUNTRIES]),
    "country_ranking": (countries.country_ranking, [SILVER, COUNTRIES]),
    "region_rollup": (countries.region_rollup, [SILVER, COUNTRIES]),
    "month_end_customers": (countries.month_end_customers, [BRONZE]),
    "country_moves": (countries.country_moves, [BRONZE]),
    "usage_by_country": (usage.usage_by_country, [USAGE, SILVER]),
    "top_customers": (usage.top_customers, [USAGE, SILVER]),
    "attributed_events": (usage.attributed_events, [USAGE, BRONZE]),
    "active_customers": (usage.active_customers, [USAGE]),
    "cohort_retention": (usage.cohort_retention, [USAGE, BRONZE]),
}


@dataclass(frozen=True)
class GoldReport:
    """Number of silver rows read and summary rows written by a rebuild."""

    rows_read: int
    rows_written: int


@dataclass(frozen=True)
class _GoldProgress:
    """The silver build, change run and last incremental update reflected in the summary."""

    silver_builds: int = -1
    change_run: int = 0
    update: int = 0


def rebuild_gold(lake: Lake, table: Refinement = CUSTOMERS) -> GoldReport:
    """Overwrite the summary with per-group row counts and sums from silver."""
    silver_progress = resume_pending_merge(lake, table)
    sum_exprs = [
        F.coalesce(F.sum(column), F.lit(0)).alias(name)
        for name, column in _build_sum_columns(table).items()
    ]
    grouped = lake[table.silver].read().groupBy(*table.groups)
    summary_df = grouped.agg(F.count("*").alias(table.count_name), *sum_exprs)
    observation = Observation()
    summary_df = summary_df.observe(observation, F.sum(table.count_name).alias("rows"))
    rows_written = lake[table.gold].replace(summary_df)
    _record_progress(lake, table, silver_progress)
    report = GoldReport(observation.get["rows"] or 0, rows_written)
    log.info("rebuilt %s: %s", table.gold, report)
    return report


def update_gold(lake: Lake, table: Refinement = CUSTOMERS) -> DataFrame:
    """Update the summary incrementally from the change table, without reading silver.

    Returns each group's row count before and after, and the number of rows gained and lost.
    """
    silver_progress = resume_pending_merge(lake, table)
    if (applied_run := _get_applied_change_run(lake, table, silver_progress)) is None:
        raise TableError("gold cannot be derived from the change table; rebuild it")
    return _apply_incremental_update(lake, table, silver_progress, applied_run)


def sync_gold(lake: Lake, table: Refinement = CUSTOMERS) -> None:
    """Sync an outdated summary with silver, incrementally if possible and otherwise by rebuild."""
    silver_progress = resume_pending_merge(lake, table)
    if (applied_run := _get_applied_change_run(lake, table, silver_progress)) is None:
        rebuild_gold(lake, table)
    elif applied_run < silver_progress.change_run:
        _apply_incremental_update(lake, table, silver_progress, applied_run)


def publish_marts(lake: Lake, names: Sequence[str] = tuple(MARTS)) -> dict[str, int]:
    """Overwrite ``gold/<name>`` for each of the named ``MARTS`` and return their row counts."""

    def publish_mart(name: str) -> int:
        build_report, input_tables = MARTS[name]
        return lake[f"gold/{name}"].replace(
            build_report(*(lake[table].read() for table in input_tables))
        )

    return dict(zip(names, run_concurrently(lake.spark, publish_mart, names)))


def add_activity_sketches(lake: Lake, events_df: DataFrame) -> DataFrame:
    """Merge events into the stored daily HLL sketches of active customers and return all sketches.

    Sketches ignore duplicates, so late or replayed events are safe to add.
    """
    table = lake[ACTIVITY_SKETCHES]
    sketches_df = estimates.build_daily_activity_sketches(events_df)
    if table.exists():
        combined_df = sketches_df.unionByName(table.read())
        sketches_df = combined_df.groupBy("day").agg(
            F.hll_union_agg("sketch").alias("sketch")
        )
    table.replace(sketches_df)
    return table.read()


def _get_applied_change_run(
    lake: Lake, table: Refinement, silver_progress: SilverProgress
) -> int | None:
    """Return the last applied change run, or None after a silver rebuild or interrupted update."""
    gold_progress = lake.read_record(table.progress("gold"), _GoldProgress)
    is_same_build = (
        gold_progress.silver_builds == silver_progress.builds
        and not silver_progress.is_stale
    )
    is_update_complete = gold_progress.update == lake[table.movements].last_run()
    return gold_progress.change_run if is_same_build and is_update_complete else None


def _apply_incremental_update(
    lake: Lake, table: Refinement, silver_progress: SilverProgress, applied_run: int
) -> DataFrame:
    gold_df = lake[table.gold].read()
    movements_table = lake[table.movements]
    count_col = table.count_name
    before_col = f"{count_col}_before"
    after_col = f"{count_col}_after"
    totals_df = gold_df.withColumnRenamed(count_col, before_col).withColumns(
        {"gained": _zero(), "lost": _zero()}
    )
    if applied_run < silver_progress.change_run:
        pending_df = lake[table.changes].read_runs(
            applied_run, silver_progress.change_run
        )
        deltas_df = compute_group_deltas(
            pending_df, table.keys, table.groups, _build_sum_columns(table)
        )
        totals_df = merge_totals(totals_df, deltas_df, table.groups)
    totals_df = totals_df.withColumn(
        after_col, F.col(before_col) + F.col("gained") - F.col("lost")
    )
    movements_table.replace(totals_df, movements_table.last_run() + 1)

    movements_df = movements_table.read_or_empty(totals_df.schema)
    summary_df = conform_to_schema(
        movements_df.where(F.col(after_col) > 0),
        gold_df.schema,
        {count_col: F.col(after_col)},
    )
    lake[table.gold].replace(summary_df)
    _record_progress(lake, table, silver_progress)
    return movements_df


def _record_progress(
    lake: Lake, table: Refinement, silver_progress: SilverProgress
) -> None:
    gold_progress = _GoldProgress(
        silver_progress.builds,
        silver_progress.change_run,
        lake[table.movements].last_run(),
    )
    lake.write_record(table.progress("gold"), gold_progress)


def _build_sum_columns(table: Refinement) -> dict[str, Column]:
    return {name: F.expr(sql_expr) for name, sql_expr in table.sums.items()}


def _zero() -> Column:
    return F.lit(0).cast("long")
