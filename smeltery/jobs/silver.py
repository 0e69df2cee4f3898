"""Silver layer jobs: maintain the current row per key by full rebuild or incremental merge.

Every job selects the latest row among a key's bronze versions and merged changes. The latest change
per key is persisted, including deletes, so neither a rebuild nor a late-arriving row undoes a merge,
and jobs can run in any order. A merge reads only the key-range partitions of its incoming rows and
rewrites only those in which a row changes.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from smeltery import customers
from smeltery.customers import CUSTOMERS
from smeltery.jobs.quality import append_to_quarantine, rebuild_quarantine
from smeltery.operators.changes import (
    DELETED_COLUMN,
    CHANGE_IMAGE_COLUMNS,
    apply_net_changes,
    compute_net_changes,
)
from smeltery.operators.conform import validate_schema, conform_to_schema
from smeltery.operators.quality import Rule, fails_any_rule
from smeltery.operators.versions import latest_per_key
from smeltery.refinement import Refinement
from smeltery.sources.lake import Lake
from smeltery.sources.table import PartitionedTable

log = logging.getLogger(__name__)

# Change feed sequence number. It is null for bronze rows, so feed rows win timestamp ties.
CHANGE_NO = "_change_no"
_NOT_BUILT = -1


@dataclass(frozen=True)
class SilverReport:
    """Number of rows read and written by a rebuild, and the failure count of each violated rule."""

    rows_read: int
    rows_written: int
    violations: dict[str, int]


@dataclass(frozen=True)
class SilverProgress:
    """The rebuild count, the last rebuild's config, and the last applied bronze and change runs."""

    builds: int = 0
    cleansed: bool = False
    rules: str = "[]"
    bronze_run: int = _NOT_BUILT
    change_run: int = 0

    @property
    def is_stale(self) -> bool:
        """Whether a rebuild was started or requested but has not finished."""
        return self.builds > 0 and self.bronze_run == _NOT_BUILT


def read_silver_progress(lake: Lake, table: Refinement = CUSTOMERS) -> SilverProgress:
    """Read the silver table's progress record."""
    return lake.read_record(table.progress("silver"), SilverProgress)


def with_last_build_config(table: Refinement, progress: SilverProgress) -> Refinement:
    """Return ``table`` with the rules and ``cleansed`` setting of the last rebuild, if any."""
    if not progress.builds:
        return table
    rules = [Rule(*rule) for rule in json.loads(progress.rules)]
    return replace(table, rules=rules, cleansed=progress.cleansed)


def mark_stale(lake: Lake, table: Refinement = CUSTOMERS) -> SilverProgress:
    """Record that silver must be rebuilt before incremental processing can resume."""
    progress = resume_pending_merge(lake, table)
    if progress.bronze_run != _NOT_BUILT:
        lake.write_record(
            table.progress("silver"), replace(progress, bronze_run=_NOT_BUILT)
        )
    return progress


def rebuild_silver(
    lake: Lake,
    rules: Sequence[Rule] | None = None,
    table: Refinement = CUSTOMERS,
    check_name: str | None = None,
) -> SilverReport:
    """Validate all of bronze and overwrite silver with the latest row per key.

    Unless ``table.cleansed`` is set, values are unchanged and quarantined rows remain eligible, so
    no key is dropped because of an invalid field. Violations are logged once per ``check_name``.
    """
    table = table if rules is None else replace(table, rules=rules)
    run = lake[table.bronze].last_run()
    bronze_df = lake[table.bronze].read_runs(-1, run)
    previous_progress = mark_stale(lake, table)
    violations = rebuild_quarantine(lake, bronze_df, table, run, check_name)

    current_df = latest_per_key(
        _prepare_eligible_rows(bronze_df, table), table.keys, table.order_by
    )
    latest_changes_table = _get_range_partitioned_table(lake, table, table.feed_winners)
    _evolve_schema(lake, table, bronze_df.schema)
    if latest_changes_table.exists():
        resolved_df = _resolve_latest_versions(
            table, _add_change_metadata(current_df), latest_changes_table.read()
        )
        current_df = resolved_df.where(~F.col(DELETED_COLUMN)).drop(
            CHANGE_NO, DELETED_COLUMN
        )
    rows_written = _get_range_partitioned_table(lake, table, table.silver).replace(
        current_df
    )

    build_metadata = (
        previous_progress.builds + 1,
        table.cleansed,
        json.dumps([astuple(rule) for rule in table.rules]),
    )
    new_progress = SilverProgress(
        *build_metadata, bronze_run=run, change_run=previous_progress.change_run
    )
    lake.write_record(table.progress("silver"), new_progress)
    report = SilverReport(bronze_df.count(), rows_written, violations)
    log.info("rebuilt %s: %s", table.silver, report)
    return report


def rebuild_cleansed_silver(
    lake: Lake,
    rules: Sequence[Rule] = customers.ID_AND_EMAIL_REQUIRED,
    schema: StructType = customers.CUSTOMER_SCHEMA,
    table: Refinement = CUSTOMERS,
) -> SilverReport:
    """Rebuild silver with cleansing: enforce the schema, normalize text and exclude invalid rows.

    An older valid version therefore takes precedence over a newer invalid one. Rules run on the
    normalized values, while the quarantine stores raw rows. Later merges apply the same cleansing.
    """
    validate_schema(lake[table.bronze].schema(), schema)
    return rebuild_silver(lake, rules, replace(table, cleansed=True))


def merge_bronze_into_silver(lake: Lake, table: Refinement = CUSTOMERS) -> None:
    """Merge unprocessed bronze runs into silver and quarantine their invalid rows.

    Produces the same result as a full rebuild, and falls back to one if there is no completed build
    or bronze has a new column.
    """
    progress = resume_pending_merge(lake, table)
    table = with_last_build_config(table, progress)
    bronze_table = lake[table.bronze]
    silver_table = _get_range_partitioned_table(lake, table, table.silver)
    run = bronze_table.last_run()
    if run == progress.bronze_run:
        return
    pending_df = bronze_table.read_runs(progress.bronze_run, run)
    if (
        progress.bronze_run == _NOT_BUILT
        or silver_table.schema().names != pending_df.columns
    ):
        rebuild_silver(
            lake, table=table, check_name=f"build-{progress.builds + 1}-{run}"
        )
        return
    append_to_quarantine(lake, table, progress.bronze_run, run)
    partitions = silver_table.parts_of(pending_df)
    latest_changes_df = _get_range_partitioned_table(
        lake, table, table.feed_winners
    ).read_parts(partitions, _build_version_schema(pending_df.schema))
    incoming_df = _resolve_latest_versions(
        table, _add_change_metadata(pending_df), latest_changes_df
    )
    _merge(lake, table, incoming_df, partitions, replace(progress, bronze_run=run))


def apply_changes(
    lake: Lake, feed: DataFrame, table: Refinement = CUSTOMERS
) -> DataFrame:
    """Apply a batch of inserts, updates and deletes to silver, and return the net changes.

    The feed contains ``op``, ``change_id`` and silver's columns; missing silver columns are null.
    The latest timestamp wins. Ties go to the feed over bronze, then to the higher ``change_id``.
    """
    progress = resume_pending_merge(lake, table)
    table = with_last_build_config(table, progress)
    latest_changes_table = _get_range_partitioned_table(lake, table, table.feed_winners)
    schema = _build_version_schema(
        _get_range_partitioned_table(lake, table, table.silver).schema()
    )
    annotated_df = feed.withColumns(
        {CHANGE_NO: F.col("change_id"), DELETED_COLUMN: customers.is_deletion()}
    )
    changes_df = conform_to_schema(annotated_df, schema, {})
    # Store deletes as tombstones that keep only the key, timestamp and sequence number.
    value_cols = set(schema.names) - {
        *table.keys,
        table.order_by[0],
        CHANGE_NO,
        DELETED_COLUMN,
    }
    changes_df = changes_df.withColumns(
        {name: F.when(~F.col(DELETED_COLUMN), F.col(name)) for name in value_cols}
    )

    partitions = latest_changes_table.parts_of(changes_df)
    latest_changes_table.overwrite(
        _resolve_latest_versions(
            table, changes_df, latest_changes_table.read_parts(partitions, schema)
        ),
        partitions,
    )
    return _merge(
        lake,
        table,
        latest_changes_table.read_parts(partitions, schema),
        partitions,
        progress,
    )


def upsert(lake: Lake, feed: DataFrame, table: Refinement = CUSTOMERS) -> DataFrame:
    """Like ``apply_changes``, but ignoring the feed's deletes."""
    return apply_changes(lake, feed.where(~customers.is_deletion()), table)


def resume_pending_merge(lake: Lake, table: Refinement = CUSTOMERS) -> SilverProgress:
    """Apply any changes logged by an interrupted merge, and return the progress record."""
    progress = read_silver_progress(lake, table)
    run = lake[table.changes].last_run()
    if run > progress.change_run:
        silver_table = _get_range_partitioned_table(lake, table, table.silver)
        changes_df = lake[table.changes].read_run(run)
        _apply_to_partitions(
            silver_table,
            silver_table.schema(),
            changes_df,
            table.keys,
            silver_table.parts_of(changes_df),
        )
        progress = replace(progress, change_run=run)
        lake.write_record(table.progress("silver"), progress)
    return progress


def _merge(
    lake: Lake,
    table: Refinement,
    incoming_df: DataFrame,
    parts: set[str],
    progress: SilverProgress,
) -> DataFrame:
    """Merge one row per key into the given silver partitions, unless the stored row ranks higher.

    Changes are logged first with their before and after images, so gold can be updated
    incrementally and an interrupted merge can be resumed.
    """
    silver_table = _get_range_partitioned_table(lake, table, table.silver)
    observation = Observation()
    schema = incoming_df.drop(CHANGE_NO, DELETED_COLUMN).schema
    changes_df = compute_net_changes(
        silver_table.read_parts(parts, schema),
        incoming_df,
        table.keys,
        _get_ordering_columns(table),
    )
    changes_df = changes_df.observe(
        observation, F.collect_set(silver_table.partition).alias("parts")
    )
    run, _, change_count = lake[table.changes].append(changes_df, skip_empty=True)
    logged_df = (
        lake[table.changes]
        .read_run(run, changes_df.schema)
        .where(F.lit(change_count > 0))
    )
    _apply_to_partitions(
        silver_table, schema, logged_df, table.keys, set(observation.get["parts"])
    )
    lake.write_record(table.progress("silver"), replace(progress, change_run=run))
    return logged_df


def _apply_to_partitions(
    silver: PartitionedTable,
    schema: StructType,
    changes_df: DataFrame,
    keys: Sequence[str],
    parts: set[str],
) -> None:
    silver.overwrite(
        apply_net_changes(silver.read_parts(parts, schema), changes_df, keys), parts
    )


def _evolve_schema(lake: Lake, table: Refinement, bronze: StructType) -> None:
    """Add new bronze columns, filled with nulls, to the latest-changes table and the change log."""
    latest_changes_table = _get_range_partitioned_table(lake, table, table.feed_winners)
    change_log_table = lake[table.changes]
    if latest_changes_table.exists() and set(bronze.names) - set(
        latest_changes_table.schema().names
    ):
        latest_changes_table.replace(
            latest_changes_table.read_or_empty(_build_version_schema(bronze))
        )
    value_schema = StructType(
        [field for field in bronze if field.name not in table.keys]
    )
    if (
        change_log_table.exists()
        and change_log_table.schema()["after"].dataType.names != value_schema.names
    ):
        stored_df = change_log_table.read_stored()
        evolved_fields = [
            StructField(f.name, value_schema) if f.name in CHANGE_IMAGE_COLUMNS else f
            for f in stored_df.schema
        ]
        change_log_table.rewrite(stored_df.to(StructType(evolved_fields)))


def _resolve_latest_versions(
    table: Refinement, left_df: DataFrame, right_df: DataFrame
) -> DataFrame:
    candidates_df = _prepare_eligible_rows(left_df.unionByName(right_df), table)
    return latest_per_key(candidates_df, table.keys, _get_ordering_columns(table))


def _get_ordering_columns(table: Refinement) -> list[str]:
    timestamp_col, *tie_break_cols = table.order_by
    return [timestamp_col, CHANGE_NO, *tie_break_cols]


def _prepare_eligible_rows(rows: DataFrame, table: Refinement) -> DataFrame:
    """If cleansing is enabled, normalize the rows and keep only valid rows and deletes."""
    if not table.cleansed:
        return rows
    is_delete = (
        F.col(DELETED_COLUMN) if DELETED_COLUMN in rows.columns else F.lit(False)
    )
    return table.as_checked(rows).where(is_delete | ~fails_any_rule(table.rules))


def _add_change_metadata(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {CHANGE_NO: F.lit(None).cast("long"), DELETED_COLUMN: F.lit(False)}
    )


def _build_version_schema(silver: StructType) -> StructType:
    return (
        StructType(list(silver)).add(CHANGE_NO, "long").add(DELETED_COLUMN, "boolean")
    )


def _get_range_partitioned_table(
    lake: Lake, table: Refinement, name: str
) -> PartitionedTable:
    return lake.ranged(name, table.keys[0])
