"""Incremental, exactly-once ingestion of operational tables into bronze using a high-water mark.

A load is three appends that share a run number: the data, the audit entries and finally the new
watermark. The source is read once, in parallel. The row count and watermark are observed during
the write, and audit entries are derived from the written data. If a run finds data whose watermark
was never committed, it resumes that load instead of ingesting the rows again.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.errors import TableError
from smeltery.functions.time import format_iso_timestamp, timestamp_literal, utc_now
from smeltery.operators.aggregates import get_max_value
from smeltery.operators.ranges import compute_chunk_ranges
from smeltery.retry import IO_RETRY, RetryPolicy
from smeltery.session import run_concurrently
from smeltery.sources.files import create_literal_df
from smeltery.sources.lake import (
    Lake,
    audit_log_of,
    bronze_table_name,
    control_of,
    time_control_of,
)
from smeltery.sources.operational import SourceTable
from smeltery.sources.table import RUN_COLUMN, Run

log = logging.getLogger(__name__)

CHUNK_ROWS = 1000
CONTROL_SCHEMA = StructType().add("last_offset", "long")
AUDIT_SCHEMA = (
    StructType()
    .add("ts", "string")
    .add("start_offset", "long")
    .add("end_offset", "long")
    .add("row_count", "long")
)

# Name prefixes for bronze runs that advance the key watermark, or the key and time watermarks.
_BY_KEY = "load-"
_BY_KEY_AND_TIME = "load-changes-"


@dataclass(frozen=True)
class IngestReport:
    """The bronze runs that a job completed for one source."""

    source_name: str
    runs: tuple[Run, ...]

    @property
    def rows(self) -> int:
        """Total row count across the completed runs."""
        return sum(run.rows for run in self.runs)

    def read(self, lake: Lake) -> DataFrame:
        """Read the bronze rows written by the completed runs."""
        run_numbers = [run.number for run in self.runs]
        run_range = min(run_numbers, default=1) - 1, max(run_numbers, default=0)
        df = lake[bronze_table_name(self.source_name)].read_runs(
            *run_range, with_run=True
        )
        return df.where(F.col(RUN_COLUMN).isin(run_numbers)).drop(RUN_COLUMN)


def get_high_water_mark(control_df: DataFrame, initial_watermark: int = 0) -> int:
    """Return the maximum ``last_offset`` in a control table, or ``initial_watermark`` if empty."""
    return get_max_value(control_df, "last_offset", initial_watermark)


def stored_mark(lake: Lake, source: SourceTable) -> int:
    """Return the committed watermark: the key up to which a source has been ingested.

    Only a missing or empty control table is treated as a first run. An unreadable one raises an
    error, because restarting from scratch would duplicate every row in bronze.
    """
    control_table = lake[control_of(source.name)]
    if not control_table.exists():
        return source.initial_mark
    return get_high_water_mark(control_table.read(), source.initial_mark)


def build_control_row(df: DataFrame, key: str, watermark: int) -> DataFrame:
    """Build the control row to commit once ``df`` is in bronze. The watermark never decreases."""
    return df.agg(
        F.greatest(F.max(key).cast("long"), F.lit(watermark)).alias("last_offset")
    )


def build_audit_rows(
    df: DataFrame,
    key: str,
    watermark: int,
    clock: datetime,
    chunk_rows: int = CHUNK_ROWS,
    row_count: int | None = None,
) -> DataFrame:
    """Build one audit entry (run timestamp, key range, row count) per chunk above ``watermark``."""
    chunks_df = compute_chunk_ranges(df, key, watermark, chunk_rows, row_count)
    return chunks_df.select(
        format_iso_timestamp(timestamp_literal(clock)).alias("ts"), "*"
    )


def ingest(
    lake: Lake,
    source: SourceTable,
    *,
    until: int | None = None,
    allow_new_columns: bool = False,
    clock: datetime | None = None,
    chunk_rows: int = CHUNK_ROWS,
    retry: RetryPolicy = IO_RETRY,
) -> IngestReport:
    """Append source rows above the watermark to bronze, unchanged, and advance the watermark.

    Updates, deletes and late commits at or below the watermark are not captured; see
    ``ingest_changes`` and ``backfill``. Schema drift is rejected, unless it only adds columns and
    ``allow_new_columns`` is set. Use ``until`` as an inclusive upper bound on the key to ingest a
    very large backlog in batches, each of which commits its own watermark.
    """
    job = _IngestJob(lake, source, clock or utc_now(), chunk_rows, allow_new_columns)
    return job.execute(lambda: job.copy_new_rows(until), retry)


def ingest_changes(
    lake: Lake,
    source: SourceTable,
    time: str = "updated_at",
    *,
    allow_new_columns: bool = False,
    clock: datetime | None = None,
    chunk_rows: int = CHUNK_ROWS,
    retry: RetryPolicy = IO_RETRY,
) -> IngestReport:
    """Like ``ingest``, but also append older rows whose ``time`` column exceeds a time watermark.

    The time watermark starts at the latest timestamp in bronze. Audit entries cover only new keys.
    """
    job = _IngestJob(lake, source, clock or utc_now(), chunk_rows, allow_new_columns)
    return job.execute(lambda: job.copy_changed_rows(time), retry)


def ingest_all(
    lake: Lake, sources: Sequence[SourceTable], **options
) -> list[IngestReport]:
    """Ingest multiple sources concurrently, each with its own table, watermark and audit log."""
    if len({source.name for source in sources}) < len(sources):
        raise ValueError("every source needs a name of its own")
    return run_concurrently(
        lake.spark, lambda source: ingest(lake, source, **options), sources
    )


def backfill(lake: Lake, source: SourceTable) -> IngestReport:
    """Append late-arriving source rows that were committed after the watermark passed their key.

    Only keys up to the watermark that are missing from bronze are loaded. The watermark is unchanged.
    """
    bronze = lake[bronze_table_name(source.name)]
    watermark = stored_mark(lake, source)
    in_range = F.col(source.key) <= watermark
    keys_df = bronze.read().where(in_range).select(source.key).distinct()
    missing_df = (
        source.read(source.initial_mark)
        .where(in_range)
        .join(keys_df, source.key, "left_anti")
    )
    return IngestReport(source.name, (bronze.append(missing_df),))


def read_as_of(
    lake: Lake, run_number: int, source_name: str = "customers"
) -> DataFrame:
    """Read a snapshot of bronze as of the given run; pass the table's ``last_run`` for all rows.

    Compaction preserves run numbers, so later jobs do not change earlier snapshots, except that
    compaction drops exact duplicates and erased or rolled-back rows disappear from every snapshot.
    """
    return lake[bronze_table_name(source_name)].read_runs(-1, run_number)


def find_run_at_watermark(
    lake: Lake, watermark: int, source_name: str = "customers"
) -> int:
    """Return the first run to commit the highest watermark at or below ``watermark``, or 0 if none.

    A watermark alone does not identify a snapshot, because backfills add rows without advancing it.
    """
    control_table = lake[control_of(source_name)]
    if not control_table.exists():
        return 0
    candidates_df = control_table.read_stored().where(F.col("last_offset") <= watermark)
    first_row = candidates_df.orderBy(F.desc("last_offset"), RUN_COLUMN).first()
    return first_row[RUN_COLUMN] if first_row else 0


def find_unfinished_load(lake: Lake, source_name: str) -> Run | None:
    """Return the run of a load that was interrupted before committing its watermark, if any."""
    loads = [
        run
        for run in lake[bronze_table_name(source_name)].runs()
        if run.name.startswith(_BY_KEY)
    ]
    if loads and loads[-1].number > lake[control_of(source_name)].last_run():
        return loads[-1]
    return None


def require_finished_ingest(lake: Lake, *table_names: str) -> None:
    """Raise ``TableError`` if any of the tables has a load with an uncommitted watermark."""
    for layer, _, name in (table_name.partition("/") for table_name in table_names):
        if layer == "bronze" and find_unfinished_load(lake, name):
            raise TableError(
                f"the last ingest of {name} was interrupted; run it again first"
            )


class _IngestJob:
    """Ingest job for one source. Each step starts from persisted state, so it is safe to retry."""

    def __init__(
        self,
        lake: Lake,
        source: SourceTable,
        clock: datetime,
        chunk_rows: int,
        allow_new_columns: bool,
    ):
        self.lake = lake
        self.source = source
        self.clock = clock
        self.chunk_rows = chunk_rows
        self.may_widen = allow_new_columns
        self.bronze = lake[bronze_table_name(source.name)]
        self.audit_log = lake[audit_log_of(source.name)]
        self.control = lake[control_of(source.name)]
        self.time_control = lake[time_control_of(source.name)]
        self.finished: list[Run] = []

    def execute(self, copy_fn: Callable[[], None], retry: RetryPolicy) -> IngestReport:
        def attempt() -> None:
            self._resume()
            copy_fn()

        retry.run(attempt, f"ingest of {self.source.name}")
        report = IngestReport(self.source.name, tuple(self.finished))
        log.info("ingested %d rows of %s", report.rows, self.source.name)
        return report

    def copy_new_rows(self, until: int | None) -> None:
        watermark = stored_mark(self.lake, self.source)
        df = self.source.read(watermark)
        if until is not None:
            df = df.where(F.col(self.source.key) <= until)
        self._copy(df, watermark, _BY_KEY)

    def copy_changed_rows(self, time: str) -> None:
        df = self.source.read()
        watermark = stored_mark(self.lake, self.source)
        time_schema = df.select(time).schema
        self.time_control.declare(time_schema)
        time_watermark = (
            self._time_mark(time_schema)
            .select(F.col(time).cast("string"))
            .collect()[0][0]
        )
        is_newer = F.col(time).isNotNull()
        if time_watermark is not None:
            is_newer = F.col(time) > F.lit(time_watermark).cast(
                time_schema[time].dataType
            )
        self._copy(
            df.where((F.col(self.source.key) > watermark) | is_newer),
            watermark,
            _BY_KEY_AND_TIME,
        )

    def _copy(self, df: DataFrame, watermark: int, run_prefix: str) -> None:
        if df.isEmpty():
            if not (self.may_widen and self.bronze.exists()):
                self.bronze.declare(df.schema)
            return
        tables = self.bronze, self.audit_log, self.control, self.time_control
        run_number = 1 + max(table.last_run() for table in tables)
        observation = Observation()
        df = df.observe(observation, F.max(self.source.key).alias("key"))
        run = self.bronze.append(
            df,
            f"{run_prefix}{run_number}",
            number=run_number,
            allow_new_columns=self.may_widen,
        )
        self._finish(
            run,
            self.bronze.read_run(run_number, df.schema),
            watermark,
            observation.get["key"],
        )

    def _resume(self) -> None:
        if run := find_unfinished_load(self.lake, self.source.name):
            df = self.bronze.read_run(run.number)
            row_count, max_key = df.agg(F.count("*"), F.max(self.source.key)).collect()[
                0
            ]
            watermark = stored_mark(self.lake, self.source)
            self._finish(run._replace(rows=row_count), df, watermark, max_key)

    def _finish(
        self, run: Run, df: DataFrame, watermark: int, max_key: int | None
    ) -> None:
        audit_df = build_audit_rows(
            df, self.source.key, watermark, self.clock, self.chunk_rows, run.rows
        )
        self.audit_log.append(audit_df, number=run.number)
        if run.name.startswith(_BY_KEY_AND_TIME):
            time_watermark_df = self._time_mark(self.time_control.schema(), df)
            self.time_control.append(time_watermark_df, number=run.number)
        new_watermark = watermark if max_key is None else max(watermark, max_key)
        control_df = create_literal_df(
            self.lake.spark, [(new_watermark,)], CONTROL_SCHEMA
        )
        self.control.append(control_df, number=run.number)
        self.finished.append(run)

    def _time_mark(
        self, time_schema: StructType, loaded_df: DataFrame | None = None
    ) -> DataFrame:
        (time_column,) = time_schema.names
        timestamps_df = self.time_control.read_or_empty(time_schema)
        if timestamps_df.isEmpty():
            timestamps_df = self.bronze.read_or_empty(time_schema).select(time_column)
        if loaded_df is not None:
            timestamps_df = timestamps_df.union(loaded_df.select(time_column))
        return timestamps_df.agg(F.max(time_column).alias(time_column))
