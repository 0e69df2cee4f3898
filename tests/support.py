"""Helpers for building small DataFrames and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from threading import Timer
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from smeltery.sources.table import Table

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def at(day: int, **offset) -> datetime:
    """Return the timestamp for a day of 2025 (1 is January 1), plus an optional offset."""
    return datetime(2024, 12, 31) + timedelta(days=day, **offset)


def create_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(rows: Iterable[tuple], schema: StructType | str) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return SparkSession.active().createDataFrame(
        create_arrow_table(rows, schema), schema
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, with floats rounded."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(_round_float(v) if isinstance(v, float) else v for v in row)
        for row in rows
    )


def _round_float(value: float) -> float:
    """Round to nine decimals, or to two for large sums, where doubles lose precision."""
    return round(value, 9 if abs(value) < 1e6 else 2)


def assert_rows_equal(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert not extra and not missing, f"extra: {extra[:5]}, missing: {missing[:5]}"


def run_sql(sql: str, data_dir: str):
    """Return a DuckDB relation for ``sql`` over the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in sql:
            location = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{location}'")
    return connection.sql(sql)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, types))
    assert_rows_equal(actual, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_bytes_written(spark: SparkSession) -> int:
    """Return the cumulative shuffle bytes written by the session's tasks."""
    return _get_executor_counter(spark, "shuffleBytesWritten")


def get_rows_read(spark: SparkSession) -> int:
    """Return the cumulative number of rows read from files by the session's tasks."""
    return _get_executor_counter(spark, "recordsRead")


def _get_executor_counter(spark: SparkSession, counter_name: str) -> int:
    metrics = spark._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    executor = metrics.getSourcesByName("executor").head()
    return executor.metricRegistry().counter(counter_name).getCount()


class InjectedFailure(OSError):
    """An I/O error raised deliberately by a test."""


@contextmanager
def outage(uri_suffix: str, times: int = 1) -> Iterator[None]:
    """Fail the next ``times`` writes to a table, as late as possible before they commit."""
    original_write = Table._write
    failures = iter(range(times))

    def write_or_fail(table, df, uri, **options):
        if not table.uri.endswith(uri_suffix) or next(failures, None) is None:
            return original_write(table, df, uri, **options)
        if "/_incoming" in uri or "/_previous/" in uri:
            original_write(table, df, uri, **options)
        raise InjectedFailure(uri)

    with mock.patch.object(Table, "_write", write_or_fail):
        yield


@contextmanager
def losing_shuffle_output(spark: SparkSession, *delays: float) -> Iterator[None]:
    """Simulate executor loss by dropping all shuffle output after each delay (seconds from entry)."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    remove_outputs = spark_env.mapOutputTracker().removeOutputsOnExecutor
    timers = [
        Timer(delay, remove_outputs, [spark_env.executorId()]) for delay in delays
    ]
    for timer in timers:
        timer.start()
    try:
        yield
    finally:
        for timer in timers:
            timer.cancel()


def find_files_containing(text: str, root: str) -> list[Path]:
    """Return all files under ``root`` whose raw bytes or decoded Parquet rows contain ``text``."""

    def contains_text(path: Path) -> bool:
        rows = (
            pq.ParquetFile(path).read().to_pylist() if path.suffix == ".parquet" else []
        )
        return text in str(rows) or text.encode() in path.read_bytes()

    return [path for path in list_files(root) if path.is_file() and contains_text(path)]


def list_files(root: str) -> list[Path]:
    return sorted(Path(root).rglob("*"))
