"""Spark session creation, configuration and concurrent job execution."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Maps the environment variables for an S3-compatible store to Spark config keys.
STORAGE_ENV_TO_CONF = {
    "S3_ENDPOINT": "spark.hadoop.fs.s3a.endpoint",
    "S3_ACCESS_KEY": "spark.hadoop.fs.s3a.access.key",
    "S3_SECRET_KEY": "spark.hadoop.fs.s3a.secret.key",
}
MAX_CONCURRENT_JOBS = 8
_MIN_ROWS_PER_TASK = 100_000


def get_storage_settings(environment: Mapping[str, str]) -> dict[str, str]:
    """Build object store settings from environment variables. There are no default credentials."""
    settings = {
        conf_key: environment[env_var]
        for env_var, conf_key in STORAGE_ENV_TO_CONF.items()
        if environment.get(env_var)
    }
    if endpoint := environment.get("S3_ENDPOINT"):
        ssl_enabled = not endpoint.startswith("http://")
        settings["spark.hadoop.fs.s3a.path.style.access"] = "true"
        settings["spark.hadoop.fs.s3a.connection.ssl.enabled"] = str(
            ssl_enabled
        ).lower()
    return settings


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with storage config from the environment. ``settings`` take precedence."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Capturing the Python call site of each column expression doubles the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    merged = {**defaults, **get_storage_settings(os.environ), **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=merged).getOrCreate()


@contextmanager
def overridden_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def choose_task_count(spark: SparkSession, row_count: int | None = None) -> int:
    """Return the task count for a wide stage: one per shuffle partition, at least one per core.

    If ``row_count`` is given, small stages use fewer tasks, down to one per core.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if row_count is not None:
        num_partitions = min(num_partitions, row_count // _MIN_ROWS_PER_TASK)
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` concurrently on independent items, so small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
