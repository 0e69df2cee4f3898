"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from smeltery.errors import PermanentError
from smeltery.session import overridden_settings
from smeltery.sources import files

# A materialized result is never recomputed, so its shuffle files can be deleted immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return _create_temp_folder(spark, label).uri


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space and reload it, with truncated lineage and a known size."""
    return materialize_and_count(df)[0]


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count."""
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, "step"))


class Steps:
    """Scratch space for the intermediate results of one ``with`` block, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = _create_temp_folder(spark, "steps")
        self._numbers = count()

    def __enter__(self) -> "Steps":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Like ``materialize``, but the result is readable only until the block exits."""
        return self.store_counted(df)[0]

    def store_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like ``store``, but also return the row count."""
        return _write_and_reload(
            df, files.join_uri(self._folder.uri, str(next(self._numbers)))
        )


def _write_and_reload(df: DataFrame, folder: str) -> tuple[DataFrame, int]:
    spark = df.sparkSession
    with overridden_settings(spark, _SHUFFLE_CLEANUP_CONF):
        row_count = files.write_and_count(df, folder)
    return spark.read.schema(df.schema).parquet(folder), row_count


def _create_temp_folder(spark: SparkSession, label: str) -> files.TemporaryFolder:
    return files.TemporaryFolder(spark, _get_checkpoint_dir(spark), f"smeltery-{label}")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if context.master == "local" or context.master.startswith("local["):
        return tempfile.gettempdir()
    raise PermanentError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )
