"""Read a directory as a file stream and process it in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from smeltery.session import overridden_settings
from smeltery.sources import files

# Receives a micro-batch and a batch name that is stable across replays.
BatchHandler = Callable[[DataFrame, str], object]

# Keep state on executor disk rather than on the heap, and checkpoint only the changelog.
# Session settings take precedence over these defaults.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Inbox:
    """A directory that receives fully written files, with its trigger and rate limit settings.

    Without a trigger ``interval``, such as '1 minute', a job processes all available files and
    stops. ``state_partitions`` is fixed on a job's first run and defaults to the session's number
    of shuffle partitions.

    A job tracks processed file names for ``max_file_age``, relative to the newest file, and ignores
    older files. The default skips no files, however old. If the directory is never cleaned up, set
    it to the maximum arrival delay of a file, such as '30d'.
    """

    uri: str
    file_format: str = "parquet"
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None
    max_file_age: str = "36500d"

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the directory recursively as a streaming DataFrame with the given schema."""
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(self.uri, self.file_format, maxFileAge=self.max_file_age)

    def start(
        self,
        stream_df: DataFrame,
        checkpoint: str,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` on each micro-batch, resuming from ``checkpoint``."""
        spark = stream_df.sparkSession
        stream_id = _get_stream_id(spark, checkpoint)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = {
            name: spark.conf.get(name, value)
            for name, value in _STATE_STORE_DEFAULTS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(batch_df, f"stream-{stream_id}-{batch_id}")

        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", checkpoint
        )
        with overridden_settings(spark, settings):
            return writer.trigger(**trigger).foreachBatch(process_batch).start()


def _get_stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Get or create an ID unique to the checkpoint, since batch IDs restart with a new one."""
    uri = files.join_uri(checkpoint, "identity")
    if not files.glob_exists(spark, uri):
        files.create_text_atomically(spark, uri, uuid4().hex)
    return files.read_text(spark, uri)
