"""URI-based file I/O for any file system that Spark is configured for."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet dataset ``<folder>/<name>.parquet`` using its stored schema."""
    return spark.read.parquet(dataset_uri(folder, name))


def dataset_uri(folder: str, name: str) -> str:
    """Return the URI of the exported table ``name`` in ``folder``."""
    return join_uri(folder, f"{name}.parquet")


def join_uri(folder: str, name: str) -> str:
    """Append ``name`` to ``folder``. After a bare scheme like ``s3a://``, it is the bucket name."""
    return folder + name if folder.endswith("/") else f"{folder}/{name}"


def write_and_count(
    rows: DataFrame, uri: str, file_format: str = "parquet", **options: str
) -> int:
    """Overwrite ``uri`` with ``rows`` and return the row count observed during the write."""
    observation = Observation()
    observed_df = rows.observe(observation, F.count("*").alias("rows"))
    options = {"partitionOverwriteMode": "static", **options}
    observed_df.write.save(uri, file_format, "overwrite", **options)
    return observation.get["rows"]


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Build a small or empty single-partition DataFrame from literals, without a Python worker."""
    records = [
        F.struct(
            *(F.lit(value).cast(field.dataType) for value, field in zip(row, schema))
        )
        for row in rows
    ]
    typed_records = [record.cast(schema) for record in records] or [
        F.lit(None).cast(schema)
    ]
    return spark.range(1 if rows else 0, numPartitions=1).select(
        F.inline(F.array(*typed_records))
    )


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's entry names in sorted order, excluding hidden ones that Spark skips.

    Return an empty list if the folder does not exist.
    """
    file_system, path = _get_fs_and_path(spark, folder)
    if not (file_system.exists(path) and (entries := file_system.listStatus(path))):
        return []
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
    # Fetch all paths as one string of the form {a,b} to avoid a Py4J round trip per path.
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    names = f",{listing[1:-1]}".split(
        f",{join_uri(paths[0].getParent().toString(), '')}"
    )[1:]
    return sorted(name for name in names if name[0] not in "_.")


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a glob pattern."""
    file_system, path = _get_fs_and_path(spark, pattern)
    return bool(file_system.globStatus(path))


def stored_bytes(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, path = _get_fs_and_path(spark, uri)
    return file_system.getContentSummary(path).getLength()


def read_text(spark: SparkSession, uri: str) -> str:
    """Read a small text file into a string."""
    return read_bytes(spark, uri).decode()


def read_bytes(spark: SparkSession, uri: str) -> bytes:
    """Read a small file as bytes."""
    file_system, path = _get_fs_and_path(spark, uri)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, uri: str, text: str) -> None:
    """Create a small text file atomically, so readers never see a partial write."""
    temp_uri = f"{uri}.{uuid4().hex}.draft"
    file_system, path = _get_fs_and_path(spark, temp_uri)
    stream = file_system.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_uri, uri)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or folder to ``destination``, which must not already exist."""
    file_system, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, destination)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"cannot move {source} to {destination}")


def swap_folders(spark: SparkSession, standby_uri: str, active_uri: str) -> None:
    """Promote the standby folder to active. Any previous active folder becomes the standby."""
    if _exists(spark, active_uri):
        move(spark, active_uri, _swap_temp_uri(standby_uri))
        complete_pending_swap(spark, standby_uri, active_uri)
    else:
        move(spark, standby_uri, active_uri)


def complete_pending_swap(
    spark: SparkSession, standby_uri: str, active_uri: str
) -> None:
    """Complete an unfinished ``swap_folders`` operation, if there is one."""
    if _exists(spark, _swap_temp_uri(standby_uri)):
        if not _exists(spark, active_uri):
            move(spark, standby_uri, active_uri)
        move(spark, _swap_temp_uri(standby_uri), standby_uri)


class TemporaryFolder:
    """A randomly named folder that is deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.uri = join_uri(parent, f"{prefix}-{uuid4().hex}")
        self._file_system, self._path = _get_fs_and_path(spark, self.uri)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)


def _swap_temp_uri(standby_uri: str) -> str:
    return f"{standby_uri}.outgoing"


def _exists(spark: SparkSession, uri: str) -> bool:
    file_system, path = _get_fs_and_path(spark, uri)
    return file_system.exists(path)


def _get_fs_and_path(spark: SparkSession, uri: str):
    path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
