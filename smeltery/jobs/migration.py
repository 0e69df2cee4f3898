"""Migrate a lake to another location or storage format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.errors import TableError
from smeltery.functions.nested import row_hash
from smeltery.jobs.bronze import require_finished_ingest
from smeltery.session import run_concurrently
from smeltery.sources.lake import Lake


def migrate(source: Lake, target: Lake) -> dict[str, int]:
    """Copy all ``source`` tables to the empty ``target`` lake, verify them and return row counts.

    The source lake is not modified. Watermarks, run numbers and progress records are copied, so
    batch jobs can resume in the target lake. Streaming checkpoints are not copied.
    """
    if target.table_names():
        raise TableError(f"the lake at {target.root} is not empty")
    table_names = source.table_names()
    require_finished_ingest(source, *table_names)

    def copy_and_verify(name: str) -> int:
        source[name].copy_to(target[name])
        source_df = source[name].read()
        target_df = target[name].read()
        if source_df.dtypes != target_df.dtypes or (
            checksum := _compute_checksum(source_df)
        ) != _compute_checksum(target_df):
            raise TableError(
                f"the copy of {name} as {target.file_format} differs from the original"
            )
        return checksum[0]

    # Copy control tables first: copying a table appends to the one that tracks its compacted runs.
    control_names = [name for name in table_names if name.startswith("control/")]
    row_counts = {}
    for batch in (
        control_names,
        [name for name in table_names if name not in control_names],
    ):
        row_counts.update(
            zip(batch, run_concurrently(source.spark, copy_and_verify, batch))
        )
    return row_counts


def _compute_checksum(df: DataFrame) -> tuple:
    """Return the row count and the sum of row hashes, without shuffling the rows."""
    renamed_df = df.toDF(*(f"value_{i}" for i in range(len(df.columns))))
    # Spark's hash skips nulls, so include a null mask to capture their positions.
    hash_input_df = renamed_df.withColumn(
        "nulls", F.array(*map(F.isnull, renamed_df.columns))
    )
    return tuple(
        hash_input_df.agg(
            F.count("*"), F.sum(row_hash(hash_input_df).cast("decimal(28)"))
        ).first()
    )
