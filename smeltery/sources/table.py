"""Lake tables: plain directories of Spark output that any job can read by path.

There is no transaction log or manifest. A directory holds exactly the table's current rows, because
nothing is written in place: an append is staged and renamed into a new partition, a full overwrite
is staged next to the table and swapped in, and individual partitions are updated with Spark's
dynamic partition overwrite. Failed writes are therefore never visible. Concurrent writers are not
supported.
"""

import math
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.errors import TableError
from smeltery.operators.conform import validate_schema, merge_schemas
from smeltery.session import overridden_settings
from smeltery.sources import files

# Metadata columns that appear alongside the data columns when a table is read by path.
PARTITION_COLUMN = "lake_part"
BATCH_COLUMN = "lake_batch"
RUN_COLUMN = "lake_run"

KEYS_PER_RANGE = 2**20
# Key ranges wrap around at this count, which bounds the number of partitions for sparse keys.
MAX_RANGES = 2**14
NUM_HASH_PARTITIONS = 64

_UNNAMED, _FOLDED = "run", "all"
# Spark sorts each task's rows by partition before writing unless concurrent writers are enabled.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


@dataclass(eq=False)
class Table:
    """A table that only supports full overwrites. Format and options are passed to Spark as is."""

    spark: SparkSession
    uri: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return bool(self._entries())

    def read(self) -> DataFrame:
        """Read all rows as of this call."""
        return self.read_stored().drop(PARTITION_COLUMN, RUN_COLUMN)

    def read_stored(self) -> DataFrame:
        """Read all rows, including any metadata column ``rewrite`` needs to preserve the layout."""
        self._require_existing()
        return self._scan([self.uri])

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the table with ``schema``, or return an empty DataFrame if it does not exist."""
        return self._scan([self.uri] if self.exists() else [], schema).drop(
            PARTITION_COLUMN
        )

    def count(self) -> int:
        """Return the row count, or 0 if the table does not exist."""
        return self.read_or_empty(StructType()).count()

    def stored_bytes(self) -> int:
        """Return the total size of the table's files in bytes."""
        return files.stored_bytes(self.spark, self.uri) if self._entries() else 0

    def declare(self, schema: StructType) -> None:
        """Create an empty table, or validate that the existing table has this schema."""
        if self.exists():
            validate_schema(schema, self.read().schema)
        else:
            self.replace(self._scan([], schema))

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows``, which may be read from it. Return the row count."""
        return self.rewrite(rows)

    def rewrite(self, stored_df: DataFrame) -> int:
        """Like ``replace``, but for maintenance: the input has the columns of ``read_stored``."""
        row_count = self._write(stored_df, self._spare())
        self._publish()
        return row_count

    def copy_to(self, target: "Table") -> None:
        """Copy this table's rows and layout to ``target``, which may use a different format."""
        overrides = {
            "uri": target.uri,
            "file_format": target.file_format,
            "options": target.options,
        }
        replace(self, **overrides).rewrite(self.read_stored())

    def clear_previous(self) -> None:
        """Truncate the previous version of the table, which a full overwrite retains."""
        self._write(self.spark.range(0, numPartitions=1), self._spare())

    def _spare(self) -> str:
        parent, _, name = self.uri.rpartition("/")
        staging_uri = f"{parent}/_previous/{name}"
        files.complete_pending_swap(self.spark, staging_uri, self.uri)
        return staging_uri

    def _publish(self) -> None:
        files.swap_folders(self.spark, self._spare(), self.uri)

    def _entries(self) -> list[str]:
        if not (names := files.list_visible_names(self.spark, self.uri)):
            # Complete any swap interrupted by a crash, so the table is not mistaken for a new one.
            self._spare()
            names = files.list_visible_names(self.spark, self.uri)
        return names

    def _partitions(self, column: str) -> list[str]:
        names = self._entries()
        if not all(name.startswith(f"{column}=") for name in names):
            raise TableError(
                f"{self.uri} holds files of another writer; import them elsewhere"
            )
        return [name.removeprefix(f"{column}=") for name in names]

    def _require_existing(self) -> None:
        if not self.exists():
            raise TableError(f"there is no table at {self.uri}")

    def _scan(self, uris: Sequence[str], schema: StructType | None = None) -> DataFrame:
        if not uris:
            return files.create_literal_df(self.spark, [], schema)
        reader = self.spark.read.format(self.file_format).options(**self.options)
        return reader.load(list(uris), schema=schema)

    def _write(self, rows: DataFrame, uri: str, **options: str) -> int:
        return files.write_and_count(
            rows, uri, self.file_format, **self.options, **options
        )


@dataclass(eq=False)
class PartitionedTable(Table):
    """A table whose partitions can be read and overwritten individually.

    ``partition`` computes each row's partition value, a string of letters, digits and hyphens.
    Rows are shuffled by partition unless the caller marks them as ``clustered``, meaning that each
    task already holds a moderate number of rows from only a few partitions.
    """

    partition: Column | None = None

    def read_stored(self) -> DataFrame:
        return self._scan([self.uri], self.schema().add(PARTITION_COLUMN, "string"))

    def schema(self) -> StructType:
        """Return the schema of the data columns without listing all of the table's files."""
        self._require_existing()
        return self._scan([self._folder(self._partitions(PARTITION_COLUMN)[0])]).schema

    def parts_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        return {
            partition
            for (partition,) in rows.select(self.partition).distinct().collect()
        }

    def read_parts(self, partitions: Collection[str], schema: StructType) -> DataFrame:
        """Read ``partitions`` with ``schema``, without listing files in any other partition."""
        uris = [
            self._folder(partition)
            for partition in self._partitions(PARTITION_COLUMN)
            if partition in partitions
        ]
        return self._scan(uris, schema)

    def replace(self, rows: DataFrame, *, clustered: bool = False) -> int:
        return self.rewrite(
            rows.withColumn(PARTITION_COLUMN, self.partition), clustered=clustered
        )

    def rewrite(self, stored_df: DataFrame, *, clustered: bool = False) -> int:
        staging_uri = self._spare()
        with _prepare_for_write(stored_df, clustered) as prepared_df:
            row_count = self._write(
                prepared_df, staging_uri, partitionBy=PARTITION_COLUMN
            )
        if not row_count:
            self._write(
                self._scan([], stored_df.drop(PARTITION_COLUMN).schema),
                files.join_uri(staging_uri, f"{PARTITION_COLUMN}=0"),
            )
        self._publish()
        return row_count

    def overwrite(
        self, rows: DataFrame, partitions: Collection[str], *, clustered: bool = False
    ) -> int:
        """Overwrite only the given ``partitions`` with ``rows`` and return the row count."""
        if not (existing_partitions := self._partitions(PARTITION_COLUMN)):
            return self.replace(rows, clustered=clustered)
        if not partitions:
            return 0
        observation = Observation()
        with _prepare_for_write(
            rows.withColumn(PARTITION_COLUMN, self.partition), clustered
        ) as prepared_df:
            prepared_df = prepared_df.observe(
                observation, F.collect_set(PARTITION_COLUMN).alias("parts")
            )
            row_count = self._write(
                prepared_df,
                self.uri,
                partitionBy=PARTITION_COLUMN,
                partitionOverwriteMode="dynamic",
            )
        for partition in (
            set(existing_partitions)
            .intersection(partitions)
            .difference(observation.get["parts"])
        ):
            self._write(self._scan([], rows.schema), self._folder(partition))
        return row_count

    def _folder(self, partition: str) -> str:
        return files.join_uri(self.uri, f"{PARTITION_COLUMN}={partition}")


@contextmanager
def _prepare_for_write(rows: DataFrame, clustered: bool) -> Iterator[DataFrame]:
    """Yield ``rows`` rebalanced by partition, or as is with concurrent writers if ``clustered``."""
    with overridden_settings(
        rows.sparkSession, _CONCURRENT_WRITER_CONF if clustered else {}
    ):
        yield rows if clustered else rows.hint("rebalance", PARTITION_COLUMN)


def key_partition(key: str) -> Column:
    """Return a key's partition value: by range for integers, by hash otherwise, and 0 for nulls."""
    # Both branches cast to string first, so each is valid for any key type.
    partition_expr = f"""if(typeof(`{key}`) IN ('tinyint', 'smallint', 'int', 'bigint'),
        bigint(string(`{key}`)) div {KEYS_PER_RANGE} % {MAX_RANGES},
        crc32(string(`{key}`)) % {NUM_HASH_PARTITIONS})"""
    return F.expr(f"string(coalesce({partition_expr}, 0))")


class Run(NamedTuple):
    """A single append to a table. The row count, ``rows``, is only set by ``append``."""

    number: int
    name: str
    rows: int | None = None


@dataclass(eq=False)
class RunTable(Table):
    """A table appended to in numbered runs, one partition each until a rewrite compacts them.

    Every row permanently keeps its run number. The names of compacted runs are recorded in the
    control table ``folded_names``. Externally written files can be ``inherited`` as run 0: they are
    read in place until the first rewrite and are never modified.
    """

    folded_names: Table | None = None
    inherited: str | None = None

    def exists(self) -> bool:
        return bool(self.runs() or self.inherited)

    def runs(self) -> list[Run]:
        """List one run per partition, oldest first. A compacted one has its last run's number."""
        labels = (label.partition("-") for label in self._partitions(BATCH_COLUMN))
        return sorted(Run(int(number), name) for number, _, name in labels)

    def last_run(self) -> int:
        """Return the latest run number, or 0 if there are no runs."""
        return max((run.number for run in self.runs()), default=0)

    def has_run(self, name: str) -> bool:
        """Return whether an append with this name has ever been committed."""
        return self._number_of(_sanitize_run_name(name)) is not None

    def schema(self) -> StructType:
        """Return the data schema. Schema evolution is additive, so the latest run has all columns."""
        self._require_existing()
        latest_uris = [self._folder(run) for run in self.runs()[-1:]]
        return self._scan(latest_uris or [self.inherited]).drop(RUN_COLUMN).schema

    def read_stored(self) -> DataFrame:
        return self._read_after(-1, self.schema())

    def read_or_empty(self, schema: StructType) -> DataFrame:
        return self._read_after(-1, schema).drop(RUN_COLUMN)

    def read_runs(self, after: int, through: int, with_run: bool = False) -> DataFrame:
        """Read the rows added by runs from ``after`` (exclusive) to ``through`` (inclusive)."""
        rows = self._read_after(after, self.schema(), through)
        rows = rows.where(F.col(RUN_COLUMN).between(after + 1, through))
        return rows if with_run else rows.drop(RUN_COLUMN)

    def read_run(self, number: int, schema: StructType | None = None) -> DataFrame:
        """Read the rows added by one run. Pass ``schema`` to skip schema inference."""
        rows = self._read_after(number - 1, schema or self.schema(), number)
        return rows.where(F.col(RUN_COLUMN) == number).drop(RUN_COLUMN)

    def stored_bytes(self) -> int:
        inherited_sizes = (
            files.stored_bytes(self.spark, uri) for uri in self._inherited(self.runs())
        )
        return super().stored_bytes() + sum(inherited_sizes)

    def append(
        self,
        rows: DataFrame,
        name: str | None = None,
        *,
        number: int | None = None,
        allow_new_columns: bool = False,
        skip_empty: bool = False,
    ) -> Run:
        """Append rows as the next run, creating the table on first use.

        The append is a no-op if ``name`` is already committed or the table has reached run
        ``number``, which makes it idempotent for restarted jobs and replayed micro-batches. With
        ``skip_empty``, appending no rows to an existing table is also a no-op.

        Columns are matched by name. A missing column, extra column or type mismatch raises
        ``SchemaDriftError`` before anything is written. With ``allow_new_columns``, extra
        columns are added to the schema instead and read as null in earlier rows.
        """
        exists, last_run = self.exists(), self.last_run()
        schema = self.schema() if exists else rows.schema
        if allow_new_columns:
            schema = merge_schemas(schema, rows.schema)
        validate_schema(rows.schema, schema)
        run = Run(last_run + 1 if number is None else number, _sanitize_run_name(name))
        committed_number = (
            run.number
            if run.number <= last_run and exists
            else self._number_of(run.name)
        )
        if committed_number is not None:
            return Run(
                committed_number, run.name, self.read_run(committed_number).count()
            )

        with files.TemporaryFolder(self.spark, self.uri, "_incoming") as staging:
            staging_uri = files.join_uri(staging.uri, "rows")
            aligned_df = rows.select(
                *(f"`{name.replace('`', '``')}`" for name in schema.names)
            )
            row_count = self._write(
                aligned_df.withColumn(RUN_COLUMN, F.lit(run.number).cast("long")),
                staging_uri,
            )
            if skip_empty and exists and not row_count:
                return Run(last_run, run.name, 0)
            if self.last_run() != last_run:
                raise TableError(f"another writer has appended to {self.uri} meanwhile")
            files.move(self.spark, staging_uri, self._folder(run))
        return run._replace(rows=row_count)

    def replace(self, rows: DataFrame, number: int | None = None) -> int:
        """Overwrite the table with ``rows``, a snapshot at run ``number``. Return the row count."""
        number = self.last_run() if number is None else number
        return self._fold(
            rows.withColumn(RUN_COLUMN, F.lit(number).cast("long")), number, self.runs()
        )

    def rewrite(self, stored_df: DataFrame) -> int:
        return self._fold(stored_df, self.last_run(), self.runs())

    def copy_to(self, target: "RunTable") -> None:
        target._fold(self.read_stored(), self.last_run(), self.runs())

    def remove_run(self, number: int) -> None:
        """Delete the rows of one run. Its number and name cannot be reused."""
        if containing_run := next(
            (run for run in self.runs() if run.number >= number), None
        ):
            if containing_run.name == _FOLDED:
                self.rewrite(self.read_stored().where(F.col(RUN_COLUMN) != number))
            elif containing_run.number == number:
                self._write(
                    self._scan([], self.schema().add(RUN_COLUMN, "long")),
                    self._folder(containing_run),
                )

    def _read_after(
        self, after: int, schema: StructType, through: float = math.inf
    ) -> DataFrame:
        runs = self.runs()
        uris = [
            self._folder(run)
            for run in runs
            if run.number > after and (run.number <= through or run.name == _FOLDED)
        ]
        rows = self._scan(uris, StructType(list(schema)).add(RUN_COLUMN, "long"))
        if after < 0 and (inherited_uris := self._inherited(runs)):
            return (
                self._scan(inherited_uris, schema)
                .withColumn(RUN_COLUMN, F.lit(0))
                .unionByName(rows)
            )
        return rows

    def _inherited(self, runs: Sequence[Run]) -> list[str]:
        is_compacted = any(run.name == _FOLDED for run in runs)
        return [self.inherited] if self.inherited and not is_compacted else []

    def _number_of(self, name: str) -> int | None:
        if name == _UNNAMED:
            return None
        numbers = [run.number for run in self.runs() if run.name == name]
        if not numbers and self.folded_names.exists():
            matches_df = self.folded_names.read().where(F.col("name") == name)
            numbers = [row.number for row in matches_df.collect()]
        return min(numbers, default=None)

    def _fold(self, stored_df: DataFrame, number: int, runs: Sequence[Run]) -> int:
        if named_runs := [
            run[:2] for run in runs if run.name not in (_UNNAMED, _FOLDED)
        ]:
            names_df = self.spark.createDataFrame(
                named_runs, "number long, name string"
            ).coalesce(1)
            existing_names_df = self.folded_names.read_or_empty(names_df.schema)
            self.folded_names.replace(existing_names_df.union(names_df).distinct())
        staging_uri = self._spare()
        label = _format_run_label(Run(number, _FOLDED))
        row_count = self._write(
            stored_df.withColumn(BATCH_COLUMN, F.lit(label)),
            staging_uri,
            partitionBy=BATCH_COLUMN,
        )
        if not row_count:
            self._write(
                self._scan([], stored_df.schema),
                files.join_uri(staging_uri, f"{BATCH_COLUMN}={label}"),
            )
        self._publish()
        return row_count

    def _folder(self, run: Run) -> str:
        return files.join_uri(self.uri, f"{BATCH_COLUMN}={_format_run_label(run)}")


def _format_run_label(run: Run) -> str:
    return f"{run.number:08d}-{run.name}"


def _sanitize_run_name(name: str | None) -> str:
    """Return a path-safe run name, hashing names that are unsafe or reserved."""
    if not name:
        return _UNNAMED
    is_safe = re.fullmatch(r"[a-z0-9_-]{1,80}", name) and name not in (
        _UNNAMED,
        _FOLDED,
    )
    return name if is_safe else sha256(name.encode()).hexdigest()
