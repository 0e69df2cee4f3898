"""Storage-agnostic access to operational source tables for ingestion."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from smeltery.errors import SchemaDriftError
from smeltery.operators.ranges import rows_above


@dataclass(frozen=True)
class SourceTable:
    """A source table with a monotonically increasing integer column ``key``.

    ``rows`` is a DataFrame or a function that returns one. The function receives an exclusive
    lower bound on the key, or None, so it can partition the read over only the remaining rows.
    The first ingest starts strictly above ``initial_mark``.
    """

    rows: DataFrame | Callable[[int | None], DataFrame]
    key: str = "id"
    name: str = "customers"
    initial_mark: int = 0

    def read(self, lower_bound: int | None = None) -> DataFrame:
        """Read all rows, or those with a key greater than ``lower_bound``, in the source schema."""
        df = self.rows if isinstance(self.rows, DataFrame) else self.rows(lower_bound)
        integer_columns = [
            f.name for f in df.schema if isinstance(f.dataType, IntegralType)
        ]
        if self.key not in integer_columns:
            raise SchemaDriftError(f"{self.name} has no integer column {self.key}")
        return df if lower_bound is None else rows_above(df, self.key, lower_bound)
