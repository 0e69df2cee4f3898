"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class PassthroughColumns:
    """Passes a caller's columns through an operator under temporary aliases to avoid collisions.

    ``rows`` contains the operator's named inputs, followed by the caller's aliased columns.
    """

    def __init__(self, source: DataFrame, /, **inputs: Column | str):
        self._names = {f"carried_{i}": name for i, name in enumerate(source.columns)}
        self.rows = source.select(*inputs.values(), "*").toDF(*inputs, *self._names)

    def restore(self, df: DataFrame, *result_cols: str) -> DataFrame:
        """Select the caller's columns under their original names, followed by ``result_cols``.

        A result column replaces any original column with the same name.
        """
        restored_cols = [
            F.col(alias).alias(name)
            for alias, name in self._names.items()
            if name.lower() not in result_cols
        ]
        return df.select(*restored_cols, *result_cols)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``df`` as a top-level column."""
    passthrough = PassthroughColumns(df, record=struct_col)
    fields = passthrough.rows.schema["record"].dataType.names
    return passthrough.restore(passthrough.rows.select("*", "record.*"), *fields)


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a bucket in ``[0, n_buckets)``, deterministically across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")


def explode_range(count: Column | int) -> Column:
    """Generate one row per integer in ``[0, count)``. ``count`` must be positive."""
    return F.explode(F.sequence(F.lit(0), F.lit(count).cast("int") - 1))
