"""Equi-joins for cases that a plain join handles badly: null keys, skew and uneven table sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.skew import build_hot_key_filter

MAX_BROADCAST_BYTES = 32 * 2**20
# With a few numeric columns per row, a broadcast of this many rows stays below about 64 MB.
MAX_BROADCAST_ROWS = 1_000_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping the join key columns from ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table of any size with at most one row per key.

    Hot keys use a broadcast join, so their rows are not shuffled. The broadcast stays small
    because the number of hot keys is bounded. ``how`` must be inner, left, left_semi or left_anti.
    """
    keys = list(keys)
    # Hot keys are identified by hash, and hashes are only comparable when the data types match.
    types_match = all(
        df.schema[key].dataType == lookup_df.schema[key].dataType for key in keys
    )
    is_hot = build_hot_key_filter(df, keys) if types_match else None
    if is_hot is None:
        return df.join(lookup_df, keys, how)
    hot_df = df.where(is_hot).join(F.broadcast(lookup_df.where(is_hot)), keys, how)
    return hot_df.unionByName(df.where(~is_hot).join(lookup_df, keys, how))


def join_dimension(
    df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``df`` to a materialized, usually small dimension table with at most one row per key.

    Broadcasts the dimension if its uncompressed size is within ``max_broadcast_bytes``.
    Otherwise falls back to ``join_skewed``.
    """
    size_bytes = dimension_df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).collect()[0][0]
    if (size_bytes or 0) <= max_broadcast_bytes:
        return df.join(F.broadcast(dimension_df), list(keys), how)
    return join_skewed(df, dimension_df, keys, how)


def join_sized_lookup(
    df: DataFrame,
    lookup: tuple[DataFrame, int],
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized lookup table, passed as ``(DataFrame, row count)``.

    The table must have unique keys and only a few numeric columns. Broadcasts it if it is
    small enough, and otherwise falls back to ``join_skewed``.
    """
    lookup_df, row_count = lookup
    if row_count <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return join_skewed(df, lookup_df, keys, how)
