"""Skew handling for rows so heavily duplicated that content hashing cannot balance partitions.

Duplicate rows share an ID, so hot keys are detected from IDs alone, and a corpus without hot keys
is returned unchanged. Only DataFrame operations are used.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.operators.joins import join_sized_lookup
from smeltery.sources.scratch import materialize, materialize_and_count

# An ID with more rows than this is a hot key.
MAX_ROWS_PER_ID = 100


def has_duplicate_keys(df: DataFrame, key: Column) -> bool:
    """Return whether any two rows have the same ``key``. Null keys are treated as equal."""
    return not df.groupBy(key.alias("id")).count().where(F.col("count") > 1).isEmpty()


def salt_hot_keys(df: DataFrame, key: str, hash_col: str) -> DataFrame:
    """Salt ``hash_col`` so that it is unique among rows with a hot, non-null ``key``.

    The salt is each duplicate's row number, so the new hashes do not depend on the partitioning.
    Duplicates are numbered in slices, limiting each window to about the square root of their count.
    """

    def add_salt(hot_df: DataFrame) -> DataFrame:
        slice_keys = [hash_col, "slice"]
        sliced_df = materialize(
            hot_df.withColumn("slice", F.floor(F.rand(0) * F.sqrt("id_rows")))
        )
        offset = F.sum("count").over(
            Window.partitionBy(hash_col).orderBy("slice")
        ) - F.col("count")
        offsets_df = (
            sliced_df.groupBy(*slice_keys)
            .count()
            .select(*slice_keys, offset.alias("earlier"))
        )
        salt = F.col("earlier") + F.row_number().over(
            Window.partitionBy(*slice_keys).orderBy(hash_col)
        )
        return sliced_df.join(offsets_df, slice_keys).withColumn(
            hash_col, F.xxhash64(hash_col, salt)
        )

    return _transform_hot_keys(df, key, add_salt)


def deduplicate_hot_keys(
    df: DataFrame, key: str, content_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate rows with a hot, non-null ``key`` on that key and ``content_cols``."""
    return _transform_hot_keys(
        df, key, lambda hot_df: hot_df.dropDuplicates([key, *content_cols])
    )


def _transform_hot_keys(
    df: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    counts_df = df.groupBy(key).agg(F.count("*").alias("id_rows"))
    hot_keys_df, n_keys = materialize_and_count(
        counts_df.where(F.col("id_rows") > MAX_ROWS_PER_ID)
    )
    if not n_keys:
        return df
    transformed_df = transform(
        join_sized_lookup(df, (hot_keys_df, n_keys), [key])
    ).select(*df.columns)
    return transformed_df.unionByName(
        join_sized_lookup(df, (hot_keys_df, n_keys), [key], "left_anti")
    )
