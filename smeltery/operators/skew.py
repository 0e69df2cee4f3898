"""Skew detection: find the hot keys that would overload a task.

Sampling only affects how work is partitioned, never the results.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.session import choose_task_count

# Slices are hash-partitioned, so many slices per task are needed to balance the load.
SLICES_PER_TASK = 16
MAX_SLICES = 32_000
SAMPLES_PER_SLICE = 12
# A key is hot once it has a quarter as many rows as an average task.
HOT_KEY_MIN_SLICES = SLICES_PER_TASK // 4
HOT_KEY_MIN_SAMPLES = HOT_KEY_MIN_SLICES * SAMPLES_PER_SLICE


def key_hash(keys: Sequence[str]) -> Column:
    """Hash key columns of any type, nulls included. With no keys, all rows form one group."""
    return F.xxhash64(*keys) if keys else F.lit(0).cast("long")


def sample_for_slicing(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Return a sorted, bounded sample in which ``SAMPLES_PER_SLICE`` rows represent one slice.

    Counts the rows first unless ``row_count``, which may be approximate, is provided.
    """
    row_count = df.count() if row_count is None else row_count
    num_slices = min(
        SLICES_PER_TASK * choose_task_count(df.sparkSession, row_count), MAX_SLICES
    )
    sample_size = SAMPLES_PER_SLICE * num_slices
    return (
        df.sample(sample_size / max(row_count, sample_size), seed=0)
        .orderBy(*df.columns)
        .limit(2 * sample_size)
    )


def build_hot_key_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Build a predicate matching up to ``MAX_SLICES`` hot keys, or None if ``df`` has none."""
    sample_df = sample_for_slicing(df.select(key_hash(keys).alias("key")))
    sample_counts = Counter(row.key for row in sample_df.collect())
    hot_keys = [
        key for key, count in sample_counts.items() if count >= HOT_KEY_MIN_SAMPLES
    ]
    return key_hash(keys).isin(hot_keys) if hot_keys else None
