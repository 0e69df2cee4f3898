"""Sketch-based approximate aggregates with small, known error bounds."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**15 registers: at most 16 KB per sketch, with a standard error of 0.6%.
DISTINCT_PRECISION = 15
# Normalized rank error is below 0.1%, with 99% confidence.
QUANTILE_PRECISION = 4096


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch that can be stored and merged.

    Values are hashed first, because the sketch would ignore the empty string.
    """
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_PRECISION
    )


def approx_distinct(value: Column) -> Column:
    """Estimate the number of distinct non-null values."""
    return F.hll_sketch_estimate(distinct_sketch(value))


def quantile_sketch(value: Column) -> Column:
    """Aggregate 64-bit integers into a KLL sketch, whose quantiles are actual input values.

    ``percentile_approx`` uses doubles and would lose precision above 2**53.
    """
    return F.kll_sketch_agg_bigint(value, QUANTILE_PRECISION)


def get_sketch_quantiles(sketch: Column, ranks: Sequence[float]) -> Column:
    """Return the quantiles of a non-empty sketch at the given ranks (between 0 and 1)."""
    return F.kll_sketch_get_quantile_bigint(sketch, F.lit(list(ranks)))
