"""Row-level data quality rules, and key constraints that databases enforce but files do not."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named data quality check. ``violation`` is a SQL predicate that matches failing rows."""

    name: str
    violation: str

    def fails(self) -> Column:
        """Return whether a row fails the rule. As with a CHECK constraint, a null result passes."""
        return F.expr(self.violation).eqNullSafe(True)


def not_null_rule(column: str) -> Rule:
    """Build the ``null_<column>`` rule, which rejects nulls. Empty and blank strings pass."""
    return Rule(f"null_{column}", f"`{column}` IS NULL")


def max_length(column: str, limit: int) -> Rule:
    """Build the ``long_<column>`` rule, which allows at most ``limit`` code points. Nulls pass."""
    return Rule(f"long_{column}", f"length(`{column}`) > {limit:d}")


def fails_any_rule(rules: Sequence[Rule]) -> Column:
    """Return whether a row fails at least one rule. The result is never null."""
    return reduce(or_, (rule.fails() for rule in rules), F.lit(False))


def failure_count_exprs(rules: Sequence[Rule]) -> list[Column]:
    """Return one aggregate per rule, aliased to its name, to count all failures in one pass."""
    return [F.count_if(rule.fails()).alias(rule.name) for rule in rules]


def get_failures_with_reasons(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return failing rows, with the failed rules listed alphabetically in ``failed_checks``."""
    reasons = [
        F.when(rule.fails(), rule.name) for rule in sorted(rules, key=lambda r: r.name)
    ]
    return df.where(fails_any_rule(rules)).withColumn(
        "failed_checks", F.concat_ws(",", *reasons)
    )


def find_key_violations(
    df: DataFrame, primary_key: str, unique: Sequence[str] = ()
) -> DataFrame:
    """Return the values that violate a primary key or unique constraint.

    A null primary key is reported even if it occurs only once. Nulls in unique columns are ignored.
    ``distinct_rows`` is 1 for exact duplicates and greater than 1 for conflicting rows.
    """
    key_structs = [
        F.struct(
            F.lit(name).alias("key_name"), F.col(name).cast("string").alias("key_value")
        )
        for name in (primary_key, *unique)
    ]
    is_null = F.col("key_value").isNull()
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .select(F.inline(F.array(*key_structs)), "_copies")
        .where(~is_null | (F.col("key_name") == primary_key))
        .groupBy("key_name", "key_value")
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .where(is_null | (F.col("row_count") > 1))
    )


def find_orphan_keys(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null foreign key value missing from ``parent_df``, with its ``row_count``.

    Both sides are reduced to one row per value first, so hot keys do not skew the join.
    """
    child_keys_df = df.groupBy(F.col(foreign_key).alias("value")).agg(
        F.count("*").alias("row_count")
    )
    parent_keys_df = parent_df.select(F.col(parent_key).alias("value")).distinct()
    return (
        child_keys_df.where(F.col("value").isNotNull())
        .join(parent_keys_df, "value", "left_anti")
        .select(F.col("value").cast("string").alias("missing_value"), "row_count")
    )
