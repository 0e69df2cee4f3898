"""Working out what a batch of changes really does to a table with one row per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.nested import comparable
from smeltery.operators.joins import join_null_safe

# The boolean column that marks a change as the removal of its key.
DELETED = "_deleted"
# The struct columns of a net change.
SIDES = ("before", "after")


def net_changes(
    current: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """The keys whose row changes, with the structs ``before`` and ``after``; null means absent.

    ``incoming`` has one row per key, with the columns of ``current`` and ``DELETED``. It takes
    effect unless the current row is greater by ``order_by``, with nulls lowest. Columns of the
    order that only ``incoming`` has are null for the current row.
    """
    values = F.struct(*(name for name in current.columns if name not in keys))
    ranked = current.unionByName(incoming.limit(0), allowMissingColumns=True)
    rank = F.struct(*order_by)
    stored = ranked.select(*keys, values.alias("_stored"), rank.alias("_stored_rank"))
    takes_effect = F.col("_stored").isNull() | (rank >= F.col("_stored_rank"))
    kind = stored.schema["_stored"].dataType
    before = F.col("_stored")
    after = F.when(~F.col(DELETED), values)
    return (
        join_null_safe(incoming, stored, keys, "left")
        .where(
            takes_effect & ~comparable(before, kind).eqNullSafe(comparable(after, kind))
        )
        .select(*keys, before.alias("before"), after.alias("after"))
    )


def differences(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The non-null keys on which two tables disagree, in the shape of ``net_changes``."""
    values = F.struct(*(name for name in old.columns if name not in keys))
    before = old.select(*keys, values.alias("before"))
    after = new.select(*keys, values.alias("after"))
    return before.join(after, list(keys), "full").where(
        ~F.col("before").eqNullSafe(F.col("after"))
    )


def apply_net_changes(
    current: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """``current`` after its ``net_changes``. Applying them again changes nothing."""
    untouched = join_null_safe(current, changes.select(*keys), keys, "left_anti")
    return untouched.unionByName(
        changes.where(F.col("after").isNotNull()).select(*keys, "after.*")
    )


def as_change_rows(changes: DataFrame) -> DataFrame:
    """Net changes as a ``change_type`` with the new values, or the removed ones for a delete."""
    before, after = F.col("before"), F.col("after")
    kind = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    shown = changes.select(
        kind.alias("change_type"), "*", F.coalesce(after, before).alias("_row")
    )
    return shown.select("*", "_row.*").drop(*SIDES, "_row")


def gains_and_losses(
    changes: DataFrame,
    keys: Sequence[str],
    groups: Sequence[str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """For each group, the rows that net changes move in and out, and what they add to ``sums``."""
    before, after = F.col("before"), F.col("after")
    moved = before.isNull() | after.isNull()
    for column in set(groups) - set(keys):
        moved |= ~before[column].eqNullSafe(after[column])
    sides = changes.select(
        *keys,
        moved.alias("_moved"),
        F.posexplode(F.array(before, after)).alias("_side", "_row"),
    )
    is_new = F.col("_side") == 1
    return (
        sides.where(F.col("_row").isNotNull())
        .select("*", "_row.*")
        .groupBy(*groups)
        .agg(
            F.count_if(F.col("_moved") & is_new).alias("gained"),
            F.count_if(F.col("_moved") & ~is_new).alias("lost"),
            *(
                F.sum(F.when(is_new, x).otherwise(-x)).alias(name)
                for name, x in sums.items()
            ),
        )
    )
