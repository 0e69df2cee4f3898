"""Build validity intervals, transitions and month-end snapshots from timestamped versions.

All three drop rows with a null key or time, and deduplicate on key and time by keeping the
greatest version by ``tie_break``, with nulls lowest.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.time import month_start
from smeltery.operators.changes import DELETED_COLUMN
from smeltery.operators.timeline import (
    Timeline,
    first_non_null_after,
    last_non_null_before,
)
from smeltery.operators.versions import latest_per_key

OPENS_INTERVAL_COLUMN = "opens_interval"


def compute_validity_intervals(
    versions: DataFrame,
    keys: Sequence[str],
    time: str,
    tie_break: Sequence[str],
    tracked_cols: Sequence[str],
    n_rows: int | None = None,
) -> DataFrame:
    """Return one state per key and time, with ``OPENS_INTERVAL_COLUMN`` and ``valid_to`` added.

    An interval is a period in which ``tracked_cols`` are unchanged. A tombstone (``DELETED_COLUMN``
    is true) closes an interval without opening another. States and intervals are computed with one
    shuffle and one sort. Each partition holds a key range or a few hot keys, so the result can be
    written by key range without another shuffle. Pass ``n_rows``, if known, to avoid an extra scan
    to count ``versions``.
    """
    versions = versions.dropna(subset=[*keys, time])
    n_rows = versions.count() if n_rows is None else n_rows
    state = F.struct(DELETED_COLUMN, *tracked_cols)
    has_changed = ~F.col("_previous").eqNullSafe(state)
    opens_interval = has_changed & ~F.col(DELETED_COLUMN)

    def deduplicate(df: DataFrame, columns: list[str]) -> DataFrame:
        return latest_per_key(df, columns, tie_break)

    def add_intervals(states: Timeline) -> DataFrame:
        return (
            states.scan(_previous=last_non_null_before(state))
            .scan(_until=first_non_null_after(F.when(has_changed, F.col(time))))
            .rows()
            .withColumns(
                {
                    OPENS_INTERVAL_COLUMN: opens_interval,
                    "valid_to": F.when(opens_interval, F.col("_until")),
                }
            )
            .drop("_previous", "_until")
        )

    timeline = Timeline.of(versions, keys, [time], n_rows)
    non_hot_states = add_intervals(
        timeline.without_hot_keys().in_key_order(n_rows, deduplicate)
    )
    if timeline.is_hot is None:
        return non_hot_states
    return non_hot_states.unionByName(
        add_intervals(timeline.hot_slices(n_rows, deduplicate))
    )


def to_scd2_rows(
    states: DataFrame, keys: Sequence[str], time: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Convert the output of ``compute_validity_intervals`` to SCD Type 2 rows, one per interval.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null while the interval is open.
    """
    return states.where(OPENS_INTERVAL_COLUMN).select(
        *keys, *tracked_cols, F.col(time).alias("valid_from"), "valid_to"
    )


def find_transitions(
    versions: DataFrame,
    keys: Sequence[str],
    time: str,
    tie_break: Sequence[str],
    column: str,
) -> DataFrame:
    """Return changes between consecutive non-null values of ``column`` as from_ and to_ columns."""
    timeline = _build_version_timeline(versions, keys, time, tie_break)
    from_value = F.col("_previous")
    to_value = F.col(column)
    return (
        timeline.scan(_previous=last_non_null_before(to_value))
        .rows()
        .where(from_value != to_value)
        .select(
            *keys,
            time,
            from_value.alias(f"from_{column}"),
            to_value.alias(f"to_{column}"),
        )
    )


def count_keys_at_month_end(
    versions: DataFrame,
    keys: Sequence[str],
    time: str,
    tie_break: Sequence[str],
    column: str,
) -> DataFrame:
    """Return the ``count`` of keys per ``column`` value at the end of each month with a version.

    Each key is first deduplicated to one row per month, so the number of months bounds its window
    partition. Intervals with the same value and range are pre-aggregated before being exploded
    into months.
    """
    with_month = versions.dropna(subset=[*keys, time]).withColumn(
        "_since", month_start(F.col(time))
    )
    months = (
        with_month.select("_since").distinct().agg(F.collect_list("_since")).scalar()
    )
    next_month = F.lead("_since").over(Window.partitionBy(*keys).orderBy("_since"))
    since, until = F.col("_since"), F.col("_until")
    covered_months = F.filter(
        "_months", lambda m: (m >= since) & (until.isNull() | (m < until))
    )
    return (
        latest_per_key(with_month, [*keys, "_since"], [time, *tie_break])
        .select(column, "_since", next_month.alias("_until"))
        .groupBy(column, "_since", "_until")
        .count()
        .withColumn("_months", months)
        .select(F.explode(covered_months).alias("month_start"), column, "count")
        .groupBy("month_start", column)
        .agg(F.sum("count").alias("count"))
    )


def _build_version_timeline(
    versions: DataFrame, keys: Sequence[str], time: str, tie_break: Sequence[str]
) -> Timeline:
    timeline = Timeline.of(versions.dropna(subset=[*keys, time]), keys, [time])
    return timeline.collapse(lambda df, columns: latest_per_key(df, columns, tie_break))
