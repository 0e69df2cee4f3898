"""SCD Type 2 history of each customer's name, email and country.

Validity intervals alone are not enough to merge a late-arriving change, which may split an interval
at a version with unchanged attributes. One state row per customer and timestamp is therefore also
stored, partitioned by the same key ranges. Each state row includes the interval it opens, so the
history can be derived without a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.customers import (
    CUSTOMER_SCHEMA,
    ATTRIBUTE_COLUMNS,
    KEY_COLUMNS,
    TIE_BREAK_COLUMNS,
    is_deletion,
)
from smeltery.errors import TableError
from smeltery.operators.changes import DELETED_COLUMN
from smeltery.operators.conform import conform_to_schema
from smeltery.operators.history import (
    OPENS_INTERVAL_COLUMN,
    to_scd2_rows,
    compute_validity_intervals,
)
from smeltery.operators.sieve import BloomFilter
from smeltery.sources.lake import BRONZE, HISTORY, HISTORY_STATES, Lake
from smeltery.sources.scratch import Steps

_STATE_SCHEMA = (
    StructType(list(CUSTOMER_SCHEMA))
    .add("change_id", "long")
    .add(DELETED_COLUMN, "boolean")
)
_STORED_SCHEMA = (
    StructType(list(_STATE_SCHEMA))
    .add(OPENS_INTERVAL_COLUMN, "boolean")
    .add("valid_to", "timestamp_ntz")
)
_VERSION_KEY = [*KEY_COLUMNS, "updated_at"]


def rebuild_history(lake: Lake) -> int:
    """Rebuild the history from bronze and all merged change feeds, and return its row count."""
    states_table = lake[HISTORY_STATES]
    bronze_df = conform_to_schema(
        lake[BRONZE].read(), _STATE_SCHEMA, {DELETED_COLUMN: F.lit(False)}
    )
    changes_df = states_table.read_or_empty(_STATE_SCHEMA).where(
        F.col("change_id").isNotNull()
    )
    states_table.replace(
        _to_state_rows(bronze_df.unionByName(changes_df)), clustered=True
    )
    intervals_df = _build_validity_intervals(states_table.read_or_empty(_STORED_SCHEMA))
    return lake[HISTORY].replace(intervals_df, clustered=True)


def merge_feed_into_history(lake: Lake, feed_df: DataFrame) -> int:
    """Merge a change feed, including late-arriving rows and deletes, into the history.

    Only the key ranges containing the feed's ids are read. Unaffected state rows in those ranges
    are copied directly to the new files, except for a few Bloom filter false positives. The rest
    are materialized together with the feed, because ordering them takes several passes.
    The merge is idempotent and safe to retry after a failure. Returns the number of affected ids.
    """
    history_table = lake[HISTORY]
    states_table = lake[HISTORY_STATES]
    for table in (history_table, states_table):
        if not table.exists():
            raise TableError(f"there is no table at {table.uri}")
    changes_df = conform_to_schema(
        feed_df, _STATE_SCHEMA, {DELETED_COLUMN: is_deletion()}
    )
    changes_df = changes_df.dropna(subset=_VERSION_KEY)
    with Steps(lake.spark) as steps:
        ids_df, id_count = steps.store_counted(
            changes_df.select(*KEY_COLUMNS).distinct()
        )
        partitions = states_table.parts_of(ids_df)
        bloom_filter = BloomFilter(ids_df, id_count, steps)

        # Also backfill intervals for state rows that were stored without them.
        stored_df = states_table.read_parts(partitions, _STORED_SCHEMA)
        affected_df, unaffected_df = bloom_filter.split(
            stored_df, also=F.isnull(OPENS_INTERVAL_COLUMN)
        )
        versions_df, row_count = steps.store_counted(
            changes_df.unionByName(affected_df.select(changes_df.columns))
        )
        states_table.overwrite(
            _to_state_rows(versions_df, row_count).unionByName(unaffected_df),
            partitions,
            clustered=True,
        )

        intervals_df = _build_validity_intervals(
            states_table.read_parts(partitions, _STORED_SCHEMA)
        )
        history_table.overwrite(intervals_df, partitions, clustered=True)
    return id_count


def _to_state_rows(versions_df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Build state rows. Feed rows win timestamp ties because bronze has a null ``change_id``."""
    tie_break_cols = ["change_id", *TIE_BREAK_COLUMNS, DELETED_COLUMN]
    return compute_validity_intervals(
        versions_df,
        KEY_COLUMNS,
        "updated_at",
        tie_break_cols,
        ATTRIBUTE_COLUMNS,
        row_count,
    )


def _build_validity_intervals(states_df: DataFrame) -> DataFrame:
    return to_scd2_rows(states_df, KEY_COLUMNS, "updated_at", ATTRIBUTE_COLUMNS)
