"""A Bloom filter for isolating the rows that a batch may affect, without shuffling the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import MAX_BROADCAST_ROWS
from smeltery.sources.scratch import Steps

_KEYS_PER_CELL = 8
# The six bits at each of these offsets in a key's hash select one bit in its 64-bit cell.
_SHIFTS = (46, 52, 58)


class BloomFilter:
    """A Bloom filter over ``keys``, sized for about ``count`` keys and small enough to broadcast.

    Exceeding its capacity raises the false positive rate but never causes false negatives.
    """

    def __init__(self, keys: DataFrame, count: int, steps: Steps):
        key_hash = F.xxhash64(
            *(F.col(field.name).cast(field.dataType) for field in keys.schema)
        )
        self._cell = F.pmod(
            key_hash, F.lit(min(count // _KEYS_PER_CELL + 1, MAX_BROADCAST_ROWS))
        )
        self._bits, one = F.lit(0), F.lit(1).cast("long")
        for shift in _SHIFTS:
            bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            self._bits = self._bits.bitwiseOR(
                F.call_function("shiftleft", one, bit_index)
            )
        cells_df = keys.groupBy(self._cell.alias("_cell")).agg(
            F.bit_or(self._bits).alias("_bits")
        )
        self._cells = steps.store(cells_df)

    def split(
        self, df: DataFrame, also: Column | bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches. Equal keys stay together.

        Rows where ``also`` is true count as matches regardless of key. ``also`` must not be null.
        """
        joined_df = df.join(
            F.broadcast(self._cells), self._cell == F.col("_cell"), "left"
        )
        may_match = F.col("_bits").bitwiseAND(self._bits).eqNullSafe(self._bits) | also
        return joined_df.where(may_match).select(df.columns), joined_df.where(
            ~may_match
        ).select(df.columns)
