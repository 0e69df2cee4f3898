"""A Bloom filter that lets tasks avoid shuffling keys that are definitely not in a table."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 32 MB. Exceeding capacity raises the false positive rate but never causes false negatives.
MAX_CELLS = 2**22

_KEYS_PER_CELL = 4
# A key's low bits select its 64-bit cell, and the six bits at each shift select a bit in that cell.
_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over 64-bit hashes, with few false positives and no false negatives."""

    cells: np.ndarray

    @classmethod
    def of(cls, table: DataFrame, rows: int) -> "KeyFilter":
        """Build a filter from the ``key`` column of ``table``, sized for about ``rows`` keys."""
        cells = np.zeros(
            min(2 ** (rows // _KEYS_PER_CELL).bit_length(), MAX_CELLS), np.int64
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {n}) & 63))" for n in _SHIFTS
        )
        cell_index = F.col("key").bitwiseAND(len(cells) - 1).alias("cell")
        masks = (
            table.groupBy(cell_index)
            .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
            .toArrow()
        )
        cells[masks["cell"].to_numpy()] = masks["bits"].to_numpy()
        return cls(cells)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the table."""
        masks = np.zeros(len(keys), np.int64)
        for shift in _SHIFTS:
            masks |= 1 << (keys >> shift & 63)
        return self.cells[keys & (len(self.cells) - 1)] & masks == masks
