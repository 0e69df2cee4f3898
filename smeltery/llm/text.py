"""Vectorised word splitting, line splitting and n-gram hashing over flat byte arrays of text."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltery.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    get_parent_indices,
    iter_chunk_slices,
    ranges,
    sums,
)
from smeltery.llm.memory import frees_memory

# Small enough for the arrays derived from a block to fit in the CPU cache.
BLOCK_BYTES = 2**19

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges in a block, such as words. ``bounds`` holds the per-text span offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return get_parent_indices(self.bounds)

    def remaining(self) -> np.ndarray:
        """Return the number of spans from each span (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.starts))

    def characters(self) -> np.ndarray:
        """Return the number of code points in each span."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        span_indices = np.searchsorted(self.ends, continuations, "right")
        continuation_counts = np.bincount(span_indices, minlength=len(self.starts))
        return self.ends - self.starts - continuation_counts

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each span."""
        windows = read_uint64_windows(self.data)
        sizes = self.ends - self.starts
        hashes = windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes += sizes.astype(np.uint64) * GOLDEN_RATIO_64
        long_spans = np.flatnonzero(sizes > 8)
        n_extra_chunks = (sizes[long_spans] - 1) // 8
        span = np.repeat(long_spans, n_extra_chunks)
        offset = 8 * ranges(np.ones_like(long_spans), n_extra_chunks)
        chunks = (
            windows[self.starts[span] + offset]
            & _LOW_BYTE_MASKS[np.minimum(sizes[span] - offset, 8)]
        )
        hashes[long_spans] += sums(
            mix64(chunks + offset.astype(np.uint64) * GOLDEN_RATIO_64),
            sizes_to_offsets(n_extra_chunks),
        )
        return mix64(hashes)


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as concatenated UTF-8 bytes, with byte offsets in ``bounds``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | Iterable[str]) -> "Texts":
        """Build a batch from a string or binary column. Nulls are treated as empty texts."""
        column = (
            texts if isinstance(texts, pa.Array) else pa.array(list(texts), pa.string())
        )
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(np.frombuffer(data or b"", np.uint8), bounds)[: len(column)]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, rows: slice) -> "Texts":
        bounds = self.bounds[rows.start : rows.stop + 1]
        return Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def blocks(self, size: int = BLOCK_BYTES) -> Iterator["Texts"]:
        """Yield consecutive blocks of about ``size`` bytes, without splitting any text."""
        return (self[rows] for rows in iter_chunk_slices(self.bounds, size))

    def between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes in an inclusive range of ASCII characters."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of the bytes in a small set of ASCII characters."""
        mask = np.zeros(len(self.data), bool)
        for byte in characters.encode():
            mask |= self.data == byte
        return mask

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return sums(mask, self.bounds)

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data + self.between("A", "Z") * np.uint8(32), self.bounds)

    def words(self) -> Spans:
        """Split the texts into words on ASCII whitespace."""
        return self.runs(~(self.between("\t", "\r") | self.among(" ")))

    def lines(self) -> Spans:
        """Split the texts on line feeds, skipping empty lines."""
        return self.runs(~self.among("\n"))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.bounds))


def map_text_blocks(func: Callable[[Texts], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to the ``text`` column in an Arrow UDF, one block of texts at a time."""

    @frees_memory
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, Texts.of(batch).blocks())

    return F.arrow_udf(map_batches, result_type)(F.col("text").cast("string"))


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def extend_rolling_hashes(ngrams: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    """Extend each n-gram's rolling hash by one word."""
    return ngrams * GOLDEN_RATIO_64 + next_words


def ngram_hashes(words: Spans, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words starting at each word, truncated at the end of its text."""
    hashes = words.hashes()
    remaining = words.remaining()
    ngrams = hashes.copy()
    for step in range(1, size):
        next_words = np.where(remaining[:-step] > step, hashes[step:], 0)
        ngrams[:-step] = extend_rolling_hashes(ngrams[:-step], next_words)
        ngrams[-step:] *= GOLDEN_RATIO_64
    return mix64(ngrams)
