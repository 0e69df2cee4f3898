"""Remove passages that already appear in an earlier document, using a partitioned suffix array.

Only the first ``min_length`` bytes of a suffix (its *window*) matter, so the suffix array can be
partitioned into buckets as long as equal windows share a bucket. A window's bucket is determined by
its *minimizer*, the minimum rank of its 12-byte substrings. Adjacent windows usually share a
minimizer and are shuffled together as one *segment*, which reduces the shuffle from 50 times the
text size to 3.1 times. Each bucket sorts its suffixes and finds the repeated ones in the
longest-previous-factor array. Hashes are used only for partitioning and matches are compared on
bytes, so the result is exact.

Frequent minimizers are salted across several buckets. Each bucket finds its local repeats, and the
first occurrences of its windows are compared in a second round, partitioned by the whole window.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm import arrays
from smeltery.llm.copies import deduplicate_hot_keys, has_duplicate_keys
from smeltery.llm.frames import PassthroughColumns
from smeltery.llm.memory import frees_memory, configure_arrow_batch_size
from smeltery.llm.suffix_array import longest_previous_factors
from smeltery.llm.text import Texts, read_uint64_windows
from smeltery.session import choose_task_count
from smeltery.sources.scratch import Steps, materialize

MIN_LENGTH = 50
# Buckets are processed in this many shuffle passes. Only one shuffle is on disk at a time.
NUM_PASSES = 3
# Number of suffixes each task receives, and number it sorts at once.
SUFFIXES_PER_BUCKET = 2**23
SORTED_SUFFIXES = 2**18
# Frequent minimizers beyond this limit each go to a single task, which processes them in chunks.
MAX_SALTED_MINIMIZERS = 200_000

_ANCHOR_BYTES = 12
_SAMPLES_PER_BUCKET = 32
_SAMPLES_PER_SALT = 4
_SHUFFLE_BATCH_BYTES = 2**24

# The text checksum distinguishes rows that share an id.
_ROW_KEY = ["doc_id", "checksum"]
_SEGMENT_BATCH_SCHEMA = """bucket int, tray array<byte>, doc_id array<long>, checksum array<long>,
    offset array<int>, bytes array<binary>"""
# Each row is a repeated span, packed as start * 2^32 + end, or a window deferred to the second round.
_MATCH_SCHEMA = (
    "doc_id long, checksum long, span long, window binary, offsets array<int>"
)
_CUT_RESULT_SCHEMA = "n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"


def cut_repeated_passages(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    whole_characters: bool = False,
    sweeps: int = NUM_PASSES,
) -> DataFrame:
    """Remove every ``min_length``-byte window that also appears in a document with a smaller id.

    Adds ``n_bytes``, ``n_removed``, the maximal ``removed`` byte ranges and the ``kept`` bytes.
    ``kept`` is guaranteed to be valid UTF-8 only with ``whole_characters``, which extends the
    ranges to character boundaries. Matches are found in the original input, may overlap and never
    cross document boundaries.

    Null text is treated as empty. Repeats within a document or between rows with the same id are
    preserved. Rows with a null id are excluded from matching and keep all their text.
    """
    if min_length < _ANCHOR_BYTES:
        raise ValueError(f"min_length must be at least {_ANCHOR_BYTES}")
    configure_arrow_batch_size(docs.sparkSession)
    text = F.col("text").cast("string")
    doc_id = F.col("doc_id").cast("long")
    # Every segment includes the checksum. Use a constant if possible, as it compresses away in the shuffle.
    checksum = (
        F.xxhash64(text) if has_duplicate_keys(docs, doc_id) else F.lit(0).cast("long")
    )
    passthrough = PassthroughColumns(
        docs, doc_id=doc_id, checksum=checksum, bytes=text.cast("binary")
    )
    corpus = passthrough.rows.select(*_ROW_KEY, "bytes").where(
        F.col("doc_id").isNotNull()
    )
    corpus = deduplicate_hot_keys(corpus, "doc_id", ["checksum"])
    docs_with_spans = passthrough.rows.join(
        _find_repeated_spans(corpus, min_length, sweeps), _ROW_KEY, "left"
    )

    @frees_memory
    def remove_repeated_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for column, spans in batches:
            texts = Texts.of(column)
            for row_slice in arrays.iter_chunk_slices(
                texts.bounds, _SHUFFLE_BATCH_BYTES // 8
            ):
                yield _remove_spans(
                    texts[row_slice], spans[row_slice], whole_characters
                )

    result = docs_with_spans.withColumn(
        "cut", F.arrow_udf(remove_repeated_spans, _CUT_RESULT_SCHEMA)("bytes", "spans")
    )
    return passthrough.restore(
        result.select("*", "cut.*"), "n_bytes", "n_removed", "removed", "kept"
    )


def deduplicate_passages(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove repeated passages from ``text`` and drop documents whose text is removed entirely.

    Null and empty texts are unchanged. See ``cut_repeated_passages`` for other edge cases.
    """
    passthrough = PassthroughColumns(
        docs, doc_id="doc_id", text="text", has_text=F.col("text").isNotNull()
    )
    deduplicated = cut_repeated_passages(
        passthrough.rows, min_length, whole_characters=True
    )
    remaining = deduplicated.where(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_bytes"))
    )
    result = remaining.withColumn(
        "text", F.when(F.col("has_text"), F.col("kept").cast("string"))
    )
    return passthrough.restore(result, "text").to(docs.schema)


@dataclass(frozen=True)
class _PartitionPlan:
    """Assigns each minimizer's windows to a shuffle pass, a bucket and a sub-bucket (``tray``).

    The assignment depends only on the window and its row, not on where batch boundaries split the
    segments. It is therefore deterministic across task retries, even if the row order changes.
    """

    length: int
    sweeps: int
    buckets: int
    salts: pd.Series

    @frees_memory
    def parcels(
        self, pass_index: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the segments for one pass, in batches with one row per bucket."""
        buffered, buffered_bytes = [], 0
        for batch in batches:
            texts = Texts.of(batch["bytes"])
            for chunk_start in range(
                0, len(texts.data) - self.length + 1, SORTED_SUFFIXES
            ):
                buffered.append(self._segments(pass_index, batch, texts, chunk_start))
                buffered_bytes += buffered[-1].nbytes
                if buffered_bytes >= _SHUFFLE_BATCH_BYTES:
                    yield _group_segments_by_bucket(buffered)
                    buffered, buffered_bytes = [], 0
        if buffered:
            yield _group_segments_by_bucket(buffered)

    def _segments(
        self, pass_index: int, rows: pa.RecordBatch, texts: Texts, chunk_start: int
    ) -> pa.RecordBatch:
        chunk = texts.data[
            chunk_start : chunk_start + SORTED_SUFFIXES + self.length - 1
        ]
        minimizers = _compute_minimizers(chunk, self.length)
        low, high = texts.bounds.searchsorted(
            [chunk_start, chunk_start + len(minimizers)]
        )
        edges = np.sort(
            np.append(
                chunk_start + arrays.find_run_offsets(minimizers),
                texts.bounds[low:high],
            )
        )
        minimizer = minimizers[edges[:-1] - chunk_start]
        selected = np.flatnonzero(minimizer % self.sweeps == pass_index)
        row = texts.bounds.searchsorted(edges[selected], "right") - 1
        ends = np.minimum(edges[selected + 1] + self.length - 1, texts.bounds[row + 1])
        sizes = ends - edges[selected]
        has_window = sizes >= self.length
        selected, row, sizes = selected[has_window], row[has_window], sizes[has_window]

        starts = edges[selected]
        partition_hash = arrays.mix64(minimizer[selected])
        doc_id, checksum = (rows[name].to_numpy()[row] for name in _ROW_KEY)
        salt_counts = self.salts.reindex(minimizer[selected], fill_value=1).to_numpy(
            np.uint64
        )
        salt = (
            arrays.mix64(arrays.mix64(doc_id) + checksum.astype(np.uint64))
            % salt_counts
        )
        sub_bucket = (partition_hash >> 57).astype(np.int8)
        return pa.record_batch(
            {
                "bucket": ((partition_hash + salt) % self.buckets).astype(np.int32),
                # A negative id marks a salted sub-bucket, which has only some copies of its windows.
                "tray": np.where(salt_counts > 1, ~sub_bucket, sub_bucket),
                "doc_id": doc_id,
                "checksum": checksum,
                "offset": (starts - texts.bounds[row]).astype(np.int32),
                "bytes": _extract_byte_slices(texts.data, starts, sizes),
            }
        )


def _find_repeated_spans(corpus: DataFrame, length: int, sweeps: int) -> DataFrame:
    """Return the repeated ``spans`` of each text that has any. Spans are unordered and may overlap."""
    plan = _plan_partitions(corpus, length, sweeps)
    with Steps(corpus.sparkSession) as steps:
        pass_results = [
            steps.store(
                corpus.mapInArrow(
                    partial(plan.parcels, pass_index), _SEGMENT_BATCH_SCHEMA
                )
                .repartitionById(plan.buckets, "bucket")
                .mapInArrow(partial(_find_repeats_in_bucket, length), _MATCH_SCHEMA)
            )
            for pass_index in range(sweeps)
        ]
        matches = reduce(DataFrame.union, pass_results)
        deferred = matches.where(F.col("span").isNull())
        repeated = matches.where(F.col("span").isNotNull())
        if num_windows := deferred.count():
            num_tasks = max(
                choose_task_count(corpus.sparkSession), num_windows // SORTED_SUFFIXES
            )
            by_window = deferred.repartition(num_tasks, "window")
            repeated = repeated.union(
                by_window.mapInArrow(
                    partial(_find_repeats_in_windows, length), _MATCH_SCHEMA
                )
            )
        return materialize(
            repeated.groupBy(*_ROW_KEY).agg(F.collect_set("span").alias("spans"))
        )


def _plan_partitions(corpus: DataFrame, length: int, sweeps: int) -> _PartitionPlan:
    """Choose the bucket count and sample a few windows per bucket to find the minimizers to salt."""
    size = F.length("bytes")
    bytes_per_pass = (corpus.agg(F.sum(size)).first()[0] or 0) // sweeps
    num_buckets = max(
        choose_task_count(corpus.sparkSession),
        bytes_per_pass // SUFFIXES_PER_BUCKET + 1,
    )
    stride = max(bytes_per_pass // (num_buckets * _SAMPLES_PER_BUCKET), length)

    def compute_window_minimizers(windows: pa.Array) -> pa.Array:
        return pa.array(
            _compute_minimizers(Texts.of(windows).data, length)[::length], pa.int64()
        )

    sample_offsets = F.sequence("first", size - length, F.lit(stride))
    sampled_windows = F.transform(
        sample_offsets, lambda offset: F.substring("bytes", offset + 1, length)
    )
    hot_minimizers = (
        corpus.withColumn("first", (F.rand(0) * stride).cast("int"))
        .where(F.col("first") <= size - length)
        .select(F.explode(sampled_windows).alias("window"))
        .select(
            F.arrow_udf(compute_window_minimizers, "long")("window").alias("minimizer")
        )
        .groupBy("minimizer")
        .agg(F.floor(F.count("*") / _SAMPLES_PER_SALT).alias("salts"))
        .where(F.col("salts") > 1)
        .orderBy(F.desc("salts"), "minimizer")
        .limit(MAX_SALTED_MINIMIZERS)
        .toArrow()
    )
    minimizers = hot_minimizers["minimizer"].to_numpy().astype(np.uint32)
    return _PartitionPlan(
        length,
        sweeps,
        num_buckets,
        pd.Series(hot_minimizers["salts"].to_numpy(), minimizers),
    )


def _compute_minimizers(data: np.ndarray, length: int) -> np.ndarray:
    """Return the minimizer of every ``length``-byte window in ``data``."""
    return _sliding_minimum(_compute_anchor_ranks(data), length - _ANCHOR_BYTES + 1)


def _compute_anchor_ranks(data: np.ndarray) -> np.ndarray:
    """Hash the anchor at each position, giving the lowest ranks to anchors that cannot overlap much.

    These are the anchors in which only the first four-byte substring has a low hash. Because they
    are spaced apart, the minimizer changes less often than with a plain hash, so segments are longer.
    """
    ngrams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)).copy()
    multiplier = np.uint32(arrays.GOLDEN_RATIO_64 >> 32)
    hashes = np.ones(len(data) - _ANCHOR_BYTES + 1, np.uint32)
    for offset in range(0, _ANCHOR_BYTES, 4):
        hashes += ngrams[offset : offset + len(hashes)]
        hashes *= multiplier
        hashes ^= hashes >> 15
    ngrams_per_anchor = _ANCHOR_BYTES - 3
    ngrams *= multiplier
    is_high = ngrams >= 2**32 // ngrams_per_anchor
    is_spaced = ~is_high[: len(hashes)] & _sliding_minimum(
        is_high[1:], ngrams_per_anchor - 1
    )
    # Spaced anchors use the lower half of the rank range, and all others use the upper half.
    hashes >>= 1
    hashes |= 2**31
    hashes[np.flatnonzero(is_spaced)] -= 2**31
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _extract_byte_slices(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    return arrays.to_binary_array(
        data.take(arrays.ranges(starts, sizes)), arrays.sizes_to_offsets(sizes)
    )


def _group_segments_by_bucket(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    segments = pa.concat_batches(batches).sort_by("bucket")
    bounds = arrays.find_run_offsets(segments["bucket"].to_numpy())
    list_columns = {
        name: arrays.to_list_array(segments[name], bounds)
        for name in segments.schema.names[1:]
    }
    return pa.record_batch(
        {"bucket": segments["bucket"].take(bounds[:-1]), **list_columns}
    )


@frees_memory
def _find_repeats_in_bucket(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find first-round repeats with one suffix array per sub-bucket, or per chunk if it is oversized."""
    sub_buckets: dict[int, list[pa.RecordBatch]] = {}
    for batch in batches:
        segments = pa.record_batch(
            {name: batch[name].flatten() for name in batch.schema.names[1:]}
        )
        segments = segments.sort_by("tray")
        sub_bucket = segments["tray"].to_numpy()
        for start, end in pairwise(arrays.find_run_offsets(sub_bucket)):
            sub_buckets.setdefault(sub_bucket[start], []).append(segments[start:end])

    for sub_bucket, segment_batches in sub_buckets.items():
        segments = pa.concat_batches(segment_batches)
        window_counts = np.diff(Texts.of(segments["bytes"]).bounds) - length + 1
        is_complete = sub_bucket >= 0 and window_counts.sum() <= SORTED_SUFFIXES
        for row_slice in arrays.iter_chunk_slices(
            arrays.sizes_to_offsets(window_counts), SORTED_SUFFIXES
        ):
            yield from _find_repeats_in_segments(
                segments[row_slice], length, is_complete
            )


def _find_repeats_in_segments(
    segments: pa.RecordBatch, length: int, is_complete: bool
) -> Iterator[pa.RecordBatch]:
    texts = Texts.of(segments["bytes"])
    window_counts = np.diff(texts.bounds) - length + 1
    starts = arrays.ranges(texts.bounds[:-1], window_counts)
    segment_ids = np.repeat(np.arange(len(texts)), window_counts)
    shift = segments["offset"].to_numpy() - texts.bounds[:-1]

    candidates = _filter_by_repeated_prefix(texts.data, starts, length // 2)
    doc_ids = segments["doc_id"].to_numpy()[segment_ids[candidates]]
    factors = longest_previous_factors(
        texts.data, starts[candidates], doc_ids, length, floor=length
    )
    repeated = candidates[factors >= length]
    yield _merge_windows_into_spans(
        segments,
        segment_ids[repeated],
        starts[repeated] + shift[segment_ids[repeated]],
        length,
    )

    if not is_complete:
        starts, segment_ids = np.delete(starts, repeated), np.delete(
            segment_ids, repeated
        )
        first_occurrences = pa.table(
            {
                **{name: segments[name].take(segment_ids) for name in _ROW_KEY},
                "window": _extract_byte_slices(
                    texts.data, starts, np.full(len(starts), length)
                ),
                "offset": (starts + shift[segment_ids]).astype(np.int32),
            }
        )
        grouped = first_occurrences.group_by([*_ROW_KEY, "window"], use_threads=False)
        for rows in grouped.aggregate([("offset", "distinct")]).to_batches():
            yield _build_match_batch(
                rows, window=rows["window"], offsets=rows["offset_distinct"]
            )


def _filter_by_repeated_prefix(
    data: np.ndarray, starts: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return the indices of the suffixes to sort. A suffix with a unique prefix has no long match."""
    words = read_uint64_windows(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, prefix_length - 7, 8):
        hashes ^= hashes >> 32
        hashes += words[offset:][starts]
        hashes *= arrays.GOLDEN_RATIO_64
    index_bits = len(starts).bit_length()
    packed = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(starts), dtype=np.uint64)
    )
    matches_previous = np.zeros(len(starts) + 1, bool)
    matches_previous[1:-1] = (packed[1:] ^ packed[:-1]) >> index_bits == 0
    return np.sort(
        packed[matches_previous[1:] | matches_previous[:-1]] % (1 << index_bits)
    ).astype(np.int64)


def _find_repeats_in_windows(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find second-round repeats with one suffix array. Each window represents all of its offsets."""
    if buffered := list(batches):
        rows = pa.concat_batches(buffered)
        windows = Texts.of(rows["window"])
        doc_ids = rows["doc_id"].to_numpy()
        starts = windows.bounds[:-1]
        factors = longest_previous_factors(
            windows.data, starts, doc_ids, length, floor=length
        )
        rows = rows.filter(factors >= length)
        offsets, bounds = arrays.flatten_lists(rows["offsets"])
        row = arrays.get_parent_indices(bounds)
        yield _merge_windows_into_spans(
            rows, row, offsets[np.lexsort((offsets, row))].astype(np.int64), length
        )


def _merge_windows_into_spans(
    rows: pa.RecordBatch, row: np.ndarray, offsets: np.ndarray, length: int
) -> pa.RecordBatch:
    """Merge each row's overlapping or adjacent windows into spans. Windows must be in ascending order."""
    is_boundary = np.ones(len(row) + 1, bool)
    is_boundary[1:-1] = (np.diff(row) != 0) | (np.diff(offsets) > length)
    spans = offsets[is_boundary[:-1]] << 32 | offsets[is_boundary[1:]] + length
    return _build_match_batch(
        rows.select(_ROW_KEY).take(row[is_boundary[:-1]]), span=spans
    )


def _build_match_batch(
    rows: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    column_types = {
        "span": pa.int64(),
        "window": pa.binary(),
        "offsets": pa.list_(pa.int32()),
    }
    null_columns = {
        name: pa.nulls(rows.num_rows, dtype) for name, dtype in column_types.items()
    }
    return pa.record_batch(
        {name: rows[name] for name in _ROW_KEY} | null_columns | columns
    )


def _remove_spans(
    texts: Texts, spans: pa.ListArray, whole_characters: bool
) -> pa.StructArray:
    packed, bounds = arrays.flatten_lists(spans)
    text_starts = texts.bounds[arrays.get_parent_indices(bounds)]
    starts = np.sort(text_starts + (packed >> 32))
    ends = np.sort(text_starts + (packed & 0xFFFFFFFF))
    if whole_characters:
        is_continuation_byte = np.append((texts.data & 0xC0) == 0x80, False)
        is_continuation_byte[texts.bounds] = False
        for _ in range(3):
            starts -= is_continuation_byte[starts]
            ends += is_continuation_byte[ends]
    # Independently sorted starts and ends still cover the same bytes. The running maximum trims overlaps.
    edges = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.data)]]
    )
    is_removed = np.repeat(
        np.arange(len(edges) - 1) % 2 == 1, np.diff(np.maximum.accumulate(edges))
    )

    runs = texts.runs(is_removed)
    text_starts = texts.bounds[runs.owners()]
    sizes = np.diff(texts.bounds)
    removed_sizes = arrays.sums(runs.ends - runs.starts, runs.bounds)
    return arrays.to_struct_array(
        n_bytes=sizes,
        n_removed=removed_sizes,
        removed=arrays.to_list_array(
            arrays.to_struct_array(
                start=runs.starts - text_starts, end=runs.ends - text_starts
            ),
            runs.bounds,
        ),
        kept=arrays.to_binary_array(
            texts.data[~is_removed], arrays.sizes_to_offsets(sizes - removed_sizes)
        ),
    )
