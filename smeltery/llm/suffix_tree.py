"""Language-model scoring with a word-level probabilistic suffix tree.

The tree is built level by level (Ron, Singer and Tishby, "The power of amnesia", 1996). Each level
counts the n-grams that occur at least ``MIN_COUNT`` times in the training corpus. A context becomes
a state if its next-token distribution diverges from that of its suffix. A state stores discounted
probabilities for the successors that differ, and backs off to its suffix for the remaining mass.

The root is a unigram model of the full vocabulary with add-one smoothing. Each level is counted and
tested as a DataFrame. A text's log probability is a sum of one term per n-gram, so scoring has two
parts: frequent n-grams are looked up in memory in each task, and the rest are joined to the texts.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm import arrays
from smeltery.llm.key_filter import KeyFilter
from smeltery.llm.memory import frees_memory, configure_arrow_batch_size
from smeltery.llm.text import Texts, map_text_blocks, extend_rolling_hashes
from smeltery.session import choose_task_count
from smeltery.sources.scratch import Steps, materialize, materialize_and_count

MAX_CONTEXT = 3
MIN_SHARE = 1e-6
MIN_COUNT = 3
DISCOUNT = 0.75

# The end-of-text token, also used as the start-of-text context. N-grams are 64-bit hashes.
BOUNDARY_TOKEN = 0

_COUNT_BATCH_SIZE = 2**22
_OUTPUT_BATCH_SIZE = 2**17
_TOKENS_PER_BUCKET = 2**19
_BUCKETS_PER_TASK = 16
# A context that would fill more than one chunk of a bucket is salted across several buckets.
_CHUNKS_PER_BUCKET = 16
_COUNT_COLUMNS = ("context", "suffix", "count")
_PACKED_COUNTS_SCHEMA = "bucket long, context binary, suffix binary, count binary"
_COUNTS_SCHEMA = "context long, suffix long, count long"
_PARTIAL_SCORE_SCHEMA = """n_tokens long, n_frequent long, frequent_weight double, gain double,
    rare_ngrams array<long>"""


@dataclass(frozen=True)
class NgramLevel:
    """In-memory lookup table for the frequent n-grams of one order.

    A word is keyed by its hash; a longer n-gram's key packs the indices of its context and suffix
    (n-1)-grams in the previous level. ``gains`` is the log10 ratio of the tree's probability to the
    root's for each n-gram's last token. For each context in the previous level, ``backoff`` is the
    log10 backoff weight for all other successors, and ``is_state`` marks whether it is retained.
    """

    keys: pd.Index
    counts: np.ndarray
    gains: np.ndarray
    backoff: np.ndarray
    is_state: np.ndarray


@dataclass(frozen=True)
class SuffixTree:
    """A trained suffix tree model. ``vocabulary`` holds the ``count`` of each token ``key``.

    ``tail`` holds the per-occurrence score terms of each n-gram ``key`` too rare for ``levels``:
    its unigram ``weight`` if it is a word, and its ``gain`` as a state and as a successor.
    """

    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int
    levels: tuple[NgramLevel, ...]
    tail: DataFrame
    in_tail: KeyFilter

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per document, with the log10 probability of its text as ``score``.

        Also includes ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``base_score``
        (unigram model only) and ``perplexity``. A null or empty text consists of just the end
        token. Rows are scored independently, so ids may be null or duplicated.
        """
        score_block = partial(_score_frequent_ngrams, self.levels, self.in_tail)
        partial_score = map_text_blocks(score_block, _PARTIAL_SCORE_SCHEMA).alias(
            "known"
        )
        frequent_scores = materialize(
            docs.select("doc_id", partial_score)
            .select("doc_id", "known.*")
            .withColumn("row", F.monotonically_increasing_id())
        )
        # Only rare n-grams are joined, so there are no hot join keys.
        rare_scores = (
            frequent_scores.select("row", F.explode("rare_ngrams").alias("key"))
            .join(self.tail, "key")
            .groupBy("row")
            .agg(
                F.count("weight").alias("n_rare"),
                F.sum("weight").alias("rare_weight"),
                F.sum("gain").alias("rare_gain"),
            )
        )
        log_total = math.log10(self.tokens + self.distinct_tokens + 1)
        base_score = (
            F.col("frequent_weight")
            + F.col("rare_weight")
            - F.col("n_tokens") * log_total
        )
        score = base_score + F.col("gain") + F.col("rare_gain")
        return (
            frequent_scores.join(rare_scores, "row", "left")
            .fillna(0, ["n_rare", "rare_weight", "rare_gain"])
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_frequent") + F.col("n_rare")).alias("n_known"),
                base_score.alias("base_score"),
                score.alias("score"),
                F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
            )
        )


def train_suffix_tree(
    docs: DataFrame, max_context: int = MAX_CONTEXT, min_share: float = MIN_SHARE
) -> SuffixTree:
    """Train a suffix tree with contexts of up to ``max_context`` words, in one pass per level.

    Each text is tokenized into ASCII-lowercased words followed by an end token. Null texts are
    treated as empty and duplicate rows are all counted. With an empty corpus, every token is the
    unknown token, with probability 1.

    N-grams whose count is at least ``min_share`` of all tokens (at most ``1 / min_share`` per
    order) are sent to every task instead of joined. This affects performance, but not the scores.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(F.col("text").cast("string"))
    vocabulary = materialize(_count_words(texts))
    count = F.col("count")
    totals = vocabulary.agg(
        F.sum(count), F.count("*"), F.count_if(count >= MIN_COUNT)
    ).first()
    n_tokens = totals[0] or 0
    vocab_size = totals[1]
    n_rows = totals[2]
    head_threshold = max(MIN_COUNT, math.ceil(min_share * n_tokens))

    words = vocabulary.where(count >= head_threshold).toArrow().sort_by("key")
    hashes = pd.Index(words["key"].to_numpy())
    counts = words["count"].to_numpy()
    levels = [
        NgramLevel(hashes, counts, np.zeros(len(hashes)), np.zeros(1), np.ones(1, bool))
    ]
    root_columns = {
        "probability": (count + 1) / (n_tokens + vocab_size + 1),
        "gain": F.lit(0.0),
    }
    ngrams = vocabulary.withColumns(root_columns)
    tail = ngrams.where(count < head_threshold).select(
        "key", "gain", F.log10(count + 1).alias("weight")
    )
    ngrams = ngrams.where(count >= MIN_COUNT)

    with Steps(docs.sparkSession) as steps:
        while len(levels) <= max_context and n_rows:
            lower_filter, context_counts = KeyFilter.of(ngrams, n_rows), pd.Series(
                levels[-1].counts, hashes
            )
            ngram_counts = _count_ngrams(
                texts,
                len(levels),
                lower_filter,
                n_tokens,
                context_counts,
                head_threshold,
            )
            ngram_stats = _compare_with_lower_order(
                ngram_counts, ngrams, math.log(n_tokens)
            )
            if len(levels) == max_context:
                # No level backs off to the last one, so keep rare n-grams only if they differ.
                ngram_stats = ngram_stats.where(
                    F.col("differs") | (count >= head_threshold)
                )
            ngram_stats, n_rows = steps.store_counted(ngram_stats)
            states = steps.store(
                _select_context_states(ngram_stats, math.log(n_tokens))
            )
            ngrams = steps.store(_compute_level_probabilities(ngram_stats, states))
            head = ngrams.where(count >= head_threshold), states.where(
                F.col("seen") >= head_threshold
            )
            level, hashes = _collect_level(*head, hashes, levels[-1].gains)
            levels.append(level)
            rare_states = states.where(F.col("seen") < head_threshold)
            rare_successors = ngrams.where(
                F.col("is_stored") & (count < head_threshold)
            )
            tail = tail.union(
                rare_states.select("context", F.log10("backoff"), F.lit(None))
            )
            tail = tail.union(rare_successors.select("key", "lift", F.lit(None)))
        terms = (F.sum(name).alias(name) for name in ("gain", "weight"))
        tail, n_rows = materialize_and_count(tail.groupBy("key").agg(*terms))
    return SuffixTree(
        vocabulary,
        n_tokens,
        vocab_size,
        tuple(levels),
        tail,
        KeyFilter.of(tail, n_rows),
    )


def _compare_with_lower_order(
    ngram_counts: DataFrame, lower_order: DataFrame, penalty: float
) -> DataFrame:
    """Add each n-gram's ``lower_order`` estimate, and flag whether its count ``differs`` from it.

    ``penalty`` is the minimum training log-likelihood gain required to store a probability.
    """
    suffixes = lower_order.selectExpr("key AS suffix", "probability AS inherited")
    contexts = lower_order.selectExpr("key AS context", "count AS seen")
    count = F.col("count")
    expected = F.col("seen") * F.col("inherited")
    evidence = count * F.log(count / expected)
    # Join probabilities last: unlike counts, they do not compress well in a shuffle.
    return (
        ngram_counts.join(contexts, "context")
        .join(suffixes, "suffix")
        .withColumns(
            {"evidence": evidence, "differs": evidence - (count - expected) >= penalty}
        )
    )


def _select_context_states(ngram_stats: DataFrame, penalty: float) -> DataFrame:
    """Return each ``context`` kept as a state, with its ``seen`` count and ``backoff`` weight."""
    context_count = F.col("seen")
    n_stored = F.count("*")
    residual_count = context_count - F.sum("count")
    residual_mass = 1 - F.sum("inherited")
    # Total evidence is the context count times the KL divergence from its suffix's distribution.
    residual_evidence = residual_count * F.log(
        F.greatest(residual_count, F.lit(1)) / (context_count * residual_mass)
    )
    is_state = F.sum("evidence") + residual_evidence >= penalty * (1 + n_stored)
    backoff = (residual_count + DISCOUNT * n_stored) / context_count / residual_mass
    return (
        ngram_stats.where("differs")
        .groupBy("context", "seen")
        .agg(is_state.alias("is_state"), backoff.alias("backoff"))
        .where("is_state")
    )


def _compute_level_probabilities(
    ngram_stats: DataFrame, states: DataFrame
) -> DataFrame:
    """Compute the conditional ``probability`` of each n-gram's last token at the next level.

    ``step`` is its log10 ratio to the suffix's probability, and ``lift`` to the backed-off one.
    ``key`` is derived from context and suffix, so it is only computed after their last shuffle.
    """

    def compute_key(contexts: pa.Array, suffixes: pa.Array) -> pa.Array:
        return pa.array(_combine_hashes(contexts.to_numpy(), suffixes.to_numpy()))

    is_stored = F.col("differs") & F.col("backoff").isNotNull()
    backed_off = F.coalesce("backoff", F.lit(1.0)) * F.col("inherited")
    probability = F.when(
        is_stored, (F.col("count") - DISCOUNT) / F.col("seen")
    ).otherwise(backed_off)
    return ngram_stats.join(
        states.select("context", "backoff"), "context", "left"
    ).select(
        F.arrow_udf(compute_key, "long")("context", "suffix").alias("key"),
        "context",
        "suffix",
        "count",
        is_stored.alias("is_stored"),
        probability.alias("probability"),
        F.log10(probability / F.col("inherited")).alias("step"),
        F.log10(probability / backed_off).alias("lift"),
    )


def _collect_level(
    ngrams: DataFrame,
    states: DataFrame,
    lower_hashes: pd.Index,
    lower_gains: np.ndarray,
) -> tuple[NgramLevel, pd.Index]:
    """Collect frequent n-grams and states to the driver, returning the level and its hashes."""
    ngram_table = (
        ngrams.select("key", "context", "suffix", "count", "step")
        .toArrow()
        .sort_by("key")
    )
    hashes, contexts, suffixes, counts, steps = (
        column.to_numpy() for column in ngram_table.columns
    )
    suffix_indices = lower_hashes.get_indexer(suffixes)
    keys = lower_hashes.get_indexer(contexts) << 32 | suffix_indices
    gains = lower_gains[suffix_indices] + steps
    state_table = states.select("context", "backoff").toArrow()
    indices = lower_hashes.get_indexer(state_table["context"].to_numpy())
    backoff = np.zeros(len(lower_hashes))
    is_state = np.zeros(len(lower_hashes), bool)
    backoff[indices], is_state[indices] = (
        np.log10(state_table["backoff"].to_numpy()),
        True,
    )
    return NgramLevel(pd.Index(keys), counts, gains, backoff, is_state), pd.Index(
        hashes
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each token ``key``."""

    def extract_tokens(block: Texts) -> np.ndarray:
        tokens, offsets = _tokenize(block)
        return np.delete(tokens, offsets[:-1])

    @frees_memory
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _pooled(extract_tokens, batches):
            keys, counts = np.unique(tokens, return_counts=True)
            yield pa.record_batch({"key": keys, "count": counts})

    partial_counts = texts.mapInArrow(count_partition, "key long, count long")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _count_ngrams(
    texts: DataFrame,
    depth: int,
    lower_filter: KeyFilter,
    n_tokens: int,
    context_counts: pd.Series,
    head_threshold: int,
) -> DataFrame:
    """Count the n-grams with ``depth`` context tokens that occur at least ``MIN_COUNT`` times.

    Both of their (n-1)-grams occur at least as often, so ``lower_filter`` can prune candidates.
    Most candidates occur only once, so they are shuffled as packed arrays, in buckets whose size
    does not grow with the corpus. N-grams with the same context are adjacent so that it compresses
    well. Hot contexts are salted based on ``context_counts``, which covers every context that
    occurs at least ``head_threshold`` times.
    """
    n_tasks = choose_task_count(texts.sparkSession, n_tokens)
    n_buckets = max(_BUCKETS_PER_TASK * n_tasks, n_tokens // _TOKENS_PER_BUCKET)
    chunk_size = n_tokens // (n_buckets * _CHUNKS_PER_BUCKET) + 1
    hot_counts = context_counts[context_counts >= chunk_size]

    def extract_candidates(block: Texts) -> np.ndarray:
        *_, (hashes, is_valid) = _iter_ngram_hashes(*_tokenize(block), depth)
        passes_filter = is_valid & lower_filter.passes(hashes)
        # The start boundary before a text's first word is the only context that is not an n-gram.
        is_context = (
            passes_filter | (hashes == BOUNDARY_TOKEN) if depth == 1 else passes_filter
        )
        starts = np.flatnonzero(is_context[:-1] & passes_filter[1:])
        return np.stack([hashes[starts], hashes[starts + 1]])

    def assign_buckets(
        contexts: np.ndarray, suffixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort n-grams by salted context hash, and the sorted buckets."""
        n_salts = (
            hot_counts.reindex(contexts, fill_value=head_threshold).to_numpy()
            // chunk_size
            + 1
        )
        salted_hashes = arrays.mix64(contexts + suffixes % n_salts).view(np.int64)
        order = np.argsort(salted_hashes)
        return order, ((salted_hashes[order] >> 32) + 2**31) * n_buckets >> 32

    @frees_memory
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for contexts, suffixes in _pooled(extract_candidates, batches):
            columns = _sum_ngram_counts(
                contexts, suffixes, np.ones(len(contexts), np.int64)
            )
            order, bucket_ids = assign_buckets(*columns[:2])
            offsets = arrays.find_run_offsets(bucket_ids)
            for batch_slice in arrays.iter_chunk_slices(offsets, _OUTPUT_BATCH_SIZE):
                batch_offsets = offsets[batch_slice.start : batch_slice.stop + 1]
                values = (
                    column[order[batch_offsets[0] : batch_offsets[-1]]]
                    for column in columns
                )
                packed = (
                    arrays.to_binary_array(column, batch_offsets - batch_offsets[0])
                    for column in values
                )
                yield pa.record_batch(
                    [bucket_ids[batch_offsets[:-1]], *packed],
                    ["bucket", *_COUNT_COLUMNS],
                )

    @frees_memory
    def merge_bucket_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, _ in arrays.rebatch_by_group(batches, "bucket"):
            packed = (b"".join(batch[name].to_pylist()) for name in _COUNT_COLUMNS)
            columns = _sum_ngram_counts(
                *(np.frombuffer(column, np.int64) for column in packed)
            )
            meets_min_count = columns[-1] >= MIN_COUNT
            yield pa.record_batch(
                [column[meets_min_count] for column in columns], list(_COUNT_COLUMNS)
            )

    return (
        texts.mapInArrow(count_partition, _PACKED_COUNTS_SCHEMA)
        .repartition(n_tasks, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(merge_bucket_counts, _COUNTS_SCHEMA)
    )


def _pooled(
    extract: Callable[[Texts], np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Apply ``extract`` to each text block, yielding about ``_COUNT_BATCH_SIZE`` values at once."""
    buffer, size = [], 0
    for batch in batches:
        for block in Texts.of(batch["text"]).blocks():
            buffer.append(extract(block))
            size += buffer[-1].size
            if size >= _COUNT_BATCH_SIZE:
                values, buffer, size = np.hstack(buffer), [], 0
                yield values
    if size:
        yield np.hstack(buffer)


def _sum_ngram_counts(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Return the context, suffix and total count of each distinct n-gram, sorted by hash."""
    keys = _combine_hashes(contexts, suffixes)
    order = np.argsort(keys)
    offsets = arrays.find_run_offsets(keys[order])
    first_indices = order[offsets[:-1]]
    return [
        contexts[first_indices],
        suffixes[first_indices],
        arrays.sums(counts[order], offsets),
    ]


def _combine_hashes(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute n-gram hashes from the hashes of their context and suffix (n-1)-grams."""
    return arrays.mix64(
        extend_rolling_hashes(contexts.view(np.uint64), suffixes.view(np.uint64))
    ).view(np.int64)


def _iter_ngram_hashes(
    tokens: np.ndarray, offsets: np.ndarray, max_order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order from 1, yield the n-gram hash ending at each token and a validity mask.

    An n-gram is invalid if it crosses into the previous text or is just a text's start boundary.
    """
    positions = np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets))
    hashes = tokens
    yield hashes, positions > 0
    for depth in range(1, max_order):
        hashes = _combine_hashes(np.roll(hashes, 1), hashes)
        yield hashes, positions >= depth


def _tokenize(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and per-text offsets, with a boundary token at both ends of each text.

    The start boundary is only used as a context.
    """
    words = texts.lowered().words()
    offsets = words.bounds + 2 * np.arange(len(words.bounds))
    tokens = np.full(offsets[-1], BOUNDARY_TOKEN, np.int64)
    tokens[arrays.ranges(offsets[:-1] + 1, words.counts())] = words.hashes().view(
        np.int64
    )
    return tokens, offsets


def _lookup_ngram_indices(
    index: pd.Index, ends: np.ndarray, keys: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the position in ``index`` of the n-gram ending at each token, or -1 if absent."""
    indices = np.full(offsets[-1], -1)
    indices[ends] = index.get_indexer(keys)
    return indices


def _get_context_indices(indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    contexts = np.roll(indices, 1)
    contexts[offsets[:-1]] = -1
    return contexts


def _extend_ngrams(
    indices: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end positions and keys of n-grams whose context and suffix are both frequent."""
    contexts = _get_context_indices(indices, offsets)
    ends = np.flatnonzero((contexts | indices) >= 0)
    return ends, contexts[ends] << 32 | indices[ends]


def _score_frequent_ngrams(
    levels: Sequence[NgramLevel], tail_filter: KeyFilter, texts: Texts
) -> pa.StructArray:
    """Return each text's partial score from frequent n-grams, and the rare n-grams to join."""
    tokens, offsets = _tokenize(texts)
    indices = levels[0].keys.get_indexer(tokens)
    is_rare = indices < 0
    weights = np.zeros(len(tokens))
    weights[~is_rare] = np.log10(levels[0].counts[indices[~is_rare]] + 1)
    is_rare[offsets[:-1]], weights[offsets[:-1]] = False, 0

    # Each level overrides the previous one, so a token is scored by its longest suffix state.
    gains = np.zeros(len(tokens))
    hashes, needs_join = map(
        np.stack, zip(*_iter_ngram_hashes(tokens, offsets, len(levels)))
    )
    needs_join[0] &= is_rare & tail_filter.passes(tokens)
    for depth, level in enumerate(levels[1:], 1):
        contexts = _get_context_indices(indices, offsets)
        context_hits = np.flatnonzero(contexts >= 0)
        gains[context_hits] += level.backoff[contexts[context_hits]]
        indices = _lookup_ngram_indices(
            level.keys, *_extend_ngrams(indices, offsets), offsets
        )
        ngram_hits = np.flatnonzero(indices >= 0)
        gains[ngram_hits] = level.gains[indices[ngram_hits]]
        needs_join[depth] &= (indices < 0) & tail_filter.passes(hashes[depth])

    join_key_counts = arrays.sums(needs_join.sum(axis=0), offsets)
    token_counts = np.diff(offsets) - 1
    rare_counts = arrays.sums(is_rare, offsets)
    return arrays.to_struct_array(
        n_tokens=token_counts,
        n_frequent=token_counts - rare_counts,
        frequent_weight=np.add.reduceat(weights, offsets[:-1]),
        gain=np.add.reduceat(gains, offsets[:-1]),
        rare_ngrams=arrays.to_list_array(
            hashes.T[needs_join.T], arrays.sizes_to_offsets(join_key_counts)
        ),
    )
