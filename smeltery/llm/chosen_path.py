"""Chosen-path trees over MinHash signatures: the executor side of the set similarity join.

Each node samples ``1 / threshold`` signature positions on average. A set follows one branch per
position, keyed by its token at that position. Two sets at the threshold therefore share one node
per depth in expectation, while less similar sets diverge quickly (Christiani, Pagh and Sivertsen,
"Scalable and robust set similarity join", 2018).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from smeltery.llm import arrays
from smeltery.llm.key_filter import KeyFilter
from smeltery.llm.memory import frees_memory
from smeltery.llm.text import Texts, ngram_hashes

SIGNATURE_TOKENS = 128

_BRANCH_BATCH_SIZE = 2_000
_ELEMENT_BATCH_SIZE = 2**15
# Leaves up to this size are screened in one batch, since building a matrix per leaf is slower.
_SMALL_LEAF_SIZE = 24


@dataclass(frozen=True)
class Forest:
    """A chosen-path forest sized to find a pair at ``threshold`` with probability ``recall``.

    Node sizes are checked at each of ``depths``, and nodes with at most ``leaf_size`` sets become
    leaves. The recall holds even for pairs that reach the maximum depth; most stop at the first.
    """

    threshold: float = 0.8
    recall: float = 0.995
    depths: tuple[int, ...] = (5, 8, 11)
    leaf_size: int = 250

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")

    def trees(self) -> int:
        """Return the minimum number of trees needed to reach the target recall."""
        match_probs = self._agreement_chances()
        miss_probs = self._parting_chances()
        miss_probs[: self.least_agreement()] = 1
        return next(
            n for n in count(1) if match_probs @ miss_probs**n <= 1 - self.recall
        )

    def least_agreement(self) -> int:
        """Return the minimum number of matching tokens for a candidate pair.

        The cutoff uses at most 1% of the allowed false negative rate.
        """
        return int(
            np.searchsorted(self._agreement_chances().cumsum(), (1 - self.recall) / 100)
        )

    def _agreement_chances(self) -> np.ndarray:
        n, p = SIGNATURE_TOKENS, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
        )

    def _parting_chances(self) -> np.ndarray:
        """Return the probability of sharing no node at maximum depth, by matching token count."""
        similarity = np.arange(SIGNATURE_TOKENS + 1) / SIGNATURE_TOKENS
        branches, extra_prob = divmod(1 / self.threshold, 1)
        miss_probs = np.zeros(len(similarity))
        for _ in range(self.depths[-1]):
            branch_miss = 1 - similarity * (1 - miss_probs)
            miss_probs = branch_miss**branches * (
                1 - extra_prob + extra_prob * branch_miss
            )
        return miss_probs

    def descend(
        self,
        levels: int,
        batches: Iterable[pa.RecordBatch],
        wanted: KeyFilter | None = None,
    ) -> Iterator[pa.RecordBatch]:
        """Route each set from its current ``nodes`` to its descendant nodes ``levels`` below.

        If ``wanted`` is given, emit only the nodes that pass that Bloom filter.
        """
        for batch in batches:
            for start in range(0, batch.num_rows, _BRANCH_BATCH_SIZE):
                sets = batch.slice(start, _BRANCH_BATCH_SIZE)
                tokens = _unpack_signatures(sets)
                nodes, offsets = arrays.flatten_lists(sets["nodes"])
                rows = arrays.get_parent_indices(offsets)
                for _ in range(levels):
                    node_hashes = arrays.mix64(nodes)
                    branches = (1 / self.threshold + node_hashes / 2.0**64).astype(
                        np.int64
                    )
                    rows = np.repeat(rows, branches)
                    branch_keys = arrays.mix64(
                        arrays.ranges(node_hashes.view(np.int64), branches)
                    )
                    nodes = arrays.mix64(
                        branch_keys + tokens[rows, branch_keys % SIGNATURE_TOKENS]
                    )
                nodes = nodes.view(np.int64)
                selection = wanted.passes(nodes) if wanted else slice(None)
                members = sets.select(["set_id", "component"]).take(rows[selection])
                yield members.append_column("node", pa.array(nodes[selection]))

    @frees_memory
    def screen(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare signatures pairwise within each leaf and yield the sets in any candidate pair.

        Sets connected by candidate pairs form a new ``node``, with their minimum component ID in
        ``heaviest``. Sets already in the same component are never paired.
        """
        min_matches = self.least_agreement()
        for batch, offsets in arrays.rebatch_by_group(batches, "node"):
            tokens = _unpack_signatures(batch)
            components = batch["component"].to_numpy()
            is_small = np.diff(offsets) <= _SMALL_LEAF_SIZE
            starts, ends = offsets[:-1], offsets[1:]
            labels = _screen_leaf_batch(
                tokens, components, starts[is_small], ends[is_small], min_matches
            )
            for start, end in zip(starts[~is_small], ends[~is_small]):
                pairs = _find_candidate_pairs(
                    tokens[start:end], components[start:end], min_matches
                )
                labels[start:end] = start + _find_connected_components(pairs)
            min_components = _min_per_label(components, labels)
            nodes = arrays.mix64(batch["node"].to_numpy() + min_components)
            members = {name: batch[name] for name in ("set_id", "component")}
            members |= {"node": nodes.view(np.int64), "heaviest": min_components}
            yield pa.record_batch(members).filter(np.bincount(labels)[labels] > 1)

    @frees_memory
    def confirm(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify exact Jaccard similarity within each node and yield edges that span the matches.

        Each set is linked to the minimum component ID it can reach. The edges are therefore
        independent of row order, so output from a failed task and its retry can be safely mixed.
        """
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return denominator * overlap >= numerator * (size_sum - overlap)

        for batch, offsets in arrays.rebatch_by_group(batches, "node"):
            sets, components = (
                Texts.of(batch["shingles"]),
                batch["component"].to_numpy(),
            )
            labels = np.arange(batch.num_rows)
            sizes = np.diff(sets.bounds) // 8
            starts, ends = offsets[:-1], offsets[1:]
            pair_starts, is_larger = starts[ends - starts == 2], ends - starts > 2
            overlap = np.array(
                [_count_common_hashes(sets[row : row + 2].data) for row in pair_starts],
                np.int64,
            )
            labels[pair_starts + 1] -= meets_threshold(
                overlap, sizes[pair_starts] + sizes[pair_starts + 1]
            )
            for start, end in zip(starts[is_larger], ends[is_larger]):
                group = sets[start:end]
                overlap = _intersection_sizes(
                    group.data.view(np.uint64), group.bounds // 8
                )
                adjacency = meets_threshold(
                    overlap, sizes[start:end, None] + sizes[start:end]
                )
                labels[start:end] = start + _find_connected_components(adjacency)
            yield pa.record_batch(
                {"a": components, "b": _min_per_label(components, labels)}
            )


def build_shingle_sets(
    texts: Texts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each lowercased text's sorted, distinct 64-bit shingle hashes, and their offsets."""
    words = texts.lowered().words()
    is_shingle = words.remaining() >= shingle_words
    is_shingle[words.bounds[:-1][words.counts() > 0]] = True
    hashes = ngram_hashes(words, shingle_words)[is_shingle]
    offsets = arrays.sizes_to_offsets(arrays.sums(is_shingle, words.bounds))
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], arrays.sizes_to_offsets(
        arrays.sums(is_first[:-1], offsets)
    )


def packed_sets(shingle_words: int, texts: Texts) -> pa.Array:
    """Serialize each text's shingle set as a single binary value."""
    return arrays.to_binary_array(*build_shingle_sets(texts, shingle_words))


def sketch(shingle_words: int, texts: Texts) -> pa.StructArray:
    """Return each shingle set's size, 128-bit digest and MinHash signature of 16-bit tokens."""
    shingles, offsets = build_shingle_sets(texts, shingle_words)
    minhashes = arrays.compute_minhashes(shingles, offsets, SIGNATURE_TOKENS)
    tokens = arrays.mix64(minhashes).astype(np.uint16).ravel()
    return arrays.to_struct_array(
        n_shingles=np.diff(offsets),
        digest_high=arrays.sums(shingles, offsets).view(np.int64),
        digest_low=arrays.sums(arrays.mix64(shingles), offsets).view(np.int64),
        signature=arrays.to_binary_array(
            tokens, np.arange(len(offsets)) * SIGNATURE_TOKENS
        ),
    )


def _unpack_signatures(batch: pa.RecordBatch) -> np.ndarray:
    return (
        Texts.of(batch["signature"]).data.view(np.uint16).reshape(-1, SIGNATURE_TOKENS)
    )


def _find_candidate_pairs(
    tokens: np.ndarray, components: np.ndarray, min_matches: int
) -> np.ndarray:
    """Return the adjacency matrix of cross-component pairs with enough matching tokens."""
    other_rows = np.flatnonzero(components > components.min())
    pairs = np.zeros((len(tokens), len(tokens)), bool)
    pairs[other_rows] = (tokens[other_rows, None] == tokens).sum(
        axis=2, dtype=np.uint8
    ) >= min_matches
    return (pairs | pairs.T) & (components[:, None] != components)


def _screen_leaf_batch(
    tokens: np.ndarray,
    components: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    min_matches: int,
) -> np.ndarray:
    """Label each row with the lowest row index reachable via candidate pairs in these leaves."""
    rows = arrays.ranges(starts, ends - starts)
    ends = np.repeat(ends, ends - starts)
    candidates = []
    for distance in range(1, _SMALL_LEAF_SIZE):
        left = rows[rows + distance < ends]
        left = left[components[left] != components[left + distance]]
        left = left[
            (tokens[left] == tokens[left + distance]).sum(axis=1, dtype=np.uint8)
            >= min_matches
        ]
        candidates.append(np.stack([left, left + distance]))
    labels = np.arange(len(tokens))
    pairs = np.hstack(candidates)
    while pairs.size:
        np.minimum.at(labels, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
        pairs = labels[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    return labels


def _count_common_hashes(packed: np.ndarray) -> int:
    """Return the intersection size of two hash sets, given their concatenated bytes."""
    hashes = np.sort(packed.view(np.uint64))
    return np.count_nonzero(hashes[1:] == hashes[:-1])


def _intersection_sizes(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes of sorted hash sets, one hash range at a time.

    Only the off-diagonal entries are meaningful.
    """
    n_sets = len(offsets) - 1
    n_chunks = len(elements) // _ELEMENT_BATCH_SIZE + 1
    lower_bounds = np.array(
        [2**64 * chunk // n_chunks for chunk in range(n_chunks)], np.uint64
    )
    splits = [
        start + elements[start:end].searchsorted(lower_bounds)
        for start, end in pairwise(offsets)
    ]
    overlap = np.zeros((n_sets, n_sets), np.int64)
    for starts, ends in pairwise([*np.transpose(splits), offsets[1:]]):
        chunk = elements[arrays.ranges(starts, ends - starts)]
        order = np.argsort(chunk)
        counts = np.diff(arrays.find_run_offsets(chunk[order]))
        rows = np.repeat(np.arange(n_sets), ends - starts)[
            order[np.repeat(counts > 1, counts)]
        ]
        column_offsets = arrays.sizes_to_offsets(counts[counts > 1])
        incidence = np.zeros((n_sets, len(column_offsets)), np.float32)
        incidence[rows, arrays.get_parent_indices(column_offsets)] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap


def _min_per_label(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the minimum value in each row's label group. Each label indexes a row in its group."""
    minima = values.copy()
    np.minimum.at(minima, labels, values)
    return minima[labels]


def _find_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a small symmetric adjacency matrix with its lowest reachable row index."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
