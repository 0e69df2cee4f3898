"""Detect license notices anywhere in a text using MinHash LSH over sliding windows.

Templates are indexed by size class. A class's windows are two strides wide, and its stride is
longer than its templates, so every notice lies entirely inside a window. This gives a lower bound
on the Jaccard similarity between that window and the template, and each class uses enough LSH bands
for that worst case. Candidate templates are then verified on exact shingles, over spans only
slightly longer than the template, so that a match cannot be assembled from adjacent notices.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm import arrays
from smeltery.llm.license_templates import LICENSE_TEMPLATES
from smeltery.llm.text import Spans, Texts, ngram_hashes, map_text_blocks

SHINGLE_WORDS = 2
MIN_CONTAINMENT = 0.8
COLLISION_PROBABILITY = 0.9999
# The index is sent to every task. These limits keep it below about 100 MB.
MAX_TEMPLATES = 10_000
MAX_TEMPLATE_CHARACTERS = 2**24

BAND_ROWS = 2
# Maximum ratio of notice length to template length, to allow for inserted words.
_SIZE_RATIO = 1.25
_WINDOW_BATCH_SIZE = 1_000
_NOTICES_SCHEMA = (
    "array<struct<license: string, containment: double, start: long, end: long>>"
)


class LicenseNotice(NamedTuple):
    """A verified match, with the fraction of template shingles found and their byte range."""

    license: str
    containment: float
    start: int
    end: int


class _Match(NamedTuple):
    """A template match spanning words ``first`` through ``last``. Better matches sort first.

    ``rank`` holds the negated containment, the number of shingles in the span that are not in the
    template, the negated number of matched template shingles, and the span length.
    """

    rank: tuple[float, int, int, int]
    first: int
    last: int
    license: str
    containment: float


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    collision_probability: float = COLLISION_PROBABILITY,
) -> DataFrame:
    """Add the ``notices`` found anywhere in each text, in order, and their distinct ``licenses``.

    A notice is a passage with at least ``min_containment`` of a template's word bigrams and at most
    25% more bigrams than the template, ignoring case, punctuation and line breaks. Overlapping
    notices are resolved by highest containment, then fewest non-template bigrams, most matched
    bigrams, and shortest span. Licenses that tie on every criterion are all reported. Null or empty
    texts have no notices. Rows are scanned independently, without a shuffle, so duplicate rows and
    null IDs need no special handling.
    """
    index = TemplateIndex(templates, min_containment, collision_probability)
    scanned_df = docs.withColumn(
        "notices", map_text_blocks(index.scan, _NOTICES_SCHEMA)
    )
    return scanned_df.withColumn(
        "licenses", F.array_sort(F.array_distinct("notices.license"))
    )


def compute_band_count(similarity: float, collision_probability: float) -> int:
    """Return the LSH band count needed for ``collision_probability`` at this Jaccard similarity."""
    return math.ceil(
        math.log1p(-collision_probability) / math.log1p(-(similarity**BAND_ROWS))
    )


class TemplateIndex:
    """An LSH index of license templates, grouped by size class."""

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]],
        min_containment: float,
        collision_probability: float,
    ):
        entries = [(name, text) for name, texts in templates.items() for text in texts]
        total_chars = sum(len(text) for _, text in entries)
        if (
            not 0 < len(entries) <= MAX_TEMPLATES
            or total_chars > MAX_TEMPLATE_CHARACTERS
        ):
            raise ValueError(
                "there are no templates, or too many to send to every task"
            )
        by_stride = defaultdict(list)
        for name, text in entries:
            words, shingles = _hash_shingles(Texts.of([text]))
            shingles = shingles[words.remaining() >= SHINGLE_WORDS]
            if not len(shingles):
                raise ValueError(
                    f"a template of {name} has fewer than {SHINGLE_WORDS} words"
                )
            stride = 2 ** math.ceil(math.log2(_SIZE_RATIO * len(shingles)))
            by_stride[stride].append(
                (name, np.unique(shingles), int(_SIZE_RATIO * len(shingles)))
            )
        self.classes = [
            _SizeClass(*item, min_containment, collision_probability)
            for item in by_stride.items()
        ]
        self.known = np.unique(
            np.concatenate([s for group in self.classes for s in group.sets])
        )

    def scan(self, texts: Texts) -> pa.Array:
        """Return the license notices found in each text."""
        words, shingles = _hash_shingles(texts)
        hits = np.flatnonzero(pd.Index(shingles).isin(self.known))
        candidates = [
            matches
            for group in self.classes
            for matches in group.runs(words, shingles, hits)
        ]
        notices = [[] for _ in range(len(texts))]
        for match in _select_best_matches(candidates):
            text_id = words.bounds.searchsorted(match.first, "right") - 1
            start = words.starts[match.first]
            end = words.ends[match.last]
            offset = texts.bounds[text_id]
            notices[text_id].append(
                LicenseNotice(
                    match.license, match.containment, start - offset, end - offset
                )
            )
        fields = zip(
            LicenseNotice._fields, (pa.string(), pa.float64(), pa.int64(), pa.int64())
        )
        return pa.array(notices, pa.list_(pa.struct(fields)))


class _SizeClass:
    """Templates of similar length, with a lookup table from LSH band key to template."""

    def __init__(
        self,
        stride: int,
        templates: list[tuple],
        min_containment: float,
        collision_probability: float,
    ):
        self.stride = stride
        self.names, self.sets, self.reaches = zip(*templates)
        sizes = np.array([len(shingles) for shingles in self.sets])
        self.needed = np.ceil(np.round(min_containment * sizes, 9))
        self.bands = compute_band_count(
            (self.needed / (2 * stride + sizes - self.needed)).min(),
            collision_probability,
        )
        self.table = self._band_keys(np.concatenate(self.sets), sizes, "template")

    def runs(
        self, words: Spans, shingles: np.ndarray, hits: np.ndarray
    ) -> list[Iterator[_Match]]:
        """Return a best-first match iterator per candidate template and viable start position."""
        text_ids, starts, sizes = self._windows(words.bounds, hits)
        candidates = {}
        for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = slice(offset, offset + _WINDOW_BATCH_SIZE)
            window_shingles = shingles[arrays.ranges(starts[batch], sizes[batch])]
            keys = self._band_keys(window_shingles, sizes[batch], "window")
            collisions = keys[keys["key"].isin(self.table["key"])].merge(
                self.table, on="key"
            )
            for window, template in set(
                zip(offset + collisions["window"], collisions["template"])
            ):
                # A match may extend past its window, so it does not depend on window boundaries.
                start = starts[window]
                end = starts[window] + sizes[window]
                limit = min(
                    end + self.reaches[template], words.bounds[text_ids[window] + 1]
                )
                for position, matches in self._verify(
                    template, shingles[start:limit], start, end
                ):
                    candidates[template, position] = matches
        return list(candidates.values())

    def _verify(
        self, template: int, shingles: np.ndarray, start: int, end: int
    ) -> Iterator[tuple]:
        """Yield each position before ``end`` with its matches. ``shingles`` begins at ``start``."""
        name = self.names[template]
        expected = self.sets[template]
        min_matches = int(self.needed[template])
        hits = np.flatnonzero(
            expected.take(expected.searchsorted(shingles), mode="clip") == shingles
        )
        positions = start + hits
        previous = _previous(shingles[hits])
        limits = positions.searchsorted(positions + self.reaches[template])

        def iter_matches(low: int) -> Iterator[_Match]:
            distinct_hits = low + np.flatnonzero(previous[low : limits[low]] < low)
            for n_matched in range(len(distinct_hits), min_matches - 1, -1):
                high = int(distinct_hits[n_matched - 1])
                containment = n_matched / len(expected)
                first = int(positions[low])
                last = int(positions[high])
                rank = (
                    -containment,
                    (last - first) - (high - low),
                    -n_matched,
                    last - first,
                )
                yield _Match(rank, first, last + SHINGLE_WORDS - 1, name, containment)

        is_viable = (positions < end) & (limits - np.arange(len(hits)) >= min_matches)
        return (
            (positions[low], iter_matches(low))
            for low in np.flatnonzero(is_viable).tolist()
        )

    def _windows(self, bounds: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the text index, start and size of windows with enough shingle hits to match."""
        text_ids = np.tile(bounds.searchsorted(hits, "right") - 1, 2)
        offsets = np.concatenate([hits, hits - self.stride]) - bounds[text_ids]
        starts = (bounds[text_ids] + offsets // self.stride * self.stride)[offsets >= 0]
        starts, counts = np.unique(starts, return_counts=True)
        starts = starts[counts >= self.needed.min()]
        text_ids = bounds.searchsorted(starts, "right") - 1
        return (
            text_ids,
            starts,
            np.minimum(2 * self.stride, bounds[text_ids + 1] - starts),
        )

    def _band_keys(
        self, shingles: np.ndarray, sizes: np.ndarray, id_col: str
    ) -> pd.DataFrame:
        minhashes = arrays.compute_minhashes(
            shingles, arrays.sizes_to_offsets(sizes), self.bands * BAND_ROWS
        )
        keys = np.arange(self.bands)
        for row in range(BAND_ROWS):
            keys = arrays.mix64(keys) + minhashes[:, row::BAND_ROWS]
        return pd.DataFrame(
            {"key": keys.ravel(), id_col: np.arange(len(sizes)).repeat(self.bands)}
        )


def _hash_shingles(texts: Texts) -> tuple[Spans, np.ndarray]:
    """Return the alphanumeric word spans and the hash of the shingle starting at each word."""
    lowered = texts.lowered()
    in_word = (
        lowered.between("a", "z") | lowered.between("0", "9") | (lowered.data >= 0x80)
    )
    # UTF-8 lead bytes and sequence lengths of typographic quotes, dashes, spaces and symbols.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        symbol_starts = np.flatnonzero(lowered.data == lead_byte)
        in_word[
            np.minimum(symbol_starts[:, None] + np.arange(length), len(in_word) - 1)
        ] = False
    words = lowered.runs(in_word)
    return words, ngram_hashes(words, SHINGLE_WORDS)


def _previous(items: np.ndarray) -> np.ndarray:
    """Return the index of each item's previous occurrence, or -1 if there is none."""
    order = np.argsort(items, kind="stable")
    previous = np.full(len(items), -1)
    is_duplicate = items[order[1:]] == items[order[:-1]]
    previous[order[1:][is_duplicate]] = order[:-1][is_duplicate]
    return previous


def _select_best_matches(candidates: list[Iterator[_Match]]) -> list[_Match]:
    """Resolve overlapping matches greedily by rank and return the selected ones in text order.

    A rejected match does not suppress other matches and is retried with a shorter span.
    """
    selected = []
    matches_by_word = defaultdict(list)
    heap = []

    def push_next_match(index: int) -> None:
        if match := next(candidates[index], None):
            heapq.heappush(heap, (match, index))

    for index in range(len(candidates)):
        push_next_match(index)
    while heap:
        match, index = heapq.heappop(heap)
        words = range(match.last, match.first - 1, -1)
        overlaps = (other for word in words for other in matches_by_word.get(word, ()))
        if all(
            other.rank == match.rank and other.license != match.license
            for other in overlaps
        ):
            selected.append(match)
            for word in words:
                matches_by_word[word].append(match)
        elif match.first not in matches_by_word:
            push_next_match(index)
    return sorted(selected, key=lambda match: (match.first, match.license))
