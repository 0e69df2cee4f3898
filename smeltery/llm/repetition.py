"""Quality rules based on the fraction of a text covered by its own repeated n-grams and lines."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm import arrays
from smeltery.llm.frames import expand_struct
from smeltery.llm.text import Spans, Texts, map_text_blocks, extend_rolling_hashes

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_WORD_PERCENT = 50

# Maximum allowed coverage fraction for each metric, based on table A1 of Rae et al., "Scaling
# language models: methods, analysis and insights from training Gopher", 2021.
COVERAGE_LIMITS = {
    "duplicate_lines": 0.30,
    "duplicate_line_chars": 0.20,
    "top_2gram": 0.20,
    "top_3gram": 0.18,
    "top_4gram": 0.16,
    "duplicate_5grams": 0.15,
    "duplicate_6grams": 0.14,
    "duplicate_7grams": 0.13,
    "duplicate_8grams": 0.12,
    "duplicate_9grams": 0.11,
    "duplicate_10grams": 0.10,
}
_MAX_TOP_NGRAM_SIZE = 4
_MAX_NGRAM_SIZE = 10

_COVERAGE_FIELDS = ", ".join(f"{name}: double" for name in COVERAGE_LIMITS)
_METRICS_SCHEMA = f"""n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, coverage struct<{_COVERAGE_FIELDS}>"""


def measure_repetition(docs: DataFrame) -> DataFrame:
    """Add case-sensitive repetition counts and coverage fractions, computed over each full text.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words covered by trigrams that occur more than once.
    - ``coverage``: fractions named as in ``COVERAGE_LIMITS``. ``duplicate_*`` metrics cover second
      and later occurrences, counting each character once; ``top_*`` metrics cover all occurrences
      of the repeated n-gram with the highest total character count.

    Rows are processed independently with no shuffle, so duplicate rows and null ids have no effect.
    All metrics are 0 for null or empty text.
    """
    return expand_struct(
        docs, map_text_blocks(_compute_repetition_metrics, _METRICS_SCHEMA)
    )


def apply_repetition_rules(
    docs: DataFrame,
    limits: Mapping[str, float] = COVERAGE_LIMITS,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Add the ``measure_repetition`` columns and the results of the repetition rules.

    ``base_failed`` flags texts that are too short (including nulls) or consist mostly of repeated
    words. ``failed_rules`` lists the metrics that exceed their limit; a value equal to the limit
    passes. ``kept`` is true if a document passes both checks.
    """
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_WORD_PERCENT * F.col("n_words")
    )
    violations = [
        F.when(F.col("coverage")[rule] > limit, rule) for rule, limit in limits.items()
    ]
    failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
    passes_rules = ~base_failed & (F.size(failed_rules) == 0)
    return measure_repetition(docs).withColumns(
        {"base_failed": base_failed, "kept": passes_rules, "failed_rules": failed_rules}
    )


def find_repeated_ngrams(
    words: Spans, hashes: np.ndarray, max_size: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Find the n-grams that repeat within their text, for each n from 2 to ``max_size``.

    Yields n, start word indices, occurrence counts and a first-occurrence mask. Rolling hashes are
    extended only for repeated n-grams, since any extension of a unique n-gram is also unique.
    """
    remaining = words.remaining()
    starts = np.arange(len(hashes))
    ngrams = extend_rolling_hashes(arrays.mix64(words.owners()), hashes)
    for size in range(2, max_size + 1):
        in_bounds = remaining[starts] >= size
        starts = starts[in_bounds]
        ngrams = extend_rolling_hashes(ngrams[in_bounds], hashes[starts + size - 1])
        counts, is_first = arrays.count_occurrences(ngrams)
        repeat_indices = np.flatnonzero(counts > 1)
        starts = starts[repeat_indices]
        ngrams = ngrams[repeat_indices]
        yield size, starts, counts[repeat_indices], is_first[repeat_indices]


def covered(
    words: Spans, starts: np.ndarray, size: int, prefix_sums: np.ndarray
) -> np.ndarray:
    """Sum the word weights covered by the n-grams at ``starts`` per text, using ``prefix_sums``."""
    ends = starts + size
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return arrays.sums(
        prefix_sums[ends] - prefix_sums[starts], starts.searchsorted(words.bounds)
    )


def _compute_repetition_metrics(texts: Texts) -> pa.StructArray:
    words = texts.words()
    char_offsets = arrays.sizes_to_offsets(words.characters())
    word_chars = np.diff(char_offsets[words.bounds])
    duplicate_lines, coverage = _measure_duplicate_lines(texts, words)

    for size, starts, counts, is_first in find_repeated_ngrams(
        words, words.hashes(), _MAX_NGRAM_SIZE
    ):
        if size == 3:
            repeat_words = covered(words, starts, size, np.arange(len(char_offsets)))
        if size <= _MAX_TOP_NGRAM_SIZE:
            totals = counts * (char_offsets[starts + size] - char_offsets[starts])
            top_chars = arrays.reduce_lists(
                np.maximum, totals, starts.searchsorted(words.bounds)
            )
            coverage[f"top_{size}gram"] = share(
                np.minimum(top_chars, word_chars), word_chars
            )
        else:
            duplicate_chars = covered(words, starts[~is_first], size, char_offsets)
            coverage[f"duplicate_{size}grams"] = share(duplicate_chars, word_chars)

    return arrays.to_struct_array(
        n_words=words.counts(),
        word_chars=word_chars,
        n_symbols=texts.count(texts.among(SYMBOLS)),
        n_dup_lines=duplicate_lines,
        n_repeat_words=repeat_words,
        coverage=arrays.to_struct_array(**coverage),
    )


def _measure_duplicate_lines(
    texts: Texts, words: Spans
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    lines = texts.lines()
    has_word = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    _, is_first = arrays.count_occurrences(
        extend_rolling_hashes(arrays.mix64(lines.owners()), lines.hashes())
    )
    is_duplicate = has_word & ~is_first
    chars = lines.characters()
    duplicate_lines, total_lines, duplicate_chars, total_chars = (
        arrays.sums(values, lines.bounds)
        for values in (is_duplicate, has_word, chars * is_duplicate, chars * has_word)
    )
    return duplicate_lines, {
        "duplicate_lines": share(duplicate_lines, total_lines),
        "duplicate_line_chars": share(duplicate_chars, total_chars),
    }


def share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Return ``numerator / denominator`` for counts, treating 0 / 0 as 0."""
    return numerator / np.maximum(denominator, 1)
