"""Labeling functions for weak supervision of text quality.

Each heuristic votes good or junk, or abstains. They overlap, and none is reliable on its own.
"""

import numpy as np

from smeltery.llm import arrays
from smeltery.llm.repetition import SYMBOLS, covered, find_repeated_ngrams, share
from smeltery.llm.text import Texts, extend_rolling_hashes

JUNK, ABSTAIN, GOOD = -1, 0, 1

# A few of the most common words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to in is that it for with
    der die das und den von zu ist mit nicht
    le la les de des et un en du est
    el los las que y del por con una para
""".split()

# Below this word count, the absence of a feature is not informative.
MIN_EVIDENCE_WORDS = 20

_EMPTY_RANGE = (2.0, 2.0)
# Maps each labeling function's metric to its inclusive (junk range, good range).
LABELING_FUNCTIONS = {
    "symbols_per_word": ((0.1, np.inf), (0.0, 0.02)),
    "letter_share": ((0.0, 0.85), (0.92, 1.0)),
    "words_without_letters": ((0.2, 1.0), _EMPTY_RANGE),
    "oddly_ended_words": ((0.25, 1.0), (0.0, 0.1)),
    "capital_share": ((0.5, 1.0), _EMPTY_RANGE),
    "exclamations_per_word": ((0.2, np.inf), _EMPTY_RANGE),
    "stop_word_share": ((0.0, 0.04), (0.1, 0.6)),
    "sentence_ends_per_word": ((0.0, 0.01), (0.03, 0.35)),
    "repeated_trigram_share": ((0.4, 1.0), (0.0, 0.2)),
    "stutter_share": ((0.2, 1.0), _EMPTY_RANGE),
    "top_word_share": ((0.25, 1.0), _EMPTY_RANGE),
    "vocabulary_growth": ((0.0, 0.78), (0.85, 1.0)),
}


def apply_labeling_functions(texts: Texts) -> np.ndarray:
    """Return a label matrix with one row per text and one column per labeling function.

    Every function abstains on a text with no words.
    """
    metrics = _compute_text_metrics(texts)
    votes = np.full((len(texts), len(LABELING_FUNCTIONS)), ABSTAIN, np.int8)
    for column, (name, ranges) in enumerate(LABELING_FUNCTIONS.items()):
        for vote, (low, high) in zip((JUNK, GOOD), ranges):
            votes[(low <= metrics[name]) & (metrics[name] <= high), column] = vote
    return votes


def _compute_text_metrics(texts: Texts) -> dict[str, np.ndarray]:
    """Compute each labeling function's metric per text, with NaN where the text is too short."""
    lowered = texts.lowered()
    words = lowered.words()
    hashes, n_words = words.hashes(), words.counts()
    # Count non-ASCII bytes as letters so that other scripts are not treated as noise.
    is_letter = lowered.between("a", "z") | (texts.data >= 0x80)
    is_valid_ending = is_letter | texts.between("0", "9") | texts.among(".,;:?)\"'")
    frequency, is_first = arrays.count_occurrences(
        extend_rolling_hashes(arrays.mix64(words.owners()), hashes)
    )
    *_, (_, repeated_trigrams, _, _) = find_repeated_ngrams(words, hashes, 3)
    stop_word_hashes = Texts.of([" ".join(STOP_WORDS)]).words().hashes()
    n_letters = texts.count(is_letter)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return share(arrays.sums(mask, words.bounds), n_words)

    base_metrics = {
        "symbols_per_word": share(texts.count(texts.among(SYMBOLS)), n_words),
        "words_without_letters": word_fraction(
            ~np.logical_or.reduceat(is_letter, words.starts)
        ),
        "oddly_ended_words": word_fraction(~is_valid_ending[words.ends - 1]),
        "exclamations_per_word": share(texts.count(texts.among("!")), n_words),
        "stutter_share": word_fraction(~is_first & (hashes == np.roll(hashes, 1))),
        "repeated_trigram_share": share(
            covered(words, repeated_trigrams, 3, np.arange(len(hashes) + 1)), n_words
        ),
    }
    long_text_metrics = {
        "letter_share": share(
            n_letters, arrays.sums(words.ends - words.starts, words.bounds)
        ),
        "capital_share": share(texts.count(texts.between("A", "Z")), n_letters),
        "stop_word_share": word_fraction(np.isin(hashes, stop_word_hashes)),
        "sentence_ends_per_word": word_fraction(texts.among(".?")[words.ends - 1]),
        "top_word_share": share(
            arrays.reduce_lists(np.maximum, frequency, words.bounds), n_words
        ),
        "vocabulary_growth": np.log(arrays.sums(is_first, words.bounds) + 2)
        / np.log(n_words + 2),
    }
    return {
        name: np.where(n_words >= min_words, metric, np.nan)
        for min_words, metrics in (
            (1, base_metrics),
            (MIN_EVIDENCE_WORDS, long_text_metrics),
        )
        for name, metric in metrics.items()
    }
