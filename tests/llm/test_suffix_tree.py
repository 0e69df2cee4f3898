"""Tests for suffix tree base scores, probability normalization and gains on held-out text."""

import math
import random
from collections import Counter, defaultdict
from itertools import product
from zlib import crc32

import numpy as np
import pytest

from smeltery.llm import key_filter, queries
from smeltery.llm.suffix_tree import train_suffix_tree
from smeltery.sources.files import read_dataset
from tests.llm.corpus import documents, make_edge_case_rows, prose, split_words
from tests.support import get_shuffle_bytes_written


def tokens(text):
    return [*split_words(text, lower=True), None]


def compute_unigram_stats(rows, training_rows):
    counts = Counter(token for _, text in training_rows for token in tokens(text))
    total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        score = sum(math.log10((count + 1) / total) for count in token_counts)
        yield doc_id or 0, len(token_counts), sum(map(bool, token_counts)), score


def assert_unigram_scores(scored, rows, training_rows):
    actual = sorted(
        (r.doc_id or 0, r.n_tokens, r.n_known, r.base_score) for r in scored
    )
    assert actual == [
        pytest.approx(row, rel=1e-9)
        for row in sorted(compute_unigram_stats(rows, training_rows))
    ]


def brute_force_scores(texts, training_texts):
    def get_windows(text):
        padded = (None, *tokens(text))
        return [padded[max(end - 3, 0) : end + 1] for end in range(1, len(padded))]

    counts = Counter(
        w[n:]
        for text in training_texts
        for w in get_windows(text)
        for n in range(len(w))
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    penalty, ngram_probs, backoff = math.log(sum(unigram_counts)), {}, {}

    def get_probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (sum(unigram_counts) + len(unigram_counts) + 1)
        return ngram_probs.get(ngram) or backoff.get(ngram[:-1], 1) * get_probability(
            ngram[1:]
        )

    for length in (2, 3, 4):
        divergent_ngrams = defaultdict(dict)
        for ngram, count in counts.items():
            if len(ngram) == length and count >= 3:
                expected = counts[ngram[:-1]] * get_probability(ngram[1:])
                if (
                    log_likelihood_ratio := count * math.log(count / expected)
                ) - count + expected >= penalty:
                    divergent_ngrams[ngram[:-1]][ngram] = log_likelihood_ratio
        for context, candidates in divergent_ngrams.items():
            total, backoff_mass = counts[context], 1 - sum(
                get_probability(ngram[1:]) for ngram in candidates
            )
            residual = total - sum(counts[ngram] for ngram in candidates)
            divergence = sum(candidates.values()) + residual * math.log(
                max(residual, 1) / (total * backoff_mass)
            )
            if divergence >= penalty * (1 + len(candidates)):
                backoff[context] = (
                    (residual + 0.75 * len(candidates)) / total / backoff_mass
                )
                ngram_probs |= {
                    ngram: (counts[ngram] - 0.75) / total for ngram in candidates
                }
    return [
        sum(math.log10(get_probability(window)) for window in get_windows(text))
        for text in texts
    ]


@pytest.fixture(scope="module")
def tree():
    """Train a tree on texts where the word after 'x' is determined by the word before it."""
    return train_suffix_tree(
        documents(list(enumerate(["a x b", "c x d"] * 200 + ["rare"])))
    )


def test_base_scores_are_exact_for_edge_case_rows():
    training_rows = [*enumerate(map(prose, range(20))), *make_edge_case_rows()]
    rows = [*training_rows, (77, "never seen " + prose(77))]
    scored = (
        train_suffix_tree(documents(training_rows)).score(documents(rows)).collect()
    )
    assert_unigram_scores(scored, rows, training_rows)
    assert all(-math.inf < row.score < 0 for row in scored)


def test_only_contexts_that_diverge_from_their_suffix_are_states(tree):
    assert [level.is_state.sum() for level in tree.levels] == [1, 6, 2, 0]
    scored = (
        tree.score(documents([(0, "A x b"), (1, "a x d")])).orderBy("doc_id").collect()
    )
    assert 10 ** scored[0].score == pytest.approx(0.5, abs=0.02)
    assert 10 ** scored[1].score < 0.005


def test_next_token_probabilities_sum_to_one_for_every_context(tree):
    words = ["a", "b", "c", "d", "x", "rare", "unknown"]
    prefixes = [
        prefix for length in range(5) for prefix in product(words, repeat=length)
    ]
    texts = list({*prefixes, *((*prefix, "unknown") for prefix in prefixes)})
    scored_df = tree.score(
        documents([(n, " ".join(text)) for n, text in enumerate(texts)])
    )
    probs = {texts[row.doc_id]: 10**row.score for row in scored_df.collect()}
    # After an unknown word the model backs off to the root, so EOS gets its add-one smoothed probability.
    eos_prob = 402 / (tree.tokens + tree.distinct_tokens + 1)

    known_prefixes = [prefix for prefix in prefixes if "unknown" not in prefix]
    # The remaining probability mass belongs to texts with more than four known words.
    assert (
        0.99
        < sum(
            probs[prefix] + probs[(*prefix, "unknown")] / eos_prob
            for prefix in known_prefixes
        )
        <= 1
    )
    unigram_probs = (tree.levels[0].counts + 1) / (
        tree.tokens + tree.distinct_tokens + 1
    )
    lower_order_probs = unigram_probs
    for level in tree.levels[1:]:
        context = level.keys.to_numpy() >> 32
        suffix = level.keys.to_numpy() & 0xFFFFFFFF
        unigram_probs = unigram_probs[suffix]
        num_contexts = len(level.backoff)
        ngram_probs = unigram_probs * 10**level.gains
        backoff_mass = 10**level.backoff * (
            1 - np.bincount(context, lower_order_probs[suffix], num_contexts)
        )
        assert np.bincount(
            context, ngram_probs, num_contexts
        ) + backoff_mass == pytest.approx(1)
        lower_order_probs = ngram_probs


@pytest.mark.parametrize(
    ("min_share", "filter_cells"), [(1e-6, key_filter.MAX_CELLS), (0.03, 1), (1, 2**10)]
)
def test_rare_contexts_are_scored_regardless_of_broadcast_size(
    monkeypatch, min_share, filter_cells
):
    monkeypatch.setattr(key_filter, "MAX_CELLS", filter_cells)
    rng = random.Random(1)
    phrases = [
        "a x y b",
        "c x y d",
        "e x f",
        "g y h",
        *(prose(n, 3) for n in range(40)),
    ]
    weights = [1 / rank for rank in range(1, len(phrases) + 1)]
    texts = [" ".join(rng.choices(phrases, weights, k=n % 6)) for n in range(500)]
    texts += ["a x y d", "never seen x y b", None]
    rows = list(enumerate(texts))
    model = train_suffix_tree(documents(rows[:400]), min_share=min_share)
    scored = sorted(model.score(documents(rows)).collect())
    assert_unigram_scores(scored, rows, rows[:400])
    expected = brute_force_scores(texts, texts[:400])
    assert [row.score for row in scored] == pytest.approx(expected, rel=1e-9)


def test_training_shuffle_bytes_per_token_are_bounded(spark):
    rows = [*((n, prose(n % 300, 200)) for n in range(900)), *make_edge_case_rows()]
    docs = documents(rows).localCheckpoint()
    bytes_before = get_shuffle_bytes_written(spark)
    model = train_suffix_tree(docs)
    assert 0 < (get_shuffle_bytes_written(spark) - bytes_before) / model.tokens < 36


def test_scores_match_brute_force_for_null_empty_and_duplicate_rows():
    texts = ["a x y b", "c x y d", None, "", " "] * 30 + ["e f g h"] * 5 + ["x " * 50]
    rows = [(n % 3 or None, text) for n, text in enumerate(texts)]
    scored = (
        train_suffix_tree(documents(rows), min_share=0.03)
        .score(documents(rows))
        .collect()
    )
    expected = zip(
        (doc_id or 0 for doc_id, _ in rows), brute_force_scores(texts, texts)
    )
    actual = sorted((row.doc_id or 0, row.score) for row in scored)
    assert actual == [pytest.approx(row, rel=1e-9) for row in sorted(expected)]


def test_empty_corpus_assigns_all_probability_to_unknown_token():
    empty_model = train_suffix_tree(documents([]))
    assert empty_model.score(documents([])).collect() == []
    assert empty_model.score(documents([(1, "a b")])).first()[1:] == (3, 0, 0, 0, 1)


def test_query_has_exact_base_scores_and_outperforms_them_on_held_out_text(
    spark, sample_tables
):
    rows = (
        read_dataset(spark, sample_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    training_rows = [row for row in rows if crc32(str(row.doc_id).encode()) % 7 != 2]
    scored = queries.suffix_tree_scores(spark, sample_tables).collect()
    assert_unigram_scores(scored, rows, training_rows)
    assert {row.train_tokens for row in scored} == {
        sum(len(tokens(text)) for _, text in training_rows)
    }
    held_out = [row for row in scored if row.held_out]
    assert len(held_out) == len(rows) - len(training_rows)
    assert sum(row.score > row.base_score for row in held_out) > 0.8 * len(held_out)
