"""Tests for repetition metrics against a pure Python reference implementation."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm import queries, repetition
from smeltery.llm.text import Texts
from smeltery.sources.files import read_dataset
from tests.llm.corpus import (
    documents,
    has_extras,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.support import assert_rows_equal, get_physical_plan


def brute_force(text):
    words = split_words(text)
    word_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = list((Counter(lines) - Counter(set(lines))).elements())
    coverage = {
        "duplicate_lines": len(duplicate_lines) / max(len(lines), 1),
        "duplicate_line_chars": len("".join(duplicate_lines))
        / max(len("".join(lines)), 1),
    }
    for size in range(2, 11):
        ngrams = list(zip(*(words[offset:] for offset in range(size))))
        counts, first_index = Counter(ngrams), {
            g: i for i, g in reversed(list(enumerate(ngrams)))
        }
        if size == 3:
            repeated_indices = {
                i + j for i, g in enumerate(ngrams) if counts[g] > 1 for j in range(3)
            }
        if size <= 4:
            top_ngram_chars = max(
                (n * len("".join(g)) for g, n in counts.items() if n > 1), default=0
            )
            coverage[f"top_{size}gram"] = min(top_ngram_chars, word_chars) / max(
                word_chars, 1
            )
        else:
            covered_indices = {
                i + j
                for i, g in enumerate(ngrams)
                if first_index[g] < i
                for j in range(size)
            }
            coverage[f"duplicate_{size}grams"] = sum(
                len(words[i]) for i in covered_indices
            ) / max(word_chars, 1)
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(repeated_indices),
        "coverage": coverage,
    }


TEXT_FRAGMENTS = ["a ", "A ", "é😀 ", "b\n", "\n", " \n", "\r", "<#> ", "a b c d e "]


@settings(max_examples=200)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
def test_metrics_match_brute_force(texts):
    assert repetition._compute_repetition_metrics(Texts.of(texts)).to_pylist() == list(
        map(brute_force, texts)
    )


def test_computes_metrics_for_edge_case_rows_without_shuffle():
    result_df = repetition.apply_repetition_rules(documents(make_edge_case_rows()))
    rows = result_df.collect()
    assert len(rows) == len(make_edge_case_rows()) and all(map(has_extras, rows))
    assert all(
        brute_force(row.text).items() <= row.asDict(True).items() for row in rows
    )
    assert "hashpartitioning" not in get_physical_plan(result_df)
    assert repetition.apply_repetition_rules(documents([])).collect() == []


@pytest.mark.parametrize("limits", [repetition.COVERAGE_LIMITS, {}])
def test_rules_flag_short_and_repetitive_documents(limits):
    repetitive_text = " ".join(
        [prose(1, 100), prose(2, 20), prose(3, 10), prose(2, 20)]
    )
    rows = list(
        enumerate(
            [
                prose(1, 50),
                prose(1, 49),
                prose(1, 30) + " " + prose(1, 30),
                repetitive_text,
            ]
        )
    )
    result_df = repetition.apply_repetition_rules(documents(rows), limits)
    expected = [
        (0, False, True),
        (1, True, False),
        (2, True, False),
        (3, False, not limits),
    ]
    assert_rows_equal(result_df.select("doc_id", "base_failed", "kept"), expected)


def test_query_counts_match_brute_force(spark, small_tables):
    rows = read_dataset(spark, small_tables, "documents").collect()
    expected = [(row.doc_id, *list(brute_force(row.text).values())[:5]) for row in rows]
    actual = queries.repetition_coverage(spark, small_tables).collect()
    assert_rows_equal([row[:6] for row in actual], expected)
