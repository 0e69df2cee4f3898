"""Tests for text splitting, hashing and batching against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm import arrays
from smeltery.llm.text import Texts, ngram_hashes
from tests.llm.corpus import split_words

TEXT_FRAGMENTS = [
    "a",
    "B",
    "é",
    "😀",
    "\x00",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    " ",
    "abcdefgh",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
)


@settings(max_examples=200)
@given(TEXTS)
def test_words_and_hashes_match_python_split(texts):
    words = Texts.of(pa.array(["skipped", *texts], pa.string())[1:]).lowered().words()
    expected = [split_words(text, lower=True) for text in texts]
    flat_words = [word for text in expected for word in text]
    assert words.counts().tolist() == list(map(len, expected))
    assert words.characters().tolist() == list(map(len, flat_words))
    trigrams = [tuple(text[i : i + 3]) for text in expected for i in range(len(text))]
    for values, hashes in (
        (flat_words, words.hashes()),
        (trigrams, ngram_hashes(words, 3)),
    ):
        assert len(set(zip(values, hashes))) == len(set(values)) == len(set(hashes))


def test_blocks_do_not_split_or_drop_texts():
    blocks = Texts.of(["ab", "", "cdefg", "h", "i"]).blocks(3)
    assert [np.diff(block.bounds).tolist() for block in blocks] == [[2, 0], [5], [1, 1]]


def test_rebatching_merges_groups_that_span_batches():
    batches = [
        pa.record_batch({"k": pa.array(k, "int64")}) for k in ([1, 2], [2], [], [2, 3])
    ]
    groups = [
        batch["k"][start:end].to_pylist()
        for batch, bounds in arrays.rebatch_by_group(batches, "k")
        for start, end in zip(bounds, bounds[1:])
    ]
    assert groups == [[1], [2, 2, 2], [3]]
