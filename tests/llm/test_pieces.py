"""Tests that encoding and decoding match the SentencePiece library."""

import os
import random
from hashlib import sha256
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from smeltery.llm import arrays, pieces, queries
from smeltery.llm.piece_model import NORMAL, PieceModel
from smeltery.llm.text import Texts
from smeltery.sources.files import read_dataset
from tests.llm.corpus import documents, has_extras, make_edge_case_rows
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def model(spark):
    return pieces.load_model(spark)


@pytest.fixture(scope="module")
def library():
    path = Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    return SentencePieceProcessor(model_file=str(path))


def test_encoding_random_pieces_matches_sentencepiece(model, library):
    rng = random.Random(5)
    vocabulary = list(model.ids_of(NORMAL))
    edge_cases = [
        " ",
        "  ",
        "▁",
        "\r",
        "\n",
        "\t",
        "\x00",
        "a",
        "=",
        "-",
        ".",
        "🫠",
        "<s>",
        "�",
    ]

    def sample_fragment():
        return rng.choice(rng.choice([vocabulary, edge_cases])) * rng.choice(
            [1, 1, 1, 7]
        )

    texts = ["".join(sample_fragment() for _ in range(n % 15)) for n in range(6000)]
    texts += [text.replace("▁", " ") for text in texts]
    texts += [" " * n + "x" * (n % 2) for n in range(70)]
    encoded = pieces._Encoder(model, [], []).encode(Texts.of(texts + vocabulary))
    assert arrays.to_list_array(*encoded).to_pylist() == library.encode(
        texts + vocabulary
    )


def test_edge_case_rows_round_trip(model, library):
    encoded_df = pieces.encode(documents(make_edge_case_rows()), model, add_begin=True)
    rows = pieces.decode(encoded_df, model).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(map(has_extras, rows))
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.decoded == (row.text or "")
    assert pieces.encode(documents([]), model).collect() == []
    assert pieces.encode(documents([(1, None)]), model, with_decoded=True).first()[
        -2:
    ] == ([2], "")


def test_decoding_arbitrary_ids_matches_sentencepiece(model, library):
    rng = random.Random(6)
    token_ids = [0, 1, 2, 35, 259, 264, 28705, *(3 + byte for byte in "▁é🫠".encode())]
    sequences = [rng.choices(token_ids, k=n % 9) for n in range(2000)]
    ids_df = documents(
        list(enumerate([*sequences, None, [None, -1, 32_000]])),
        "n long, ids array<int>",
    )
    decoded = [
        row.decoded for row in pieces.decode(ids_df, model).orderBy("n").collect()
    ]
    assert decoded == [library.decode(ids) for ids in [*sequences, [], [0, 0, 0]]]


def test_unsupported_model_type_raises():
    with pytest.raises(ValueError, match="merge type"):
        PieceModel.parse(b"")


def test_query_digests_match_sentencepiece(spark, small_tables, library):
    def build_expected_row(row):
        ids = library.encode(row.text, add_eos=True)
        texts = " ".join(map(str, ids)), library.decode(ids)
        return (
            row.doc_id,
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    rows = read_dataset(spark, small_tables, "documents").collect()
    assert_rows_equal(
        queries.piece_round_trip(spark, small_tables), map(build_expected_row, rows)
    )
