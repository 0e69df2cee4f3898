"""Tests for top-k search against a brute-force sort of all scores."""

import math
import random

import pytest

from smeltery.llm import queries
from smeltery.llm.search import top_k_inner_products
from tests.llm.corpus import documents
from tests.support import assert_matches_sql, assert_rows_equal

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(query_rows, candidate_rows, k):
    def quantize_valid_vectors(rows):
        return [
            (vec_id, tuple(math.floor(256 * x) for x in vector))
            for vec_id, vector in rows
            if None not in (vec_id, vector, *(vector or ()))
            and all(map(math.isfinite, vector))
        ]

    for query_id, query in set(quantize_valid_vectors(query_rows)):
        scores = [
            (
                -max(
                    min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1), -(2**63)
                ),
                vec_id,
            )
            for vec_id, vector in quantize_valid_vectors(candidate_rows)
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize("block_components", [150, 10**6])
def test_sparse_vectors_with_ties_and_edge_cases(block_components):
    rng = random.Random(3)
    rows = [(n, rng.choices([0, 0, 0, 0.5, -0.001, 1.0], k=6)) for n in range(200)]
    edge_cases = [
        None,
        [],
        [1.0],
        [0.5, None],
        [math.nan],
        [math.inf, 1.0],
        [1e6] * 9,
        [-1e30, 1e30],
    ]
    rows += [
        *enumerate(edge_cases, -20),
        (None, [9.0]),
        *[(300, [2.0] * 6)] * 8,
        (300, [-1.0]),
    ]
    query_rows = rows[::7] + rows[200:]
    actual = top_k_inner_products(
        documents(query_rows, VECTOR_SCHEMA),
        documents(rows, VECTOR_SCHEMA),
        5,
        block_components=block_components,
    )
    assert_rows_equal(actual, brute_force_top_k(query_rows, rows, 5))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_than_k_candidates(count):
    rows = [(n, [1.0, -n]) for n in range(count)]
    vectors_df = documents(rows, VECTOR_SCHEMA)
    assert_rows_equal(
        top_k_inner_products(vectors_df, vectors_df, 5),
        brute_force_top_k(rows, rows, 5),
    )


def test_query_matches_reference_sql(spark, sample_tables):
    actual = queries.nearest_embeddings(spark, sample_tables)
    assert_matches_sql(actual, queries.NEAREST_EMBEDDINGS_SQL, sample_tables)
