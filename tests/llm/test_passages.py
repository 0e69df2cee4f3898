"""Tests for passage deduplication against a brute-force index of all sliding windows."""

import re
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm import passages, queries
from smeltery.llm.suffix_array import longest_previous_factors
from smeltery.llm.text import Texts
from smeltery.sources.files import read_dataset
from tests.llm.corpus import documents, has_extras, make_edge_case_rows, prose
from tests.support import assert_rows_equal, losing_shuffle_output, get_physical_plan


def brute_force_deduplicate_passages(rows, length=50):
    """Yield the ID, byte size, removed ranges and remaining bytes of each row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if first_doc_ids[data[start : start + length]] < doc_id:
                removal_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(rows, length=50, **options):
    result = passages.cut_repeated_passages(
        documents(rows), length, **options
    ).collect()
    assert all(
        has_extras(row) and row.n_removed == row.n_bytes - len(row.kept)
        for row in result
    )
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in result
    ]
    assert_rows_equal(actual, brute_force_deduplicate_passages(rows, length))


@settings(max_examples=200)
@given(st.lists(st.tuples(st.sampled_from([0, 1, 255]), st.integers(0, 9)), min_size=4))
def test_longest_previous_factors_match_brute_force(items):
    data = bytes(byte for byte, _ in items)
    positions = [position for _, position in items[:-3]]
    prefixes = [data[start : start + 4] for start in range(len(positions))]
    expected = [
        max(
            [len(commonprefix([a, b])) for b, q in zip(prefixes, positions) if q < p],
            default=0,
        )
        for a, p in zip(prefixes, positions)
    ]
    starts = np.arange(len(positions))
    actual = longest_previous_factors(
        np.frombuffer(data, np.uint8), starts, np.array(positions), 4
    )
    assert actual.tolist() == expected


def test_keeps_first_occurrence_and_removes_later_duplicates():
    shared = prose(1, 60)
    digits = "".join(map(str, range(100, 130)))
    texts = [
        f"{prose(2)} {shared} {shared} {digits}",
        f"{shared} {prose(3)} {shared[:200]}",
        f"<{digits[:49]}> <{digits[10:60]}>",
        digits[:30],
        digits[30:70],
        "x" * 60,
        prose(-1, 100_000)[300_000:400_000],
    ]
    assert_matches_brute_force([*enumerate(texts, -3), *make_edge_case_rows()])


def test_frequent_passage_is_salted_and_matches_brute_force():
    rows = [
        (n, f"{prose(n, n % 4)} {prose(0, 12)} {prose(-n, n % 3)}")
        for n in range(1, 1500)
    ]
    corpus_df = documents(rows).selectExpr("CAST(text AS BINARY) AS bytes")
    assert passages._plan_partitions(corpus_df, 50, 3).salts.max() > 4
    assert_matches_brute_force(rows)


def test_partition_exceeding_sort_limit_matches_brute_force(monkeypatch):
    monkeypatch.setattr(passages, "MAX_SALTED_MINIMIZERS", 0)
    monkeypatch.setattr(passages, "SORTED_SUFFIXES", 1000)
    assert_matches_brute_force(
        [(n, f"{prose(n, 3)} {prose(n % 2, 9)}") for n in range(400)], 20, sweeps=1
    )


def test_window_bucket_assignment_is_independent_of_row_order(monkeypatch):
    monkeypatch.setattr(passages, "SORTED_SUFFIXES", 100)
    texts = [prose(0, 20 + n) for n in range(10)]
    rows = pa.record_batch(
        {"doc_id": np.arange(10), "checksum": np.arange(10), "bytes": texts}
    )
    hot_minimizers = np.unique(passages._compute_minimizers(Texts.of(texts).data, 50))
    plan = passages._PartitionPlan(
        50, sweeps=1, buckets=64, salts=pd.Series(16, hot_minimizers)
    )

    def get_window_buckets(batch):
        return {
            (doc_id, offset + window): packed_row["bucket"]
            for packed_batch in plan.parcels(0, [batch])
            for packed_row in packed_batch.to_pylist()
            for doc_id, offset, data in zip(
                packed_row["doc_id"], packed_row["offset"], packed_row["bytes"]
            )
            for window in range(len(data) - 49)
        }

    assert get_window_buckets(rows) == get_window_buckets(
        rows.take(np.arange(9, -1, -1))
    )


def test_total_segment_size_is_at_most_about_three_times_input_size():
    text = prose(1, 50_000).encode()
    rows = pa.record_batch({"doc_id": [1], "checksum": [0], "bytes": [text]})
    plan = passages._PartitionPlan(50, sweeps=1, buckets=64, salts=pd.Series(dtype=int))
    packed_table = pa.Table.from_batches(plan.parcels(0, [rows]))
    sizes = [
        len(segment)
        for segments in packed_table["bytes"].to_pylist()
        for segment in segments
    ]
    assert sum(size - 49 for size in sizes) == len(text) - 49
    assert sum(sizes) < 3.25 * len(text)


@pytest.mark.parametrize(
    ("last_id", "needs_checksum"), [(9, False), (1, True), (None, True)]
)
def test_checksums_are_computed_only_when_ids_are_duplicated(last_id, needs_checksum):
    rows = [
        (1, prose(1)),
        (2, None),
        (3, ""),
        (None, prose(1)),
        (4, prose(2) + prose(1, 30)),
    ]
    rows.append((last_id, prose(2)))
    result = passages.cut_repeated_passages(documents(rows), sweeps=1)
    assert ("xxhash64" in get_physical_plan(result)) == needs_checksum
    actual = [(row.doc_id, bytes(row.kept)) for row in result.collect()]
    assert_rows_equal(
        actual,
        [
            (doc_id, cleaned)
            for doc_id, _, _, cleaned in brute_force_deduplicate_passages(rows)
        ],
    )


def test_rows_with_duplicate_ids_are_processed_independently(spark):
    # Generate enough texts to find a collision in a 32-bit checksum.
    texts_df = spark.range(300_000).selectExpr("sha2(string(id), 256) AS text")
    by_hash_df = (
        texts_df.selectExpr("text", "hash(text) AS h")
        .groupBy("h")
        .agg({"text": "collect_list"})
    )
    text_a, text_b = (
        by_hash_df.toDF("h", "texts").where("size(texts) = 2").first().texts
    )
    assert_matches_brute_force(
        [(1, text_a), (2, text_a), (2, text_b), *[(3, text_b)] * 500, (4, text_b)],
        sweeps=1,
    )


def test_deduplication_preserves_character_boundaries_and_schema():
    shared = "0123456789" * 6
    rows = [(1, f"é{shared}é"), (2, f"a©{shared}èb"), (3, shared), (4, None), (5, "")]
    cleaned_df = passages.deduplicate_passages(documents(rows))
    assert cleaned_df.dtypes == documents(rows).dtypes
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"), [rows[0], (2, "ab"), (4, None), (5, "")]
    )


def test_empty_input_returns_no_rows_and_short_length_raises():
    assert_matches_brute_force([], sweeps=1)
    with pytest.raises(ValueError):
        passages.cut_repeated_passages(documents([]), 5)


def test_query_digests_match_brute_force_after_shuffle_output_loss(spark, small_tables):
    rows = (
        read_dataset(spark, small_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, size, size - len(cleaned), len(spans), sha256(cleaned).hexdigest())
        for doc_id, size, spans, cleaned in brute_force_deduplicate_passages(rows)
    ]
    with losing_shuffle_output(spark, *np.arange(0.5, 4, 0.7)):
        assert_rows_equal(queries.repeated_passages(spark, small_tables), expected)
