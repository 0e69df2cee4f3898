"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm import chosen_path, node_sizes, queries
from smeltery.llm.chosen_path import Forest
from smeltery.llm.near_duplicates import (
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from smeltery.llm.text import Texts
from smeltery.sources.files import read_dataset
from tests.llm.corpus import (
    documents,
    replace_random_words,
    has_extras,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    losing_shuffle_output,
    get_physical_plan,
)


def brute_force_near_duplicates(rows, size):
    texts = [split_words(text, lower=True) for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, bool(w)))}
        for w in texts
    ]
    groups = [{row} for row in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        min_doc_id = min(
            (rows[row][0] for row in group if rows[row][0] is not None), default=None
        )
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def make_numbered_text(prefix, start, end):
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def test_grouping_handles_threshold_transitive_matches_and_edge_cases():
    at_threshold = [make_numbered_text("a", 0, 101), make_numbered_text("a", 0, 81)]
    below_threshold = [make_numbered_text("b", 0, 101), make_numbered_text("b", 0, 80)]
    chain = [make_numbered_text("c", 8 * step, 8 * step + 100) for step in range(6)]
    null_id_near_duplicate = replace_random_words(prose(-4000), 1, 1)
    texts = [
        *at_threshold,
        *below_threshold,
        *chain,
        "One",
        "oNE\n",
        "É",
        "é",
        null_id_near_duplicate,
    ]
    rows = [*enumerate(texts, -2), *make_edge_case_rows()]
    assert_rows_equal(
        find_near_duplicate_groups(documents(rows), 2),
        brute_force_near_duplicates(rows, 2),
    )


def test_groups_much_larger_than_leaf_size_match_brute_force():
    base = prose(1, 150)
    # Texts with up to eight edits still match the base; more edits fall just below the threshold.
    texts = [base] * 30 + [
        replace_random_words(base, 1 + n % 12, n) for n in range(150)
    ]
    rows = list(enumerate([*map(prose, range(2, 20)), *reversed(texts)]))
    actual = find_near_duplicate_groups(
        documents(rows), 2, Forest(depths=(3, 5), leaf_size=8)
    )
    assert_rows_equal(actual, brute_force_near_duplicates(rows, 2))


def test_large_group_is_not_rescreened_against_near_misses_in_every_tree(spark):
    screened_count = spark.sparkContext.accumulator(0)

    class CountingForest(Forest):
        def screen(self, batches):
            batches = list(batches)
            screened_count.add(sum(batch.num_rows for batch in batches))
            return Forest.screen(self, batches)

    base = prose(1, 150)
    rows = list(
        enumerate(
            [
                base,
                base,
                *(
                    replace_random_words(base, 1 if n % 8 else 11, n)
                    for n in range(240)
                ),
            ]
        )
    )
    actual = find_near_duplicate_groups(
        documents(rows), 2, CountingForest(leaf_size=32)
    )
    assert_rows_equal(actual, brute_force_near_duplicates(rows, 2))
    assert screened_count.value < 10 * len(rows)


def test_node_sizes_are_aggregated_across_tasks_chunks_and_buckets(monkeypatch):
    monkeypatch.setattr(node_sizes, "MEMBERS_AT_ONCE", 4)
    singletons = [(n * 2**57, n) for n in range(-60, 60)]
    members = [*singletons, *[(5, 7)] * 40, *[(-3, 7)] * 40, (-3, 2), (2**57, -9)]

    def to_single_row_batches(batches):
        return (
            batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
        )

    members_df = create_df(members, "node long, component long").repartition(3)
    actual = node_sizes.find_multi_component_nodes(
        members_df, to_single_row_batches, len(members)
    )
    assert_rows_equal(actual, [(-3, 41, 2), (2**57, 2, -9)])


def test_screening_emits_transitive_candidates_for_every_leaf_size():
    texts = [make_numbered_text("c", 8 * step, 8 * step + 200) for step in range(40)]
    signatures = chosen_path.sketch(2, Texts.of([*texts, prose(1)])).field("signature")
    members = [
        (size, row) for size in range(1, 41) for row in (40, *reversed(range(size)))
    ]
    nodes, rows = map(list, zip(*members))
    leaves = {
        "node": nodes,
        "set_id": rows,
        "component": rows,
        "signature": signatures.take(rows),
    }
    candidates = pa.Table.from_batches(Forest().screen([pa.record_batch(leaves)]))
    assert candidates["set_id"].to_pylist() == [
        row for size, row in members if size > 1 and row < 40
    ]
    assert set(candidates["heaviest"].to_pylist()) == {0}


def test_forest_achieves_target_recall_at_threshold():
    forest, num_pairs = Forest(), 1500
    texts = [
        make_numbered_text(f"p{pair}_", 0, end)
        for pair in range(num_pairs)
        for end in (100, 80)
    ]
    ids = np.arange(len(texts))
    sets = {
        "set_id": ids,
        "component": ids,
        "signature": chosen_path.sketch(1, Texts.of(texts)).field("signature"),
        "nodes": [list(range(forest.trees()))] * len(texts),
    }
    members = pa.Table.from_batches(
        forest.descend(forest.depths[-1], [pa.record_batch(sets)])
    )
    nodes = members.group_by("node").aggregate([("set_id", "min"), ("set_id", "max")])
    min_ids = nodes["set_id_min"].to_numpy()
    max_ids = nodes["set_id_max"].to_numpy()
    assert np.all(min_ids // 2 == max_ids // 2)
    # The tolerance is three standard errors at this sample size.
    assert len(set(min_ids[min_ids < max_ids])) / num_pairs >= forest.recall - 0.0055


def test_keeps_one_row_per_group_and_preserves_columns():
    text = prose(1, 300)
    rows = [
        (5, text),
        (5, text),
        (7, replace_random_words(text, 2, 0)),
        (7, prose(2)),
        (8, None),
        (9, None),
    ]
    deduplicated_rows = remove_near_duplicates(documents(rows)).collect()
    assert all(map(has_extras, deduplicated_rows))
    assert_rows_equal([row[:2] for row in deduplicated_rows], [rows[0], *rows[3:]])


def test_heavily_duplicated_rows_are_partially_aggregated_before_shuffle():
    rows = [(1, prose(1)), (None, prose(2)), (0, prose(3))]
    docs = documents(rows[:2] * 200 + rows).selectExpr("*", "map('k', doc_id) AS tags")
    deduplicated_df = remove_near_duplicates(docs)
    assert "partial_first" in get_physical_plan(deduplicated_df)
    assert_rows_equal(
        [(row.tags["k"], row.text) for row in deduplicated_df.collect()], rows
    )


def test_confirmed_edges_are_independent_of_row_order():
    texts = Texts.of(
        make_numbered_text("c", 8 * step, 8 * step + 100) for step in range(3)
    )
    shingles = chosen_path.packed_sets(2, texts)
    sets = pa.record_batch(
        {"node": [0, 0, 0], "component": [5, 3, 4], "shingles": shingles}
    )
    for order in permutations(range(3)):
        (edges,) = Forest().confirm(sets.slice(row, 1) for row in order)
        assert set(zip(*edges.to_pydict().values())) == {(3, 3), (4, 3), (5, 3)}


def test_empty_input_returns_no_rows_and_invalid_recall_raises():
    assert_rows_equal(find_near_duplicate_groups(documents([])), [])
    with pytest.raises(ValueError):
        Forest(recall=1)


def test_query_matches_brute_force_after_shuffle_output_loss(spark, small_tables):
    rows = (
        read_dataset(spark, small_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    with losing_shuffle_output(spark, *np.arange(0.5, 6, 0.7)):
        assert_rows_equal(
            queries.near_duplicates(spark, small_tables),
            brute_force_near_duplicates(rows, 2),
        )
