"""Tests for connected components and fuzzy matching against brute force. All emails are synthetic."""

import random
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from smeltery.functions.text import normalize_email
from smeltery.operators.components import connected_components
from smeltery.operators.similarity import find_similar_pairs
from smeltery.plans import identity, inputs
from smeltery.reports.identity import cluster_by_shared_email
from smeltery.session import overridden_settings
from tests.support import assert_rows_equal, create_df


def brute_force_connected_components(edges):
    components = {}
    for a, b in edges:
        if a != b and components.setdefault(a, {a}) is not components.setdefault(
            b, {b}
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def edit_distance(left, right):
    row = range(len(right) + 1)
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            substitution_cost = prev_row[j] + (left_char != right_char)
            row.append(min(row[-1] + 1, prev_row[j + 1] + 1, substitution_cost))
    return row[-1]


@pytest.mark.parametrize("links_per_piece", [1, 40, 1_000_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, links_per_piece):
    rng = random.Random(3)
    chain_edges = [(n, n + 1) for n in range(300)]
    star_edges = [(2**63 - 1, 1000 + n) for n in range(300)]
    random_edges = [
        (-rng.randrange(1, 400), -rng.randrange(1, 400)) for _ in range(250)
    ]
    edges = chain_edges + star_edges + random_edges + [(5000, 5000), (1, 0), (1, 0)]
    with overridden_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual_df = connected_components(
            create_df([*edges, (None, 1)], "a long, b long"), links_per_piece
        )
    assert_rows_equal(actual_df, brute_force_connected_components(edges))


def test_clustering_ignores_email_shared_by_too_many_customers():
    shared_mailbox_rows = [(n, " Desk@x.example") for n in range(11)]
    household_rows = [
        (n, "HOME@x.example\n" if n % 2 else "home@x.example") for n in range(20, 30)
    ]
    clusters_df = cluster_by_shared_email(
        create_df((shared_mailbox_rows + household_rows) * 3, "id long, email string")
    )
    assert_rows_equal(
        clusters_df,
        [(n, n, 1) for n in range(11)] + [(n, 20, 10) for n in range(20, 30)],
    )


@pytest.mark.parametrize("crowd_size", [3, 64])
def test_similar_pairs_are_exact_regardless_of_bucket_splitting(crowd_size):
    rng = random.Random(4)
    texts = {
        "".join(letters) for size in (1, 2, 3) for letters in product("ab", repeat=size)
    }
    texts |= {f"user{n:03d}@x.example" for n in range(0, 400, 7)}
    for base_text in [
        "ann.lee@mail.example",
        "é\U0001f600ß@ü.example",
        "fwd." * 12 + "bo@x",
        "a" * 8,
    ]:
        for _ in range(45):
            text = base_text
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(text) + 1)
                replacement = rng.choice(["", "a", "b", "\U0001f600"])
                text = text[:pos] + replacement + text[pos + rng.randrange(2) :]
            texts.add(text)
    rows = list(enumerate(sorted(texts)))
    expected = [
        (a, b, id_a, id_b, distance)
        for (id_a, a), (id_b, b) in combinations(rows, 2)
        if abs(len(a) - len(b)) <= 2 and (distance := edit_distance(a, b)) <= 2
    ]
    assert_rows_equal(
        find_similar_pairs(create_df(rows, "id long, text string"), crowd_size),
        expected,
    )


def test_similar_emails_match_all_pairs_comparison(spark, any_tables):
    source_df = inputs.source_rows(spark, any_tables)
    emails_df = (
        source_df.groupBy(normalize_email(F.col("email")))
        .agg(F.min("id"))
        .repartition(8)
    )
    expected_df = (
        emails_df.toDF("a", "id_a")
        .join(emails_df.toDF("b", "id_b"), F.col("a") < F.col("b"))
        .select("a", "b", "id_a", "id_b", F.levenshtein("a", "b", 2).alias("edits"))
        .where("edits > 0")
    )
    assert_rows_equal(identity.similar_email_pairs(spark, any_tables), expected_df)


def test_long_common_prefix_and_suffix_do_not_change_similar_pairs(spark):
    def find_pairs(template):
        text = F.format_string(template, F.col("id") * 331)
        return find_similar_pairs(spark.range(3000).withColumn("text", text)).drop(
            "text_a", "text_b"
        )

    assert_rows_equal(find_pairs("fwd." * 60 + "%d@x.example"), find_pairs("%d@"))
