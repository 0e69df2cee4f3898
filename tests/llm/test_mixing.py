"""Tests that temperature weights meet their targets and sampling meets the source quotas."""

import math
import re
from collections import Counter

import pytest

from smeltery.llm import queries
from smeltery.llm.mixing import (
    MixTarget,
    mix_sources,
    resample_documents,
    add_temperature_weights,
)
from tests.llm.corpus import documents, has_extras, make_edge_case_rows, split_words
from tests.support import assert_rows_equal, create_df, get_physical_plan

DOCUMENT_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"
SOURCE_SIZES = {"web": 900_000, "books": 90_000, None: 9_000, "code": 1_000}


def entropy(values):
    return -sum(value / sum(values) * math.log(value / sum(values)) for value in values)


def weights(target):
    return add_temperature_weights(
        create_df(SOURCE_SIZES.items(), "source string, tokens long"), target
    ).collect()


@pytest.mark.parametrize("share", [0, 0.6, 1])
def test_exponent_achieves_target_entropy(share):
    rows = weights(MixTarget(share, max_epochs=1000))
    base_entropy = entropy(SOURCE_SIZES.values())
    target_entropy = base_entropy + share * (math.log(len(SOURCE_SIZES)) - base_entropy)
    assert entropy([row.source_weight for row in rows]) == pytest.approx(
        target_entropy, abs=1e-4
    )
    total_weight = sum(row.tokens**row.exponent for row in rows)
    assert all(
        row.source_weight == pytest.approx(row.tokens**row.exponent / total_weight)
        for row in rows
    )


def test_max_epochs_overrides_target_entropy():
    rows = weights(MixTarget(1, max_epochs=3, budget=0.5))
    assert max(row.quota / row.tokens for row in rows) == pytest.approx(3, abs=1e-3)
    assert sum(row.quota for row in rows) == pytest.approx(500_000, abs=4)
    with pytest.raises(ValueError):
        MixTarget(max_epochs=2, budget=3)


def test_sampling_fills_quotas_by_epoch_regardless_of_partitioning():
    sources = ["web"] * 900 + ["books"] * 80 + [None] * 20
    rows = [(n, "w " * (1 + n % 9), source) for n, source in enumerate(sources)]
    samples = mix_sources(documents(rows, DOCUMENT_WITH_SOURCE_SCHEMA)).collect()
    budget = sum(len(split_words(text)) for _, text, _ in rows)
    assert all(map(has_extras, samples))
    for source in set(sources):
        source_samples = [sample for sample in samples if sample.source == source]
        quota = source_samples[0].source_weight * budget
        assert sum(sample.n_tokens for sample in source_samples) == pytest.approx(
            quota, abs=5
        )
        assert sum(
            s.n_tokens for s in source_samples if s.position < 0.5
        ) == pytest.approx(quota / 2, abs=5)
        counts_by_id = Counter(sample.doc_id for sample in source_samples)
        counts = [counts_by_id[doc_id] for doc_id, _, name in rows if name == source]
        assert max(counts) - min(counts) <= 1 and max(counts) <= 4
    assert len({(sample.doc_id, sample.epoch) for sample in samples}) == len(samples)
    assert_rows_equal(
        mix_sources(documents(rows[::-1], DOCUMENT_WITH_SOURCE_SCHEMA).coalesce(1)),
        samples,
    )
    assert set(
        mix_sources(documents(rows, DOCUMENT_WITH_SOURCE_SCHEMA), seed=1).collect()
    ) != set(samples)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], make_edge_case_rows()], ids=["none", "null", "odd"]
)
def test_single_source_returns_each_non_blank_row_once(rows):
    docs = documents([(*row, None) for row in rows], DOCUMENT_WITH_SOURCE_SCHEMA)
    assert_rows_equal(
        resample_documents(docs),
        [row for row in docs.collect() if split_words(row.text)],
    )


def test_heavily_duplicated_row_is_spread_evenly_across_mix():
    rows = [(n, "w", "web") for n in range(600)] + [(None, "w", "web")] * 300
    samples = mix_sources(documents(rows, DOCUMENT_WITH_SOURCE_SCHEMA)).collect()
    assert len({sample.position for sample in samples}) == len(rows)
    counts_by_third = Counter(
        int(3 * sample.position) for sample in samples if sample.doc_id is None
    )
    assert [counts_by_third[third] for third in range(3)] == pytest.approx(
        [100] * 3, abs=25
    )


def test_query_runs_in_jvm_and_upsamples_small_sources(spark, sample_tables):
    mixed_df = queries.temperature_mix(spark, sample_tables)
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|SinglePartition", get_physical_plan(mixed_df)
    )
    assert {row.epoch for row in mixed_df.collect()} == {0, 1}
