"""Tests for the corpus pipeline with injected low-quality text, duplicates and shared passages."""

import corpus_pipeline
from smeltery.sources.scratch import materialize
from tests.llm.corpus import documents, replace_random_words, make_edge_case_rows, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_corpus_df(rows):
    rows_with_metadata = [
        (
            doc_id,
            text,
            None,
            "small" if (doc_id or 0) % 10 == 1 else "large",
            len(text or ""),
        )
        for doc_id, text in rows
    ]
    return documents(rows_with_metadata, SCHEMA)


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = {n: prose(n, 300) for n in range(2, 100)}
    passage = prose(500, 60)
    injected_texts = {
        **{n: "$$$ ".join(prose(n).split()) for n in range(100, 115)},
        200: clean_texts[2],
        201: replace_random_words(clean_texts[3], 2, 0),
        300: f"{passage}\n{prose(300)}",
        301: f"{prose(301)} {passage}",
    }
    edge_cases = [row for row in make_edge_case_rows() if len(row[1] or "") < 5000]
    docs, stage_outputs = (
        make_corpus_df([*clean_texts.items(), *injected_texts.items(), *edge_cases]),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == make_corpus_df([]).dtypes
        docs = materialize(stage(spark, docs, ""))
        stage_outputs.append(
            [row for row in docs.collect() if row.doc_id in range(1000)]
        )
    filtered, deduplicated, passages_removed = (
        {row.doc_id: row.text for row in rows} for rows in stage_outputs[:3]
    )
    mixed, encoded = stage_outputs[3:]

    assert filtered.keys() == {*clean_texts, 200, 201, 300, 301}
    assert deduplicated.keys() == {*clean_texts, 300, 301}
    assert passages_removed == deduplicated | {301: f"{prose(301)} "}
    assert all(
        row.n_chars == len(row.text) and row.text == passages_removed[row.doc_id]
        for row in mixed
    )
    assert sum(row.source == "small" for row in mixed) > 2 * sum(
        n % 10 == 1 for n in passages_removed
    )
    assert sorted(row.doc_id for row in encoded) == sorted(row.doc_id for row in mixed)
    assert all(row.round_trips and row.n_tokens == len(row.ids) for row in encoded)


def test_pipeline_completes_when_all_documents_are_filtered_out(spark, tmp_path):
    make_corpus_df([(1, None), (2, "")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded_df.collect() == [] and "ids" in encoded_df.columns
