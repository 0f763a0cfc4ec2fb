"""Test the corpus pipeline end to end, and each stage on edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from tallyfold.llm.tables import DOCUMENTS
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    with_conflicting_columns,
    write_corpus,
)


def make_document(doc_id, words, lang="en"):
    text = " ".join(words)
    return doc_id, text, lang, "web", len(text)


def test_each_stage_removes_its_target_content(spark, tmp_path):
    passage = generate_words(100, 60)
    benchmark_item = generate_words(101, 20)
    clean = [make_document(doc_id, generate_words(doc_id, 80)) for doc_id in range(20)]
    dirty = [
        make_document(20, ["12", "34"]),
        make_document(21, ["語彙"] * 50, lang=None),
        make_document(22, generate_words(3, 79)),
        make_document(23, generate_words(23, 70) + passage),
        make_document(24, passage + generate_words(24, 70), lang=None),
        make_document(25, passage[:40]),
        make_document(26, generate_words(26, 70) + benchmark_item[5:17]),
    ]
    source_dir = write_corpus(
        tmp_path, documents=clean + dirty, benchmark=[(1, " ".join(benchmark_item))]
    )
    shards = corpus_pipeline.run(spark, source_dir)
    trimmed = [make_document(doc_id, generate_words(doc_id, 70)) for doc_id in (23, 24)]
    assert collect_sorted_rows(shards, *corpus_pipeline.COLUMNS) == clean + trimmed


@pytest.mark.parametrize(
    "name, expected",
    [
        ("language_id", {-1: 2, -2: 1, None: 1}),
        ("near_dedup", {-1: 1, -2: 1, None: 1, 0: 1, 1: 1, 2: 1}),
        ("substring_dedup", {-2: 1, None: 1, 0: 1, 1: 1, 2: 1}),
        ("decontamination", {-1: 2, -2: 1, None: 1, 0: 1, 1: 1, 2: 1}),
        ("source_mixing", {-1: 2, -2: 1, None: 1}),
    ],
)
def test_stage_handles_edge_case_rows(spark, corpus_dir, name, expected):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS[:3])
    ]
    rows += [make_document(-1, generate_words(1, 50))] * 2
    rows += [
        make_document(-2, generate_words(2, 70_000)),
        make_document(None, generate_words(3, 50)),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS.schema, rows), "score", "kept", "n_words", "shard"
    )
    result = dict(corpus_pipeline.PIPELINE_STAGES)[name](spark, docs, corpus_dir)
    assert result.dtypes[:5] == docs.dtypes[:5]
    assert len(result.columns) == 5 or name == "source_mixing"
    assert Counter(row.doc_id for row in result.collect()) == expected


def test_language_filter_without_labels_only_drops_texts_without_letters(
    spark, corpus_dir
):
    docs = make_df(
        spark,
        DOCUMENTS.schema,
        [make_document(1, ["é"], None), make_document(2, ["3"], None)],
    )
    result = corpus_pipeline.keep_known_languages(spark, docs, corpus_dir)
    assert collect_sorted_rows(result, "doc_id") == [(1,)]


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
