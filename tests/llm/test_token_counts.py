"""Tests that token counts match running the tokenizer on each full text."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from tallyfold.llm.tables import DOCUMENTS
from tallyfold.llm.token_counts import count_tokens, read_model
from tests.compare import get_executed_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return read_model("piece_bpe_32k.model")


def assert_counts_match_tokenizer(counts_df, model):
    tokenizer = SentencePieceProcessor(model_proto=model)
    rows = counts_df.collect()
    assert [row.n_tokens for row in rows] == [
        len(tokenizer.encode(row.text or "")) for row in rows
    ]


@pytest.mark.parametrize("table_bits", [2, 20])
def test_handles_whitespace_special_tokens_and_unicode(spark, model, table_bits):
    rng = random.Random(0)
    parts = [
        *" " * 5,
        " " * 17,
        *"\n\r\t\x00\u00a0▁é語🙂;1",
        "the",
        "ing",
        "<s>",
        "</s>",
        "<0x0A>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1500)]
    docs = make_documents_df(
        spark, [*texts, *EDGE_CASE_TEXTS, generate_words(0, 80_000)]
    )
    assert_counts_match_tokenizer(
        count_tokens(docs, model, table_bits, sample_docs=300), model
    )


def test_counts_sample_corpus_without_shuffle(spark, model, corpus_dir):
    counts_df = count_tokens(DOCUMENTS.read(spark, corpus_dir), model)
    assert "Exchange" not in get_executed_plan(counts_df)
    assert_counts_match_tokenizer(counts_df, model)


def test_handles_duplicate_rows_and_conflicting_columns(spark, model):
    docs = with_conflicting_columns(
        make_documents_df(spark, ["the end"] * 2).drop("doc_id"), "n_tokens", "slots"
    )
    assert (
        collect_sorted_rows(count_tokens(docs, model), "n_tokens", "slots")
        == [(2, "mine")] * 2
    )
