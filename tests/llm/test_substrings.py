"""Tests for repeated passage removal against a brute-force sliding-window search."""

import random
from collections import Counter

import pytest

from tallyfold.llm.substrings import AnchorConfig, remove_repeated_passages
from tests.builders import make_df
from tests.compare import get_executed_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    make_documents_df,
    with_conflicting_columns,
)


def expected_remaining_words(texts, window):
    ngram_counts = Counter(
        tuple(doc[i : i + window]) for doc in texts for i in range(len(doc))
    )
    remaining = []
    for doc in texts:
        ngrams = [tuple(doc[i : i + window]) for i in range(len(doc) - window + 1)]
        starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
        removed = {start + offset for start in starts for offset in range(window)}
        remaining.append([word for i, word in enumerate(doc) if i not in removed])
    return remaining


def assert_matches_reference(spark, texts, config):
    result = sorted(
        remove_repeated_passages(make_documents_df(spark, texts), config).collect()
    )
    assert [row.text.split() for row in result] == expected_remaining_words(
        texts, config.window
    )
    assert all(row.n_words - row.n_removed == len(row.text.split()) for row in result)


def test_removes_full_windows_at_every_alignment_and_keeps_shorter_repeats(spark):
    texts = []
    for case in range(21 * 21):
        passage = generate_words(case, 35 if case % 10 else 34)
        texts += [
            generate_words(1000 + case, case // 21) + passage,
            generate_words(2000 + case, case % 21) + passage,
        ]
    random.Random(0).shuffle(texts)
    assert_matches_reference(spark, texts, AnchorConfig())


@pytest.mark.parametrize(
    "anchoring", [AnchorConfig(14, 7, (0, 1, 3)), AnchorConfig(13, 13, (0, 1, 3, 9))]
)
def test_handles_two_word_vocabulary_where_most_anchors_repeat(spark, anchoring):
    rng = random.Random(1)
    texts = [rng.choices("aA", k=rng.randrange(60)) for _ in range(200)]
    assert_matches_reference(spark, [*texts, *texts[:5], ["b"] * 15], anchoring)


def test_removes_quote_from_heavily_duplicated_document(spark):
    original = generate_words(0, 200)
    quoting_doc = generate_words(1, 30) + original[77:115] + generate_words(2, 30)
    assert_matches_reference(
        spark, [*[original] * 120, quoting_doc, generate_words(3, 80)], AnchorConfig()
    )


def test_preserves_whitespace_in_remaining_text(spark):
    passage = " ".join(generate_words(0, 40))
    docs = make_documents_df(
        spark, [f"One\ttwo.\n{passage}  three\n", f" Four \n{passage}\n"]
    )
    assert collect_sorted_rows(
        remove_repeated_passages(docs), "doc_id", "text", "removed_spans"
    ) == [
        (0, "One\ttwo.\nthree\n", [(2, 42)]),
        (1, " Four", [(1, 41)]),
    ]


def test_handles_edge_cases_and_very_long_texts(spark):
    long_doc = generate_words(0, 120_000)
    result = remove_repeated_passages(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, long_doc + long_doc[:35]])
    )
    *edge_case_rows, long_row = result.orderBy("doc_id").collect()
    assert [(row.text, row.n_removed) for row in edge_case_rows] == [
        (text, 0) for text in EDGE_CASE_TEXTS
    ]
    assert (long_row.n_words, long_row.text) == (120_035, " ".join(long_doc[35:]))


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    repeated, unique, other = (" ".join(generate_words(seed, 50)) for seed in range(3))
    rows = [(1, repeated), (1, repeated), (1, unique), (None, repeated), (None, other)]
    docs = make_df(spark, "doc_id BIGINT, text STRING", rows)
    docs = with_conflicting_columns(docs, "n_words", "copied", "doc_key")
    result = remove_repeated_passages(docs)
    expected = [(1, ""), (1, ""), (1, unique), (None, ""), (None, other)]
    assert collect_sorted_rows(result, "doc_id", "text") == expected
    assert set(collect_sorted_rows(result, "n_words", "copied", "doc_key")) == {
        (50, "mine", "mine")
    }


def test_text_column_is_shuffled_only_once(spark, configure, tmp_path):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    make_documents_df(
        spark, [generate_words(0, 80), generate_words(0, 40)]
    ).write.parquet(str(tmp_path / "docs"))
    plan = get_executed_plan(
        remove_repeated_passages(spark.read.parquet(str(tmp_path / "docs")))
    )
    assert (
        sum("FileScan" in line and "text#" in line for line in plan.splitlines()) == 1
    )


def test_rejects_residues_that_are_not_a_difference_cover():
    with pytest.raises(ValueError):
        AnchorConfig(35, 21, (0, 1, 2, 3, 4))
