"""Test benchmark decontamination against a brute-force n-gram search."""

import random
import re

from tallyfold.llm import frames
from tallyfold.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.builders import make_df
from tests.compare import get_executed_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    make_documents_df,
    with_conflicting_columns,
)


def make_benchmark_df(spark, texts):
    return make_documents_df(spark, texts).withColumnRenamed("doc_id", "item_id")


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def search(text, items):
    words = words_of(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in enumerate(map(words_of, items)):
        n = min(len(item), 10)
        ngrams = {tuple(item[i : i + n]) for i in range(len(item) - n + 1) if item}
        for i in range(len(words)):
            if tuple(words[i : i + n]) in ngrams:
                matched_positions.update(range(i, i + n))
                matched_ids.add(str(item_id))
    return (
        len(words),
        sorted(matched_positions),
        sorted(matched_ids),
        bool(matched_positions),
    )


def test_matches_brute_force_across_item_lengths_with_small_vocabulary(spark):
    rng = random.Random(0)

    def generate_text(num_words):
        return "".join(
            rng.choice("aAé") + rng.choice(" ,\n_") for _ in range(num_words)
        )

    items = [
        *map(generate_text, (5, 7, 9, 10, 11, 30, 30)),
        "X",
        "12 34",
        None,
        "",
        "?",
        "語",
    ]
    texts = [*(generate_text(rng.randrange(40)) for _ in range(150)), *EDGE_CASE_TEXTS]
    result = find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(
        result, "doc_id", "n_words", "hit_words", "item_ids", "contaminated"
    ) == [(doc_id, *search(doc_text, items)) for doc_id, doc_text in enumerate(texts)]


def test_ngram_matches_at_end_of_long_document_but_not_across_documents(spark):
    item = generate_words(0, 10)
    docs = make_documents_df(
        spark, [item[:5], item[5:], item[:9], generate_words(1, 100_000) + item]
    )
    result = find_contamination(docs, make_benchmark_df(spark, [item])).filter(
        "contaminated"
    )
    assert collect_sorted_rows(result, "doc_id", "hit_words") == [
        (3, list(range(100_000, 100_010)))
    ]


def test_lower_containment_threshold_matches_any_single_word_substitution(spark):
    item = generate_words(0, 10)
    variants = [[*item[:i], "other", *item[i + 1 :]] for i in range(10)]
    docs = make_documents_df(spark, [*variants, item[:6] + generate_words(1, 4)])
    result = find_contamination(
        docs, make_benchmark_df(spark, [item]), OverlapConfig(containment=0.6)
    )
    assert collect_sorted_rows(result.filter("NOT contaminated"), "doc_id") == [(10,)]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "c"), (None, "d"), (None, "e")]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id BIGINT, text STRING", rows), "item_ids", "token"
    )
    items = make_df(
        spark, "item_id BIGINT, text STRING", [(7, "a b"), (7, "a b"), (None, "d")]
    )
    result = find_contamination(docs, items)
    assert collect_sorted_rows(result, "text", "item_ids", "contaminated", "token") == [
        ("a b", ["7"], True, "mine"),
        ("a b", ["7"], True, "mine"),
        ("c", [], False, "mine"),
        ("d", [], True, "mine"),
        ("e", [], False, "mine"),
    ]


def test_empty_benchmark_drops_nothing(spark):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)
    assert collect_sorted_rows(
        drop_contaminated(docs, make_benchmark_df(spark, []))
    ) == collect_sorted_rows(docs)


def test_falls_back_to_shuffle_join_above_broadcast_limit(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 1)
    clean = drop_contaminated(
        make_documents_df(spark, ["a", "b a", "c"]), make_benchmark_df(spark, ["a"])
    )
    assert "Broadcast" not in get_executed_plan(clean)
    assert collect_sorted_rows(clean) == [(2, "c")]
