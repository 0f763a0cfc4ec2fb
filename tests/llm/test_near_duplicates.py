"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

from tallyfold.llm.near_duplicates import (
    LshForestConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    make_documents_df,
    with_conflicting_columns,
)


def shingles_of(text):
    words = (
        (" ".join(text) if isinstance(text, list) else text or "")
        .encode()
        .lower()
        .split()
    )
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_groups(texts):
    shingles, labels = list(map(shingles_of, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 4 * overlap >= 3 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(i, len(shingles[i]), label, i == label) for i, label in enumerate(labels)]


def replace_random_words(words, num_edits, rng):
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"edit{rng.random()}" if i in positions else word
        for i, word in enumerate(words)
    ]


def test_groups_match_brute_force_on_thresholds_chains_casing_and_edge_cases(spark):
    base = generate_words(0, 104)
    other = generate_words(1, 104)
    chain = generate_words(2, 400)
    long_doc = generate_words(3, 90_000)
    texts = [
        *(base, base[:79]),
        *(other, other[:78], "\n".join(other).upper()),
        *(chain[i : i + 100] for i in range(290, -1, -10)),
        *(long_doc, long_doc[:80_000], long_doc[:100]),
        *("One two", "one  TWO", "one two three", "É", "é"),
        *EDGE_CASE_TEXTS * 2,
    ]
    result = collect_sorted_rows(
        find_near_duplicate_groups(make_documents_df(spark, texts))
    )
    assert result == brute_force_groups(texts)
    assert [row[2] for row in result[:6]] == [0, 0, 2, 3, 2, 5]


def test_dense_clusters_stay_connected_across_small_tiles(spark):
    rng = random.Random(0)
    original = generate_words(0, 150)
    passage = generate_words(1, 60)
    texts = [replace_random_words(original, rng.randint(1, 6), rng) for _ in range(250)]
    texts += [
        replace_random_words(rng.choice(texts), rng.randint(2, 4), rng)
        for _ in range(80)
    ]
    texts += [passage + generate_words(10 + i, rng.randint(6, 40)) for i in range(150)]
    texts += [passage[:30]] * 200
    rng.shuffle(texts)
    config = LshForestConfig(neighbours=1, tile_shingles=5000)
    groups = find_near_duplicate_groups(make_documents_df(spark, texts), config)
    assert collect_sorted_rows(groups) == brute_force_groups(texts)


def test_finds_all_pairs_exactly_at_threshold(spark):
    texts = [
        generate_words(seed, 44)[:size] for seed in range(500) for size in (44, 34)
    ]
    result = collect_sorted_rows(
        find_near_duplicate_groups(make_documents_df(spark, texts)),
        "doc_id",
        "component_id",
    )
    assert result == [(doc_id, doc_id - doc_id % 2) for doc_id in range(1000)]


def test_deduplication_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (-5, "a b"),
        (-5, "a b"),
        (2, "A B"),
        (None, "a b"),
        (3, None),
        (3, None),
        (4, None),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id BIGINT, text STRING", rows), "kept", "digest"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text", "kept") == [
        (-5, "a b", "mine"),
        (3, None, "mine"),
        (4, None, "mine"),
        (None, "a b", "mine"),
    ]
