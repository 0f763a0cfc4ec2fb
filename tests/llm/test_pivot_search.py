"""Tests for pivot index search against a brute-force scan."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyfold.llm import pivot_search
from tallyfold.llm.annuli import NO_SCORE_THRESHOLD, TopKAccumulator
from tallyfold.llm.pivot_search import IndexConfig, build_index, quantize, search_top_k
from tallyfold.llm.workers import map_cogroups
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"
SMALL_LAYOUT = IndexConfig(
    min_pivots=6,
    max_pivots=6,
    sample_rows=100,
    cell_rows=60,
    query_rows=20,
    annulus_rows=8,
)


def brute_force_top_k(rows, queries, k):
    results = []
    for query_id, query in queries:
        candidates = [(vec_id, vector) for vec_id, vector in rows if vec_id != query_id]
        scores = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        results += [
            (query_id, i + 1, vec_id, -neg_score)
            for i, (neg_score, vec_id) in enumerate(scores[:k])
        ]
    return sorted(results)


def clustered(chance, count):
    centroids = chance.integers(-1000, 1000, (6, 8))
    return centroids[chance.integers(6, size=count)] + chance.integers(
        -30, 30, (count, 8)
    )


@pytest.mark.parametrize(
    "draw",
    [
        clustered,
        lambda chance, count: chance.integers(-1, 2, (count, 3)),
        lambda chance, n: chance.integers(-9, 9, (n, 5))
        * chance.integers(99, size=(n, 1)),
        lambda chance, count: chance.integers(-3, 3, (count, 2)) + 2**30,
    ],
    ids=["clusters", "ties", "unequal lengths", "beyond double precision"],
)
def test_top_k_matches_brute_force(spark, draw):
    vectors = draw(np.random.default_rng(0), 400).tolist()
    rows = list(enumerate(vectors + vectors[:1] * 200, start=-50))
    df = make_df(spark, SCHEMA, rows)
    result = search_top_k(
        build_index(df, SMALL_LAYOUT), df.filter("vec_id % 10 = 0"), 5
    )
    assert collect_sorted_rows(result) == brute_force_top_k(rows, rows[::10], 5)


def test_upper_bounds_prune_most_pivots_for_clustered_vectors(spark):
    vectors = clustered(np.random.default_rng(1), 600)
    index = build_index(make_df(spark, SCHEMA, enumerate(vectors.tolist())))
    fifth_best = np.sort(vectors @ vectors.T, axis=1)[:, [-5]]
    assert (index.shells.ceilings(vectors) >= fifth_best).mean() < 0.4


def test_cell_is_replicated_only_for_queries_that_probe_it(spark, monkeypatch):
    shuffled_counts = []

    def spy_map_cogroups(members, *args):
        shuffled_counts.append(members.count())
        return map_cogroups(members, *args)

    monkeypatch.setattr(pivot_search, "map_cogroups", spy_map_cogroups)
    rows = list(enumerate((1000 * np.eye(4, dtype=int)).repeat(40, axis=0).tolist()))
    df = make_df(spark, SCHEMA, rows)
    queries = rows[:120]
    index = build_index(df, IndexConfig(query_rows=20))
    assert collect_sorted_rows(
        search_top_k(index, df.filter("vec_id < 120"), 2)
    ) == brute_force_top_k(rows, queries, 2)
    assert shuffled_counts == [2 * len(queries), 0]


def test_expansion_skips_distant_annuli():
    vectors = np.arange(1000)[:, None] * [[3, 4]]
    ids = np.arange(1000)
    top_k = TopKAccumulator(
        np.array([-1]), vectors[[990]], np.array([NO_SCORE_THRESHOLD]), k=2
    )
    top_k.expand(np.zeros(2), ids, vectors, np.linalg.norm(vectors, axis=1), rows=10)
    assert top_k.results()[1].tolist() == [999, 998]
    assert top_k.compared <= 30


def test_handles_nulls_short_vectors_duplicate_rows_and_conflicting_columns(spark):
    rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, [])]
    df = with_conflicting_columns(
        make_df(spark, SCHEMA, [*rows, (4, None), (None, [9, 9])]), "pivot", "score"
    )
    assert collect_sorted_rows(
        search_top_k(build_index(df), df, 5)
    ) == brute_force_top_k(rows, dict(rows).items(), 5)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf], [1e300]]
    df = make_df(spark, "id INT, embedding ARRAY<DOUBLE>", enumerate(vectors))
    result = collect_sorted_rows(
        df.withColumn("embedding", quantize(col("embedding"), 256))
    )
    assert [vector for _, vector in result] == [[128, -1], [], *[None] * 5]
