"""Tests for source mixing: targets, exact quotas, and the distribution of blocks across shards."""

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tallyfold.llm.mixing import MixConfig, fixed_weights, mix_sources, cyclic_weights
from tallyfold.llm.splitting import assign_blocks_to_shards, sample_hypergeometric
from tests.builders import make_df
from tests.compare import get_executed_plan, collect_sorted_rows
from tests.llm.corpus import generate_words, with_conflicting_columns

SCHEMA = "doc_id BIGINT, source STRING, text STRING"
RECIPE = MixConfig(cyclic_weights((5, 2, 1)), block_words=40, shard_blocks=16)


@pytest.fixture
def docs(spark):
    rng = random.Random(0)
    sources = ["B"] * 3 + ["a"] * 18 + ["b"] * 300 + ["é"] * 60 + [None] * 40
    texts = [
        "\n".join(generate_words(i, rng.randrange(40))) for i in range(len(sources))
    ]
    return make_df(spark, SCHEMA, zip(range(len(sources)), sources, texts))


def compute_expected_targets(sizes, weights):
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        over_cap = {
            name: 3 * sizes[name] for name in targets if targets[name] > 3 * sizes[name]
        }
        if not over_cap:
            return targets | capped
        capped |= over_cap


def test_each_source_meets_its_capped_target_exactly(docs):
    rows = mix_sources(docs, RECIPE).usage().collect()
    sizes = Counter()
    taken = Counter()
    for row in rows:
        sizes[row.source] += row.size
        taken[row.source] += row.taken
    targets = compute_expected_targets(sizes, {"B": 5, "a": 2, "b": 1, "é": 5, None: 2})
    assert targets["a"] == 3 * sizes["a"]
    assert taken == {source: round(target) for source, target in targets.items()}
    for row in rows:
        epochs = row.target / row.source_size
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )


def test_shards_match_usage_regardless_of_partitioning(docs):
    shards = mix_sources(docs, RECIPE).shards()
    assert not any(
        keyword in get_executed_plan(shards)
        for keyword in ("Python", "Pandas", "Arrow")
    )
    word_counts = Counter()
    for row in shards.collect():
        word_counts[row.doc_id] += len(row.text.split())
    repartitioned = mix_sources(docs.repartition(5), RECIPE)
    assert word_counts == dict(
        collect_sorted_rows(repartitioned.usage().where("taken > 0"), "doc_id", "taken")
    )
    assert collect_sorted_rows(repartitioned.shards()) == collect_sorted_rows(shards)


def test_whole_document_sampling_is_within_half_a_document_of_target(docs):
    config = MixConfig(fixed_weights({"b": 3, None: 1}), budget=0.5, exact=False)
    rows = mix_sources(docs, config).usage().collect()
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    budget = sum(row.size for row in rows) / 2
    for source, share in {"b": 0.75, None: 0.25, "a": 0}.items():
        assert (
            abs(sum(row.taken for row in rows if row.source == source) - share * budget)
            <= 20
        )


def test_handles_nulls_long_texts_duplicate_rows_and_conflicting_columns(spark):
    long_text = " ".join(generate_words(0, 50_000))
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", long_text),
        (2, "a", None),
        (3, "b", " "),
    ]
    docs = with_conflicting_columns(make_df(spark, SCHEMA, rows), "shard", "size")
    shards = mix_sources(docs, MixConfig(fixed_weights({"a": 1, "b": 1}))).shards()
    assert collect_sorted_rows(shards, "doc_id", "text", "shard", "size") == [
        (1, "x y", 0, "mine"),
        (1, "x y", 0, "mine"),
        (None, long_text, 0, "mine"),
    ]


def test_blocks_are_assigned_once_and_shard_variance_matches_random_shuffle(spark):
    quotas = {1: 9000, 2: 2990, 3: 0, 4: 17}
    quotas_df = make_df(spark, "source_id INT, quota BIGINT", quotas.items())
    assignments = collect_sorted_rows(
        assign_blocks_to_shards(quotas_df, shard_blocks=20, seed=1)
    )
    assert [row[:2] for row in assignments] == [
        (key, i) for key in quotas for i in range(quotas[key])
    ]
    assert Counter(row[2] for row in assignments) == {
        **dict.fromkeys(range(600), 20),
        600: 7,
    }
    first_source_counts = Counter(
        shard for source, _, shard in assignments if source == 1 and shard < 600
    )
    assert statistics.variance(first_source_counts.values()) == pytest.approx(
        20 * 0.75 * 0.25, rel=0.2
    )


@pytest.mark.parametrize(
    ("population", "marked", "draws"), [(20, 7, 12), (10**9, 10**6, 2000), (5, 5, 3)]
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, draws):
    params = (lit(value).cast("bigint") for value in (population, marked, draws))
    observed = dict(
        spark.range(5000)
        .groupBy(sample_hypergeometric(*params, col("id")))
        .count()
        .collect()
    )
    for value in range(min(draws, 8) + 1):
        ways = math.comb(marked, value) * math.comb(population - marked, draws - value)
        expected = ways / math.comb(population, draws)
        assert observed.get(value, 0) / 5000 == pytest.approx(expected, abs=0.025)
