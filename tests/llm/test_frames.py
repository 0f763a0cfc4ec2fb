"""Test the salted join on skewed keys when no other skew mitigation applies."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, struct, when

from tallyfold.llm.frames import enrich_from_lookup_salted, alias_columns
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns


def label(df, lookup_df, how="left"):
    join_key = {"name": col("site")}
    key_counts = df.groupBy(*alias_columns(join_key)).count()
    return enrich_from_lookup_salted(
        df,
        lookup_df,
        join_key,
        lambda matched: struct(matched["label"].alias("label")),
        key_counts,
        how,
    )


@pytest.fixture
def table(spark):
    return make_df(
        spark, "name STRING, label INT", [("hot", 1), ("0", 2), ("0", 3), ("absent", 4)]
    )


@pytest.mark.parametrize("hot", ["hot", "hot but unlisted"])
def test_spreads_identical_hot_key_rows_across_partitions(spark, configure, table, hot):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)
    site = when(col("id") % 4 > 0, hot).otherwise(col("id").cast("string"))
    labelled = label(
        spark.range(1, 1601, numPartitions=16).select(site.alias("site")), table
    )
    partition_sizes = [
        size for _, size in labelled.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1600 and max(partition_sizes) < 600
    assert labelled.filter("label = 1").count() == (1200 if hot == "hot" else 0)


def test_handles_null_keys_multiple_matches_and_conflicting_columns(spark, table):
    sites = [("hot",)] * 20 + [("0",), ("other",), (None,)]
    df = with_conflicting_columns(
        make_df(spark, "site STRING", sites), "salt", "salts", "count", "name"
    )
    matched = [("0", 2, "mine"), ("0", 3, "mine"), *[("hot", 1, "mine")] * 20]
    assert (
        collect_sorted_rows(label(df, table, "inner"), "site", "label", "salt")
        == matched
    )
    unmatched = [("other", None, "mine"), (None, None, "mine")]
    assert (
        collect_sorted_rows(label(df, table), "site", "label", "salt")
        == matched + unmatched
    )
