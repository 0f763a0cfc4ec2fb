"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the raw table directory, and all but
the last return the `documents` schema. Extra columns are dropped to avoid name collisions with
output columns. Every stage accepts empty input. See the operator docstrings for how ties and
duplicate rows are handled.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py SOURCE OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from tallyfold.llm.decontamination import drop_contaminated
from tallyfold.llm.language import (
    UNDETERMINED,
    identify_language,
    fit_language_profiles,
)
from tallyfold.llm.mixing import MixConfig, mix_sources, cyclic_weights
from tallyfold.llm.near_duplicates import drop_near_duplicates
from tallyfold.llm.queries import SOURCE_WEIGHTS
from tallyfold.llm.substrings import remove_repeated_passages
from tallyfold.llm.tables import BENCHMARK, DOCUMENTS
from tallyfold.runtime.scratch import Interim
from tallyfold.session import build_session

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Below this score, most of a document's frequent n-grams are missing from each language profile.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no labelled language.

    A null `lang` is filled with the predicted language. If no rows are labelled, there are no
    profiles to match, so only documents without letters are dropped.
    """
    docs = docs.select(*COLUMNS)
    profiles = fit_language_profiles(docs)
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return (
        identify_language(docs, profiles)
        .filter(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
        )
        .withColumn("lang", coalesce("lang", "lang_pred"))
        .select(*COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate cluster, and all documents without words."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, dropping documents that lose all their words.

    Documents with no repeated passages, including null and empty ones, are unchanged.
    """
    has_removals = col("n_removed") > 0
    return (
        remove_repeated_passages(docs.select(*COLUMNS))
        .filter(~has_removals | (col("n_removed") < col("n_words")))
        .withColumn(
            "n_chars", when(has_removals, length("text")).otherwise(col("n_chars"))
        )
        .select(*COLUMNS)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a `benchmark` passage. Null and empty texts are kept."""
    return drop_contaminated(docs.select(*COLUMNS), BENCHMARK.read(spark, sf_dir))


def mix_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by source weight, one row per draw, skipping those without words."""
    config = MixConfig(cyclic_weights(SOURCE_WEIGHTS), exact=False)
    return mix_sources(docs.select(*COLUMNS), config).shards()


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet for the next."""
    docs = DOCUMENTS.read(spark, sf_dir)
    checkpoints = Interim(spark)
    for _, stage in PIPELINE_STAGES:
        docs = checkpoints.hold(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the output partitioned by shard."""
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "source_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the shards")
    args = parser.parse_args()
    shards_df = run(build_session("tallyfold corpus pipeline"), args.source_dir)
    sorted_df = shards_df.repartition("shard").sortWithinPartitions(
        "shard", "shuffle_key"
    )
    sorted_df.write.partitionBy("shard").parquet(args.output_dir)


if __name__ == "__main__":
    main()
