"""Queries that apply the corpus operators to the standard tables in a source directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
    zeroifnull,
)

from tallyfold.llm.decontamination import find_contamination
from tallyfold.llm.language import identify_language, fit_language_profiles
from tallyfold.llm.mixing import MixConfig, mix_sources, cyclic_weights
from tallyfold.llm.near_duplicates import find_near_duplicate_groups
from tallyfold.llm.pivot_search import build_index, quantize, search_top_k
from tallyfold.llm.quality import fit_quality_classifier, score_quality
from tallyfold.llm.substrings import remove_repeated_passages
from tallyfold.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from tallyfold.llm.templates import extract_main_text, fit_templates
from tallyfold.llm.token_counts import count_tokens, read_model
from tallyfold.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = (
    UrlRule(ALLOW, "org/"),
    UrlRule(BLOCK, "example.org/es/"),
    UrlRule(BLOCK, "example.org/en/1"),
    UrlRule(ALLOW, "com/fr/"),
    UrlRule(BLOCK, "com/de/"),
)


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words that match benchmark passages, and hash the matched item ids."""
    contamination = find_contamination(
        _read_texts(spark, source_dir), BENCHMARK.read(spark, source_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return find_near_duplicate_groups(_read_texts(spark, source_dir))


def token_count_report(
    spark: SparkSession,
    source_dir: str,
    tokenizer: str = "piece_bpe_32k.model",
    tokenizer_dir: str | None = None,
    context_length: int = 4096,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed `context_length`."""
    return count_tokens(
        _read_texts(spark, source_dir), read_model(tokenizer, tokenizer_dir)
    ).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > context_length).alias("over_limit"),
    )


def source_mix_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many words each document contributes to a source mix the size of the corpus."""
    config = MixConfig(cyclic_weights(SOURCE_WEIGHTS))
    return mix_sources(DOCUMENTS.read(spark, source_dir), config).usage()


def nearest_vectors(
    spark: SparkSession,
    source_dir: str,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Find the top `k` matches among all vectors for each id divisible by `query_every`."""
    vector = quantize(col("embedding"), scale)
    vectors = EMBEDDINGS.read(spark, source_dir).select(
        "vec_id", vector.alias("vector")
    )
    return search_top_k(
        build_index(vectors), vectors.filter(col("vec_id") % query_every == 0), k
    )


def language_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = DOCUMENTS.read(spark, source_dir).withColumn(
        "held_out", held_out.eqNullSafe(True)
    )
    predictions = identify_language(
        docs, fit_language_profiles(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to models trained on the rule labels."""
    classified = classify_urls(PAGES.read(spark, source_dir), URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "risk")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each page's main text, removing site template boilerplate."""
    pages = PAGES.read(spark, source_dir)
    return extract_main_text(pages, fit_templates(pages)).select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality and toxicity, and flag whether to keep it.

    Documents have no URL, so `source` is used as the host and `lang` as the path.
    """
    docs = DOCUMENTS.read(spark, source_dir)
    classifier = fit_quality_classifier(docs, LABELS.read(spark, source_dir))
    return score_quality(docs, classifier, host=col("source"), path=col("lang"))


def repeated_passage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words removed as repeated passages, and hash the remaining text."""
    return remove_repeated_passages(_read_texts(spark, source_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(_normalize_whitespace(coalesce("text", lit(""))), 256).alias(
            "kept_sha256"
        ),
    )


def _read_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return DOCUMENTS.read(spark, source_dir).select("doc_id", "text")


def _normalize_whitespace(text: Column) -> Column:
    return trim(regexp_replace(text, r"\s{2,}|[\x09-\x0D]", " "))
