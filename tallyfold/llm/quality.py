"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each text, and the scores are averaged per host and per path within a host.
Path means are shrunk toward the host mean and host means toward the corpus mean, with more
shrinkage for smaller groups. Prior strengths are estimated from the within-group correlation of
the scores. The resulting leave-one-out mean then replaces the classifier's base rate as each
document's prior.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from tallyfold.llm.classifier import Classifier, fit_classifier
from tallyfold.llm.words import ALPHANUMERIC_WORD_PATTERN
from tallyfold.operators.joins import lookup_join
from tallyfold.runtime.scratch import checkpoint_to_files

# Bounds on the prior strength, expressed as a pseudo-count of documents.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 10_000.0
_MIN_PROBABILITY = 1e-6
_MOMENT_COLUMNS = ("n", "total", "squares")


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> Classifier:
    """Fit a classifier for `quality` and `toxic` on at most `max_examples` labelled documents."""
    return fit_classifier(docs, labels, ("quality", "toxic"), max_examples)


def score_quality(
    docs: DataFrame, classifier: Classifier, host: Column, path: Column
) -> DataFrame:
    """Score each document (`doc_id`, `text`) using priors from its `host` and `path`.

    Returns `doc_id`, `host`, `path` and these probabilities: `text_quality` from the text alone,
    `host_quality` and `path_quality` from the other documents in each group, `quality` from all
    three, and `toxicity`, which is not adjusted by host or path. `toxic` is true when toxicity
    exceeds 0.5, and `keep` is true when the document is not toxic and its quality is at least 0.5.

    Null, empty and wordless texts have quality 0. Texts are never truncated. A null host or path is
    treated as an empty string. Duplicate rows each count and get identical results, `doc_id` may be
    null or non-unique, and other columns are ignored. Empty input returns no rows.
    """
    scored = docs.select(
        "doc_id",
        coalesce(host.cast("string"), lit("")).alias("host"),
        coalesce(path.cast("string"), lit("")).alias("path"),
        col("text").rlike(ALPHANUMERIC_WORD_PATTERN).alias("has_words"),
        classifier.log_odds(docs).alias("odds"),
    )
    text_quality = when(col("has_words"), _sigmoid(col("odds.quality"))).otherwise(0.0)
    scored = checkpoint_to_files(scored.withColumn("own", text_quality))
    path_stats = checkpoint_to_files(
        scored.groupBy("host", "path").agg(
            F.count("*").alias("n"),
            F.sum("own").alias("total"),
            F.sum(col("own") ** 2).alias("squares"),
        )
    )
    host_stats = checkpoint_to_files(
        path_stats.groupBy("host").agg(
            *(F.sum(name).alias(name) for name in _MOMENT_COLUMNS)
        )
    )
    path_stats = lookup_join(
        path_stats,
        host_stats.select("host", struct("n", "total").alias("site")),
        ["host"],
    )

    global_mean = lit(host_stats.agg(try_divide(F.sum("total"), F.sum("n"))).first()[0])
    host_strength = _estimate_prior_strength(host_stats, global_mean)
    host_mean = _shrink_to_prior(
        col("site.total"), col("site.n"), global_mean, host_strength
    )
    path_strength = _estimate_prior_strength(path_stats, host_mean)

    host_prior = _shrink_to_prior(
        expr("site.total - own"), col("site.n") - 1, global_mean, host_strength
    )
    path_prior = _shrink_to_prior(
        expr("total - own"), col("n") - 1, host_prior, path_strength
    )
    log_likelihood_ratio = col("odds.quality") - _logit(
        lit(classifier.cues["quality"].base_rate)
    )
    quality = when(
        col("has_words"), _sigmoid(log_likelihood_ratio + _logit(path_prior))
    ).otherwise(0.0)
    score_columns = {
        "text_quality": col("own"),
        "host_quality": host_prior,
        "path_quality": path_prior,
        "quality": quality,
        "toxicity": _sigmoid(col("odds.toxic")),
    }
    return (
        lookup_join(scored, path_stats, ["host", "path"])
        .withColumns({name: F.round(value, 9) for name, value in score_columns.items()})
        .select("doc_id", "host", "path", *score_columns)
        .withColumn("toxic", col("toxicity") > 0.5)
        .withColumn("keep", (col("quality") >= 0.5) & ~col("toxic"))
    )


def _estimate_prior_strength(group_stats: DataFrame, prior: Column) -> float:
    """Estimate the ratio of within-group to between-group variance by the method of moments.

    Between-group variance is the covariance of two documents in a group around its `prior`.
    """
    n, total = col("n"), col("total")
    sum_squares = col("squares") - 2 * prior * total + n * prior**2
    cross_products = ((total - n * prior) ** 2 - sum_squares) / (n - 1)
    total_var, between_var = (
        group_stats.filter(n > 1).agg(F.sum(sum_squares), F.sum(cross_products)).first()
    )
    if not between_var or between_var < 0:
        return _MAX_STRENGTH
    return min(max(total_var / between_var - 1, _MIN_STRENGTH), _MAX_STRENGTH)


def _shrink_to_prior(
    total: Column, count: Column, prior: Column, strength: float
) -> Column:
    return (total + strength * prior) / (count + strength)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(probability: Column) -> Column:
    return log((probability + _MIN_PROBABILITY) / (1 - probability + _MIN_PROBABILITY))
