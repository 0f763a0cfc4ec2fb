"""Classify URLs as accepted or rejected with two character n-gram models, using Spark built-ins.

Each is a Witten-Bell smoothed Markov model. Rare n-grams are pruned and their probability mass
backs off to the next shorter context, so the order varies by character. A URL's *ratio* is its
per-character log-likelihood ratio (rejected minus accepted). A logistic regression fitted on
held-out examples calibrates the ratio into a probability.

Examples are counted without sampling, and the models are stored in a DataFrame with no size
limit. Each distinct n-gram of the URLs is scored once. Scores for the most frequent n-grams are
broadcast. The rest cannot contain hot keys and use a shuffle join.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    left,
    lit,
    log,
    md5,
    posexplode,
    regexp_extract_all,
    right,
    sequence,
    sign,
    sort_array,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    zeroifnull,
)

from tallyfold.llm.frames import enrich_from_lookup_salted, deterministic_uniform
from tallyfold.runtime.scratch import checkpoint_to_files

_CLASSES = ("accepted", "rejected")
_START, _END = "\x02", "\x03"
_UNSEEN_PROBABILITY = 1 / 256
_NEWTON_STEPS = 50
# Keeps the calibration coefficients finite when the held-out set is small or perfectly separable.
_L2_PENALTY = 0.01


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the URL model.

    Attributes:
        order: Maximum context length, in characters.
        min_count: Minimum number of occurrences required to keep an n-gram.
        held_out: Fraction of examples excluded from training and used for calibration.
        broadcast_grams: Maximum number of n-gram scores to broadcast. Affects only performance.
    """

    order: int = 4
    min_count: int = 2
    held_out: float = 0.2
    broadcast_grams: int = 500_000


@dataclass(frozen=True)
class UrlModel:
    """A fitted classifier: both models in one `terms` table, plus calibration coefficients."""

    terms: DataFrame
    training: TrainingConfig
    slope: float
    intercept: float

    def score(self, urls: DataFrame) -> DataFrame:
        """Return `url_key`, `ratio` and `risk` (rejection probability) for each distinct `url`."""
        ratios = _compute_likelihood_ratios(
            urls.select("url"), self.terms, self.training
        )
        log_odds = self.slope * col("ratio") + self.intercept
        return ratios.withColumn("risk", 1 / (1 + exp(-log_odds)))


def url_key(url: Column) -> Column:
    """Hash a URL to a fixed-length binary key."""
    return unhex(md5(url))


def fit_url_model(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> UrlModel:
    """Fit the model on deduplicated rows with a non-null `url` and a `rejected` label.

    Without held-out examples the model cannot be calibrated, and every URL gets a risk of 0.5.
    """
    examples = checkpoint_to_files(examples.select("url", "rejected").distinct())
    is_held_out = deterministic_uniform("url") < config.held_out
    terms = checkpoint_to_files(
        _compute_backoff_terms(_count_ngrams(examples.filter(~is_held_out), config))
    )
    histogram = (
        _compute_likelihood_ratios(examples.filter(is_held_out), terms, config)
        .groupBy(F.round("ratio", 2).alias("ratio"), "rejected")
        .count()
    )
    return UrlModel(terms, config, *_calibrate(sorted(histogram.collect())))


def _extract_longest_ngrams(order: int) -> Column:
    """Explode `url`, padded with start and end markers, into n-grams of length `order + 1`."""
    padded = concat(lit(_START * order), "url", lit(_END))
    return explode(regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}})).")))


def _ngram_context(ngram: Column) -> Column:
    return left(ngram, F.length(ngram) - 1)


def _count_ngrams(examples: DataFrame, config: TrainingConfig) -> DataFrame:
    """Return the n-grams that meet `min_count`, with per-class probabilities before backoff."""
    lengths = sequence(lit(1), lit(config.order + 1))
    suffixes = explode(transform(lengths, lambda length: right("gram", length)))
    counts = (
        examples.select("rejected", _extract_longest_ngrams(config.order).alias("gram"))
        .groupBy("gram")
        .agg(
            count_if(~col("rejected")).alias("accepted"),
            count_if("rejected").alias("rejected"),
        )
        .select(suffixes.alias("gram"), *_CLASSES)
        .groupBy("gram")
        .agg(*(F.sum(name).alias(name) for name in _CLASSES))
    )
    # Window partitions are bounded: a context has at most one row per character in the alphabet.
    context_window = Window.partitionBy(_ngram_context(col("gram")))
    probabilities = {
        name: zeroifnull(
            try_divide(name, F.sum(col(name) + sign(name)).over(context_window))
        )
        for name in _CLASSES
    }
    return (
        counts.withColumns({"seen": col("accepted") + col("rejected"), **probabilities})
        .filter(col("seen") >= config.min_count)
        .select("gram", *_CLASSES)
    )


def _compute_backoff_terms(ngrams: DataFrame) -> DataFrame:
    """Union the n-gram probabilities with the backoff weight of each context."""
    backoff_weights = ngrams.groupBy(_ngram_context(col("gram")).alias("gram")).agg(
        *((1 - F.sum(name)).alias(name) for name in _CLASSES),
        lit(True).alias("is_context"),
    )
    return backoff_weights.unionByName(ngrams.withColumn("is_context", lit(False)))


def _add_log_prob_differences(
    counts: DataFrame, terms: DataFrame, order: int
) -> DataFrame:
    """Add `difference`, the rejected minus accepted log-probability of each `longest` n-gram."""
    lookup_keys = [
        struct(ngram.alias("gram"), lit(is_context).alias("is_context"))
        for suffix in (right("longest", lit(length)) for length in range(1, order + 2))
        for ngram, is_context in ((_ngram_context(suffix), True), (suffix, False))
    ]
    join_key = {"gram": col("wanted.gram"), "is_context": col("wanted.is_context")}
    steps = counts.select("*", posexplode(array(lookup_keys)).alias("step", "wanted"))
    key_counts = steps.groupBy(*join_key.values()).count()

    def build_indexed_term(matched: Column) -> Column:
        fields = (matched[name].alias(name) for name in ("is_context", *_CLASSES))
        return struct(when(matched.isNotNull(), struct("step", *fields)).alias("term"))

    def log_probability(name: str) -> Column:
        def apply_term(acc: Column, term: Column) -> Column:
            return when(term["is_context"], acc * term[name]).otherwise(
                acc + term[name]
            )

        return log(aggregate("terms", lit(_UNSEEN_PROBABILITY), apply_term))

    difference = log_probability("rejected") - log_probability("accepted")
    return (
        enrich_from_lookup_salted(
            steps, terms, join_key, build_indexed_term, key_counts
        )
        .groupBy("longest", "count")
        .agg(sort_array(collect_list("term")).alias("terms"))
        .select("longest", "count", difference.alias("difference"))
    )


def _compute_likelihood_ratios(
    urls: DataFrame, terms: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Deduplicate `urls`, replace `url` with `url_key` and add the log-likelihood `ratio`."""
    passthrough_cols = [name for name in urls.columns if name != "url"]
    # Spark would size partitions by the input URLs, but each one explodes into dozens of rows.
    num_partitions = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls = urls.distinct().withColumn("url_key", url_key(col("url")))
    ngrams = urls.repartition(num_partitions, "url_key").select(
        "url_key",
        *passthrough_cols,
        _extract_longest_ngrams(config.order).alias("longest"),
    )
    counts = checkpoint_to_files(ngrams.groupBy("longest").count())
    scores = checkpoint_to_files(_add_log_prob_differences(counts, terms, config.order))
    return (
        _join_ngram_scores(ngrams, scores, config.broadcast_grams)
        .groupBy("url_key", *passthrough_cols)
        .agg(avg("difference").alias("ratio"))
    )


def _join_ngram_scores(
    ngrams: DataFrame, scores: DataFrame, broadcast_limit: int
) -> DataFrame:
    """Broadcast join up to `broadcast_limit` n-gram scores and shuffle join the rest.

    Above the limit, only n-grams that account for more than `1 / broadcast_limit` of all
    occurrences are broadcast. There are always fewer than `broadcast_limit` of those.
    """
    distinct_count, total_count = scores.agg(F.count("*"), F.sum("count")).first()
    if distinct_count <= broadcast_limit:
        return ngrams.join(broadcast(scores), "longest")
    hot_scores = broadcast(scores.filter(col("count") > total_count / broadcast_limit))
    rare_ngrams = ngrams.join(hot_scores, "longest", "left_anti")
    return ngrams.join(hot_scores, "longest").unionByName(
        rare_ngrams.join(scores, "longest")
    )


def _calibrate(histogram: Sequence[Row]) -> tuple[float, float]:
    """Fit a logistic regression on (ratio, rejected, count) rows and return (slope, intercept)."""
    slope = intercept = 0.0
    for _ in range(_NEWTON_STEPS):
        grad_slope = -_L2_PENALTY * slope
        grad_intercept = -_L2_PENALTY * intercept
        hess_slope = _L2_PENALTY
        hess_cross = 0.0
        hess_intercept = _L2_PENALTY
        for ratio, rejected, count in histogram:
            risk = (1 + math.tanh((slope * ratio + intercept) / 2)) / 2
            residual = count * (rejected - risk)
            weight = count * risk * (1 - risk)
            grad_slope += residual * ratio
            grad_intercept += residual
            hess_slope += weight * ratio**2
            hess_cross += weight * ratio
            hess_intercept += weight
        determinant = hess_slope * hess_intercept - hess_cross**2
        slope += (
            hess_intercept * grad_slope - hess_cross * grad_intercept
        ) / determinant
        intercept += (
            hess_slope * grad_intercept - hess_cross * grad_slope
        ) / determinant
    return slope, intercept
