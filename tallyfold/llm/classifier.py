"""Logistic regression document classifiers based on text statistics and cue token scores."""

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from tallyfold.llm.cues import CueVocabulary, hash_tokens
from tallyfold.llm.shingles import ShingleSets
from tallyfold.llm.words import ALPHANUMERIC, TokenizedTexts, iter_text_chunks
from tallyfold.llm.workers import Columns, map_batches, map_to_struct
from tallyfold.runtime.scratch import checkpoint_to_files

# ASCII character classes to count. Each class is represented by its first character.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:?'\"()-",
    "!#$%&*+/<=>@[\\]^_`{|}~",
)
_CHAR_CLASS_TABLE = bytes.maketrans(
    "".join(_CHAR_CLASSES).encode(),
    "".join(chars[0] * len(chars) for chars in _CHAR_CLASSES).encode(),
)
_NUM_TEXT_STATS = len(_CHAR_CLASSES) + 5
_NUM_THRESHOLDS = 23
_NEWTON_STEPS = 25
_STEPS_BEFORE_PRUNING = 6
_L1_PENALTY = 1.0
_PRUNING_THRESHOLD = 0.01


@dataclass(frozen=True)
class Classifier:
    """One logistic regression model per label, on binary features of the form metric > threshold.

    Attributes:
        cues: Vocabulary of predictive tokens for each label.
        thresholds: Binarization thresholds, one row per metric.
        weights: Coefficients, one row per feature (intercept last) and one column per label.
    """

    cues: dict[str, CueVocabulary]
    thresholds: np.ndarray
    weights: np.ndarray

    def log_odds(self, docs: DataFrame) -> Column:
        """Return a struct of per-label log-odds for the `text` column of `docs`."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        schema = ", ".join(f"{label} DOUBLE" for label in self.cues)
        return map_to_struct(
            partial(_predict_batch, broadcast_model), schema, col("text")
        )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    max_examples: int = 20_000,
    max_cues: int = 50_000,
) -> Classifier:
    """Train a classifier for the binary `label_cols` of `labels`, joined to `docs` on `doc_id`.

    Up to `max_examples` labelled IDs are sampled by hash. Null labels are ignored, and labels are
    averaged across duplicate IDs and identical texts. With no examples, all log-odds are zero.
    """
    label_means = [avg(name).alias(name) for name in label_cols]
    sampled_df = (
        labels.groupBy("doc_id")
        .agg(*label_means)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_df = docs.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")
    train_df = checkpoint_to_files(labelled_df.groupBy("text").agg(*label_means))
    cues = {name: CueVocabulary(train_df, name, max_cues) for name in label_cols}

    def encode_examples(column: pa.Array, *label_arrays: pa.Array) -> Iterator[Columns]:
        for rows, texts in iter_text_chunks(column):
            chunk_labels = [
                label[rows].to_numpy(zero_copy_only=False) for label in label_arrays
            ]
            metrics = _compute_metrics(
                texts, cues, dict(zip(label_cols, chunk_labels, strict=True))
            )
            yield [list(map(bytes, np.column_stack([*chunk_labels, metrics])))]

    encoded_df = map_batches(train_df, encode_examples, "example BINARY")
    packed = sorted(row.example for row in encoded_df.collect())
    num_cols = len(label_cols) * (1 + CueVocabulary.MEASURES) + _NUM_TEXT_STATS
    targets, metrics = np.hsplit(
        np.frombuffer(b"".join(packed)).reshape(-1, num_cols), [len(label_cols)]
    )
    thresholds = _compute_thresholds(
        metrics if packed else np.zeros((1, metrics.shape[1]))
    )
    features = _binarize_features(metrics, thresholds)
    weights = [
        _fit_sparse_logistic(features[~np.isnan(y)], y[~np.isnan(y)]) for y in targets.T
    ]
    return Classifier(cues, thresholds, np.column_stack(weights))


def _predict_batch(shared: Broadcast, column: pa.Array) -> Iterator[Columns]:
    model: Classifier = shared.value
    for _, texts in iter_text_chunks(column):
        features = _binarize_features(
            _compute_metrics(texts, model.cues, own_labels={}), model.thresholds
        )
        yield [(features * weights).sum(axis=1) for weights in model.weights.T]


def _compute_metrics(
    texts: Sequence[bytes],
    cues: Mapping[str, CueVocabulary],
    own_labels: Mapping[str, np.ndarray],
) -> np.ndarray:
    """Return one row of text statistics and cue scores per text."""
    words = TokenizedTexts(texts, ALPHANUMERIC)
    text_stats = list(
        map(
            _compute_text_stats,
            texts,
            words.counts.tolist(),
            ShingleSets(words, 1).sizes.tolist(),
        )
    )
    tokens = hash_tokens(words)
    scores = (
        vocab.measure(words, tokens, own_labels.get(name))
        for name, vocab in cues.items()
    )
    return np.hstack([text_stats, *scores])


def _compute_text_stats(text: bytes, words: int, distinct: int) -> list[float]:
    """Compute character class ratios, length statistics, and word and line uniqueness ratios."""
    char_classes = text.translate(_CHAR_CLASS_TABLE)
    lines = text.split(b"\n")
    size = max(len(text), 1)
    distinct_lines = set(lines)
    return [
        *(char_classes.count(ord(chars[0])) / size for chars in _CHAR_CLASSES),
        np.log1p(words),
        words / size,
        distinct / max(words, 1),
        len(distinct_lines) / len(lines),
        sum(map(len, distinct_lines)) / size,
    ]


def _compute_thresholds(metrics: np.ndarray) -> np.ndarray:
    """Compute quantile thresholds to cover common values and uniform ones to cover rare values."""
    fractions = np.linspace(0, 1, _NUM_THRESHOLDS + 2)[1:-1]
    uniform = metrics.min(axis=0) + fractions[:, None] * np.ptp(metrics, axis=0)
    return np.vstack([np.quantile(metrics, fractions, axis=0), uniform]).T


def _binarize_features(metrics: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    indicators = (metrics[:, :, None] > thresholds).reshape(
        len(metrics), thresholds.size
    )
    return np.hstack([indicators, np.ones((len(metrics), 1), bool)])


def _fit_sparse_logistic(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit L1-regularized weights using Newton steps with an iteratively reweighted ridge penalty.

    Features with near-zero weights are pruned from later iterations.
    """
    weights = np.zeros(features.shape[1])
    l2_penalty = np.ones(features.shape[1])
    l1_penalty = np.append(np.full(len(weights) - 1, _L1_PENALTY), _L1_PENALTY / 10)
    for iteration in range(_NEWTON_STEPS):
        active = (np.abs(weights) > _PRUNING_THRESHOLD) | (
            iteration < _STEPS_BEFORE_PRUNING
        )
        active[-1] = True
        design = features[:, active].astype(np.float32)
        new_weights = _newton_step(
            design, targets, weights[active], l2_penalty[active], l1_penalty[active]
        )
        weights[active], weights[~active] = new_weights, 0
        l2_penalty = l1_penalty / (np.abs(weights) + _PRUNING_THRESHOLD)
    return weights


def _newton_step(
    design: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    l2_penalty: np.ndarray,
    l1_penalty: np.ndarray,
) -> np.ndarray:
    def loss(candidate: np.ndarray) -> float:
        log_odds = design @ candidate.astype(np.float32)
        log_loss = np.logaddexp(0, log_odds) - targets * log_odds
        return log_loss.sum() + l1_penalty @ np.abs(candidate)

    probs = (1 + np.tanh(design @ weights.astype(np.float32) / 2)) / 2
    scaled = design * np.sqrt(probs * (1 - probs))[:, None]
    gradient = design.T @ (targets - probs).astype(np.float32) - l2_penalty * weights
    direction = np.linalg.solve(scaled.T @ scaled + np.diag(l2_penalty), gradient)
    return min(
        (weights + step_size * direction for step_size in (2, 1, 0.5, 0.1)), key=loss
    )
