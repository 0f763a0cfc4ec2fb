"""G-test feature selection of cues: the words and word stems that predict a label."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, zeroifnull

from tallyfold.llm.frames import add_struct_fields
from tallyfold.llm.words import (
    ALPHANUMERIC,
    TEXT_INDEX_BITS,
    TokenizedTexts,
    iter_text_chunks,
    mix64,
    run_starts,
)
from tallyfold.llm.workers import Columns, map_batches, map_to_struct

# Stem lengths in bytes. Stemming lets a rare word share statistics with its other forms.
_STEM_LENGTHS = (None, 4, 6)
_FILTER_BITS = 20
# Critical value of the G statistic at p = 0.0001.
_MIN_G_STATISTIC = 15.1
# Leaving out one example can raise the statistic by about this much.
_MARGIN = 6.0


def hash_tokens(words: TokenizedTexts) -> np.ndarray:
    """Hash every word and stem in a chunk, packing the text index into the low bits."""
    text_idx = np.repeat(np.arange(len(words.counts), dtype=np.uint64), words.counts)
    salts = mix64(np.arange(len(_STEM_LENGTHS)))
    hashes = (
        words.hashes(length) ^ salt
        for length, salt in zip(_STEM_LENGTHS, salts, strict=True)
    )
    return np.concatenate(
        [h >> TEXT_INDEX_BITS << TEXT_INDEX_BITS | text_idx for h in hashes]
    )


class CueVocabulary:
    """The top `max_cues` tokens in `train_df`, ranked by their association with `label_col`."""

    MEASURES = 3

    def __init__(self, train_df: DataFrame, label_col: str, max_cues: int):
        labelled_df = train_df.select("text", label_col).dropna(subset=label_col)
        n_docs, n_pos = labelled_df.agg(
            F.count("*"), zeroifnull(F.sum(label_col))
        ).first()

        def score_tokens(doc_freq: pa.Array, pos_freq: pa.Array) -> Iterator[Columns]:
            yield [
                _g_statistic(
                    doc_freq.to_numpy(), pos_freq.to_numpy(), n_docs, n_pos
                ).round(6)
            ]

        counts_df = (
            map_batches(
                labelled_df,
                _count_token_labels,
                "token BIGINT, seen BIGINT, hits DOUBLE",
            )
            .groupBy("token")
            .agg(F.sum("seen").alias("seen"), F.sum("hits").alias("hits"))
            .filter("seen > 1")
        )
        top_tokens = (
            add_struct_fields(
                counts_df,
                map_to_struct(
                    score_tokens, "evidence DOUBLE", col("seen"), col("hits")
                ),
            )
            .filter(col("evidence") >= _MIN_G_STATISTIC - _MARGIN)
            .orderBy(desc("evidence"), "token")
            .limit(max_cues)
            .toArrow()
            .sort_by("token")
        )
        self._total, self._positive = n_docs, n_pos
        self._tokens = top_tokens["token"].to_numpy().astype(np.uint64)
        self._seen = top_tokens["seen"].to_numpy()
        self._hits = top_tokens["hits"].to_numpy()
        self._may_be_cue = np.zeros(2**_FILTER_BITS, bool)
        self._may_be_cue[self._tokens >> (64 - TEXT_INDEX_BITS - _FILTER_BITS)] = True

    @property
    def base_rate(self) -> float:
        """The fraction of positive examples, Laplace-smoothed to avoid 0 and 1."""
        return (self._positive + 1) / (self._total + 2)

    def measure(
        self,
        words: TokenizedTexts,
        tokens: np.ndarray,
        labels: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the maximum, L2 norm and length-normalized L2 norm of each text's cue weights.

        Pass `labels` for training examples to get leave-one-out scores. Otherwise, target leakage
        would make words that appear in those examples by chance look predictive.
        """
        candidates = tokens[
            self._may_be_cue[(tokens >> (64 - _FILTER_BITS)).view(np.int64)]
        ]
        text_idx, hashes = _deduplicate_tokens(candidates)
        cue_idx = np.searchsorted(self._tokens, hashes, side="right") - 1
        is_cue = self._tokens[cue_idx] == hashes
        text_idx = text_idx[is_cue]
        doc_freq = self._seen[cue_idx[is_cue]]
        pos_freq = self._hits[cue_idx[is_cue]]
        if labels is not None:
            doc_freq = doc_freq - ~np.isnan(labels[text_idx])
            pos_freq = pos_freq - np.nan_to_num(labels[text_idx])

        rate = self.base_rate
        weights = np.log(
            (pos_freq / rate + 1) / ((doc_freq - pos_freq) / (1 - rate) + 1)
        ).clip(min=0)
        weights *= (
            _g_statistic(doc_freq, pos_freq, self._total, self._positive)
            >= _MIN_G_STATISTIC
        )
        max_weights = np.zeros(len(words.counts))
        np.maximum.at(max_weights, text_idx, weights)
        l2_norms = np.sqrt(np.bincount(text_idx, weights**2, len(words.counts)))
        return np.column_stack(
            [max_weights, l2_norms, l2_norms / np.log(words.counts + 2)]
        )


def _deduplicate_tokens(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text indices and token hashes of distinct (text, token) pairs, sorted by hash."""
    tokens = np.sort(tokens)
    tokens = tokens[run_starts(tokens)]
    return (tokens & (2**TEXT_INDEX_BITS - 1)).view(np.int64), tokens >> TEXT_INDEX_BITS


def _count_token_labels(column: pa.Array, outcomes: pa.Array) -> Iterator[Columns]:
    for rows, texts in iter_text_chunks(column):
        text_idx, tokens = _deduplicate_tokens(
            hash_tokens(TokenizedTexts(texts, ALPHANUMERIC))
        )
        starts = run_starts(tokens)
        pos_freq = np.add.reduceat(outcomes[rows].to_numpy()[text_idx], starts)
        yield tokens[starts], np.diff(starts, append=len(tokens)), pos_freq


def _g_statistic(
    doc_freq: np.ndarray, pos_freq: np.ndarray, n_docs: int, n_pos: float
) -> np.ndarray:
    """Compute the G statistic for tokens found in `doc_freq` texts, `pos_freq` of them positive."""

    def entropy(*counts: np.ndarray | float) -> np.ndarray:
        return -sum(count * np.log(np.maximum(count, 1e-9)) for count in counts)

    joint = entropy(
        pos_freq,
        doc_freq - pos_freq,
        n_pos - pos_freq,
        n_docs - n_pos - doc_freq + pos_freq,
        n_docs,
    )
    return 2 * (entropy(doc_freq, n_docs - doc_freq, n_pos, n_docs - n_pos) - joint)
