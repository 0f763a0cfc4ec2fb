"""Compute exact token counts with a two-tier pre-token lookup, in one pass without a shuffle.

No vocabulary piece spans a word and the spaces after it. A text can therefore be split into
*pre-tokens* (a run of spaces plus the following word), and its token count is the sum of their
counts. Each pre-token is looked up in a broadcast table of frequent pre-tokens, then in a cache
that lasts for the worker's lifetime. The tokenizer runs only when both lookups miss.
"""

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tallyfold.llm.frames import add_struct_fields
from tallyfold.llm.words import PADDING, SPACE, iter_text_chunks, hash_spans
from tallyfold.llm.workers import Columns, map_partitions, map_to_struct

# SentencePiece's space marker. It also treats this character as a space in input text.
_SPACE_MARK = "▁"
_CACHE_BITS = 22


def read_model(name: str, directory: str | None = None) -> bytes:
    """Read a SentencePiece model file from `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()


def count_tokens(
    docs: DataFrame, model: bytes, table_bits: int = 20, sample_docs: int = 10_000
) -> DataFrame:
    """Add `n_tokens`: the SentencePiece `model`'s token count for `text`, without special tokens.

    The broadcast table has `2 ** table_bits` 8-byte slots and is built from a sample of about
    `sample_docs` documents. Both settings affect only performance. Raises `ValueError` if the model
    normalizes its input or has pieces that span words.

    All rows are returned. Null and empty texts have zero tokens, long texts are not truncated, and
    duplicate rows get identical counts. Other columns pass through, and an existing `n_tokens`
    column is overwritten.
    """
    _require_word_separable(SentencePieceProcessor(model_proto=model))
    sc = docs.sparkSession.sparkContext
    broadcast_model = sc.broadcast(model)
    sample = docs.select("text").sample(
        min(sample_docs / max(docs.count(), 1), 1.0), seed=0
    )
    build_table = partial(_build_count_table, broadcast_model, table_bits)
    frequent = TokenCountTable(table_bits)
    for row in map_partitions(
        sample.repartition(1), build_table, "slots BINARY"
    ).collect():
        frequent.slots[:] = np.frombuffer(row.slots, np.uint64)
    count_batch = partial(_count_tokens_batch, broadcast_model, sc.broadcast(frequent))
    return add_struct_fields(
        docs, map_to_struct(count_batch, "n_tokens BIGINT", col("text"))
    )


class TokenCountTable:
    """A fixed-size table from 64-bit hashes to token counts. Collisions overwrite older entries.

    The low bits of a hash are implied by its slot index, so each slot reuses them for the count.
    """

    def __init__(self, bits: int):
        self.slots = np.zeros(2**bits, np.uint64)
        self._low = np.uint64(2**bits - 1)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the slot index of each hash."""
        return (hashes & self._low).view(np.int64)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token count for each hash, or 0 if it is not in the table."""
        unpacked = self.slots[self.places(hashes)] ^ (hashes & ~self._low)
        return np.where(unpacked <= self._low, unpacked, 0).view(np.int64)

    def put(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Store the token counts, skipping any that are too large for a slot."""
        fits_slot = counts < len(self.slots)
        hashes = hashes[fits_slot]
        counts = counts[fits_slot].astype(np.uint64)
        self.slots[self.places(hashes)] = hashes & ~self._low | counts


class _PreTokens:
    """Pre-tokens for a batch of texts. Each omits its first space, which the model adds back."""

    def __init__(self, texts: Sequence[bytes]):
        prefixed_texts = [
            text and b" " + text.replace(_SPACE_MARK.encode(), b" ") for text in texts
        ]
        text_offsets = np.cumsum([0, *map(len, prefixed_texts)])
        self._data = b"".join([*prefixed_texts, PADDING])
        is_space = np.frombuffer(self._data, np.uint8, text_offsets[-1] + 1) == SPACE
        is_start = is_space & ~np.roll(is_space, 1)
        is_start[text_offsets] = True
        split_offsets = np.flatnonzero(is_start)
        self._starts = split_offsets[:-1] + 1
        self._ends = split_offsets[1:]
        self.bounds = np.searchsorted(split_offsets, text_offsets)
        self.hashes = hash_spans(self._data, self._starts, self._ends)

    def spell(self, indices: np.ndarray) -> list[bytes]:
        spans = zip(
            self._starts[indices].tolist(), self._ends[indices].tolist(), strict=True
        )
        return [self._data[start:end] for start, end in spans]


class _CachedEncoder:
    """A tokenizer with a 32 MB token count cache."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._cache = TokenCountTable(_CACHE_BITS)

    def lengths(self, pre_tokens: _PreTokens, indices: np.ndarray) -> np.ndarray:
        hashes = pre_tokens.hashes[indices]
        counts = self._cache.get(hashes)
        misses = np.flatnonzero(counts == 0)
        if len(misses):
            new_hashes, first_indices, inverse_indices = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            token_ids = self._processor.encode(
                pre_tokens.spell(indices[misses[first_indices]]), num_threads=1
            )
            # A single trailing space becomes an empty pre-token but still counts as one token.
            new_counts = np.maximum(np.fromiter(map(len, token_ids), np.int64), 1)
            self._cache.put(new_hashes, new_counts)
            counts[misses] = new_counts[inverse_indices]
        return counts


@lru_cache(maxsize=1)
def _get_worker_encoder(model: bytes) -> _CachedEncoder:
    return _CachedEncoder(model)


def _build_count_table(
    model: Broadcast, bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Assign each slot to its most frequent pre-token using a streaming majority vote."""
    table = TokenCountTable(bits)
    vote_margins = np.zeros(2**bits, np.int64)
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            pre_tokens = _PreTokens(texts)
            hashes, first_indices, _, votes = np.unique_all(pre_tokens.hashes)
            slot_indices = table.places(hashes)
            np.add.at(
                vote_margins,
                slot_indices,
                np.where(table.get(hashes) > 0, votes, -votes),
            )
            should_replace = vote_margins[slot_indices] < 0
            table.put(
                hashes[should_replace],
                _get_worker_encoder(model.value).lengths(
                    pre_tokens, first_indices[should_replace]
                ),
            )
            vote_margins[slot_indices] = np.abs(vote_margins[slot_indices])
    yield [[table.slots.tobytes()]]


def _count_tokens_batch(
    model: Broadcast, frequent: Broadcast, column: pa.Array
) -> Iterator[Columns]:
    encoder = _get_worker_encoder(model.value)
    for _, texts in iter_text_chunks(column):
        pre_tokens = _PreTokens(texts)
        counts = frequent.value.get(pre_tokens.hashes)
        misses = np.flatnonzero(counts == 0)
        counts[misses] = encoder.lengths(pre_tokens, misses)
        yield [np.diff(np.append(0, np.cumsum(counts))[pre_tokens.bounds])]


def _require_word_separable(processor: SentencePieceProcessor) -> None:
    probe = " A  ﬁ\t\n "
    preserves_input = processor.normalize(probe) == f" {probe}".replace(
        " ", _SPACE_MARK
    )
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    spans_words = any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces)
    if not preserves_input or spans_words or _SPACE_MARK not in pieces:
        raise ValueError("this model's tokens cannot be counted word by word")
