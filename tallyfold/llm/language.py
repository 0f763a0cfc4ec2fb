"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of a text or a language, for n from 1 to 3.
Each text is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from tallyfold.llm.frames import add_struct_fields, deterministic_uniform
from tallyfold.llm.words import SPACE, iter_text_chunks, ragged_indices, run_starts
from tallyfold.llm.workers import Columns, map_batches, map_to_struct
from tallyfold.runtime.scratch import checkpoint_to_files

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# A key packs the text index above three 16-bit characters; shorter n-grams are right-padded with 0.
_NGRAM_BITS = 48
_NGRAM_MASK = 2**_NGRAM_BITS - 1


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to `size` n-grams for each of the sorted `languages`, in descending order of frequency."""

    languages: list[str]
    grams: list[np.ndarray]
    size: int


def fit_language_profiles(
    docs: DataFrame, size: int = 1000, docs_per_language: int = 5000
) -> LanguageProfiles:
    """Fit a profile for each `lang` on the full `text` of a bounded sample of its documents.

    About `docs_per_language` documents are sampled by hashing `doc_id` and `text`. Rows with no
    language or no letters are ignored, and duplicate rows are counted separately. Frequency ties
    are broken by character order. Raises `ValueError` if there are over `MAX_LANGUAGES` labels.
    """
    labelled = docs.select("doc_id", "lang", "text").filter(col("lang").isNotNull())
    doc_counts = checkpoint_to_files(labelled.groupBy("lang").count())
    if doc_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    sample = labelled.join(broadcast(doc_counts), "lang").filter(
        deterministic_uniform("doc_id", "text") * col("count") < docs_per_language
    )
    rank_window = Window.partitionBy("lang").orderBy(desc("seen"), "gram")
    profiles = (
        map_batches(
            sample.select("lang", "text"),
            _count_ngrams_by_language,
            "lang STRING, gram BIGINT, seen BIGINT",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("seen").alias("seen"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= size)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("place", "gram")))["gram"].alias("grams"))
    )
    rows = sorted(profiles.collect())
    return LanguageProfiles(
        [row.lang for row in rows], [np.array(row.grams) for row in rows], size
    )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, top_grams: int = 300
) -> DataFrame:
    """Add `lang_pred` and its `score`, using only the `top_grams` most frequent n-grams of `text`.

    The score is 1 if the n-gram ranks match the profile and 0 if the profile has none of them.

    All rows are returned. Null texts and texts with no letters get `und` and 0, as do all texts if
    there are no profiles. Long texts are never truncated. Ties go to the first language in sort
    order, and duplicate rows get identical results. Other columns pass through unless overwritten
    by an output of the same name.
    """
    predict = partial(
        _predict_batch, docs.sparkSession.sparkContext.broadcast(profiles), top_grams
    )
    return add_struct_fields(
        docs, map_to_struct(predict, "lang_pred STRING, score DOUBLE", col("text"))
    )


def _count_ngrams_by_language(
    languages: pa.Array, column: pa.Array
) -> Iterator[Columns]:
    encoded = languages.dictionary_encode()
    for language_index, language in enumerate(encoded.dictionary.to_pylist()):
        for _, texts in iter_text_chunks(
            column.filter(encoded.indices.to_numpy() == language_index)
        ):
            _, ngrams, counts = _count_ngrams(texts)
            unique_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
            totals = np.bincount(inverse_indices, counts).astype(np.int64)
            yield pa.repeat(language, len(unique_ngrams)), unique_ngrams, totals


def _predict_batch(
    shared: Broadcast, top_grams: int, column: pa.Array
) -> Iterator[Columns]:
    profiles: LanguageProfiles = shared.value
    labels = pa.array([UNDETERMINED, *profiles.languages])
    vocabulary = np.unique(np.concatenate([*profiles.grams, [_NGRAM_MASK + 1]]))
    indices_by_language = [
        np.searchsorted(vocabulary, ngrams) for ngrams in profiles.grams
    ]
    for _, texts in iter_text_chunks(column):
        text_indices, ngrams, ranks = _rank_ngrams(texts, top_grams)
        vocab_indices = np.searchsorted(vocabulary, ngrams)
        vocab_indices[vocabulary[vocab_indices] != ngrams] = len(vocabulary) - 1
        max_distances = np.bincount(text_indices, minlength=len(texts)) * profiles.size

        best_labels = np.zeros(len(texts), np.int64)
        best_scores = np.full(len(texts), -1.0)
        for label, profile_indices in enumerate(indices_by_language, start=1):
            profile_ranks = np.full(len(vocabulary), -profiles.size)
            profile_ranks[profile_indices] = np.arange(len(profile_indices))
            distances = np.minimum(
                np.abs(profile_ranks[vocab_indices] - ranks), profiles.size
            )
            scores = 1 - np.bincount(text_indices, distances, len(texts)) / np.maximum(
                max_distances, 1
            )
            is_better = (scores > best_scores) & (max_distances > 0)
            best_labels[is_better], best_scores[is_better] = label, scores[is_better]
        yield labels.take(best_labels), np.maximum(best_scores, 0)


def _rank_ngrams(
    texts: Sequence[bytes], top_grams: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, n-gram and rank of each text's `top_grams` most frequent n-grams.

    Ties are broken by length, then by character order.
    """
    text_indices, ngrams, counts = _count_ngrams(texts)
    # Packing text index, frequency rank and position into one integer sorts much faster than a
    # multi-key argsort.
    dense_ranks = np.cumsum(np.bincount(counts, minlength=1) > 0)
    index_bits = len(ngrams).bit_length()
    keys = (
        (text_indices + 1) * dense_ranks[-1] - dense_ranks[counts]
    ) << index_bits | np.arange(len(ngrams))
    keys.sort()
    ranks = np.empty(len(ngrams), np.int64)
    ranks[keys & (2**index_bits - 1)] = ragged_indices(np.bincount(text_indices))[1]
    top_indices = np.flatnonzero(ranks < top_grams)
    return text_indices[top_indices], ngrams[top_indices], ranks[top_indices]


def _count_ngrams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, distinct n-grams and their counts, skipping texts with no letters."""
    decoded = (text.decode(errors="replace") for text in texts)
    padded = [
        f" {text} \0" if any(map(str.isalpha, text)) else "\0" for text in decoded
    ]
    characters = _build_char_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    )
    characters[np.cumsum([len(text) for text in padded]) - 1] = 0
    is_space = characters == SPACE
    characters = characters[np.append(True, ~(is_space[1:] & is_space[:-1]))]

    text_lengths = np.diff(np.flatnonzero(characters == 0), prepend=-1)
    fields = np.zeros((len(characters), 4), "<u2")
    fields[:, 3] = np.repeat(np.arange(len(texts), dtype=np.uint16), text_lengths)
    fields[:, 2], fields[:-1, 1], fields[:-2, 0] = (
        characters,
        characters[1:],
        characters[2:],
    )
    keys = fields.view("<i8").ravel()
    keys.sort()

    # Sorting groups trigrams by prefix, so bigram and unigram counts come from the same array.
    ngram_counts, run_offsets = [], None
    for unused_bits in (0, 16, 32):
        starts = run_starts(keys >> unused_bits)
        run_offsets = starts if run_offsets is None else run_offsets[starts]
        keys = keys[starts] >> unused_bits << unused_bits
        in_bounds = np.all(
            [keys >> shift & 0xFFFF for shift in range(unused_bits, 48, 16)], axis=0
        )
        ngram_counts.append(
            (keys[in_bounds], np.diff(run_offsets, append=len(characters))[in_bounds])
        )
    keys, counts = map(np.concatenate, zip(*reversed(ngram_counts), strict=True))
    return keys >> _NGRAM_BITS, keys & _NGRAM_MASK, counts


@cache
def _build_char_table() -> np.ndarray:
    """Map each code point to a 16-bit code: lowercase for letters and marks, otherwise a space."""
    codes = np.full(sys.maxunicode + 1, SPACE, np.uint16)
    for code_point in range(len(codes)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lower = ord(chr(code_point).lower()[0])
            # Rare letters beyond 16 bits share codes in the surrogate and private use ranges.
            codes[code_point] = lower if lower <= 0xFFFF else 0xD800 + lower % 0x2000
    return codes
