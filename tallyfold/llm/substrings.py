"""Remove repeated passages using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted
into the set by a common offset smaller than the period. Two identical windows therefore always
contain an identical, shorter *anchor* at a cover position in both texts, so only those positions
are hashed and shuffled (5 in 21 by default).

Each shared anchor is then extended to its *context*, the span covered by the windows containing it.
If a context occurs twice, as it does inside a long duplicate passage, the whole context is a
duplicate. Individual windows are compared, once per context, only when an anchor has multiple
contexts, which happens at passage boundaries. Occurrences are compared by grouping on 128 bits of
hash, never pairwise.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lag, lead, size, struct, when

from tallyfold.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    enrich_from_lookup,
    alias_columns,
    temp_column_name,
    row_key,
)
from tallyfold.llm.words import (
    CASE_SENSITIVE,
    RollingHasher,
    TokenizedTexts,
    iter_text_chunks,
    coverage_mask,
    mix64,
    ragged_indices,
    run_starts,
)
from tallyfold.llm.workers import Columns, map_batches, map_to_struct
from tallyfold.runtime.scratch import checkpoint_to_files

_OCCURRENCE_SCHEMA = f"""{ROW_KEY_SCHEMA}, position INT, fingerprint BIGINT, context BIGINT,
    copied BOOLEAN, contested BOOLEAN"""
_OCCURRENCE_BUFFER_SIZE = 2**18
_RESULT_SCHEMA = """text STRING, n_words BIGINT, n_removed BIGINT,
    removed_spans ARRAY<STRUCT<start: INT, end: INT>>"""

# Row indices, word positions, fingerprints and context hashes for a batch of anchors or windows.
_OccurrenceArrays = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class AnchorConfig:
    """Settings for windows of `window` words, anchored at the `cover` residues modulo `period`."""

    window: int = 35
    period: int = 21
    cover: tuple[int, ...] = (0, 1, 4, 14, 16)

    def __post_init__(self) -> None:
        if not 1 <= self.period <= self.window:
            raise ValueError("the period must lie between 1 and the window")
        if (
            len({(a - b) % self.period for a in self.cover for b in self.cover})
            < self.period
        ):
            raise ValueError(
                f"{self.cover} is no difference cover modulo {self.period}"
            )

    @property
    def reach(self) -> int:
        """The maximum offset, in words, from the start of a window to its anchor."""
        return self.period - 1

    @property
    def anchor(self) -> int:
        """The number of words in an anchor."""
        return self.window - self.reach


def remove_repeated_passages(
    docs: DataFrame, anchoring: AnchorConfig = AnchorConfig()
) -> DataFrame:
    """Remove from `text` every word covered by a window that occurs more than once in the corpus.

    Requires `doc_id` and `text`. Words are split on ASCII whitespace and compared verbatim.
    Duplicates are detected on the original input, and all occurrences are removed, including those
    within one text. Adds `n_words`, `n_removed` and `removed_spans` (half-open word index ranges).

    All rows are returned. Null and empty texts, texts shorter than a window, and whitespace outside
    the removed spans are unchanged. Long texts are not truncated. Duplicate rows count as separate
    occurrences, and `doc_id` may be null or non-unique. Other columns pass through, unless an output
    column of the same name overwrites them.
    """
    join_key = row_key("text")
    anchors = checkpoint_to_files(
        _find_shared_anchors(docs.select(*alias_columns(join_key), "text"), anchoring)
    )
    duplicate_positions = anchors.join(
        _find_repeated_windows(docs, anchors, anchoring), list(ROW_KEY), "left"
    )

    def remove_passages(lookup_row: Column) -> Column:
        inputs = col("text"), lookup_row["copied"], lookup_row["windows"]
        return map_to_struct(
            partial(_remove_passages_batch, anchoring), _RESULT_SCHEMA, *inputs
        )

    return enrich_from_lookup(
        docs, duplicate_positions.drop("contested"), join_key, remove_passages
    )


def _find_shared_anchors(texts: DataFrame, anchoring: AnchorConfig) -> DataFrame:
    """Return each text's `copied` (duplicate context) and `contested` (multiple contexts) anchors.

    Among occurrences with the same context, only the first is flagged as contested.
    """
    occurrences = map_batches(
        texts,
        partial(_generate_occurrences, _fingerprint_anchors, anchoring),
        _OCCURRENCE_SCHEMA,
    )
    ordered_window = Window.partitionBy("fingerprint").orderBy(
        "context", *ROW_KEY, "position"
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    context = col("context")
    matches_previous = context.eqNullSafe(lag(context).over(ordered_window))
    matches_next = context.eqNullSafe(lead(context).over(ordered_window))
    has_multiple_contexts = F.min(context).over(unbounded_window) != F.max(
        context
    ).over(unbounded_window)
    contested = (
        has_multiple_contexts | F.max("contested").over(unbounded_window)
    ) & ~matches_previous
    copied = col("copied") | matches_previous | matches_next
    return (
        occurrences.withColumns({"copied": copied, "contested": contested})
        .filter("copied OR contested")
        .groupBy(*ROW_KEY)
        .agg(
            collect_set(when(col("copied"), col("position"))).alias("copied"),
            collect_set(when(col("contested"), col("position"))).alias("contested"),
        )
    )


def _find_repeated_windows(
    docs: DataFrame, anchors: DataFrame, anchoring: AnchorConfig
) -> DataFrame:
    """Return the start positions of repeated `windows` around each text's contested anchors."""

    def pack_inputs(lookup_row: Column) -> Column:
        fields = struct(
            *(lookup_row[name] for name in ROW_KEY), "text", lookup_row["contested"]
        )
        return struct(fields.alias(temp_column_name()))

    # Keep all columns so this join and the final join can reuse the same shuffle of the texts.
    contested = anchors.filter(size("contested") > 0).drop("copied")
    candidates = enrich_from_lookup(
        docs, contested, row_key("text"), pack_inputs, "inner"
    )
    candidates = candidates.toDF(*(temp_column_name() for _ in candidates.columns))
    find = partial(_generate_occurrences, _fingerprint_windows, anchoring)
    occurrences = map_batches(
        candidates, lambda *columns: find(*columns[-1].flatten()), _OCCURRENCE_SCHEMA
    )
    occurrence_count = count("*").over(Window.partitionBy("fingerprint", "context"))
    return (
        occurrences.withColumn("copied", col("copied") | (occurrence_count > 1))
        .filter("copied")
        .groupBy(*ROW_KEY)
        .agg(collect_set("position").alias("windows"))
    )


def _generate_occurrences(
    find: Callable[..., Iterator[_OccurrenceArrays]],
    anchoring: AnchorConfig,
    doc_keys: pa.Array,
    variants: pa.Array,
    *columns: pa.Array,
) -> Iterator[Columns]:
    """Run `find` on one batch and combine the resulting occurrences using a bounded buffer."""
    chunks, buffered_count = [], 0
    for chunk in find(anchoring, *columns):
        chunks.append(chunk)
        buffered_count += len(chunk[0])
        if buffered_count >= _OCCURRENCE_BUFFER_SIZE:
            yield _combine_occurrences(doc_keys, variants, chunks)
            chunks, buffered_count = [], 0
    if buffered_count:
        yield _combine_occurrences(doc_keys, variants, chunks)


def _fingerprint_anchors(
    anchoring: AnchorConfig, column: pa.Array
) -> Iterator[_OccurrenceArrays]:
    in_cover = np.isin(
        np.arange(anchoring.period), np.mod(anchoring.cover, anchoring.period)
    )
    for row_slice, texts in iter_text_chunks(column):
        words = TokenizedTexts(texts, CASE_SENSITIVE)
        hasher = RollingHasher(words.hashes())
        has_window = words.counts >= anchoring.window
        text_indices, positions = ragged_indices(
            np.where(has_window, words.counts - anchoring.anchor + 1, 0)
        )
        anchor_indices = np.flatnonzero(in_cover[positions % anchoring.period])
        text_indices = text_indices[anchor_indices]
        positions = positions[anchor_indices]
        starts = words.firsts[text_indices] + positions
        context_starts, context_ends = _context_bounds(
            anchoring, words, text_indices, positions
        )
        context_hashes = hasher(context_starts, context_ends) + mix64(
            starts - context_starts
        )
        fingerprints = hasher(starts, starts + anchoring.anchor)
        yield text_indices + row_slice.start, positions, fingerprints, context_hashes


def _fingerprint_windows(
    anchoring: AnchorConfig, column: pa.Array, contested: pa.ListArray
) -> Iterator[_OccurrenceArrays]:
    for row_slice, texts in iter_text_chunks(column):
        words = TokenizedTexts(texts, CASE_SENSITIVE)
        context_starts, context_ends = _context_bounds(
            anchoring, words, *_unnest(contested[row_slice])
        )
        starts = np.flatnonzero(
            coverage_mask(
                len(words), context_starts, context_ends - anchoring.window + 1
            )
        )
        text_indices, hashes = words.owners(starts), words.hashes()
        hash_halves = (
            RollingHasher(hashes, family)(starts, starts + anchoring.window)
            for family in (0, 1)
        )
        yield text_indices + row_slice.start, starts - words.firsts[
            text_indices
        ], *hash_halves


def _combine_occurrences(
    doc_keys: pa.Array, variants: pa.Array, chunks: list[_OccurrenceArrays]
) -> Columns:
    """Compare buffered occurrences map-side, so only one per fingerprint is compared globally.

    The rest are already resolved. Their fingerprints are salted to spread very frequent passages
    across all partitions and avoid skew.
    """
    text_indices, positions, fingerprints, context_hashes = map(
        np.concatenate, zip(*chunks, strict=True)
    )
    is_first_context, context_counts = _first_flags_and_counts(
        fingerprints + context_hashes
    )
    is_first_anchor, anchor_counts = _first_flags_and_counts(fingerprints)
    copied = context_counts > 1
    contested = (anchor_counts > context_counts) & is_first_context
    needs_salt = ~is_first_anchor
    keys = doc_keys.to_numpy()[text_indices]
    fingerprints[needs_salt] += mix64(
        mix64(keys[needs_salt]) + (positions[needs_salt] + 1).astype(np.uint64)
    )
    return (
        keys,
        variants.to_numpy()[text_indices],
        positions,
        fingerprints,
        context_hashes,
        copied,
        contested,
    )


def _first_flags_and_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a first-occurrence flag and the total count of its value for each element."""
    order = np.argsort(values)
    group_starts = run_starts(values[order])
    group_sizes = np.diff(group_starts, append=len(order))
    is_first = np.zeros(len(order), bool)
    counts = np.empty_like(order)
    is_first[np.minimum.reduceat(order, group_starts)] = True
    counts[order] = np.repeat(group_sizes, group_sizes)
    return is_first, counts


def _remove_passages_batch(
    anchoring: AnchorConfig,
    column: pa.Array,
    copied: pa.ListArray,
    windows: pa.ListArray,
) -> Iterator[Columns]:
    is_not_null = column.is_valid().to_pylist()
    for row_slice, texts in iter_text_chunks(column):
        words = TokenizedTexts(texts, CASE_SENSITIVE)
        span_starts, span_ends = _context_bounds(
            anchoring, words, *_unnest(copied[row_slice])
        )
        text_indices, positions = _unnest(windows[row_slice])
        window_starts = words.firsts[text_indices] + positions
        span_starts = np.append(span_starts, window_starts)
        span_ends = np.append(span_ends, window_starts + anchoring.window)
        removal_mask = coverage_mask(len(words), span_starts, span_ends)

        spans = [[] for _ in texts]
        for text_index in np.unique(words.owners(span_starts)):
            text_mask = removal_mask[words.firsts[text_index] :][
                : words.counts[text_index]
            ]
            boundaries = np.flatnonzero(
                np.diff(text_mask, prepend=False, append=False)
            ).tolist()
            spans[text_index] = list(
                zip(boundaries[::2], boundaries[1::2], strict=True)
            )
            offsets = (
                words.starts[words.firsts[text_index] :][: len(text_mask)]
                - words.origins[text_index]
            )
            texts[text_index] = _remove_spans(
                texts[text_index], offsets, spans[text_index]
            )
        cleaned_texts = [
            text if valid else None
            for text, valid in zip(texts, is_not_null[row_slice], strict=True)
        ]
        n_removed = [
            sum(end - start for start, end in text_spans) for text_spans in spans
        ]
        yield pa.array(cleaned_texts, pa.binary()).view(
            pa.string()
        ), words.counts, n_removed, spans


def _remove_spans(
    text: bytes, word_offsets: np.ndarray, spans: list[tuple[int, int]]
) -> bytes:
    """Remove each span and its trailing whitespace, or leading whitespace if it ends the text."""
    segments, cursor = [], 0
    for start, end in spans:
        segments.append(text[cursor : word_offsets[start]])
        if end == len(word_offsets):
            return b"".join(segments).rstrip()
        cursor = word_offsets[end]
    return b"".join([*segments, text[cursor:]])


def _context_bounds(
    anchoring: AnchorConfig,
    words: TokenizedTexts,
    text_indices: np.ndarray,
    positions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word range covered by the windows around each anchor."""
    starts = np.maximum(positions - anchoring.reach, 0)
    ends = np.minimum(positions + anchoring.window, words.counts[text_indices])
    return words.firsts[text_indices] + starts, words.firsts[text_indices] + ends


def _unnest(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy()
