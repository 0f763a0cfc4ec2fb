"""Detect benchmark contamination in documents using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles. A document span that contains all but `k` of
them must contain at least one of any `k + 1`, so only the `k + 1` that are rarest in the corpus
(the window's *prefix*) need to be joined to the documents. Each match gives a candidate start
position. If the window fits in the document at that position, it is verified against the words.

The benchmark remains a DataFrame, so it can be any size. Executors receive only a Bloom filter of
at most 32 MB, which drops shingles that cannot match before the shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    flatten,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyfold.llm.bloom import broadcast_bloom_filter
from tallyfold.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    enrich_from_lookup,
    enrich_from_lookup_salted,
    filter_by_key,
    alias_columns,
    row_key,
)
from tallyfold.llm.words import (
    ALPHANUMERIC,
    ALPHANUMERIC_WORD_PATTERN,
    RollingHasher,
    TokenizedTexts,
    iter_text_chunks,
    ragged_indices,
)
from tallyfold.llm.workers import Columns, build_list_array, map_batches
from tallyfold.operators.joins import lookup_join
from tallyfold.runtime.scratch import checkpoint_to_files

# A shingle at word index `position`, with its `context` words, the first `lead` of which precede it.
_SHINGLE_MATCH_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, token BIGINT, position INT, lead INT, context ARRAY<BINARY>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a document span to a benchmark passage.

    Attributes:
        window: The number of consecutive item words to match. A shorter item is a single window.
        shingle: The number of words per shingle. A shorter window is a single shingle.
        containment: The minimum fraction of a window's shingles that a span of the same length must
            contain at the same positions. A value of 1 requires an exact word-for-word match.
    """

    window: int = 10
    shingle: int = 3
    containment: float = 1.0

    def __post_init__(self) -> None:
        if not (1 <= self.shingle <= self.window and 0 < self.containment <= 1):
            raise ValueError(
                "a shingle must fit a window, and containment lie in (0, 1]"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Flag the words in each document that fall within a span matching a benchmark window.

    `docs` requires `doc_id` and `text`; `benchmark` requires `item_id` and `text`. A word is a run
    of ASCII letters, digits and non-ASCII characters, with A-Z case-folded. Adds `n_words`,
    `hit_words` (zero-based word indices), `item_ids` (sorted strings) and `contaminated`.

    All rows are returned. Null and empty texts have no words, and long texts are never truncated.
    Duplicate rows get identical results, and `doc_id` may be null or duplicated. `item_ids` is
    deduplicated; items with a null `item_id` still contribute to `hit_words`. An empty benchmark
    matches nothing. Other columns pass through unless overwritten by an output of the same name.
    """

    def build_result(match: Column) -> Column:
        return struct(
            coalesce(match["hit_words"], array()).alias("hit_words"),
            coalesce(match["item_ids"], array()).alias("item_ids"),
            match.isNotNull().alias("contaminated"),
        )

    n_words = regexp_count(coalesce("text", lit("")), lit(ALPHANUMERIC_WORD_PATTERN))
    docs_with_counts = docs.withColumn("n_words", n_words.cast("bigint"))
    return enrich_from_lookup(
        docs_with_counts, _hits(docs, benchmark, overlap), row_key("text"), build_result
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag and return the rest unchanged."""
    return filter_by_key(
        docs, _hits(docs, benchmark, overlap), row_key("text"), "left_anti"
    )


def _hits(docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return `hit_words` and `item_ids` for each contaminated document."""
    items = benchmark.select(col("item_id").cast("string"), "text")
    schema = "item_id STRING, words ARRAY<BINARY>, shingles ARRAY<BIGINT>"
    windows = map_batches(
        items, partial(_extract_benchmark_windows, overlap), schema
    ).distinct()
    windows = checkpoint_to_files(
        windows.withColumn("window_id", monotonically_increasing_id())
    )
    width = least(size("words"), lit(overlap.shingle))
    widths = [row[0] for row in windows.select(width).distinct().collect()]

    prefixes = checkpoint_to_files(
        _select_prefix_shingles(docs, windows, widths, overlap)
    )
    find_candidates = partial(
        _find_shingle_matches,
        overlap,
        widths,
        broadcast_bloom_filter(prefixes.select("token")),
    )
    candidates = map_batches(
        docs.select(*alias_columns(row_key("text")), "text"),
        find_candidates,
        _SHINGLE_MATCH_SCHEMA,
    )
    join_keys = {"token": col("token")}
    counts = prefixes.select("token", "count").distinct()
    matches = enrich_from_lookup_salted(
        candidates, prefixes, join_keys, lambda match: match, counts, "inner"
    )
    return checkpoint_to_files(_verify_matches(matches))


def _select_prefix_shingles(
    docs: DataFrame, windows: DataFrame, widths: Sequence[int], overlap: OverlapConfig
) -> DataFrame:
    """Select each window's `k + 1` rarest shingles with their `count`, where a match may miss `k`."""
    n_shingles = size("shingles")
    min_matches = ceil(F.round(n_shingles * overlap.containment, 9))
    tokens = windows.select(
        "window_id",
        "item_id",
        "words",
        n_shingles.alias("n_shingles"),
        min_matches.alias("needed"),
        posexplode("shingles").alias("offset", "token"),
    )
    count_shingles = partial(
        _count_shingles, widths, broadcast_bloom_filter(tokens.select("token"))
    )
    frequencies = (
        map_batches(docs.select("text"), count_shingles, "token BIGINT, seen BIGINT")
        .groupBy("token")
        .agg(F.sum("seen").alias("seen"))
    )
    rank_window = Window.partitionBy("window_id").orderBy(
        asc_nulls_first("seen"), "token", "offset"
    )
    return (
        lookup_join(tokens, frequencies, ["token"], "left")
        .withColumn("place", row_number().over(rank_window))
        .filter("place <= n_shingles - needed + 1 AND seen > 0")
        .withColumnRenamed("seen", "count")
        .select("token", "count", "offset", "item_id", "words", "n_shingles", "needed")
    )


def _verify_matches(matches: DataFrame) -> DataFrame:
    """Verify candidate matches and aggregate their word indices and item IDs per document."""
    length = size("words")
    context_offset = col("lead") - col("offset")
    in_bounds = (context_offset >= 0) & (context_offset + length <= size("context"))
    width = length - col("n_shingles") + 1
    matched_positions = F.filter(
        sequence(lit(1), "n_shingles"),
        lambda pos: F.slice("context", context_offset + pos, width)
        == F.slice("words", pos, width),
    )
    start = col("position") - col("offset")
    spans = collect_set(
        struct(start.alias("first"), (start + length - 1).alias("last"))
    )
    word_indices = flatten(
        transform(spans, lambda span: sequence(span["first"], span["last"]))
    )
    return (
        matches.filter(when(in_bounds, size(matched_positions) >= col("needed")))
        .groupBy(*ROW_KEY)
        .agg(
            sort_array(array_distinct(word_indices)).alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )


def _extract_benchmark_windows(
    overlap: OverlapConfig, item_ids: pa.Array, column: pa.Array
) -> Iterator[Columns]:
    for rows, texts in iter_text_chunks(column):
        words = TokenizedTexts(texts, ALPHANUMERIC)
        text_indices, starts, ends = words.windows(overlap.window)
        widths = np.minimum(ends - starts, overlap.shingle)
        shingle_counts = ends - starts - widths + 1
        window_indices, offsets = ragged_indices(shingle_counts)
        shingle_starts = starts[window_indices] + offsets
        shingles = RollingHasher(words.hashes())(
            shingle_starts, shingle_starts + widths[window_indices]
        ).view(np.int64)
        yield item_ids[rows].take(text_indices), words.spell(
            starts, ends
        ), build_list_array(shingles, shingle_counts)


def _count_shingles(
    widths: Sequence[int], wanted: Broadcast, column: pa.Array
) -> Iterator[Columns]:
    for _, texts in iter_text_chunks(column):
        for _, _, tokens in _filter_shingles(
            TokenizedTexts(texts, ALPHANUMERIC), widths, wanted
        ):
            yield np.unique(tokens, return_counts=True)


def _find_shingle_matches(
    overlap: OverlapConfig,
    widths: Sequence[int],
    wanted: Broadcast,
    doc_keys: pa.Array,
    variants: pa.Array,
    column: pa.Array,
) -> Iterator[Columns]:
    for rows, texts in iter_text_chunks(column):
        words = TokenizedTexts(texts, ALPHANUMERIC)
        for width, starts, tokens in _filter_shingles(words, widths, wanted):
            text_indices = words.owners(starts)
            positions = starts - words.firsts[text_indices]
            context_radius = overlap.window - width if width == overlap.shingle else 0
            words_before = np.minimum(positions, context_radius)
            end_offsets = np.minimum(
                words.counts[text_indices] - positions, width + context_radius
            )
            key = doc_keys[rows].take(text_indices), variants[rows].take(text_indices)
            yield *key, tokens, positions, words_before, words.spell(
                starts - words_before, starts + end_offsets
            )


def _filter_shingles(
    words: TokenizedTexts, widths: Sequence[int], wanted: Broadcast
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each width with the start indices and hashes of shingles that pass the Bloom filter."""
    hasher = RollingHasher(words.hashes())
    for width in widths:
        starts = np.arange(len(words) - width + 1)
        tokens = hasher(starts, starts + width)
        starts = wanted.value.passing(tokens)
        starts = starts[words.owners(starts) == words.owners(starts + width - 1)]
        yield width, starts, tokens[starts]
