"""Mix sources by target weight into shuffled shards, using only built-in Spark functions.

Each source's documents are concatenated in pseudo-random order, repeated as needed to reach its
target and split into blocks of equal word count. `splitting` assigns blocks to shards, each
document belongs to the block in which it starts, and each shard is shuffled independently.
Planning uses only IDs and sizes, so the text is not shuffled until the plan is complete.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    row_number,
    sequence,
    split,
    sqrt,
    struct,
    to_json,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tallyfold.llm.frames import (
    ROW_KEY,
    enrich_from_lookup,
    alias_columns,
    temp_column_name,
    row_key,
)
from tallyfold.llm.splitting import assign_blocks_to_shards
from tallyfold.llm.words import WORD_PATTERN
from tallyfold.operators.joins import null_safe_join
from tallyfold.runtime.scratch import checkpoint_to_files

# Builds the weight expression for a DataFrame with one row per `source`.
Weights = Callable[[], Column]


def fixed_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name, with None for the null source. Unlisted sources are excluded."""

    def build_weight() -> Column:
        pairs = [
            (source, float(value))
            for source, value in weights.items()
            if source is not None
        ]
        weight_map = create_map(*(lit(item) for pair in pairs for item in pair))
        source_weight = try_element_at(
            weight_map.cast("map<string,double>"), col("source")
        )
        return when(isnull("source"), weights.get(None, 0)).otherwise(
            zeroifnull(source_weight)
        )

    return build_weight


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted by code point, with the null source last."""

    def build_weight() -> Column:
        source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        return get(
            lit([float(value) for value in weights]), source_index % len(weights)
        )

    return build_weight


@dataclass(frozen=True)
class MixConfig:
    """Sampling and sharding settings for a data mix.

    Attributes:
        weights: The relative weight of each source. Weights need not be normalized.
        budget: The size of the mix as a multiple of the total input word count.
        max_epochs: The maximum number of passes over a source. Any target in excess of this cap is
            redistributed to the other sources by weight.
        exact: Whether to truncate the document that crosses a source's target. Otherwise it is
            included in full or dropped, whichever is closer to the target.
        block_words, shard_blocks: The number of words per block and of blocks per shard.
        seed: The random seed for sampling and shuffling.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: int = 3
    exact: bool = True
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling and shard assignments for a data mix.

    Attributes:
        ledger: One row per input `row`, with its `size` in words and its source's statistics.
        draws: One row per sampled document and `epoch`, with its `taken` word count and `shard`.
    """

    docs: DataFrame
    ledger: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` words and `source` per input row."""
        sampled_counts = self.draws.groupBy("row").agg(F.sum("taken").alias("taken"))
        return self.ledger.join(sampled_counts, "row", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "source",
        )

    def shards(self) -> DataFrame:
        """Return the sampled documents with `epoch`, `taken` and `shard`.

        Each shard is sorted by `shuffle_key`. Rows with the same ID, source and text all take their
        remaining columns from a single one of those duplicates.
        """
        keys = row_key("text", "source")
        row_number_col = temp_column_name()
        key_cols = {name: temp_column_name() for name in keys}
        dedup_window = Window.partitionBy(*key_cols.values()).orderBy(
            F.hash(to_json(struct("*")))
        )
        deduplicated = (
            self.docs.withColumns(
                {key_cols[name]: value for name, value in keys.items()}
            )
            .withColumn(row_number_col, row_number().over(dedup_window))
            .filter(col(row_number_col) == 1)
        )

        def build_result(draw: Column) -> Column:
            spaced_words = split("text", r"(?<=\S)(?=\s)")
            truncated_text = array_join(
                F.slice(spaced_words, 1, draw["taken"].cast("int")), ""
            )
            text = when(draw["taken"] < draw["size"], truncated_text).otherwise(
                col("text")
            )
            fields = (
                draw[name].alias(name)
                for name in ("epoch", "taken", "shard", "shuffle_key")
            )
            return struct(text.alias("text"), *fields)

        join_keys = {name: col(key_cols[name]) for name in keys}
        return (
            enrich_from_lookup(
                deduplicated, self.draws, join_keys, build_result, "inner"
            )
            .drop(row_number_col, *key_cols.values())
            .repartition("shard")
            .sortWithinPartitions("shard", "shuffle_key")
        )


def mix_sources(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan a deterministic mix of documents that have `doc_id`, `source` and `text` columns.

    A document's size is the word count of its full text, split on ASCII whitespace. Null and empty
    texts have size 0 and are never sampled. A null source is treated like any other, and sources
    without a positive weight are excluded. Duplicate rows are counted separately, and `doc_id` may
    be null or duplicated. Empty input produces an empty mix. Other columns pass through to the
    shards unless overwritten by an output of the same name.
    """
    n_words = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = docs.select(
        "doc_id",
        "source",
        *alias_columns(row_key("text", "source")),
        n_words.alias("size"),
    )
    doc_sizes = checkpoint_to_files(
        doc_sizes.withColumn("row", monotonically_increasing_id())
    )
    source_targets = checkpoint_to_files(_compute_source_targets(doc_sizes, config))
    doc_stats = null_safe_join(doc_sizes, source_targets, ["source"], "inner")

    quota = ceil(col("words") / config.block_words)
    quotas = source_targets.select("source_id", quota.alias("quota"))
    blocks = checkpoint_to_files(
        assign_blocks_to_shards(quotas, config.shard_blocks, config.seed)
    )
    draws = _explode_epochs(
        _add_word_offsets(doc_stats.filter("size > 0"), config.seed), config
    )
    # Force a sort-merge join: `blocks` grows with the corpus, but compresses so well that Spark
    # would broadcast it.
    return MixPlan(
        docs, doc_stats, draws.join(blocks.hint("merge"), ["source_id", "block"])
    )


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source with its `target` word count, also rounded to an integer as `words`.

    Capping a set of sources leaves the rest a number of words per unit of weight (`level`). Sources
    reach their caps in order of cap-to-weight ratio, and the final level is the maximum over that
    ordering.
    """
    weight = col("weight")
    cap = col("source_size") * config.max_epochs
    cap = when(weight > 0, cap).otherwise(0)
    cap_window = Window.orderBy(try_divide(cap, weight), "source")
    preceding_window = cap_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_window = cap_window.rowsBetween(0, Window.unboundedFollowing)
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = config.budget * F.sum("source_size").over(full_window)
    remaining_budget = budget - zeroifnull(F.sum(cap).over(preceding_window))
    return (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), count("*").alias("source_rows"))
        .withColumn("weight", greatest(config.weights().cast("double"), lit(0.0)))
        .withColumn(
            "level", try_divide(remaining_budget, F.sum(weight).over(remaining_window))
        )
        .withColumn(
            "target",
            least(cap.cast("double"), weight * F.max("level").over(full_window)),
        )
        .withColumn("words", F.round("target").cast("bigint"))
        .withColumn("source_id", row_number().over(Window.orderBy("source")))
    )


def _add_word_offsets(doc_stats: DataFrame, seed: int) -> DataFrame:
    """Add `offset`: the cumulative word count before each document in its source's shuffled order.

    A source with n documents is summed in about sqrt(n) hash buckets, which limits each window
    partition to about sqrt(n) rows.
    """
    sort_key = xxhash64(lit(seed), *ROW_KEY)
    bucketed = doc_stats.withColumn(
        "stretch", pmod(sort_key, ceil(sqrt("source_rows")))
    )
    bucket_offset = F.sum("size").over(
        Window.partitionBy("source_id").orderBy("stretch")
    ) - col("size")
    buckets = (
        bucketed.groupBy("source_id", "stretch")
        .agg(F.sum("size").alias("size"))
        .select("source_id", "stretch", bucket_offset.alias("before"))
    )
    bucket_window = Window.partitionBy("source_id", "stretch").orderBy(sort_key, "row")
    offset = col("before") + F.sum("size").over(bucket_window) - col("size")
    return bucketed.join(buckets, ["source_id", "stretch"]).withColumn("offset", offset)


def _explode_epochs(doc_offsets: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per epoch in which a document starts before its source's target is reached."""
    start = col("epoch") * col("source_size") + col("offset")
    remaining_words = col("words") - start
    untruncated_size = when(2 * remaining_words >= col("size"), col("size"))
    return (
        doc_offsets.withColumn(
            "epoch", explode(sequence(lit(0), lit(config.max_epochs - 1)))
        )
        .select(
            *ROW_KEY,
            "row",
            "size",
            "source_id",
            "epoch",
            (
                least("size", remaining_words) if config.exact else untruncated_size
            ).alias("taken"),
            call_function("div", start, lit(config.block_words)).alias("block"),
            xxhash64(lit(config.seed), "source_id", start).alias("shuffle_key"),
        )
        .filter("taken > 0")
    )
