"""Assign blocks from multiple sources to shards using a multivariate hypergeometric tree.

If all blocks are shuffled and split in two, each source's block count in the first half follows a
hypergeometric distribution. Sampling only those counts, recursively for each half, gives every
shard the source mix of a global shuffle, with exact totals and without sorting the blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyfold.llm.frames import alias_columns, deterministic_uniform

# Values more than _DEVIATIONS * stddev + _MARGIN from the mean have a probability below 1e-13.
_DEVIATIONS, _MARGIN = 8, 10
_LEVELS_PER_TASK = 8


def assign_blocks_to_shards(
    quotas: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a `shard` to each `block` of each `source_id`, with blocks numbered in `[0, quota)`.

    Every shard except the last gets exactly `shard_blocks` blocks. Each tree node is a single row
    listing all sources in its subtree, so this scales to thousands of sources, not millions.
    """
    quotas = quotas.filter("quota > 0")
    num_shards = -(-(quotas.agg(F.sum("quota")).first()[0] or 0) // shard_blocks)
    zero = lit(0).cast("bigint")
    allocations = collect_list(
        _allocation_struct(col("source_id"), zero, col("quota").cast("bigint"))
    )
    nodes = quotas.agg(zero.alias("shard"), sort_array(allocations).alias("shares"))
    for level in reversed(range(max(num_shards - 1, 0).bit_length())):
        nodes = _split_nodes(nodes, 2**level, shard_blocks, seed)
        if level and level % _LEVELS_PER_TASK == 0:
            nodes = nodes.repartition(-(-num_shards // 2**level), "shard")

    slots = (
        nodes.select("shard", inline("shares"))
        .join(quotas, "source_id")
        .withColumn("slot", explode(expr("sequence(first, first + blocks - 1)")))
    )
    return slots.select("source_id", _permuted_slot(seed).alias("block"), "shard")


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the `successes` in `population` appear in `draws` without replacement.

    Uses weighted reservoir sampling over the possible values in ascending order, deriving each
    weight from the ratio of successive probabilities.
    """
    success_rate = successes / greatest(population, lit(1))
    population_size = population.cast("double")
    mean = draws * success_rate
    stddev = sqrt(
        mean
        * (1 - success_rate)
        * (population_size - draws)
        / greatest(population_size - 1, lit(1))
    )
    half_width = _DEVIATIONS * stddev + _MARGIN
    lower_bound = greatest(
        lit(0), draws + successes - population, floor(mean - half_width)
    )
    upper_bound = least(successes, draws, ceil(mean + half_width))

    def update_reservoir(acc: Column, value: Column) -> Column:
        total_weight = acc["total"] + acc["weight"]
        should_replace = (
            deterministic_uniform(seed, value) * total_weight < acc["weight"]
        )
        remaining_failures = population_size - successes - draws + value
        pmf_ratio = (
            (successes - value)
            / (value + 1)
            * (draws - value)
            / (remaining_failures + 1)
        )
        choice = when(should_replace, value).otherwise(acc["choice"])
        return _struct(
            choice=choice, weight=acc["weight"] * pmf_ratio, total=total_weight
        )

    initial_state = _struct(choice=lower_bound, weight=lit(1.0), total=lit(0.0))
    return aggregate(
        sequence(lower_bound, upper_bound), initial_state, update_reservoir
    )["choice"]


def _split_nodes(
    nodes: DataFrame, left_shards: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Split each node's allocations between its first `left_shards` shards and the rest."""

    def sample_left_count(acc: Column, allocation: Column) -> Column:
        draw_seed = xxhash64(
            lit(seed), lit(left_shards), "shard", allocation["source_id"]
        )
        sampled_count = sample_hypergeometric(
            acc["population"], allocation["blocks"], acc["draws"], draw_seed
        )
        # Wrap the sample in a single-element array so it is evaluated once for both uses.
        return transform(
            array(sampled_count),
            lambda count: _struct(
                population=acc["population"] - allocation["blocks"],
                draws=acc["draws"] - count,
                counts=array_append(acc["counts"], count),
            ),
        )[0]

    def allocate_left(allocation: Column, count: Column) -> Column:
        return _allocation_struct(allocation["source_id"], allocation["first"], count)

    def allocate_right(allocation: Column, count: Column) -> Column:
        return _allocation_struct(
            allocation["source_id"],
            allocation["first"] + count,
            allocation["blocks"] - count,
        )

    total_blocks = aggregate(
        "shares.blocks", lit(0).cast("bigint"), lambda total, n: total + n
    )
    initial_state = _struct(
        population=total_blocks,
        draws=least(total_blocks, lit(left_shards * shard_blocks)),
        counts=array().cast("array<bigint>"),
    )
    children = array(
        _struct(shard=col("shard"), shares=zip_with("shares", "counts", allocate_left)),
        _struct(
            shard=col("shard") + left_shards,
            shares=zip_with("shares", "counts", allocate_right),
        ),
    )
    return (
        nodes.withColumn(
            "counts", aggregate("shares", initial_state, sample_left_count)["counts"]
        )
        .select(inline(children))
        .withColumn(
            "shares", F.filter("shares", lambda allocation: allocation["blocks"] > 0)
        )
        .filter(size("shares") > 0)
    )


def _permuted_slot(seed: int) -> Column:
    """Permute the slots in `[0, quota)`, using a prime larger than any quota as the stride."""
    stride = pmod(lit(2**61 - 1), col("quota")).cast("decimal(19,0)")
    offset = pmod(xxhash64(lit(seed), "source_id"), col("quota"))
    return pmod(stride * col("slot") + offset, col("quota")).cast("bigint")


def _allocation_struct(
    source_id: Column, first_slot: Column, num_blocks: Column
) -> Column:
    return _struct(source_id=source_id, first=first_slot, blocks=num_blocks)


def _struct(**fields: Column) -> Column:
    return struct(*alias_columns(fields))
