"""Exact top-k inner product search on a pivot-distance index (Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. A pivot's vectors are
partitioned into bounded-size *cells*. A query first searches one cell of its nearest pivot and
uses the k-th best score as its threshold (`floor`). It is then routed only to pivots whose
triangle-inequality upper bound reaches that threshold, and `annuli` prunes further within cells.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tallyfold.llm.annuli import (
    NO_SCORE_THRESHOLD,
    TopKAccumulator,
    ShellBounds,
    pairwise_distances,
)
from tallyfold.llm.words import ragged_indices
from tallyfold.llm.workers import Columns, map_batches, map_cogroups
from tallyfold.runtime.scratch import checkpoint_to_files

_KEYED = (
    "vec_id BIGINT, vector ARRAY<BIGINT>, pivot INT, distance DOUBLE, length DOUBLE"
)
_VISIT = "vec_id BIGINT, vector ARRAY<BIGINT>, floor BIGINT, pivot INT, searched INT"
_MATRIX_CELLS = 2**20
_FITTING_STEPS = 8


@dataclass(frozen=True)
class IndexConfig:
    """Index tuning parameters. They affect speed and memory use, but not results.

    Attributes:
        min_pivots, max_pivots: Bounds on the pivot count, which is one per `cell_rows` vectors.
        sample_rows: Maximum number of vectors used to fit the pivots. All vectors are indexed.
        cell_rows, query_rows: Approximate number of vectors and queries a task holds at a time.
        annulus_rows: Number of vectors pruned or compared as one block.
    """

    min_pivots: int = 32
    max_pivots: int = 2048
    sample_rows: int = 8192
    cell_rows: int = 16384
    query_rows: int = 4096
    annulus_rows: int = 128


@dataclass(frozen=True)
class PivotIndex:
    """Checkpointed `entries`, with per-pivot bounds (`shells`) and cell counts (`cells`)."""

    entries: DataFrame
    shells: ShellBounds
    cells: list[int]
    layout: IndexConfig


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each component by `scale` and round down.

    Returns null if the vector is null, has a null or non-finite component, or has a norm so large
    that its inner products could overflow 64 bits.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    is_valid = squared_norm < 2.0**62
    return when(is_valid, transform(scaled, lambda x: floor(x)))


def build_index(vectors: DataFrame, config: IndexConfig = IndexConfig()) -> PivotIndex:
    """Index every row that has both a `vec_id` and a `vector` from `quantize`.

    Other columns are ignored. Shorter and empty vectors are treated as zero-padded.
    """
    vectors = _drop_null_vectors(vectors)
    count, dimensions = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    sample = (
        vectors.orderBy(xxhash64("vec_id", "vector"))
        .limit(config.sample_rows)
        .toArrow()
    )
    n_pivots = min(max(count // config.cell_rows, config.min_pivots), config.max_pivots)
    pivots = _fit_pivots(
        _to_matrix(sample["vector"].combine_chunks(), dimensions or 1), n_pivots
    )

    entries = checkpoint_to_files(_assign_pivots(vectors, pivots))
    pivot_stats = np.zeros((4, len(pivots)))
    aggregates = F.count("*"), F.min("distance"), F.max("distance"), F.max("length")
    for pivot, *stats in entries.groupBy("pivot").agg(*aggregates).collect():
        pivot_stats[:, pivot] = stats
    cell_counts = (
        np.maximum(np.ceil(pivot_stats[0] / config.cell_rows), 1).astype(int).tolist()
    )
    return PivotIndex(
        entries, ShellBounds(pivots, *pivot_stats[1:]), cell_counts, config
    )


def search_top_k(index: PivotIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, 1-based `rank`, `vec_id`, `score`.

    `queries` has the same two columns as the indexed rows, and a query never matches its own
    `vec_id`. Ties go to the smaller `vec_id`. With fewer than `k` candidates, all are returned.
    Rows with a null id or vector are ignored. Duplicate indexed rows are ranked separately, while
    queries are deduplicated by id, keeping the smallest vector. Empty input returns no rows.
    """
    queries = (
        _drop_null_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    queries = checkpoint_to_files(_assign_pivots(queries, index.shells.pivots))
    shells = queries.sparkSession.sparkContext.broadcast(index.shells)
    search = partial(_search_cells, index, shells, k)

    initial_queries = _assign_cells(queries, index)
    initial_matches = checkpoint_to_files(
        search(initial_queries.withColumn("floor", lit(int(NO_SCORE_THRESHOLD))))
    )
    kth_best = when(F.count("*") == k, F.min("score"))
    thresholds = initial_matches.groupBy(col("query_id").alias("vec_id")).agg(
        kth_best.alias("floor")
    )
    queries_to_route = initial_queries.join(thresholds, "vec_id", "left").select(
        "vec_id", "vector", "floor", "pivot", "cell"
    )
    routed_queries = (
        map_batches(queries_to_route, partial(_route_queries, shells), _VISIT)
        .withColumn("cell", explode(sequence(lit(0), _cell_count(index) - 1)))
        .filter("cell != searched")
    )

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        initial_matches.union(search(routed_queries))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _drop_null_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select(col("vec_id").cast("bigint"), "vector").dropna()


def _assign_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)
    keyed_vectors = map_batches(
        vectors, partial(_find_nearest_pivots, broadcast_pivots), _KEYED
    )
    return keyed_vectors.withColumn("row", monotonically_increasing_id())


def _cell_count(index: PivotIndex) -> Column:
    return get(lit(index.cells), col("pivot"))


def _assign_cells(keyed_vectors: DataFrame, index: PivotIndex) -> DataFrame:
    return keyed_vectors.withColumn(
        "cell", pmod(xxhash64("row"), _cell_count(index)).cast("int")
    )


def _query_block_count(index: PivotIndex, visits: DataFrame) -> Column:
    """Return the number of query blocks per cell for each row's pivot."""
    block_counts = [0] * len(index.cells)
    for pivot, count in visits.groupBy("pivot").count().collect():
        block_counts[pivot] = math.ceil(
            count / (index.cells[pivot] * index.layout.query_rows)
        )
    return get(lit(block_counts), col("pivot"))


def _search_cells(
    index: PivotIndex, shells: Broadcast, k: int, visits: DataFrame
) -> DataFrame:
    """Search each cell with the queries routed to it, split into bounded-size blocks (`lane`).

    A cell is shuffled once per query block, and not at all if no query is routed to its pivot.
    """
    keys = ["pivot", "cell", "lane"]
    n_blocks = _query_block_count(index, visits)
    members = _assign_cells(index.entries.filter(n_blocks > 0), index).withColumn(
        "lane", explode(sequence(lit(0), n_blocks - 1))
    )
    visits = visits.withColumn("lane", pmod(xxhash64("vec_id"), n_blocks).cast("int"))
    return map_cogroups(
        members.select(*keys, "vec_id", "vector", "distance"),
        visits.select(*keys, "vec_id", "vector", "floor"),
        keys,
        partial(_search_cell, shells, k, index.layout.annulus_rows),
        "query_id BIGINT, vec_id BIGINT, score BIGINT",
    )


def _search_cell(
    shells: Broadcast, k: int, annulus_rows: int, members: pa.Table, visits: pa.Table
) -> Iterator[Columns]:
    if members.num_rows and visits.num_rows:
        members = members.sort_by("distance")
        pivot = shells.value.pivots[members["pivot"][0].as_py()]
        queries, vectors = (
            _to_matrix(table["vector"].combine_chunks(), len(pivot))
            for table in (visits, members)
        )
        top_k = TopKAccumulator(
            visits["vec_id"].to_numpy(), queries, visits["floor"].to_numpy(), k
        )
        ids = members["vec_id"].to_numpy()
        radii = members["distance"].to_numpy()
        top_k.expand(pivot, ids, vectors, radii, annulus_rows)
        yield top_k.results()


def _route_queries(
    shared: Broadcast,
    ids: pa.Array,
    vectors: pa.ListArray,
    floors: pa.Array,
    homes: pa.Array,
    cells: pa.Array,
) -> Iterator[Columns]:
    """Yield a row per query and candidate pivot, with the cell already `searched` (-1 if none)."""
    shells: ShellBounds = shared.value
    floors = floors.fill_null(NO_SCORE_THRESHOLD).to_numpy()
    homes = homes.to_numpy()
    cells = cells.to_numpy()
    chunk_size = _MATRIX_CELLS // shells.pivots.size + 1
    for start in range(0, len(ids), chunk_size):
        chunk = slice(start, start + chunk_size)
        upper_bounds = shells.ceilings(
            _to_matrix(vectors[chunk], shells.pivots.shape[1])
        )
        rows, pivots = np.nonzero(upper_bounds >= floors[chunk, None])
        rows = rows + start
        searched_cells = np.where(pivots == homes[rows], cells[rows], -1)
        yield ids.take(rows), vectors.take(rows), floors[rows], pivots, searched_cells


def _find_nearest_pivots(
    shared: Broadcast, ids: pa.Array, vectors: pa.ListArray
) -> Iterator[Columns]:
    pivots: np.ndarray = shared.value
    matrix = _to_matrix(vectors, pivots.shape[1])
    nearest = _nearest_pivot_indices(matrix, pivots)
    radii = np.linalg.norm(matrix - pivots[nearest], axis=1)
    yield ids, vectors, nearest, radii, np.linalg.norm(matrix, axis=1)


def _fit_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Return the centroids from a few k-means iterations on a shuffled sample."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    pivots = sample[:n_pivots].astype(np.float64)
    for _ in range(_FITTING_STEPS):
        _, _, labels, cluster_sizes = np.unique_all(
            _nearest_pivot_indices(sample, pivots)
        )
        pivots = np.zeros((len(cluster_sizes), sample.shape[1]))
        np.add.at(pivots, labels, sample / cluster_sizes[labels, None])
    return pivots


def _nearest_pivot_indices(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    chunks = np.array_split(matrix, len(matrix) * len(pivots) // _MATRIX_CELLS + 1)
    return np.concatenate(
        [pairwise_distances(chunk, pivots).argmin(axis=1) for chunk in chunks]
    )


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to `dimensions`.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    rows, columns = ragged_indices(vectors.value_lengths().to_numpy())
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    in_bounds = columns < dimensions
    matrix[rows[in_bounds], columns[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return matrix
