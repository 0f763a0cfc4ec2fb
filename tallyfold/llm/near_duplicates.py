"""Near-duplicate document detection using a MinHash LSH forest (Bawa et al., 2005).

Each tree sorts the distinct shingle sets by a different rotation of their signatures. A *region*
is an LSH bucket: a range of one tree with a common signature prefix. The search has two phases:

1. Compare each document with the neighbours that share its longest prefixes. In a dense region
   these are deep in the tree, so a component of any size costs a few comparisons per member.
2. Skip regions whose members now form one connected component, and search the rest exhaustively.
   Documents outside the region's largest component are compared with all members, in bounded-size
   tiles, unless they have too few shared shingles to reach the similarity threshold.

No match within a region is missed, regardless of its size, and every edge is verified on the full
shingle sets. With the defaults, a pair at the threshold shares no region once in 200,000 times.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    first,
    least,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
    when,
)

from tallyfold.llm.frames import (
    add_struct_fields,
    filter_by_key,
    temp_column_name,
    working_tables,
)
from tallyfold.llm.shingles import (
    ShingleSets,
    find_similarity_edges,
    compute_spanning_edges,
)
from tallyfold.llm.tiles import assign_tiles
from tallyfold.llm.words import LOWER_CASE, TokenizedTexts, iter_text_chunks, mix64
from tallyfold.llm.workers import Columns, map_batches, map_partitions, map_to_struct
from tallyfold.operators.identity import find_connected_components
from tallyfold.operators.joins import lookup_join
from tallyfold.runtime.scratch import checkpoint_to_files

_EDGE_SCHEMA = "high BIGINT, low BIGINT"
_EDGES_PER_TASK = 1_000_000
_EDGES_PER_BATCH = 10_000
# Within a region, leaves are sorted by one byte of each of the next eight signature values.
_PATH_LEVELS = 8
# Fixed per-document overhead, in shingles, which bounds the number of documents in a tile.
_DOCUMENT_WEIGHT = 100


@dataclass(frozen=True)
class LshForestConfig:
    """Similarity criteria and LSH forest parameters for near-duplicate detection.

    Attributes:
        shingle: Number of words per shingle. A shorter text forms a single shingle.
        percent: Minimum Jaccard similarity for a match, as a percentage.
        trees, root_depth: A pair with similarity `s` shares a region in some tree with probability
            `1 - (1 - s ** root_depth) ** trees`.
        neighbours: Number of neighbours per document in the first phase. Affects only speed.
        tile_shingles: Approximate maximum shingle count per side of a tile. Affects only speed.
    """

    shingle: int = 5
    percent: int = 75
    trees: int = 32
    root_depth: int = 4
    neighbours: int = 3
    tile_shingles: int = 100_000

    def sets_of(self, texts: Sequence[bytes]) -> ShingleSets:
        """Build the shingle sets used to compare `texts`."""
        return ShingleSets(TokenizedTexts(texts, LOWER_CASE), self.shingle)


def find_near_duplicate_groups(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    Requires `doc_id` and `text`; other columns are ignored. Text is split on ASCII whitespace and
    A-Z are lowercased. `component_id` is the smallest `doc_id` in the connected component, and the
    document with that id is marked `kept`.

    Null, empty and blank texts never match. Neither do rows with a null `doc_id`, which are kept
    with a null component. Texts are never truncated. Duplicate rows get identical results, and
    different texts with the same `doc_id` may merge their groups. Empty input returns no rows.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    schema = "doc_id BIGINT, n_shingles BIGINT, digest BINARY, signature BINARY"
    sketches = checkpoint_to_files(
        map_batches(texts, partial(_compute_minhash_signatures, forest), schema)
    )
    is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    representatives = checkpoint_to_files(
        sketches.filter(is_matchable)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"), first("signature").alias("signature"))
    )

    roots = _link_near_duplicates(texts, representatives, forest)
    labels = representatives.join(roots, col("original") == col("high"), "left").select(
        "digest", coalesce("low", "original").alias("label")
    )
    component = when(is_matchable, col("label")).otherwise(col("doc_id"))
    return lookup_join(sketches, labels, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` keeps, unchanged and one per `doc_id`."""
    duplicate_ids = checkpoint_to_files(
        find_near_duplicate_groups(docs, forest)
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"), count("*").alias("copies"))
        .filter("NOT kept OR copies > 1")
    )
    rank_col = temp_column_name()
    join_key = {"doc_id": col("doc_id")}
    rank = row_number().over(Window.partitionBy("doc_id").orderBy(to_json(struct("*"))))
    ranked = filter_by_key(docs, duplicate_ids.filter("kept"), join_key).withColumn(
        rank_col, rank
    )
    deduplicated = ranked.filter(col(rank_col) == 1).drop(rank_col)
    return filter_by_key(docs, duplicate_ids, join_key, "left_anti").union(deduplicated)


def _link_near_duplicates(
    texts: DataFrame, representatives: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Return an edge from each matched representative to the smallest id in its component."""
    with working_tables(texts.sparkSession) as materialize:
        leaves = materialize(_build_lsh_forest(representatives, forest))
        candidates = materialize(_select_candidate_texts(texts, leaves, forest))
        roots = _find_component_roots(
            materialize(
                _verify_candidates(
                    _build_neighbour_tiles(leaves, candidates, forest), forest
                )
            )
        )

        clusters = materialize(_find_unresolved_clusters(leaves, roots))
        members = materialize(_filter_by_shared_shingles(clusters, candidates, forest))
        cluster_edges = _verify_candidates(
            _build_cluster_tiles(members, candidates, forest), forest
        )
        return _find_component_roots(materialize(roots.union(cluster_edges)))


def _build_lsh_forest(representatives: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Return leaves that may share a `region`, with the preceding `neighbour` and prefix `depth`.

    The trees are range-partitioned, so a heavily skewed region is spread across many tasks.
    """
    leaves = map_batches(
        representatives.select("original", "signature"),
        partial(_compute_leaves, forest),
        "region BIGINT, path BIGINT, doc_id BIGINT",
    )
    trees = leaves.repartitionByRange(*leaves.columns).sortWithinPartitions(
        *leaves.columns
    )
    schema = "region BIGINT, doc_id BIGINT, neighbour BIGINT, depth INT"
    return map_batches(trees, partial(_pair_adjacent_leaves, forest), schema)


def _select_candidate_texts(
    texts: DataFrame, leaves: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Select the texts that share a region, so later steps avoid rescanning the full corpus."""

    def count_shingles(column: pa.Array) -> Iterator[Columns]:
        return ([forest.sets_of(chunk).sizes] for _, chunk in iter_text_chunks(column))

    candidates = filter_by_key(texts, leaves, {"doc_id": col("doc_id")}).distinct()
    with_sizes = add_struct_fields(
        candidates, map_to_struct(count_shingles, "size BIGINT", col("text"))
    ).filter("size > 0")
    return with_sizes.withColumn("text_id", monotonically_increasing_id())


def _build_neighbour_tiles(
    leaves: DataFrame, candidates: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Pair documents with their longest-prefix neighbours across trees, tiled by the smaller id."""
    adjacent = leaves.filter("depth > 0")
    depth_window = Window.partitionBy("doc_id").orderBy(desc("depth"), "neighbour")
    return (
        adjacent.select("doc_id", "neighbour", "depth")
        .union(adjacent.select("neighbour", "doc_id", "depth"))
        .repartition("doc_id")
        .groupBy("doc_id", "neighbour")
        .agg(F.sum("depth").alias("depth"))
        .withColumn("place", row_number().over(depth_window))
        .filter(col("place") <= forest.neighbours)
        .select(
            least("doc_id", "neighbour").alias("tile"),
            explode(array("doc_id", "neighbour")).alias("node"),
        )
        .groupBy("node")
        .agg(collect_set("tile").alias("tiles"))
        .join(candidates, col("node") == col("doc_id"))
        .select(explode("tiles").alias("tile"), "node", "text")
    )


def _find_unresolved_clusters(leaves: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of regions with multiple components, with the component id as `node`.

    Regions with the same largest component are merged into one cluster (`crowd`), to avoid
    comparing that component again in every tree.
    """
    members = leaves.join(roots, col("doc_id") == col("high"), "left").select(
        "region", "doc_id", coalesce("low", "doc_id").alias("node")
    )
    largest_component = min_by("node", struct(-col("count"), "node"))
    unresolved = (
        members.groupBy("region", "node")
        .count()
        .groupBy("region")
        .agg(largest_component.alias("crowd"), count("*").alias("groups"))
        .filter("groups > 1")
    )
    return (
        lookup_join(members, unresolved, ["region"])
        .select("crowd", "doc_id", "node")
        .distinct()
    )


def _build_cluster_tiles(
    members: DataFrame, candidates: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Build tiles that pair all members of a cluster with those outside its largest component."""
    weight = (col("size") + _DOCUMENT_WEIGHT) / forest.tile_shingles
    # A match needs an intersection of at least percent / (100 + percent) of the summed set sizes.
    min_sizes = members.groupBy("crowd").agg(F.min("size").alias("smallest"))
    overlap_threshold = forest.percent * expr("size + smallest")
    members = (
        lookup_join(members, min_sizes, ["crowd"])
        .filter((100 + forest.percent) * col("shared") >= overlap_threshold)
        .withColumns({"outsider": col("node") != col("crowd"), "weight": weight})
    )
    tiles = assign_tiles(members, candidates.select("text_id", "text"))
    return tiles.select("tile", "node", "text")


def _filter_by_shared_shingles(
    clusters: DataFrame, candidates: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Keep members with enough shingles `shared` with other texts to reach the threshold.

    This prunes regions formed only by a common passage, without any pairwise comparison.
    """
    texts = candidates.join(clusters, "doc_id", "left_semi").select("text_id", "text")
    schema = "shingle BIGINT, text_id BIGINT, n INT"
    unshared_counts = (
        map_batches(texts, partial(_find_shingle_owners, forest), schema)
        .groupBy("shingle")
        .agg(F.min("text_id").alias("text_id"), F.sum("n").alias("owners"))
        .filter("owners = 1")
        .groupBy("text_id")
        .count()
    )
    return (
        candidates.join(unshared_counts, "text_id", "left")
        .select(
            "doc_id",
            "text_id",
            "size",
            expr("size - coalesce(count, 0)").alias("shared"),
        )
        .filter(100 * col("shared") >= forest.percent * col("size"))
        .join(clusters, "doc_id")
    )


def _verify_candidates(tiles: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Return edges between nodes in the same tile whose texts are near duplicates."""
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return map_partitions(sorted_tiles, partial(_find_tile_edges, forest), _EDGE_SCHEMA)


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Return an edge from each node to the smallest node in its connected component.

    Each task first contracts a bounded partition of the edges, which avoids most global passes.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if edge_batches := list(batches):
            yield compute_spanning_edges(
                *(
                    endpoints.to_numpy()
                    for endpoints in pa.concat_batches(edge_batches).columns
                )
            )

    partitioned = edges.repartitionByRange(
        edges.count() // _EDGES_PER_TASK + 1, "low", "high"
    )
    return find_connected_components(
        map_partitions(partitioned, contract_edges, _EDGE_SCHEMA)
    )


def _compute_minhash_signatures(
    forest: LshForestConfig, doc_ids: pa.Array, column: pa.Array
) -> Iterator[Columns]:
    for rows, texts in iter_text_chunks(column):
        sets = forest.sets_of(texts)
        digests = sets.digests()
        signatures = sets.signatures(forest.trees * forest.root_depth)
        yield doc_ids[rows], sets.sizes, list(map(bytes, digests)), list(
            map(bytes, signatures)
        )


def _compute_leaves(
    forest: LshForestConfig, doc_ids: pa.Array, signatures: pa.Array
) -> Iterator[Columns]:
    length = forest.trees * forest.root_depth
    minhashes = np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(
        -1, length
    )
    for tree in range(forest.trees):
        levels = (
            tree * forest.root_depth + np.arange(forest.root_depth + _PATH_LEVELS)
        ) % length
        regions = np.full(len(minhashes), tree + 1, np.uint64)
        for level in levels[: forest.root_depth]:
            regions = mix64(regions) + minhashes[:, level]
        paths = np.ascontiguousarray(
            minhashes[:, levels[forest.root_depth :]], np.uint8
        ).view(">i8")
        yield regions, paths.ravel().astype(np.int64), doc_ids


def _pair_adjacent_leaves(
    forest: LshForestConfig, *columns: pa.Array
) -> Iterator[Columns]:
    regions, paths, doc_ids = (column.to_numpy() for column in columns)
    paired_rows = np.flatnonzero(regions[1:] == regions[:-1]) + 1
    differences = (
        (paths[paired_rows] ^ paths[paired_rows - 1]).astype(">i8").view(np.uint8)
    )
    prefix_mask = np.cumprod(differences.reshape(-1, _PATH_LEVELS) == 0, axis=1)
    depths = np.zeros(len(regions), np.int32)
    depths[paired_rows] = forest.root_depth + prefix_mask.sum(axis=1)

    # Always keep the first and last leaves, since their regions may continue in another batch.
    keep = np.ones(len(regions), bool)
    keep[1:-1] = (depths[1:-1] > 0) | (depths[2:] > 0)
    yield regions[keep], doc_ids[keep], np.roll(doc_ids, 1)[keep], depths[keep]


def _find_shingle_owners(
    forest: LshForestConfig, text_ids: pa.Array, column: pa.Array
) -> Iterator[Columns]:
    for rows, texts in iter_text_chunks(column):
        sets = forest.sets_of(texts)
        shingles, first_indices, counts = np.unique(
            sets.values, return_index=True, return_counts=True
        )
        yield shingles, np.repeat(text_ids[rows].to_numpy(), sets.sizes)[
            first_indices
        ], counts


def _find_tile_edges(
    forest: LshForestConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def iter_members() -> Iterator[tuple[int, int, np.ndarray]]:
        for tiles, nodes, column in (batch.columns for batch in batches):
            for rows, texts in iter_text_chunks(column):
                sets = forest.sets_of(texts).each()
                yield from zip(
                    tiles[rows].to_pylist(), nodes[rows].to_pylist(), sets, strict=True
                )

    high_ids, low_ids = [], []
    for _, tile in groupby(iter_members(), key=itemgetter(0)):
        _, nodes, sets = zip(*tile, strict=True)
        high, low = find_similarity_edges(np.array(nodes), sets, forest.percent)
        high_ids += high.tolist()
        low_ids += low.tolist()
        if len(high_ids) >= _EDGES_PER_BATCH:
            yield high_ids, low_ids
            high_ids, low_ids = [], []
    yield high_ids, low_ids
