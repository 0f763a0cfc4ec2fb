"""Task-local shingle set operations: MinHash signatures and exact Jaccard similarity."""

from collections.abc import Sequence

import numpy as np

from tallyfold.llm.words import RollingHasher, TokenizedTexts, mix64, run_starts

_MAX_MATRIX_CELLS = 2**22


class ShingleSets:
    """The distinct word shingles of each text in a batch, stored as 64-bit hashes.

    Attributes:
        values: All sets concatenated into one array.
        sizes, firsts: The size of each set and its start offset in `values`.
    """

    def __init__(self, words: TokenizedTexts, width: int):
        text_indices, starts, ends = words.windows(width)
        hashes = RollingHasher(words.hashes())(starts, ends)
        text_offsets = run_starts(text_indices)
        for text_hashes in np.split(hashes, text_offsets[1:]):
            text_hashes.sort()
        is_new = np.ones(len(hashes), bool)
        is_new[1:] = hashes[1:] != hashes[:-1]
        is_new[text_offsets] = True
        self.values = hashes[is_new]
        self.sizes = np.bincount(text_indices[is_new], minlength=len(words.counts))
        self.firsts = np.cumsum(self.sizes) - self.sizes

    def each(self) -> list[np.ndarray]:
        """Return each set as a separate array."""
        return np.split(self.values, self.firsts[1:])

    def digests(self) -> np.ndarray:
        """Return two 64-bit checksums per set. Equal sets have equal checksums."""
        non_empty = self.sizes > 0
        checksums = np.zeros((len(self.sizes), 2), np.uint64)
        for i, hashes in enumerate((self.values, mix64(self.values))):
            checksums[non_empty, i] = np.add.reduceat(hashes, self.firsts[non_empty])
        return checksums

    def signatures(self, length: int) -> np.ndarray:
        """Return the low 16 bits of each set's MinHash values under `length` fixed permutations."""
        non_empty = self.sizes > 0
        offsets = self.firsts[non_empty]
        hashes = self.values.astype(np.uint32)
        minhashes = np.empty((length, len(offsets)), np.uint32)
        permuted = np.empty_like(hashes)
        seeds = mix64(np.arange(1, length + 1)).view(np.uint32).reshape(length, 2)
        for row, (mask, factor) in zip(minhashes, seeds, strict=True):
            np.bitwise_xor(hashes, mask, out=permuted)
            permuted *= factor | 1
            np.minimum.reduceat(permuted, offsets, out=row)
        signatures = np.zeros((len(self.sizes), length), np.uint16)
        signatures[non_empty] = minhashes.T
        return signatures


def find_similarity_edges(
    nodes: np.ndarray, sets: Sequence[np.ndarray], threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return spanning edges for nodes whose sets have Jaccard similarity >= `threshold_pct`.

    Sets of the same node need no comparison, so the most frequent node's sets are only compared
    with those of other nodes. Intersection sizes are computed as products of an incidence matrix
    of the shingles shared by multiple nodes.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    hashes = np.concatenate(sets)
    order = np.argsort(hashes)
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order]
    run_offsets = run_starts(hashes[order])
    node_ids = nodes[set_indices]
    run_lengths = np.diff(run_offsets, append=len(order))
    is_shared = np.minimum.reduceat(node_ids, run_offsets) != np.maximum.reduceat(
        node_ids, run_offsets
    )
    set_indices = set_indices[np.repeat(is_shared, run_lengths)]
    n_columns = np.count_nonzero(is_shared)
    columns = np.repeat(np.arange(n_columns), run_lengths[is_shared])

    unique_nodes, counts = np.unique(nodes, return_counts=True)
    probes = np.flatnonzero(nodes != unique_nodes[counts.argmax()])
    overlaps = np.zeros((len(probes), len(sets)), np.int64)
    chunk_size = max(_MAX_MATRIX_CELLS // len(sets), 1)
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, (start, start + chunk_size)))
        matrix = np.zeros((len(sets), min(chunk_size, n_columns - start)), np.float32)
        matrix[set_indices[chunk], columns[chunk] - start] = 1
        overlaps += (matrix[probes] @ matrix.T).astype(np.int64)
    left, right = np.nonzero(
        (100 + threshold_pct) * overlaps
        >= threshold_pct * (sizes[probes, None] + sizes)
    )
    return compute_spanning_edges(nodes[probes[left]], nodes[right])


def compute_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest that links each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.append(left, right), return_inverse=True)
    left, right = endpoints[: len(left)], endpoints[len(left) :]
    roots = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    non_root = roots != np.arange(len(nodes))
    return nodes[non_root], nodes[roots[non_root]]
