"""Word shingle sets, their MinHash signatures, and exact Jaccard clustering for a bounded number of sets."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa

from kerbside.llm.arrays import (
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    run_start_mask,
)
from kerbside.llm.words import LOWER_CASED, Words, extend_ngram_hashes

_MATRIX_CELLS = 1 << 22


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes, concatenated into one array, and the size of each set.

    A text shorter than ``shingle_words`` words has a single shingle of all its words; a text with no words has none.
    """
    words = Words.of(texts, LOWER_CASED)
    sizes = words.gram_counts(shingle_words)
    short_docs = np.flatnonzero((words.counts > 0) & (sizes == 0))
    short_hashes = words.hashes[words.bounds[short_docs]]
    for offset in range(1, shingle_words - 1):
        has_more = words.counts[short_docs] > offset
        short_hashes[has_more] = extend_ngram_hashes(
            short_hashes[has_more],
            words.hashes[words.bounds[short_docs[has_more]] + offset],
        )
    shingles = mix64(
        np.insert(
            words.grams(shingle_words),
            sizes_to_offsets(sizes)[short_docs],
            short_hashes,
        )
    )
    sizes[short_docs] = 1

    bounds = sizes_to_offsets(sizes).tolist()
    doc_indices = sizes_to_parent_indices(sizes)
    for start, end in zip(bounds, bounds[1:]):
        shingles[start:end].sort()
    is_first_occurrence = run_start_mask(doc_indices, shingles)
    return shingles[is_first_occurrence], np.bincount(
        doc_indices[is_first_occurrence], minlength=len(sizes)
    )


def compute_set_digests(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a 128-bit digest for each non-empty set."""
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    return np.column_stack(
        [np.add.reduceat(shingles, starts), np.add.reduceat(mix64(~shingles), starts)]
    )


def minhash_signatures(
    shingles: np.ndarray, sizes: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return a MinHash signature for each non-empty set, with one byte per fixed permutation."""
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    hashes = shingles.astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, num_permutations + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    permuted = np.empty_like(hashes)
    min_hashes = np.empty((len(starts), num_permutations), np.uint64)
    for i, multiplier in enumerate(multipliers):
        min_hashes[:, i] = np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts
        )
    return mix64(min_hashes).astype(np.uint8)


def find_roots_and_hubs(
    shingles: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the root (lowest index) and hub (highest degree) of each set's connected component.

    Two sets share an edge if their Jaccard similarity is at least ``threshold``.
    """
    intersections = _intersection_sizes(shingles, sizes)
    adjacency = threshold.denominator * intersections >= threshold.numerator * (
        sizes[:, None] + sizes - intersections
    )
    np.fill_diagonal(adjacency, True)
    roots = adjacency.argmax(axis=1)
    while (
        (min_roots := np.where(adjacency, roots, len(roots)).min(axis=1)) != roots
    ).any():
        roots = min_roots[min_roots]
    by_root_and_degree = np.lexsort((-adjacency.sum(axis=1), roots))
    return roots, by_root_and_degree[np.searchsorted(roots[by_root_and_degree], roots)]


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes as ``M @ M.T``, where ``M`` is the membership matrix of shared shingles.

    Only off-diagonal entries are valid, because shingles unique to one set are excluded.
    """
    codes, _ = pd.factorize(shingles)
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    rows = sizes_to_parent_indices(sizes)[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    num_shared = np.count_nonzero(is_shared)
    block_width = _MATRIX_CELLS // len(sizes)
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for block_start in range(0, num_shared, block_width):
        membership = np.zeros(
            (len(sizes), min(block_width, num_shared - block_start)), np.float32
        )
        in_block = (columns >= block_start) & (columns < block_start + block_width)
        membership[rows[in_block], columns[in_block] - block_start] = 1
        intersections += (membership @ membership.T).astype(np.int64)
    return intersections
