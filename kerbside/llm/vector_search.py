"""Exact top-k search by inner product, pruning candidates while their dimensions are read block by block.

The contribution of the unread dimensions is bounded by the product of the two vectors' residual norms. Candidates
whose upper bound cannot reach a query's k-th best score are pruned (de Vries et al., "Efficient k-NN Search on
Vertically Decomposed Data", 2002).
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial
from operator import mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.cluster.scratch import Checkpoint, pin
from kerbside.cluster.skew import get_shuffle_partitions
from kerbside.llm.arrays import (
    sizes_to_parent_indices,
    concat_ranges,
    run_start_mask,
    runs,
)
from kerbside.llm.corpus import deduplicate_by_id
from kerbside.llm.tasks import Columns, map_groups

TILE_COMPONENTS = 4_000_000
DIMENSIONS_PER_BLOCK = 16

_QUERY_BATCH_SIZE = 128
_MAX_CANDIDATE_BATCH_SIZE = 2048
# Below this fraction of unpruned pairs, gathering them is cheaper than a matrix product.
_SPARSE_DENSITY_THRESHOLD = 0.03
# The inner product of two vectors below this squared norm always fits in a long.
_OVERFLOW_SQUARED_NORM = 9.2e18
_EXACT_DOUBLE_LIMIT = 2.0**52


def quantise(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` per component, or null where it is null, non-finite or too large for a long."""
    return F.transform(
        vector.cast("array<double>"),
        lambda x: F.when(F.abs(x * scale) < 9e18, F.floor(x * scale)),
    )


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` candidates, excluding its own id, as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``vector``, an array of integers. Ranks start at 1, ties go to the smaller
    ``vec_id``, and a query gets all candidates if there are fewer than ``k``.

    Neither side is broadcast. Both are hash-partitioned into blocks by id, so duplicate vectors spread evenly,
    and each task searches one block of candidates for one block of queries.

    Ranks are exact however large the components are; a ``score`` that overflows a long is returned as null.

    Rows with a null id, vector or component are skipped. Shorter vectors are zero-padded. Duplicate ids are
    resolved by keeping the greatest vector. Other columns are ignored. If either input is empty, so is the
    result.
    """
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    num_dims = max(queries.measures["width"], candidates.measures["width"], 1)
    # Square tiles minimise row replication. Aim for one per shuffle partition, or more if memory requires it.
    tile_size = (
        math.isqrt(
            queries.rows * candidates.rows // get_shuffle_partitions(queries.frame)
        )
        + 1
    )
    tile_size = min(tile_size, max(TILE_COMPONENTS // (2 * num_dims), 1))
    query_blocks, candidate_blocks = (
        max(math.ceil(table.rows / tile_size), 1) for table in (queries, candidates)
    )

    def replicate_to_tiles(
        table: Checkpoint,
        own_col: str,
        own_blocks: int,
        other_col: str,
        other_blocks: int,
    ) -> DataFrame:
        return table.frame.selectExpr(
            "*",
            f"{own_col == 'query_block'} AS is_query",
            f"pmod(xxhash64(vec_id), {own_blocks}) AS {own_col}",
            f"explode(sequence(0L, {other_blocks - 1})) AS {other_col}",
        )

    tiles = replicate_to_tiles(
        queries, "query_block", query_blocks, "candidate_block", candidate_blocks
    ).unionByName(
        replicate_to_tiles(
            candidates, "candidate_block", candidate_blocks, "query_block", query_blocks
        )
    )
    schema = "query_id long, vec_id long, score long, excess binary"
    tile_results = map_groups(
        tiles, ["query_block", "candidate_block"], partial(_search_tile, k), schema
    )
    excess = F.coalesce("excess", F.lit(_to_sortable_bytes(0)))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), excess.desc(), "vec_id")
    )
    top_k = tile_results.withColumn("rank", rank).where(F.col("rank") <= k)
    return top_k.selectExpr(
        "query_id", "rank", "vec_id", "IF(excess IS NULL, score, NULL) AS score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> Checkpoint:
    vectors = vectors.select(
        "vec_id", F.col("vector").cast("array<long>").alias("vector")
    )
    squared_norm = F.expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    deduped = deduplicate_by_id(vectors, "vec_id", "vector").withColumn(
        "is_huge", squared_norm >= _OVERFLOW_SQUARED_NORM
    )
    return pin(
        deduped.where("is_huge IS NOT NULL"),
        "vectors",
        width="coalesce(max(size(vector)), 0)",
    )


class _Vertical(NamedTuple):
    """Vertically decomposed vectors.

    ``blocks[b, i]`` is dimension block b of vector i, and ``rests[b, i]`` is the residual norm of all later blocks.
    """

    ids: np.ndarray
    blocks: np.ndarray
    rests: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: pa.ListArray) -> "_Vertical":
        sizes = vectors.value_lengths().to_numpy()
        block_count = max(-(-sizes.max() // DIMENSIONS_PER_BLOCK), 1)
        blocks = np.zeros((block_count, len(ids), DIMENSIONS_PER_BLOCK))
        block, dimension = np.divmod(concat_ranges(0, sizes), DIMENSIONS_PER_BLOCK)
        blocks[block, sizes_to_parent_indices(sizes), dimension] = (
            vectors.flatten().to_numpy()
        )
        suffix_sq_norms = np.cumsum(
            np.einsum("bid,bid->bi", blocks, blocks)[::-1], axis=0
        )[::-1]
        # Add a small margin so that floating-point error cannot make an upper bound too low.
        residual_norms = np.sqrt(suffix_sq_norms[1:]) + 1e-9 * np.sqrt(
            suffix_sq_norms[0]
        )
        return cls(
            ids,
            (
                blocks
                if suffix_sq_norms.max() < _EXACT_DOUBLE_LIMIT
                else blocks.astype(np.int64)
            ),
            residual_norms,
        )

    def take(self, indexer: np.ndarray | slice) -> "_Vertical":
        return _Vertical(
            self.ids[indexer], self.blocks[:, indexer], self.rests[:, indexer]
        )


def _search_tile(k: int, tile: pa.RecordBatch) -> Iterator[Columns]:
    tile = tile.sort_by("vec_id")
    is_query, may_overflow = (
        tile[name].to_numpy(zero_copy_only=False) for name in ("is_query", "is_huge")
    )
    if may_overflow.any():
        yield from _top_k_without_overflow(
            tile.filter(is_query & may_overflow), tile.filter(~is_query), k
        )
        yield from _top_k_without_overflow(
            tile.filter(is_query & ~may_overflow),
            tile.filter(~is_query & may_overflow),
            k,
        )
        tile, is_query = tile.filter(~may_overflow), is_query[~may_overflow]
    if not len(tile):
        return
    vectors = _Vertical.of(tile["vec_id"].to_numpy(), tile["vector"])
    queries = vectors.take(is_query)
    candidates = vectors.take(~is_query)
    for start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
        yield _top_k_candidates(
            queries.take(slice(start, start + _QUERY_BATCH_SIZE)), candidates, k
        )


def _to_sortable_bytes(value: int) -> bytes:
    """Encode an integer as order-preserving bytes, wide enough for any inner product of longs."""
    return (value + (1 << 159)).to_bytes(20)


def _top_k_without_overflow(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, k: int
) -> Iterator[Columns]:
    """Yield each query's top ``k`` per candidate batch, using arbitrary-precision integers.

    ``score`` is clamped to the long range, and ``excess`` encodes any remainder.
    """
    for start in range(
        0, len(candidates) if len(queries) else 0, _MAX_CANDIDATE_BATCH_SIZE
    ):
        batch = candidates.slice(start, _MAX_CANDIDATE_BATCH_SIZE).to_pylist()
        columns = {"query_id": [], "vec_id": [], "score": [], "excess": []}
        for query_id, vector in zip(
            queries["vec_id"].to_pylist(),
            (vector.as_py() for vector in queries["vector"]),
        ):
            eligible = (
                candidate for candidate in batch if candidate["vec_id"] != query_id
            )
            scored = (
                (-sum(map(mul, vector, candidate["vector"])), candidate["vec_id"])
                for candidate in eligible
            )
            for neg_score, vec_id in heapq.nsmallest(k, scored):
                score = min(max(-neg_score, -(2**63)), 2**63 - 1)
                excess = (
                    None
                    if score == -neg_score
                    else _to_sortable_bytes(-neg_score - score)
                )
                for column, value in zip(
                    columns.values(), (query_id, vec_id, score, excess)
                ):
                    column.append(value)
        yield columns


def _top_k_candidates(queries: _Vertical, candidates: _Vertical, k: int) -> Columns:
    """Find each query's top ``k`` by scanning candidate batches in ascending id order.

    Batches start small to raise the pruning thresholds cheaply.
    """
    top_k = np.zeros((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), np.iinfo(np.int64).min, queries.blocks.dtype)
    start = 0
    while start < len(candidates.ids):
        end = start + min(max(start, 4 * k), _MAX_CANDIDATE_BATCH_SIZE)
        batch = candidates.take(slice(start, end))
        rows, columns, scores = _find_pairs_above_thresholds(queries, batch, thresholds)
        new_pairs = np.stack([rows, batch.ids[columns], scores.astype(np.int64)])
        top_k = np.hstack(
            [top_k, new_pairs[:, queries.ids[rows] != batch.ids[columns]]]
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        ranks = concat_ranges(1, runs(run_start_mask(top_k[0]))[1])
        thresholds[top_k[0, ranks == k]] = top_k[2, ranks == k]
        top_k, start = top_k[:, ranks <= k], end
    return {
        "query_id": queries.ids[top_k[0]],
        "vec_id": top_k[1],
        "score": top_k[2],
        "excess": pa.nulls(top_k.shape[1]),
    }


def _find_pairs_above_thresholds(
    queries: _Vertical, batch: _Vertical, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and score of each pair that exceeds the query's threshold."""
    last_block = len(queries.blocks) - 1

    def ceil_to_dtype(bound: np.ndarray) -> np.ndarray:
        return (
            bound
            if thresholds.dtype == bound.dtype
            else np.ceil(bound).astype(thresholds.dtype)
        )

    # Dense phase: while many pairs remain, multiply whole blocks and drop only candidates pruned for every query.
    active, scores = np.arange(len(batch.ids)), 0
    for block in range(last_block + 1):
        scores = scores + queries.blocks[block] @ batch.blocks[block, active].T
        max_residual = (
            ceil_to_dtype(np.outer(queries.rests[block], batch.rests[block, active]))
            if block < last_block
            else 0
        )
        is_viable = scores + max_residual > thresholds[:, None]
        if (
            block == last_block
            or np.count_nonzero(is_viable) <= _SPARSE_DENSITY_THRESHOLD * is_viable.size
        ):
            break
        if not (keep_mask := is_viable.any(axis=0)).all():
            active = active[keep_mask]
            scores = scores[:, keep_mask]

    # Sparse phase: track the remaining pairs by index, compacting them after every block.
    rows, columns = np.nonzero(is_viable)
    scores = scores[rows, columns]
    columns = active[columns]
    for block in range(block + 1, last_block + 1):
        scores += np.einsum(
            "pd,pd->p", queries.blocks[block, rows], batch.blocks[block, columns]
        )
        max_residual = (
            ceil_to_dtype(queries.rests[block, rows] * batch.rests[block, columns])
            if block < last_block
            else 0
        )
        is_viable = scores + max_residual > thresholds[rows]
        rows = rows[is_viable]
        columns = columns[is_viable]
        scores = scores[is_viable]
    return rows, columns, scores
