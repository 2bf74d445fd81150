"""Generate candidate pairs with an LSH forest (Bawa, Condie and Ganesan, 2005) stored as sorted MinHash signatures.

Each tree reads its path from a different offset in the signature. Sorting by path enumerates the tree's leaves, so
documents with the longest common prefix are adjacent.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.cluster.scratch import pin
from kerbside.cluster.skew import join_lookup
from kerbside.llm.arrays import runs
from kerbside.llm.tasks import Batches, Columns, map_batches
from kerbside.llm.words import flatten_texts

_CANDIDATE_SCHEMA = "doc_id long, other_id long, crowd binary, path binary"


def _as_matrix(values: pa.Array) -> np.ndarray:
    """Convert equal-length binary values to a byte matrix with one row per value."""
    return np.frombuffer(flatten_texts(values)[0], np.uint8).reshape(len(values), -1)


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest sized for a false negative rate of ``miss_rate`` at the given Jaccard ``similarity``.

    A document's bucket in a tree is its node at ``min_depth``. Buckets of up to ``region_size`` documents generate
    all pairs.

    Oversized buckets (the ``crowd`` column) are connected into one component without enumerating their pairs, which
    makes ``miss_rate`` independent of how many documents share a passage.
    """

    similarity: float
    miss_rate: float = 1e-6
    min_depth: int = 5
    max_depth: int = 14
    region_size: int = 4

    @property
    def trees(self) -> int:
        tree_miss_rate = max(1 - self.similarity**self.min_depth, 0.1)
        return max(
            math.ceil(math.log(self.miss_rate) / math.log(tree_miss_rate)),
            math.ceil(self.max_depth / self.min_depth),
        )

    @property
    def signature_length(self) -> int:
        return self.trees * self.min_depth

    def candidates(self, sketches: DataFrame) -> DataFrame:
        """Return pairs ``a, b`` that connect similar ``doc_id, signature`` rows, directly or transitively.

        Documents in a small bucket are paired if they may be similar. All members of an oversized bucket are connected
        regardless of similarity, using about one edge per member no matter how many trees they collide in. Range
        partitioning splits oversized buckets across partitions as needed.
        """
        paths = sketches.selectExpr(
            "*", f"explode(sequence(0, {self.trees - 1})) AS tree"
        ).selectExpr(
            "doc_id",
            "concat(unhex(lpad(hex(tree), 4, '0')), "
            f"substring(concat(signature, signature), tree * {self.min_depth} + 1, {self.max_depth})) AS path",
        )
        leaves = paths.repartitionByRange("path", "doc_id").sortWithinPartitions(
            "path", "doc_id"
        )
        neighbours = pin(
            map_batches(leaves, self._pair_neighbours, _CANDIDATE_SCHEMA), "neighbours"
        ).frame
        # Reprocess the few leaves at both ends of each partition to find pairs that cross partition boundaries.
        boundary_leaves = (
            neighbours.where("path IS NOT NULL")
            .select("doc_id", "path")
            .distinct()
            .repartition(1)
        )
        boundary_neighbours = map_batches(
            boundary_leaves.sortWithinPartitions("path", "doc_id"),
            self._pair_neighbours,
            _CANDIDATE_SCHEMA,
        )
        neighbours = neighbours.unionByName(
            pin(boundary_neighbours, "border-neighbours").frame
        )
        pairs = neighbours.where("other_id IS NOT NULL")
        pairs = pairs.selectExpr(
            "least(doc_id, other_id) AS a", "greatest(doc_id, other_id) AS b"
        ).distinct()
        for endpoint in "ab":
            pairs = pairs.join(
                sketches.select(
                    F.col("doc_id").alias(endpoint),
                    F.col("signature").alias(f"of_{endpoint}"),
                ),
                endpoint,
            )
        bucket_members = neighbours.where("crowd IS NOT NULL").select("doc_id", "crowd")
        return _merge_bucket_edges(
            map_batches(pairs, self._agreeing, "a long, b long"), bucket_members
        )

    def _pair_neighbours(self, batches: Batches) -> Iterator[Columns]:
        """Scan sorted leaves and yield pairs, oversized bucket members (``crowd``) and boundary leaves (``path``)."""

        def build_columns(ids: pa.Array, **overrides: pa.Array) -> Columns:
            return {
                "doc_id": ids,
                **dict.fromkeys(["other_id", "crowd", "path"], pa.nulls(len(ids))),
                **overrides,
            }

        carryover = None
        for batch in batches:
            if carryover is None:
                carryover = batch.slice(0, 0)
            if len(carryover) < self.region_size:
                yield build_columns(
                    batch["doc_id"][: self.region_size],
                    path=batch["path"][: self.region_size],
                )
            leaves = pa.concat_batches([carryover, batch])
            # The first two bytes of a path encode the tree index.
            ids, bucket_keys = leaves["doc_id"], pc.binary_slice(
                leaves["path"], 0, 2 + self.min_depth
            )
            leaf_indices, neighbour_indices, is_oversized = self._neighbours(
                _as_matrix(bucket_keys), len(carryover)
            )
            yield build_columns(
                ids.take(leaf_indices), other_id=ids.take(neighbour_indices)
            )
            yield build_columns(
                ids.filter(is_oversized), crowd=bucket_keys.filter(is_oversized)
            )
            carryover = leaves[-self.region_size :]
        if carryover is not None:
            yield build_columns(carryover["doc_id"], path=carryover["path"])

    def _neighbours(
        self, bucket_keys: np.ndarray, start: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return leaf indices from ``start`` on, their preceding neighbours' indices, and an oversized bucket mask."""
        # same_bucket[lag - 1, i] is True if leaves i and i - lag are in the same bucket.
        same_bucket = np.zeros((self.region_size, len(bucket_keys)), bool)
        for lag in range(1, self.region_size + 1):
            same_bucket[lag - 1, lag:] = (bucket_keys[lag:] == bucket_keys[:-lag]).all(
                axis=1
            )
        _, bucket_sizes = runs(~same_bucket[0])
        is_oversized = np.repeat(bucket_sizes > self.region_size, bucket_sizes)
        lag_indices, leaf_indices = np.nonzero((same_bucket & ~is_oversized)[:, start:])
        return (
            leaf_indices + start,
            leaf_indices + start - lag_indices - 1,
            is_oversized,
        )

    def _agreeing(self, batches: Batches) -> Iterator[Columns]:
        """Drop pairs whose estimated similarity is more than five standard deviations below ``similarity``."""
        std_dev = math.sqrt(
            self.similarity * (1 - self.similarity) / self.signature_length
        )
        min_similarity = self.similarity - 5 * std_dev - 1 / self.signature_length
        for batch in batches:
            similar_pairs = batch.filter(
                (_as_matrix(batch["of_a"]) == _as_matrix(batch["of_b"])).mean(axis=1)
                >= min_similarity
            )
            yield {"a": similar_pairs["a"], "b": similar_pairs["b"]}


def _merge_bucket_edges(pairs: DataFrame, bucket_members: DataFrame) -> DataFrame:
    """Reduce pairs and ``doc_id, crowd`` memberships to a small edge set ``a, b`` with the same connected components.

    Each member is linked only to its representative, the smallest ID in any of its oversized buckets. The
    representative replaces it in all other edges, most of which then become duplicates.
    """
    bucket_min_ids = pin(
        bucket_members.groupBy("crowd").agg(F.min("doc_id").alias("a")), "crowd-firsts"
    )
    star_edges = join_lookup(
        bucket_members, bucket_min_ids.frame, ["crowd"], bucket_min_ids.size_bytes
    ).selectExpr("a", "doc_id AS b")
    representatives = pin(
        star_edges.groupBy("b").agg(F.min("a").alias("leader")), "leaders"
    )
    edges = pairs.unionByName(star_edges)
    for endpoint in "ab":
        joined_edges = join_lookup(
            edges,
            representatives.frame.toDF(endpoint, "leader"),
            [endpoint],
            representatives.size_bytes,
            "left",
        )
        edges = joined_edges.withColumn(endpoint, F.coalesce("leader", endpoint)).drop(
            "leader"
        )
    edges = edges.unionByName(representatives.frame.toDF("b", "a")).where("a <> b")
    return edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
