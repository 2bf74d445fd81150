"""Exact connected components within neighbourhoods of near-duplicate candidates, compared in single-task tiles.

A neighbourhood that fits in one tile is resolved there. An oversized one is hash-partitioned into blocks, with its most
representative document replicated to each as an anchor. Members connected to the anchor need no further comparison with
each other. Only the edges of unanchored members remain, and exact bounds prune most of those without a comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.cluster.scratch import Checkpoint, pin
from kerbside.llm.arrays import list_array
from kerbside.llm.corpus import skew_safe_lookup, with_join_hint
from kerbside.llm.marks import join_annotations
from kerbside.llm.shingles import find_roots_and_hubs, build_shingle_sets
from kerbside.llm.tasks import Columns, map_groups, map_texts
from kerbside.operators.graphs import connected_components

BLOCK_SHINGLES = 400_000
# Up to this many blocks of unanchored members are compared with their whole neighbourhood, without prefix filtering.
SMALL_PROBE_BLOCK_COUNT = 4

_SHINGLE_KEYS = ["neighbourhood", "shingle"]


@dataclass(frozen=True)
class CandidateVerifier:
    threshold: Fraction
    shingle_words: int
    block_documents: int

    def components(self, docs_df: DataFrame, members_df: DataFrame) -> DataFrame:
        """Map ``doc_id, n_shingles, signature, neighbourhood`` rows connected to a smaller id to ``doc_id, root``."""
        members_df = pin(members_df, "members").frame
        sizes_df = members_df.groupBy("neighbourhood").agg(
            self._blocks("blocks"), F.min("n_shingles").alias("smallest")
        )
        oversized = pin(sizes_df.where("blocks > 1"), "crowds")
        blocked_df = skew_safe_lookup(
            members_df, oversized, "neighbourhood", how="left"
        ).fillna({"blocks": 1})
        blocked_df = blocked_df.withColumn(
            "block", F.expr("pmod(xxhash64(doc_id), blocks)")
        )
        assignments_df = blocked_df.selectExpr(
            "doc_id", "neighbourhood", "block", "0L AS visit", "false AS is_anchor"
        )
        if not oversized.rows:
            return (
                self._compare(docs_df, assignments_df)
                .where("doc_id <> root")
                .select("doc_id", "root")
            )

        oversized_members_df = blocked_df.where("blocks > 1")
        anchors_df = skew_safe_lookup(
            oversized_members_df.select("neighbourhood", "block").distinct(),
            _select_anchors(oversized_members_df),
            "neighbourhood",
        )
        assignments_df = assignments_df.unionByName(
            anchors_df.selectExpr("*", "0L AS visit", "true AS is_anchor")
        )
        compared_df = pin(self._compare(docs_df, assignments_df), "compared").frame
        block_roots_df = compared_df.join(
            with_join_hint(oversized), "neighbourhood", "semi"
        )
        edges_df = block_roots_df.select("doc_id", "root").union(
            self._links_of_strays(
                docs_df, oversized, oversized_members_df, block_roots_df
            )
        )
        resolved_df = compared_df.join(
            with_join_hint(oversized), "neighbourhood", "anti"
        ).select("doc_id", "root")
        return resolved_df.unionByName(_find_component_roots(edges_df)).where(
            "doc_id <> root"
        )

    def _blocks(self, alias: str) -> Column:
        """Return an aggregate expression for the number of blocks to partition a group of documents into."""
        required_blocks = F.greatest(
            F.count("*") / self.block_documents, F.sum("n_shingles") / BLOCK_SHINGLES
        )
        return F.least(F.ceil(required_blocks), F.ceil(F.count("*") / 2)).alias(alias)

    def _can_link(self, max_overlap: Column) -> Column:
        """Test whether a member sharing at most ``max_overlap`` shingles could reach the Jaccard threshold."""
        min_union = (
            F.col("n_shingles") + F.greatest(max_overlap, "smallest") - max_overlap
        )
        return (
            self.threshold.denominator * max_overlap
            >= self.threshold.numerator * min_union
        )

    def _links_of_strays(
        self,
        docs_df: DataFrame,
        oversized: Checkpoint,
        members_df: DataFrame,
        block_roots_df: DataFrame,
    ) -> DataFrame:
        """Return ``doc_id, root`` edges for unanchored members, pruning those with too many unique shingles to match."""
        members = pin(
            members_df.select("doc_id", "neighbourhood", "n_shingles", "smallest"),
            "crowded",
        )
        texts_df = join_annotations(docs_df, members)
        shingle_sets_df = map_texts(
            texts_df,
            self._list_shingles,
            f"{members.frame.schema.toDDL()}, shingles array<long>",
        )
        postings_df = shingle_sets_df.withColumn("shingle", F.explode("shingles")).drop(
            "shingles"
        )
        doc_freqs_df = postings_df.groupBy(*_SHINGLE_KEYS).agg(
            F.count("*").alias("holders"), F.min("doc_id").alias("doc_id")
        )
        unique_counts_df = (
            doc_freqs_df.where("holders = 1")
            .groupBy("doc_id")
            .agg(F.count("*").alias("own"))
        )
        probes_df = members.frame.join(
            block_roots_df.where("NOT with_anchor"), "doc_id", "semi"
        ).join(unique_counts_df, "doc_id", "left")
        probes_df = pin(
            probes_df.where(self._can_link(F.expr("n_shingles - coalesce(own, 0)"))),
            "strays",
        ).frame
        probe_block_counts = self._count_blocks(probes_df, "parties")
        if probe_block_counts.measures["most"] <= SMALL_PROBE_BLOCK_COUNT:
            return self._compare(
                docs_df,
                _assign_probe_tiles(
                    members.frame, oversized, probes_df, probe_block_counts
                ),
            ).select("doc_id", "root")

        clusters = self._families(docs_df, members_df, block_roots_df)
        assignments_df = self._seats_by_rare_shingles(
            postings_df, doc_freqs_df.drop("doc_id"), clusters
        )
        return (
            self._compare(docs_df, assignments_df)
            .select("doc_id", "root")
            .union(clusters.frame)
        )

    def _families(
        self, docs_df: DataFrame, members_df: DataFrame, block_roots_df: DataFrame
    ) -> Checkpoint:
        """Cluster unanchored members as ``doc_id, family``, merging per-block components by comparing their hubs."""
        unanchored_df = block_roots_df.where("NOT with_anchor")
        hubs_df = members_df.join(
            unanchored_df.where("doc_id <> hub").selectExpr("hub AS doc_id"),
            "doc_id",
            "semi",
        )
        hub_roots_df = self.components(
            docs_df,
            hubs_df.select("doc_id", "n_shingles", "signature", "neighbourhood"),
        )
        merged_df = skew_safe_lookup(
            unanchored_df,
            pin(hub_roots_df.toDF("hub", "family"), "hubs"),
            "hub",
            how="left",
        )
        return pin(
            merged_df.selectExpr("doc_id", "coalesce(family, hub) AS family"),
            "families",
        )

    def _seats_by_rare_shingles(
        self, postings_df: DataFrame, doc_freqs_df: DataFrame, clusters: Checkpoint
    ) -> DataFrame:
        """Assign tiles to members that may match across clusters. The anchor's cluster has a null ``family``.

        Uses prefix filtering: the rarest shingle two matching sets share is followed in both by enough more frequent
        ones to match. So only documents sharing such a shingle are compared, and only if they span several clusters.
        """
        shared_df = skew_safe_lookup(
            postings_df,
            pin(doc_freqs_df.where("holders > 1"), "shared-shingles"),
            *_SHINGLE_KEYS,
        )
        frequency_window = Window.partitionBy("doc_id").orderBy(
            F.desc("holders"), "shingle"
        )
        prefix_df = shared_df.withColumn(
            "rest", F.row_number().over(frequency_window).cast("long")
        )
        prefix_df = pin(
            skew_safe_lookup(
                prefix_df.where(self._can_link(F.col("rest"))),
                clusters,
                "doc_id",
                how="left",
            ),
            "rare",
        ).frame
        spans_clusters = F.expr(
            "min(family) < max(family) OR count(family) BETWEEN 1 AND count(*) - 1 AS is_mixed"
        )
        # Shingles that occur in the same set of documents share a tile.
        tiles_df = prefix_df.groupBy(*_SHINGLE_KEYS).agg(
            spans_clusters,
            self._blocks("blocks"),
            F.expr("bit_xor(xxhash64(doc_id)) block"),
        )
        candidates_df = skew_safe_lookup(
            prefix_df, pin(tiles_df.where("is_mixed"), "open-shingles"), *_SHINGLE_KEYS
        )

        assignments_df = (
            candidates_df.where("blocks = 1")
            .selectExpr("doc_id", "neighbourhood", "block", "-1L", "false")
            .distinct()
        )
        targets_df = (
            candidates_df.where("blocks > 1")
            .select("doc_id", "neighbourhood", "n_shingles", "family")
            .distinct()
        )
        targets_df = pin(targets_df, "hosts").frame
        probes_df = targets_df.where("family IS NOT NULL")
        target_block_counts = self._count_blocks(targets_df, "blocks")
        probe_block_counts = self._count_blocks(probes_df, "parties")
        return _assign_probe_tiles(
            targets_df, target_block_counts, probes_df, probe_block_counts
        ).union(assignments_df)

    def _count_blocks(self, members_df: DataFrame, name: str) -> Checkpoint:
        return pin(
            members_df.groupBy("neighbourhood").agg(self._blocks(name)),
            name,
            most=f"coalesce(max({name}), 0)",
        )

    def _list_shingles(self, batch: pa.RecordBatch) -> Columns:
        shingles, sizes = build_shingle_sets(batch["text"], self.shingle_words)
        return {
            **dict(zip(batch.schema.names, batch.columns)),
            "shingles": list_array(shingles.view(np.int64), sizes),
        }

    def _compare(self, docs_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
        """Return the ``root`` and ``hub`` of each assignment's component in its tile, and whether it has the anchor."""
        tiled_docs_df = join_annotations(docs_df, pin(assignments_df, "seats"))
        schema = (
            "doc_id long, neighbourhood long, root long, hub long, with_anchor boolean"
        )
        return map_groups(
            tiled_docs_df,
            ["neighbourhood", "block", "visit"],
            self._compare_tile,
            schema,
        )

    def _compare_tile(self, tile: pa.RecordBatch) -> Iterator[Columns]:
        tile = tile.sort_by("doc_id")
        roots, hubs = find_roots_and_hubs(
            *build_shingle_sets(tile["text"], self.shingle_words), self.threshold
        )
        anchor_roots = roots[tile["is_anchor"].to_numpy(zero_copy_only=False)]
        yield {
            "doc_id": tile["doc_id"],
            "neighbourhood": tile["neighbourhood"],
            "root": tile["doc_id"].take(roots),
            "hub": tile["doc_id"].take(hubs),
            "with_anchor": roots == anchor_roots.max(initial=-1),
        }


def _assign_probe_tiles(
    targets_df: DataFrame,
    target_block_counts: Checkpoint,
    probes_df: DataFrame,
    probe_block_counts: Checkpoint,
) -> DataFrame:
    """Assign documents to tiles that pair every probe block with every target block in its neighbourhood."""

    def assign_tiles(
        members_df: DataFrame, target_block_expr: str, probe_block_expr: str
    ) -> DataFrame:
        with_counts_df = skew_safe_lookup(
            skew_safe_lookup(members_df, target_block_counts, "neighbourhood"),
            probe_block_counts,
            "neighbourhood",
        )
        return with_counts_df.selectExpr(
            "doc_id",
            "neighbourhood",
            f"{target_block_expr} AS block",
            f"{probe_block_expr} AS visit",
        )

    hash_block = "pmod(xxhash64(doc_id), {})".format
    all_blocks = "explode(sequence(0L, {} - 1))".format
    assignments_df = assign_tiles(
        targets_df, hash_block("blocks"), all_blocks("parties")
    ).union(assign_tiles(probes_df, all_blocks("blocks"), hash_block("parties")))
    return assignments_df.withColumn("is_anchor", F.lit(False))


def _select_anchors(members_df: DataFrame) -> Checkpoint:
    """Return ``neighbourhood, doc_id`` for the member with the most common MinHash values in each neighbourhood."""
    minhashes_df = members_df.selectExpr(
        "*", "explode(sequence(1, least(length(signature), 64))) AS place"
    ).selectExpr(
        "doc_id",
        "neighbourhood",
        "xxhash64(neighbourhood, place, substring(signature, place, 1)) AS value",
    )
    with_counts_df = skew_safe_lookup(
        minhashes_df,
        pin(minhashes_df.groupBy("value").count(), "value-counts"),
        "value",
    )
    scores_df = with_counts_df.groupBy("neighbourhood", "doc_id").agg(
        F.sum("count").alias("votes")
    )
    return pin(
        scores_df.groupBy("neighbourhood").agg(
            F.expr("max(struct(votes, doc_id)).doc_id AS doc_id")
        ),
        "anchors",
    )


def _find_component_roots(edges_df: DataFrame) -> DataFrame:
    components_df = pin(connected_components(edges_df.toDF("a", "b")), "labelled").frame
    roots = pin(
        components_df.groupBy("component").agg(F.min("node").alias("root")), "smallest"
    )
    return skew_safe_lookup(components_df, roots, "component").selectExpr(
        "node AS doc_id", "root"
    )
