"""Distributed word-level suffix tree, built as independent subtrees that each fit in a task's memory.

Suffixes are partitioned by variable-length prefix. Each prefix is extended until its partition is small enough, and
the subtrees are then built top-down, as in Tata, Hankins and Patel, "Practical Suffix Tree Construction", 2004, and
Mansour et al., "ERA", 2011.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.cluster.scratch import pin
from kerbside.llm.arrays import HashIndex, mix64, sizes_to_offsets, run_start_mask, runs
from kerbside.llm.places import (
    PLACES,
    PayloadCodec,
    Router,
    merge_adjacent_windows,
    assign_hash_groups,
    unpack_positions,
)
from kerbside.llm.tasks import Batches, Columns, map_batches, map_texts
from kerbside.llm.words import VERBATIM, Words, extend_ngram_hashes

_PREFIXES_PER_GROUP = 4
_SAMPLES_PER_PREFIX = 32
_SUFFIX_BATCH_SIZE = 10_000


def find_maximal_repeats(
    passages: DataFrame, depth: int, suffixes_per_group: int
) -> DataFrame:
    """Return ``doc_id, start, length`` of spans whose ``depth``-word n-grams each occur in an earlier document.

    ``passages`` has ``doc_id``, ``start`` (the offset of its first word), ``length`` and ``text`` (words joined by
    single spaces). An internal node ``depth`` words deep represents a repeated n-gram, and its leaves are the
    occurrences. Deeper nodes only subdivide those, so the tree is truncated there. A longer repeat is a chain of such
    nodes, each offset from the previous one by one word; extending the chain in both directions makes it maximal.
    """
    passages = pin(
        passages,
        "passages",
        codec="zstd",
        suffixes=f"coalesce(sum(length - {depth - 1}), 0)",
    )
    num_suffixes = passages.measures["suffixes"]
    passages = passages.frame
    num_groups = max(math.ceil(num_suffixes / suffixes_per_group), 1)
    prefixes = _Prefixes.choose(passages, depth, suffixes_per_group)
    prefixes_bc = passages.sparkSession.sparkContext.broadcast(prefixes)

    prefix_router = Router.to(
        num_groups, PayloadCodec(_pack_suffixes, _unpack_suffixes)
    )
    doc_router = Router.to(num_groups)
    routed_df = map_texts(
        passages, partial(_partition_suffixes, prefixes_bc, prefix_router), PLACES
    )
    duplicates_df = prefix_router.receive(
        routed_df, partial(_find_duplicate_leaves, depth, doc_router), PLACES
    )
    if prefixes.has_crowded_nodes:
        duplicates_df = duplicates_df.unionByName(
            _find_skewed_duplicate_leaves(passages, prefixes_bc, doc_router)
        )
    return merge_adjacent_windows(doc_router, duplicates_df, depth)


def find_deepest_nodes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a trie of the matrix rows; return the row indices under full-depth internal nodes, and their node ids.

    Each level splits a node's suffixes by their next symbol. A branch with a single suffix becomes a leaf and is pruned.
    """
    leaves = np.arange(len(symbols))
    nodes = np.zeros(len(symbols), np.int64)
    alphabet_size = int(symbols.max()) + 1
    for level in symbols.T:
        children, _ = pd.factorize(nodes * alphabet_size + level[leaves])
        is_internal = np.bincount(children)[children] > 1
        leaves = leaves[is_internal]
        nodes = children[is_internal]
    return leaves, nodes


class _Suffixes:
    """All suffixes of at least ``depth`` words in a batch of passages."""

    def __init__(self, passages: pa.RecordBatch, depth: int):
        self.words = Words.of(passages["text"], VERBATIM)
        self.depth = depth
        self.firsts = self.words.gram_starts(depth)
        row_idx = self.words.owners[self.firsts]
        self.doc_ids = passages["doc_id"].to_numpy()[row_idx]
        self.starts = (
            passages["start"].to_numpy()[row_idx]
            + self.firsts
            - self.words.bounds[row_idx]
        )

    def spell(self, indices: np.ndarray) -> list[bytes]:
        """Return the first ``depth`` words of each selected suffix as bytes."""
        word_idx = self.firsts[indices]
        data = self.words.data
        spans = zip(
            self.words.starts[word_idx].tolist(),
            self.words.ends[word_idx + self.depth - 1].tolist(),
        )
        return [data[start:end] for start, end in spans]


@dataclass(frozen=True)
class _Prefixes:
    """The top levels of the tree: hashes of frequent prefixes that are extended to split oversized partitions."""

    lengthened: np.ndarray
    depth: int
    has_crowded_nodes: bool

    @classmethod
    def choose(
        cls, passages: DataFrame, depth: int, suffixes_per_group: int
    ) -> "_Prefixes":
        """Find frequent prefixes by sampling suffixes. As in range partitioning, the sample only affects group sizes.

        At most about ``_PREFIXES_PER_GROUP`` prefixes per group and length are frequent enough to be collected.
        """
        stride = max(
            suffixes_per_group // (_PREFIXES_PER_GROUP * _SAMPLES_PER_PREFIX), 1
        )
        sample_df = map_texts(
            passages, partial(_sample_prefixes, depth, stride), "prefix long, words int"
        )
        frequent = (
            sample_df.groupBy("prefix", "words")
            .count()
            .where(F.col("count") >= _SAMPLES_PER_PREFIX)
            .toArrow()
        )
        return cls(
            frequent["prefix"].to_numpy().view(np.uint64),
            depth,
            depth in frequent["words"].to_numpy(),
        )

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex.of(self.lengthened)

    def of(self, suffixes: _Suffixes) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's prefix hash, and the indices of suffixes whose prefix is still skewed at full depth."""
        hashes = suffixes.words.hashes
        prefixes = hashes[suffixes.firsts]
        skewed_idx = np.flatnonzero(self._index.find(mix64(prefixes)) >= 0)
        for offset in range(1, self.depth):
            prefixes[skewed_idx] = extend_ngram_hashes(
                prefixes[skewed_idx], hashes[suffixes.firsts[skewed_idx] + offset]
            )
            skewed_idx = skewed_idx[self._index.find(mix64(prefixes[skewed_idx])) >= 0]
        return mix64(prefixes), skewed_idx


def _sample_prefixes(depth: int, stride: int, passages: pa.RecordBatch) -> Columns:
    suffixes = _Suffixes(passages, depth)
    sample_hashes = mix64(
        mix64(suffixes.doc_ids.view(np.uint64)) + suffixes.starts.view(np.uint64)
    )
    word_idx = suffixes.firsts[sample_hashes % np.uint64(stride) == 0]
    prefixes = [suffixes.words.hashes[word_idx]]
    for offset in range(1, depth):
        prefixes.append(
            extend_ngram_hashes(prefixes[-1], suffixes.words.hashes[word_idx + offset])
        )
    lengths = np.repeat(np.arange(1, depth + 1), len(word_idx))
    return {"prefix": mix64(np.concatenate(prefixes)).view(np.int64), "words": lengths}


def _partition_suffixes(
    prefixes_bc: Broadcast, router: Router, passages: pa.RecordBatch
) -> Columns:
    suffixes = _Suffixes(passages, prefixes_bc.value.depth)
    hashes, skewed_idx = prefixes_bc.value.of(suffixes)
    routed_idx = np.delete(np.arange(len(hashes)), skewed_idx)
    ngrams = np.array(suffixes.spell(routed_idx), object)
    return router.send(
        assign_hash_groups(hashes[routed_idx], router.groups),
        suffixes.doc_ids[routed_idx],
        suffixes.starts[routed_idx],
        ngrams,
    )


def _pack_suffixes(ngrams: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    compress = zstandard.ZstdCompressor(level=1).compress
    offsets = sizes_to_offsets(sizes).tolist()
    return [
        compress(b"\n".join(ngrams[start:end]))
        for start, end in zip(offsets, offsets[1:])
    ]


def _decompress_suffixes(cargo: pa.Array) -> bytes:
    return b"\n".join(map(zstandard.ZstdDecompressor().decompress, cargo.to_pylist()))


def _unpack_suffixes(cargo: pa.Array) -> np.ndarray:
    return np.array(_decompress_suffixes(cargo).split(b"\n"), object)


def _encode_suffix_words(rows: pa.RecordBatch) -> np.ndarray:
    """Dictionary-encode the words of a group's suffixes. Tokenisation is chunked because it dominates memory use."""
    slices = zip(
        *runs(run_start_mask(np.cumsum(rows["size"].to_numpy()) // _SUFFIX_BATCH_SIZE))
    )
    text_chunks = (
        pa.array([_decompress_suffixes(rows["cargo"].slice(*span))]) for span in slices
    )
    encoded = pa.chunked_array(
        [Words.of(texts, VERBATIM).strings() for texts in text_chunks]
    ).dictionary_encode()
    return np.concatenate([chunk.indices.to_numpy() for chunk in encoded.chunks])


def _find_duplicate_leaves(
    depth: int, router: Router, rows: pa.RecordBatch
) -> Iterator[Columns]:
    """Build a group's subtrees from exact words; yield leaves sharing a full-depth node with an earlier document."""
    doc_ids, starts = unpack_positions(rows)
    leaves, nodes = find_deepest_nodes(
        _encode_suffix_words(rows).reshape(len(doc_ids), depth)
    )
    min_doc_ids = np.full(len(doc_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, nodes, doc_ids[leaves])
    duplicate_idx = leaves[doc_ids[leaves] > min_doc_ids[nodes]]
    yield router.send_by_document(doc_ids[duplicate_idx], starts[duplicate_idx])


def _find_skewed_duplicate_leaves(
    passages: DataFrame, prefixes_bc: Broadcast, router: Router
) -> DataFrame:
    """Find duplicates under nodes too large for one task, using a broadcast join on each node's minimum ``doc_id``."""

    def extract_skewed_leaves(batch: pa.RecordBatch) -> Columns:
        suffixes = _Suffixes(batch, prefixes_bc.value.depth)
        _, skewed_idx = prefixes_bc.value.of(suffixes)
        return {
            "node": suffixes.spell(skewed_idx),
            "doc_id": suffixes.doc_ids[skewed_idx],
            "start": suffixes.starts[skewed_idx],
        }

    def route_by_document(batches: Batches) -> Iterator[Columns]:
        return (
            router.send_by_document(
                batch["doc_id"].to_numpy(), batch["start"].to_numpy()
            )
            for batch in batches
        )

    leaves_df = pin(
        map_texts(
            passages, extract_skewed_leaves, "node binary, doc_id long, start long"
        ),
        "leaves",
        codec="zstd",
    ).frame
    # Safe to broadcast: skewed nodes are a subset of the frequent prefixes, whose number is bounded.
    earliest_df = F.broadcast(
        leaves_df.groupBy("node").agg(F.min("doc_id").alias("earliest"))
    )
    return map_batches(
        leaves_df.join(earliest_df, "node")
        .where("doc_id > earliest")
        .select("doc_id", "start"),
        route_by_document,
        PLACES,
    )
