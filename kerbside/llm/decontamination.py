"""Detect benchmark contamination in training documents using passage-level BM25 retrieval and n-gram overlap."""

import math
from functools import cache, cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.cluster.scratch import pin
from kerbside.llm.arrays import (
    HashIndex,
    distinct_pairs,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)
from kerbside.llm.bm25 import BlockMaxIndex
from kerbside.llm.corpus import alias_passthrough_columns
from kerbside.llm.marks import join_annotations
from kerbside.llm.tasks import Columns, map_texts
from kerbside.llm.words import ALPHANUMERIC, Words, normalize_text, rolling_ngram_hashes

# Passages are twice this long and overlap by half, so any span of this many words is fully contained in one passage.
SEGMENT_WORDS = 64
GRAM_WORDS = 5

_MATCH_SCHEMA = (
    "doc_id long, item_id long, bm25 double, overlap double, question_overlap double, answer_overlap double, "
    "longest_run long"
)


class _BenchmarkIndex:
    """Index of test items as word hashes. Item ``i`` has parts ``2 * i`` (question) and ``2 * i + 1`` (answer)."""

    def __init__(self, items: pa.Table, threshold: float, run_words: int):
        words = Words.of(
            normalize_text(items["parts"].combine_chunks().flatten()), ALPHANUMERIC
        )
        self.ids = items["item_id"].to_pylist()
        self.hashes = words.hashes
        self.part_bounds = words.bounds
        item_sizes = np.diff(words.bounds[::2])
        indexed_items = np.flatnonzero(item_sizes >= GRAM_WORDS)
        segment_counts = -(-item_sizes[indexed_items] // SEGMENT_WORDS)
        self.segment_items = np.repeat(indexed_items, segment_counts)
        segment_sizes = (
            item_sizes[self.segment_items] + concat_ranges(0, segment_counts)
        ) // np.repeat(segment_counts, segment_counts)
        hashes = words.hashes[
            concat_ranges(words.bounds[2 * indexed_items], item_sizes[indexed_items])
        ]
        self.index = BlockMaxIndex(hashes, segment_sizes, threshold)

        # Short excerpts score too low for BM25 retrieval, so also map each run of words to the segments it starts in.
        starts = concat_ranges(
            sizes_to_offsets(item_sizes[indexed_items])[:-1],
            np.maximum(item_sizes[indexed_items] - run_words + 1, 0),
        )
        self.run_keys, run_ids = np.unique(
            rolling_ngram_hashes(hashes, run_words)[starts], return_inverse=True
        )
        run_ids, self.run_segments = distinct_pairs(
            run_ids, sizes_to_parent_indices(segment_sizes)[starts], self.index.size
        )
        self.run_words = run_words
        self.run_bounds = sizes_to_offsets(np.bincount(run_ids))

    @cached_property
    def runs(self) -> HashIndex:
        return HashIndex.of(self.run_keys)

    def parts(self, item_idx: int) -> list[np.ndarray]:
        return [
            self.hashes[self.part_bounds[part] : self.part_bounds[part + 1]]
            for part in (2 * item_idx, 2 * item_idx + 1)
        ]


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_score_share: float = 0.4,
    min_overlap: float = 0.5,
    min_question_overlap: float = 0.8,
    min_run_words: int = SEGMENT_WORDS,
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per document and leaked test item. ``items`` has columns ``item_id, question, answer``.

    Each passage of the full ``text`` is used as a query. It retrieves every item (or segment of a long item) for
    which it scores at least ``min_score_share`` of that item's BM25 self-score; ``bm25`` is the highest such score.
    ``question_overlap`` and ``answer_overlap`` are the fractions of each part's words covered by 5-grams that also
    occur in the document, ignoring case and punctuation. ``overlap`` is the same fraction for both parts combined.

    An item is reported if ``overlap`` reaches ``min_overlap``, if ``question_overlap`` reaches
    ``min_question_overlap`` (a question without its answer), or if ``longest_run``, the longest run of covered
    words, reaches ``min_run_words`` (an excerpt). A passage that quotes ``min_run_words`` words verbatim retrieves
    the item regardless of its score.

    Documents are never shuffled. Items are indexed and broadcast in shards of about ``index_bytes``, with one pass
    over the documents per shard.

    Null and empty texts produce no matches, and duplicate document rows are each searched. A null or empty part has
    an overlap of 0. Items are deduplicated, and those under five words are skipped because they would match by
    chance. Other columns are ignored. Either input may be empty.
    """
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")
    )
    items = items.select(
        F.col("item_id").cast("long").alias("item_id"),
        F.array("question", "answer").alias("parts"),
    )
    items = pin(items.distinct(), "test-items")
    num_shards = max(math.ceil(items.size_bytes / index_bytes), 1)
    shard_matches = []
    for shard in range(num_shards):
        shard_items = items.frame.where(
            F.pmod(F.xxhash64("item_id", "parts"), num_shards) == shard
        ).toArrow()
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(shard_items, min_score_share, min_run_words)
        )
        shard_matches.append(
            map_texts(docs, partial(_find_batch_leaks, broadcast_index), _MATCH_SCHEMA)
        )
    has_high_overlap = (F.col("overlap") >= min_overlap) | (
        F.col("question_overlap") >= min_question_overlap
    )
    return reduce(DataFrame.unionByName, shard_matches).where(
        has_high_overlap | (F.col("longest_run") >= min_run_words)
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` appears in ``leaks``, using null-safe matching. Columns are unchanged."""
    contaminated_ids = pin(
        leaks.select("doc_id").distinct(), "leaking", has_null="bool_or(doc_id IS NULL)"
    )
    docs, restore_columns = alias_passthrough_columns(docs, "doc_id")
    if contaminated_ids.measures["has_null"]:
        docs = docs.where("doc_id IS NOT NULL")
    return restore_columns(join_annotations(docs, contaminated_ids, "anti"))


def _retrieve_candidates(
    benchmark: _BenchmarkIndex, words: Words
) -> dict[tuple[int, int], float]:
    """Return the best score per (document, item) pair that has a BM25 or exact passage-to-segment match."""
    terms = benchmark.index.terms.find(words.hashes)
    known_positions = np.flatnonzero(terms >= 0)
    passage_counts = np.maximum(-(-words.counts // SEGMENT_WORDS) - 1, 1)
    passage_offsets = sizes_to_offsets(passage_counts)
    doc_indices = words.owners[known_positions]
    stride_indices = (known_positions - words.bounds[doc_indices]) // SEGMENT_WORDS
    passages = [
        passage_offsets[doc_indices]
        + np.clip(stride_indices - lag, 0, passage_counts[doc_indices] - 1)
        for lag in (0, 1)
    ]
    passage_terms = distinct_pairs(
        np.concatenate(passages),
        np.tile(terms[known_positions], 2),
        len(benchmark.index.term_keys),
    )

    exact_matches = _find_exact_matches(benchmark, words, passage_offsets)
    hits = zip(
        benchmark.index.search(*passage_terms),
        (*exact_matches, benchmark.index.scores(*passage_terms, *exact_matches)),
    )
    passages, segments, scores = map(np.concatenate, hits)
    hit_docs = np.searchsorted(passage_offsets, passages, side="right") - 1
    score_order = np.argsort(scores)
    return {
        (hit_docs[hit], benchmark.segment_items[segments[hit]]): scores[hit]
        for hit in score_order
    }


def _find_exact_matches(
    benchmark: _BenchmarkIndex, words: Words, passage_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (passage, segment) pairs in which the same run of words starts."""
    run_ids = benchmark.runs.find(words.grams(benchmark.run_words))
    starts = words.gram_starts(benchmark.run_words)[run_ids >= 0]
    doc_indices = words.owners[starts]
    stride_indices = (starts - words.bounds[doc_indices]) // SEGMENT_WORDS
    passages = np.minimum(
        passage_offsets[doc_indices] + stride_indices,
        passage_offsets[doc_indices + 1] - 1,
    )
    passages, run_ids = distinct_pairs(
        passages, run_ids[run_ids >= 0], len(benchmark.run_keys)
    )
    segment_counts = benchmark.run_bounds[run_ids + 1] - benchmark.run_bounds[run_ids]
    segments = benchmark.run_segments[
        concat_ranges(benchmark.run_bounds[run_ids], segment_counts)
    ]
    return distinct_pairs(
        np.repeat(passages, segment_counts), segments, benchmark.index.size
    )


def _find_batch_leaks(broadcast_index: Broadcast, batch: pa.RecordBatch) -> Columns:
    words = Words.of(normalize_text(batch["text"]), ALPHANUMERIC)

    @cache
    def get_sorted_ngrams(doc_idx: int, length: int) -> np.ndarray:
        return np.sort(
            rolling_ngram_hashes(
                words.hashes[words.bounds[doc_idx] : words.bounds[doc_idx + 1]], length
            )
        )

    def get_coverage_mask(part: np.ndarray, doc_idx: int) -> np.ndarray:
        length = min(GRAM_WORDS, len(part))
        if not 0 < length <= words.counts[doc_idx]:
            return np.zeros(len(part), bool)
        part_ngrams = rolling_ngram_hashes(part, length)
        doc_ngrams = get_sorted_ngrams(doc_idx, length)
        is_found = (
            doc_ngrams.take(np.searchsorted(doc_ngrams, part_ngrams), mode="clip")
            == part_ngrams
        )
        return np.convolve(is_found, np.ones(length)) > 0

    columns = {field.split()[0]: [] for field in _MATCH_SCHEMA.split(",")}
    for (doc_idx, item_idx), score in _retrieve_candidates(
        broadcast_index.value, words
    ).items():
        parts = broadcast_index.value.parts(item_idx)
        question_mask, answer_mask = (
            get_coverage_mask(part, doc_idx) for part in parts
        )
        item_mask = np.append(question_mask, answer_mask) | get_coverage_mask(
            np.concatenate(parts), doc_idx
        )
        overlaps = (
            mask.sum() / max(len(mask), 1)
            for mask in (item_mask, question_mask, answer_mask)
        )
        longest_run = (
            np.diff(np.flatnonzero(~item_mask), prepend=-1, append=len(item_mask)).max()
            - 1
        )
        row = (
            batch["doc_id"][doc_idx].as_py(),
            broadcast_index.value.ids[item_idx],
            score,
            *overlaps,
            longest_run,
        )
        for column, value in zip(columns.values(), row):
            column.append(value)
    return columns
