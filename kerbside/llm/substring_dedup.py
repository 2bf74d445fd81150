"""Remove passages that already appear in an earlier document, so that each long passage is trained on once."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.cluster.scratch import pin
from kerbside.cluster.skew import get_shuffle_partitions
from kerbside.llm.arrays import (
    binary_array,
    list_array,
    mix64,
    sizes_to_parent_indices,
    concat_ranges,
    run_start_mask,
    runs,
)
from kerbside.llm.corpus import (
    deduplicate_by_id,
    alias_passthrough_columns,
    with_canonical_id,
)
from kerbside.llm.marks import join_annotations
from kerbside.llm.places import (
    PLACES,
    PayloadCodec,
    Router,
    merge_adjacent_windows,
    assign_document_groups,
    assign_hash_groups,
    unpack_positions,
)
from kerbside.llm.suffix_trees import find_maximal_repeats
from kerbside.llm.tasks import (
    Batches,
    Columns,
    with_computed_columns,
    map_batches,
    map_texts,
    slice_text_batches,
)
from kerbside.llm.words import VERBATIM, Words

_TEXT_BYTES_PER_PREFILTER_GROUP = 6 << 20
_PREFILTER_SLICE_BYTES = 3 << 20
_WINDOWS_PER_SPAN = 10_000
_DUPLICATE_SENTINEL = 0


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 13, group_suffixes: int = 80_000
) -> DataFrame:
    """Remove from ``text`` every run of at least ``min_words`` words that also occurs under a lower ``doc_id``.

    Words are split on ASCII whitespace and compared verbatim against the input texts. The result adds ``n_words``
    (before removal), ``n_removed``, and ``removed``, the ``start`` and ``length`` in words of each removed span.
    Whitespace between the remaining words is preserved. Passages repeated only within one document are not removed.

    Repeats are found with suffix trees of about ``group_suffixes`` suffixes each. Most suffixes in a corpus end in a
    shallow leaf, and shuffling their words would cost 13 times the corpus size, so a prefilter on 32-bit fingerprints
    first reduces the texts to candidate passages. Identical passages are inserted into the trees once, for their
    earliest document. The prefilter has false positives but no false negatives, and the trees compare the actual
    words, so the result is exact.

    A null text stays null and has no words. Rows with a null ``doc_id`` are dropped, and duplicate ids resolve to the
    row with the maximum text. Other columns are preserved unless their names collide with the added columns. Empty
    input returns no rows.
    """
    docs, restore_columns = alias_passthrough_columns(docs, "doc_id", "text")
    docs = deduplicate_by_id(docs)
    texts = docs.select("doc_id", "text")
    candidates = _with_spans(texts, _find_candidate_spans(texts, min_words), "inner")
    passages = map_texts(
        candidates,
        _extract_span_text,
        "doc_id long, start long, length long, text string",
    )
    passages = pin(
        passages.withColumn("digest", F.unhex(F.sha2("text", 256))),
        "doubtful",
        codec="zstd",
    ).frame

    passages = with_canonical_id(passages)
    is_duplicate = F.col("doc_id") > F.col("original")
    repeats = find_maximal_repeats(
        passages.where(~is_duplicate).drop("digest", "original"),
        min_words,
        group_suffixes,
    )
    repeats = repeats.unionByName(passages.where(is_duplicate).select(*repeats.columns))

    added_schema = (
        "n_words long, n_removed long, removed array<struct<start: long, length: long>>"
    )
    return restore_columns(
        with_computed_columns(
            _with_spans(docs, repeats, "left"), _remove_spans, added_schema
        ).drop("spans")
    )


def _with_spans(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "length"))).alias("spans")
    )
    return join_annotations(docs, pin(spans_by_doc, "spans"), how)


def _find_candidate_spans(docs: DataFrame, window_words: int) -> DataFrame:
    """Return bounded-length spans covering every word window that shares its group and fingerprint with another."""
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_groups = max(
        math.ceil(text_bytes / _TEXT_BYTES_PER_PREFILTER_GROUP),
        get_shuffle_partitions(docs),
    )
    # A window's routing depends on its slice. Sort so that a retried task produces the same slices.
    sorted_docs = docs.sortWithinPartitions("doc_id")
    hash_router = Router.to(
        num_groups, PayloadCodec(binary_array, _unpack_fingerprints)
    )
    doc_router = Router.to(num_groups)
    fingerprinted = map_batches(
        sorted_docs, partial(_fingerprint_windows, window_words, hash_router), PLACES
    )
    candidate_windows = hash_router.receive(
        fingerprinted, partial(_find_duplicate_fingerprints, doc_router), PLACES
    )
    spans = merge_adjacent_windows(doc_router, candidate_windows, window_words)
    subspans = spans.selectExpr(
        "*",
        f"explode(sequence(0, length - {window_words}, {_WINDOWS_PER_SPAN})) AS skip",
    )
    max_span_words = _WINDOWS_PER_SPAN + window_words - 1
    return subspans.selectExpr(
        "doc_id",
        "start + skip AS start",
        f"least(length - skip, {max_span_words}) AS length",
    )


def _fingerprint_windows(
    window_words: int, router: Router, batches: Batches
) -> Iterator[Columns]:
    """Fingerprint and route windows. Each distinct window goes to its hash group only once per slice, to avoid skew."""
    for batch in slice_text_batches(batches, _PREFILTER_SLICE_BYTES):
        words = Words.of(batch["text"], VERBATIM)
        window_counts = words.gram_counts(window_words)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), window_counts)
        starts = concat_ranges(0, window_counts)
        codes, hashes = pd.factorize(mix64(words.grams(window_words)))
        first_occurrences = np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))
        repeats = np.flatnonzero(np.bincount(codes)[codes] > 1)

        window_indices = np.concatenate([first_occurrences, repeats])
        group_ids = np.concatenate(
            [
                assign_hash_groups(hashes, router.groups),
                assign_document_groups(doc_ids[repeats], router.groups),
            ]
        )
        fingerprints = np.concatenate(
            [hashes.astype("<u4"), np.full(len(repeats), _DUPLICATE_SENTINEL, "<u4")]
        )
        yield router.send(
            group_ids, doc_ids[window_indices], starts[window_indices], fingerprints
        )


def _unpack_fingerprints(cargo: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(cargo.to_pylist()), "<u4")


def _find_duplicate_fingerprints(
    router: Router, rows: pa.RecordBatch
) -> Iterator[Columns]:
    doc_ids, starts = unpack_positions(rows)
    fingerprints = _unpack_fingerprints(rows["cargo"])
    is_candidate = pd.Index(fingerprints).duplicated(keep=False) | (
        fingerprints == _DUPLICATE_SENTINEL
    )
    yield router.send_by_document(doc_ids[is_candidate], starts[is_candidate])


def _flatten_spans(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and length of every span in the batch."""
    starts, lengths = (
        column.to_numpy() for column in batch["spans"].flatten().flatten()
    )
    return (
        sizes_to_parent_indices(batch["spans"].value_lengths().fill_null(0).to_numpy()),
        starts,
        lengths,
    )


def _extract_span_text(batch: pa.RecordBatch) -> Columns:
    words, (rows, starts, lengths) = Words.of(batch["text"], VERBATIM), _flatten_spans(
        batch
    )
    span_words = words.strings().take(
        concat_ranges(words.bounds[rows] + starts, lengths)
    )
    texts = pc.binary_join(
        list_array(span_words, lengths), pa.scalar(" ", span_words.type)
    )
    return {
        "doc_id": batch["doc_id"].take(rows),
        "start": starts,
        "length": lengths,
        "text": texts,
    }


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words, (rows, starts, lengths) = Words.of(batch["text"], VERBATIM), _flatten_spans(
        batch
    )
    # Merge overlapping or adjacent spans within each text.
    span_starts = words.bounds[rows] + starts
    max_ends = np.maximum.accumulate(span_starts + lengths)
    run_starts, run_sizes = runs(
        run_start_mask(rows) | (span_starts > np.roll(max_ends, 1))
    )
    rows, span_starts, span_ends = (
        rows[run_starts],
        span_starts[run_starts],
        max_ends[run_starts + run_sizes - 1],
    )

    # Also remove each span's trailing whitespace, and its leading whitespace if the span ends the text.
    is_at_end = span_ends == words.bounds[rows + 1]
    text_starts = words.text_starts[rows]
    prev_word_ends = np.where(
        span_starts > words.bounds[rows], words.ends[span_starts - 1], text_starts
    )
    byte_starts = (
        np.where(is_at_end, prev_word_ends, words.starts[span_starts]) - text_starts
    )
    byte_ends = (
        np.where(
            is_at_end,
            words.text_starts[rows + 1],
            words.starts.take(span_ends, mode="clip"),
        )
        - text_starts
    )
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    for offset, count in zip(*runs(run_start_mask(rows))):
        retained_ranges = zip(
            [0, *byte_ends[offset : offset + count]],
            [*byte_starts[offset : offset + count], None],
        )
        texts[rows[offset]] = b"".join(
            texts[rows[offset]][start:end] for start, end in retained_ranges
        )

    removed_spans = pa.StructArray.from_arrays(
        [span_starts - words.bounds[rows], span_ends - span_starts], ["start", "length"]
    )
    return {
        "text": texts,
        "n_words": words.counts,
        "n_removed": np.bincount(rows, span_ends - span_starts, len(texts)).astype(
            np.int64
        ),
        "removed": list_array(removed_spans, np.bincount(rows, minlength=len(texts))),
    }
