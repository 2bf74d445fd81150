"""Pack tokenised documents into training sequences with few splits and little padding."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.cluster.ordering import with_global_row_number
from kerbside.cluster.scratch import pin
from kerbside.llm.arrays import binary_array, sizes_to_parent_indices, concat_ranges
from kerbside.llm.corpus import deduplicate_by_id
from kerbside.llm.cutting_stock import Pattern, plan_patterns
from kerbside.llm.tasks import Columns, map_batches, map_texts
from kerbside.llm.tokens import Encoder
from kerbside.llm.words import flatten_texts
from kerbside.sources.tables import create_small_df

_FEWEST_BUCKETS, _LARGEST_BUCKET = 2048, 50_000
_PLACEMENT_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class _SlotRange(NamedTuple):
    """Slots for the chunks of one length with ranks in ``[first_rank, end_rank)``.

    Positions are token offsets into the concatenation of all sequences. Chunks are placed in contiguous runs of
    ``together``, starting at ``position`` and repeating every ``stride`` tokens.
    """

    length: int
    first_rank: int
    end_rank: int
    position: int
    together: int
    stride: int


def pack_sequences(
    docs: DataFrame,
    encoder: Encoder,
    sequence_length: int = 1024,
    max_padding: float = 0.01,
) -> DataFrame:
    """Return one row per packed chunk: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    ``start`` is the chunk's token offset in its document and ``offset`` its token offset in its sequence; ``ids``
    holds little-endian unsigned 32-bit integers. Sequences are numbered from 0, filled contiguously from offset 0,
    and independent of the input partitioning.

    Each document is split into full-length chunks and a remainder. Cutting-stock patterns are planned from the
    histogram of chunk lengths, the only data collected to the driver. Chunks of each length are then ranked, and the
    rank determines the slot. If the padding ratio would exceed ``max_padding``, the least-filled patterns are
    discarded, and their chunks are concatenated and split at sequence boundaries.

    A null or empty text yields only the end-of-text token. Rows with a null ``doc_id`` are dropped, and duplicate ids
    resolve to the maximum text. Other columns are ignored. Empty input returns no rows.
    """
    spark = docs.sparkSession
    encode_and_chunk = partial(
        _encode_and_chunk, spark.sparkContext.broadcast(encoder), sequence_length
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    chunks = pin(
        map_texts(
            deduplicate_by_id(docs.select("doc_id", "text")), encode_and_chunk, schema
        ),
        "pieces",
        codec="zstd",
    ).frame
    histogram = dict(chunks.groupBy("length").count().collect())

    slots = _allocate_slots(
        plan_patterns(histogram, sequence_length),
        histogram,
        sequence_length,
        max_padding,
    )
    slot_table = create_small_df(
        spark, slots, ", ".join(f"{name} long" for name in _SlotRange._fields)
    )
    placements = (
        _rank_by_length(chunks, histogram)
        .join(F.broadcast(slot_table), "length")
        .where("rank >= first_rank AND rank < end_rank")
        .withColumn("nth", F.expr("rank - first_rank"))
        .withColumn(
            "position",
            F.expr("position + nth DIV together * stride + nth % together * length"),
        )
    )
    sequence_chunks = _split_at_sequence_boundaries(
        placements, sequence_length, encoder.dtype.itemsize
    )
    return map_batches(
        sequence_chunks,
        partial(map, partial(_upcast_token_ids, encoder.dtype)),
        _PLACEMENT_SCHEMA,
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its chunks' ``doc_ids``, ``lengths`` and concatenated ``ids``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, X'', (before, piece) -> concat(before, piece)) AS ids",
        )
    )


def _encode_and_chunk(
    encoder: Broadcast, sequence_length: int, batch: pa.RecordBatch
) -> Columns:
    token_ids, token_counts = encoder.value.encode(batch["text"])
    chunk_counts = -(-token_counts // sequence_length)
    doc_indices = sizes_to_parent_indices(chunk_counts)
    starts = concat_ranges(0, chunk_counts) * sequence_length
    lengths = np.minimum(token_counts[doc_indices] - starts, sequence_length)
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": token_counts[doc_indices],
        "ids": binary_array(token_ids, lengths),
    }


def _rank_by_length(chunks: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` in ascending length order. Frequent lengths are salted into buckets to avoid skew."""
    rows_per_bucket = min(
        sum(histogram.values()) // _FEWEST_BUCKETS + 1, _LARGEST_BUCKET
    )
    bucket_counts = [
        (length, -(-count // rows_per_bucket)) for length, count in histogram.items()
    ]
    buckets = F.broadcast(
        create_small_df(chunks.sparkSession, bucket_counts, "length long, buckets long")
    )
    salted = chunks.join(buckets, "length").withColumn(
        "bucket", F.expr("pmod(xxhash64(doc_id, start), buckets)")
    )
    numbered = with_global_row_number(
        salted.drop("buckets"), ["length", "bucket"], ["doc_id", "start"], "rank"
    )
    return numbered.withColumn("rank", F.col("rank") - 1)


def _allocate_slots(
    patterns: list[Pattern],
    histogram: dict[int, int],
    capacity: int,
    max_padding: float,
) -> list[_SlotRange]:
    """Allocate slots by pattern, fullest first. Once the padding budget is exceeded, concatenate without padding."""
    next_rank, total = {}, 0
    for length in sorted(histogram):
        next_rank[length], total = total, total + histogram[length]
    padding_budget = max_padding * sum(
        length * count for length, count in histogram.items()
    )
    slots, position = [], 0
    for pattern in sorted(patterns, key=lambda pattern: -pattern.tokens):
        padding_budget -= (capacity - pattern.tokens) * pattern.repeats
        within_budget = padding_budget >= 0
        pattern_end = position + capacity * pattern.repeats
        for length, chunks_per_sequence in sorted(pattern.pieces.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += chunks_per_sequence * pattern.repeats
            stride = capacity if within_budget else chunks_per_sequence * length
            slots.append(
                _SlotRange(
                    length,
                    first_rank,
                    next_rank[length],
                    position,
                    chunks_per_sequence,
                    stride,
                )
            )
            position += (
                chunks_per_sequence * length * (1 if within_budget else pattern.repeats)
            )
        if within_budget:
            position = pattern_end
    return slots


def _split_at_sequence_boundaries(
    placements: DataFrame, sequence_length: int, bytes_per_id: int
) -> DataFrame:
    return (
        placements.withColumn(
            "head",
            F.expr(f"least(length, {sequence_length} - position % {sequence_length})"),
        )
        .selectExpr("*", "stack(2, 0L, head, head, length - head) AS (skipped, taken)")
        .where("taken > 0")
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            "doc_tokens",
            f"(position + skipped) DIV {sequence_length} AS sequence_id",
            f"(position + skipped) % {sequence_length} AS offset",
            f"substring(ids, int(skipped * {bytes_per_id} + 1), int(taken * {bytes_per_id})) AS ids",
        )
    )


def _upcast_token_ids(dtype: np.dtype, batch: pa.RecordBatch) -> Columns:
    """Upcast ids to 32 bits for output. They are stored and shuffled in the narrowest type that fits the vocabulary."""
    data, offsets = flatten_texts(batch["ids"])
    token_ids = binary_array(
        np.frombuffer(data, dtype).astype("<u4"), np.diff(offsets) // dtype.itemsize
    )
    return {**dict(zip(batch.schema.names, batch.columns)), "ids": token_ids}
