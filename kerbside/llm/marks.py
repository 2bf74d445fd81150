"""Join documents to sparse annotations while shuffling as little text as possible."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.cluster.scratch import Checkpoint, pin
from kerbside.cluster.skew import broadcast_if_small, broadcast_limit, fits_broadcast

# Size of a Spark bitmap, and of a broadcast row that holds one.
_BITMAP_BITS = 32_768
_BITMAP_ROW_BYTES = _BITMAP_BITS // 8 + 40
# The bitmap filter's false positive rate is about 1 / _BITS_PER_ANNOTATION.
_BITS_PER_ANNOTATION = 32


def join_annotations(
    docs: DataFrame, annotations: Checkpoint, how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join on ``doc_id``. Document columns come first, in their original order.

    Annotations within the broadcast limit are broadcast, avoiding a shuffle. Otherwise, a bitmap of their hashed IDs
    is broadcast as a prefilter, and only documents whose bit is set are shuffled. If even one bit per annotation
    exceeds the limit, all documents are shuffled.
    """
    num_bitmaps = min(
        math.ceil(annotations.rows * _BITS_PER_ANNOTATION / _BITMAP_BITS),
        broadcast_limit(docs) // _BITMAP_ROW_BYTES,
    )
    use_prefilter = (
        not fits_broadcast(docs, annotations.size_bytes)
        and 0 < annotations.rows <= num_bitmaps * _BITMAP_BITS
    )
    candidate_docs, unmatched_docs = (
        split_by_bitmaps(docs, annotations.frame, num_bitmaps)
        if use_prefilter
        else (docs, None)
    )
    joined = candidate_docs.join(
        broadcast_if_small(annotations.frame, annotations.size_bytes), "doc_id", how
    )
    joined = joined.select(*docs.columns, *joined.drop(*docs.columns).columns)
    return (
        joined.unionByName(unmatched_docs, allowMissingColumns=True)
        if use_prefilter and how in ("left", "anti")
        else joined
    )


def split_by_bitmaps(
    docs: DataFrame, annotations: DataFrame, bitmaps: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches and definite non-matches on ``doc_id``, without shuffling them."""
    bit_index = f"pmod(xxhash64(bigint(doc_id)), {bitmaps * _BITMAP_BITS})"
    bitmap_index = F.expr(f"{bit_index} DIV {_BITMAP_BITS}")
    bit_position = f"int({bit_index} % {_BITMAP_BITS})"
    bitmap_table = annotations.groupBy(bitmap_index.alias("bitmap_no")).agg(
        F.expr(f"bitmap_construct_agg({bit_position}) AS bitmap")
    )
    docs_with_bitmap = docs.join(
        F.broadcast(pin(bitmap_table, "marked-ids").frame),
        bitmap_index == F.col("bitmap_no"),
        "left",
    )
    byte_expr = f"int(conv(hex(substring(bitmap, shiftright({bit_position}, 3) + 1, 1)), 16, 10))"
    is_set = F.expr(
        f"doc_id IS NOT NULL AND bit_get({byte_expr}, {bit_position} % 8) <=> 1"
    )
    return docs_with_bitmap.where(is_set).select(*docs.columns), docs_with_bitmap.where(
        ~is_set
    ).select(*docs.columns)
