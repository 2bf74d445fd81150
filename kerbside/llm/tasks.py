"""Helpers for running vectorised functions in Spark tasks, over size-bounded Arrow batches or grouped rows."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.cluster.shipping import ship_package
from kerbside.llm.arrays import run_start_mask, runs

SLICE_BYTES = 1 << 20

Columns = dict[str, object]
Batches = Iterable[pa.RecordBatch]


def _release_unused_memory() -> None:
    """Return freed memory to the OS. Workers outlive their tasks, and allocators would otherwise hold it while idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's non-empty batches. It must yield dicts mapping column names to values."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        _release_unused_memory()

    return df.mapInArrow(process_partition, spark_schema)


def slice_text_batches(
    batches: Batches, size_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``size_bytes`` of ``text``, so task memory does not depend on Spark's batch size.

    Individual texts are never split. Invalid UTF-8 is replaced with U+FFFD.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, num_rows in zip(
            *runs(run_start_mask(np.cumsum(sizes, dtype=np.int64) // size_bytes))
        ):
            yield _replace_invalid_utf8(batch.slice(start, num_rows))


def _replace_invalid_utf8(batch: pa.RecordBatch) -> pa.RecordBatch:
    try:
        batch["text"].validate(full=True)
        return batch
    except pa.ArrowInvalid:
        raw_texts = batch["text"].cast(pa.large_binary()).to_pylist()
        valid_texts = pa.array(
            [text and text.decode(errors="replace") for text in raw_texts],
            batch["text"].type,
        )
        return batch.set_column(
            batch.schema.get_field_index("text"), "text", valid_texts
        )


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to each size-bounded slice of a DataFrame with a ``text`` column."""
    return map_batches(
        df, lambda batches: map(func, slice_text_batches(batches)), schema
    )


def with_computed_columns(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], added_schema: str
) -> DataFrame:
    """Add the columns that ``func`` computes for each slice of texts. It may also overwrite input columns."""
    schema = StructType(df.schema.fields + StructType.fromDDL(added_schema).fields)
    return map_texts(
        df,
        lambda batch: {**dict(zip(batch.schema.names, batch.columns)), **func(batch)},
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by non-null integer ``keys`` and apply ``func`` to each group. The caller must bound the group size.

    Unlike ``applyInArrow``, this does not start an Arrow stream per group, so very small groups are cheap.
    """

    def split_by_key(batches: Batches) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, num_rows in zip(*runs(run_start_mask(*key_columns))):
                yield tuple(column[start] for column in key_columns), batch.slice(
                    start, num_rows
                )

    def process_groups(batches: Batches) -> Iterator[Columns]:
        for _, group in groupby(split_by_key(batches), key=lambda item: item[0]):
            yield from func(pa.concat_batches([batch for _, batch in group]))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), process_groups, schema
    )
