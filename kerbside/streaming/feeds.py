"""Streaming file sources and the shared launcher for all streaming queries.

No query sets a watermark, because rows can arrive months late and none may be dropped. Spark's state store therefore
holds only state bounded by the number of calendar periods; state that grows with ride volume goes in partitioned tables.

On restart, Spark replays the interrupted micro-batch with the same batch ID, and table writes are idempotent per
batch ID. A query's checkpoint is stored next to its table, and the two must be kept or deleted together.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kerbside.cluster.scratch import releasing_pins


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they are moved into ``source_dir``."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(source_dir)


def start(
    stream: DataFrame,
    table_path: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, such as "1 minute". If unset, process available files and stop."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with releasing_pins(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch_with_cleanup)
        .option("checkpointLocation", checkpoint_path(table_path))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def checkpoint_path(table_path: str) -> str:
    return f"{table_path}.checkpoint"
