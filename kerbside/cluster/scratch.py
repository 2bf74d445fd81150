"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from kerbside.cluster.storage import join_path, resolve_hadoop_path, write_with_metrics

_step_checkpoint_paths: ContextVar[list[str]] = ContextVar("pins_of_step")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerbside-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory. Cleanup is left to the cluster's retention policy."""
    app_dir = f"kerbside-{spark.sparkContext.applicationId}"
    return join_path(shared_folder(spark), app_dir, f"{prefix}-{uuid.uuid4().hex[:12]}")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Create a reliable checkpoint in shared storage. Unlike ``pin``, this preserves partitioning and row order."""
    spark = frame.sparkSession
    checkpoint_dir = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return frame.checkpoint()


class Checkpoint(NamedTuple):
    """An intermediate result read back from shared storage, with the metrics collected during the write."""

    frame: DataFrame
    rows: int
    size_bytes: int
    measures: dict


def _memory_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL that conservatively estimates a value's size in bytes in a broadcast row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, ArrayType):
        element_size_sql = _memory_size_sql("item", data_type.elementType)
        return f"coalesce(aggregate({value_sql}, 32L, (size, item) -> size + {element_size_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _memory_size_sql(f"{value_sql}.`{f.name}`", f.dataType)
                    for f in data_type
                ),
            ]
        )
    return "8"


def pin(
    frame: DataFrame, prefix: str, codec: str | None = None, **metric_exprs: str
) -> Checkpoint:
    """Materialise a DataFrame as Parquet in shared storage to truncate its lineage and survive executor loss."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, prefix)
    _step_checkpoint_paths.get([]).append(path)
    row_size_sql = " + ".join(
        ["16L", *(_memory_size_sql(f"`{f.name}`", f.dataType) for f in frame.schema)]
    )
    total_size_sql = f"coalesce(sum({row_size_sql}), 0)"
    metrics = write_with_metrics(
        frame, path, codec=codec, rows="count(*)", size=total_size_sql, **metric_exprs
    )
    return Checkpoint(
        spark.read.schema(frame.schema).parquet(path),
        metrics["rows"],
        metrics["size"],
        metrics,
    )


@contextmanager
def releasing_pins(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints that ``pin`` created in the block. Use for steps that write their results."""
    paths = []
    token = _step_checkpoint_paths.set(paths)
    try:
        yield
    finally:
        _step_checkpoint_paths.reset(token)
        for fs, hadoop_path in (resolve_hadoop_path(spark, path) for path in paths):
            fs.delete(hadoop_path, True)
