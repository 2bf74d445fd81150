"""Reproducible random splits of rides, and deterministic partitioning of MLlib training data."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.cluster.copies import with_row_hash
from kerbside.cluster.scratch import checkpoint
from kerbside.functions.measures import uniform_hash
from kerbside.schemas import RIDE_KEY
from kerbside.session import with_session_conf

TRAIN, TEST = "train", "test"
WEIGHT_COL = "weight"
ROW_HASH_COL = "row_hash"
SEED = 2013

# Session config key and its default. Sizing by rows rather than cores gives the same model on every cluster.
TRAINING_ROWS_PER_PARTITION = "spark.kerbside.trainingRowsPerPartition"
_DEFAULT_ROWS_PER_PARTITION = 50_000

_AQE_COALESCE_CONF = "spark.sql.adaptive.coalescePartitions.enabled"


def assign_split(
    train_fraction: float = 0.7, seed: int = SEED, key_cols: list[str] = RIDE_KEY
) -> Column:
    """Assign ``train`` or ``test`` by hashing the key (the ride key by default), so duplicates share a split."""
    return F.when(
        uniform_hash(key_cols, f"split {seed}") < train_fraction, TRAIN
    ).otherwise(TEST)


def with_row_split(
    df: DataFrame, train_fraction: float = 0.7, seed: int = SEED
) -> DataFrame:
    """Add ``row_hash`` and ``split``, assigned independently per row so that duplicates do not skew the split ratio."""
    return with_row_hash(df, ROW_HASH_COL).withColumn(
        "split", assign_split(train_fraction, seed, [ROW_HASH_COL])
    )


def with_fold(df: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a zero-based ``fold``, assigned independently per row."""
    fold = (uniform_hash([ROW_HASH_COL], f"fold {seed}") * num_folds).cast("int")
    return with_row_hash(df, ROW_HASH_COL).withColumn("fold", fold).drop(ROW_HASH_COL)


def checkpoint_training_data(df: DataFrame, row_count: int) -> DataFrame:
    """Checkpoint ``row_count`` rows in balanced, sorted partitions, collapsing duplicates into a ``weight``.

    MLlib makes dozens of passes and samples by partition and position. This balances the passes, makes recovery
    from executor loss cheap, and keeps the fitted model independent of input row order and file layout.
    """
    rows_per_partition = int(
        df.sparkSession.conf.get(
            TRAINING_ROWS_PER_PARTITION, str(_DEFAULT_ROWS_PER_PARTITION)
        )
    )
    # The aggregation is the only shuffle, and duplicates are combined map-side. No input is already partitioned by
    # the struct key, so Spark never skips the shuffle.
    conf = {
        "spark.sql.shuffle.partitions": max(
            math.ceil(row_count / rows_per_partition), 1
        ),
        _AQE_COALESCE_CONF: "false",
    }
    deduped = (
        with_session_conf(df, conf).groupBy(F.struct(*df.columns).alias("row")).count()
    )
    return checkpoint(
        deduped.selectExpr("row.*", f"count AS {WEIGHT_COL}").sortWithinPartitions(
            *df.columns
        )
    )
