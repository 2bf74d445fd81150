"""Row hashing for heavily duplicated data, and salted joins for skewed many-to-many keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.cluster.scratch import Checkpoint, pin
from kerbside.cluster.skew import broadcast_if_small, get_shuffle_partitions

COPIES_PER_CHUNK = 10_000

_ROWS_PER_SALT_BUCKET = 64
_SAMPLE_FRACTION = 1 / 8
_SALT_BUCKETS_PER_PARTITION = 16


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times, numbered by ``copy``. Large counts are chunked across tasks."""
    is_large = F.col(count_col) > COPIES_PER_CHUNK
    chunked = df.where(is_large).selectExpr(
        "*", f"explode(sequence(1L, {count_col}, {COPIES_PER_CHUNK})) AS chunk"
    )
    return (
        df.where(~is_large)
        .selectExpr("*", "1L AS chunk")
        .union(chunked.repartition(get_shuffle_partitions(df), *chunked.columns))
        .selectExpr(
            "*",
            f"explode(sequence(chunk, least(chunk + {COPIES_PER_CHUNK - 1}, {count_col}))) AS copy",
        )
        .drop(count_col, "chunk")
    )


def with_row_hash(df: DataFrame, output_col: str) -> DataFrame:
    """Add a hash of each row's values and duplicate index, so that exact duplicates get different hashes.

    The hash is deterministic across partitionings and task retries. Duplicates are counted with a partial
    aggregation, so they are never all shuffled to one task.
    """
    numbered = replicate_rows(
        df.groupBy(*df.columns).agg(F.count("*").alias("copies")), "copies"
    )
    return numbered.select(*df.columns, F.xxhash64(*numbered.columns).alias(output_col))


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Return the sample that ``estimate_skewed_keys`` uses to detect skew."""
    return df.sample(_SAMPLE_FRACTION, seed=0)


def estimate_skewed_keys(
    df: DataFrame, keys: list[str], is_sample: bool = False
) -> Checkpoint:
    """Return ``key_hash`` and the salt bucket count (``parts``) for keys with more than a few dozen rows.

    Counts are estimated from a sample, which affects only how a join is distributed, never its result. If ``df`` is
    expensive to compute, apply ``sample_for_skew`` to its input and set ``is_sample``.
    """
    sampled = (df if is_sample else sample_for_skew(df)).dropna(subset=keys)
    counts = sampled.groupBy(F.xxhash64(*keys).alias("key_hash")).count()
    buckets = F.ceil(F.col("count") / (_SAMPLE_FRACTION * _ROWS_PER_SALT_BUCKET))
    max_buckets = F.lit(_SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df))
    return pin(
        counts.where(buckets > 1).select(
            "key_hash", F.least(buckets, max_buckets).alias("parts")
        ),
        "crowded-keys",
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: list[str], skewed: Checkpoint | None = None
) -> DataFrame:
    """Inner join with salting to distribute skewed many-to-many keys across tasks.

    Adaptive query execution (AQE) detects skew by input size, so a key with a few thousand rows per side produces its
    millions of pairs in one task. For the right side's ``skewed`` keys, right rows are hashed into salt buckets and
    left rows are replicated to every bucket. Falls back to a plain join if no keys are skewed.
    """
    skewed = skewed or estimate_skewed_keys(right, keys)
    if not skewed.rows:
        return left.join(right, keys)
    skewed_df = broadcast_if_small(skewed.frame, skewed.size_bytes)
    same_hash = F.xxhash64(*keys) == F.col("key_hash")
    unsalted = left.join(skewed_df, same_hash, "anti").join(
        right.join(skewed_df, same_hash, "anti"), keys
    )

    def salt_and_repartition(df: DataFrame, salt_sql: str) -> DataFrame:
        # An explicit partition count prevents AQE from coalescing these small partitions.
        salted = df.withColumn("part", F.expr(salt_sql)).drop(
            "key_hash", "parts", "row_hash"
        )
        return salted.repartition(get_shuffle_partitions(left), *keys, "part")

    salted_left = salt_and_repartition(
        left.join(skewed_df, same_hash), "explode(sequence(0L, parts - 1))"
    )
    salted_right = salt_and_repartition(
        with_row_hash(right.join(skewed_df, same_hash), "row_hash"),
        "pmod(row_hash, parts)",
    )
    return unsalted.unionByName(
        salted_left.join(salted_right.hint("merge"), [*keys, "part"]).drop("part")
    )
