"""Skew-aware joins for tables dominated by one key, such as a garage's shared licence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Session config keys and their defaults.
BROADCAST_LIMIT = "spark.kerbside.broadcastLimitBytes"
HEAVY_KEY_ROWS = "spark.kerbside.heavyKeyRows"
_DEFAULTS = {BROADCAST_LIMIT: 128 * 1024 * 1024, HEAVY_KEY_ROWS: 5000}

_BYTES_PER_HASH = 64


def _get_int_conf(df: DataFrame, key: str) -> int:
    return int(df.sparkSession.conf.get(key, str(_DEFAULTS[key])))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _heavy_key_divisor(df: DataFrame) -> int:
    """Return the row count divisor that gives the skew threshold: half an average shuffle partition."""
    return 2 * get_shuffle_partitions(df)


def broadcast_limit(df: DataFrame) -> int:
    return _get_int_conf(df, BROADCAST_LIMIT)


def fits_broadcast(df: DataFrame, size_bytes: int) -> bool:
    return size_bytes <= broadcast_limit(df)


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``size_bytes`` is within the limit, or a sort-merge join otherwise."""
    return F.broadcast(df) if fits_broadcast(df, size_bytes) else df.hint("merge")


def is_heavy(df: DataFrame, group_rows: int, total_rows: int) -> bool:
    return group_rows > max(
        _get_int_conf(df, HEAVY_KEY_ROWS), total_rows / _heavy_key_divisor(df)
    )


def find_heavy_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys that are too frequent for one task, each with its salt bucket count (``parts``).

    By definition there are fewer than two per shuffle partition, so they are safe to collect or broadcast.
    """
    counts = df.groupBy(*keys).count()
    rows_per_bucket = counts.agg(F.sum("count") / _heavy_key_divisor(df)).scalar()
    skewed_keys = counts.where(
        F.col("count")
        > F.greatest(rows_per_bucket, F.lit(_get_int_conf(df, HEAVY_KEY_ROWS)))
    )
    return skewed_keys.select(
        *keys, F.ceil(F.col("count") / rows_per_bucket).cast("int").alias("parts")
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    lookup_bytes: int,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join to a lookup table with few rows per key and a size of at most ``lookup_bytes``.

    A small lookup is broadcast. A large one uses a salted join: fact rows for each skewed key, including null, are
    split across salt buckets, and the key's lookup rows are replicated to every bucket.
    """
    if fits_broadcast(lookup, lookup_bytes) or facts.isStreaming:
        return facts.join(broadcast_if_small(lookup, lookup_bytes), keys, how)
    skewed_keys = F.broadcast(
        find_heavy_keys(facts.select(F.xxhash64(*keys).alias("key_hash")), ["key_hash"])
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined = df.join(skewed_keys, F.xxhash64(*keys) == F.col("key_hash"), "left")
        return joined.withColumn("salt", F.expr(salt_sql)).drop("key_hash", "parts")

    salted_facts = add_salt(facts, "spark_partition_id() % coalesce(parts, 1)")
    salted_lookup = add_salt(lookup, "explode(sequence(0, coalesce(parts, 1) - 1))")
    return salted_facts.join(salted_lookup.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def split_by_keys(
    stored: DataFrame, batch: DataFrame, keys: list[str], batch_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``stored`` into rows that may match a key in ``batch`` and rows that cannot, without a shuffle.

    If the batch's key hashes exceed the broadcast limit, all stored rows are returned as possible matches; a batch
    that large justifies shuffling them.
    """
    if not fits_broadcast(stored, batch_rows * _BYTES_PER_HASH):
        return stored, stored.limit(0)
    hashes = F.broadcast(batch.select(F.xxhash64(*keys).alias("key_hash")))
    same_hash = F.xxhash64(*keys) == F.col("key_hash")
    return stored.join(hashes, same_hash, "semi"), stored.join(
        hashes, same_hash, "anti"
    )


def can_prune_by_keys(batch: DataFrame, batch_rows: int) -> bool:
    """Return whether the batch is small enough for ``narrow_to_keys`` to prune stored rows."""
    return fits_broadcast(batch, batch_rows * _BYTES_PER_HASH)


def narrow_to_keys(
    stored: DataFrame, batch: DataFrame, keys: list[str], batch_rows: int
) -> DataFrame:
    """Prune ``stored`` to a superset of the rows that match a key in ``batch``."""
    return split_by_keys(stored, batch, keys, batch_rows)[0]
