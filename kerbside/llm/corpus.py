"""Shared helpers for reading, joining and deduplicating documents, and for avoiding column name collisions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.cluster.scratch import Checkpoint, pin
from kerbside.cluster.skew import broadcast_if_small, join_lookup
from kerbside.cluster.storage import join_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{table_name}.parquet"))


def with_join_hint(checkpoint: Checkpoint) -> DataFrame:
    """Prepare a checkpoint for a broadcast join if its measured size allows, or a shuffle join otherwise."""
    return broadcast_if_small(checkpoint.frame, checkpoint.size_bytes)


def skew_safe_lookup(
    df: DataFrame, lookup: Checkpoint, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key, tolerating skewed join keys in ``df``."""
    return join_lookup(df, lookup.frame, list(join_keys), lookup.size_bytes, how)


def with_canonical_id(df: DataFrame) -> DataFrame:
    """Add ``original``, the smallest ``doc_id`` with the same ``digest``. Null digests never match."""
    id_ranges_df = df.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last_copy")
    )
    duplicate_digests = pin(
        id_ranges_df.where("original < last_copy").drop("last_copy"), "copied"
    )
    return skew_safe_lookup(df, duplicate_digests, "digest", how="left").withColumn(
        "original", F.coalesce("original", "doc_id")
    )


def alias_passthrough_columns(
    df: DataFrame, *used_cols: str
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Rename columns outside ``used_cols`` to placeholders. Also return a function that restores their names.

    A column added to the result in the meantime replaces an input column of the same name.
    """
    aliases = [
        name.lower() if name.lower() in used_cols else f"other_{i}"
        for i, name in enumerate(df.columns)
    ]
    original_names = {
        alias: name
        for alias, name in zip(aliases, df.columns)
        if alias not in used_cols
    }

    def restore_names(result_df: DataFrame) -> DataFrame:
        added_cols = set(result_df.columns) - set(original_names)
        result_df = result_df.drop(
            *(
                alias
                for alias, name in original_names.items()
                if name.lower() in added_cols
            )
        )
        return result_df.toDF(
            *(original_names.get(name, name) for name in result_df.columns)
        )

    return df.toDF(*aliases), restore_names


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Cast ``id_col`` to long, drop null ids, and keep the row with the greatest ``order_col`` for each id.

    Only the ids are shuffled to detect duplicates, so a table without duplicates never shuffles its other columns.
    """
    df = df.withColumn(id_col, F.col(id_col).cast("long")).where(
        F.col(id_col).isNotNull()
    )
    duplicate_ids = pin(
        df.groupBy(id_col).count().where("count > 1").select(id_col), "repeated-ids"
    )
    if not duplicate_ids.rows:
        return df
    row = F.struct(*df.columns)
    max_row = F.max_by(row, F.struct(order_col, F.to_json(row))).alias("row")
    deduped_df = (
        df.join(with_join_hint(duplicate_ids), id_col, "semi")
        .groupBy(id_col)
        .agg(max_row)
        .select("row.*")
    )
    return (
        df.join(with_join_hint(duplicate_ids), id_col, "anti")
        .select(*df.columns)
        .unionByName(deduped_df)
    )
