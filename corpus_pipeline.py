"""Turn raw documents into packed training sequences in five stages, persisting each before the next starts.

Toxicity filtering runs first so that a toxic document is never kept as the representative of a near-duplicate group.
Near-duplicate removal precedes substring deduplication, which would leave fragments that are no longer similar.
"""

import argparse
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.cluster.scratch import releasing_pins, new_scratch_path
from kerbside.cluster.storage import exists, finished_at, join_path, write_parquet
from kerbside.llm.corpus import read_corpus_table, alias_passthrough_columns
from kerbside.llm.decontamination import drop_contaminated, find_leaks
from kerbside.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from kerbside.llm.packing import pack_sequences
from kerbside.llm.queries import (
    LEAKING_RUN_WORDS,
    TOXIC_FROM,
    benchmark_items,
    packing_encoder,
)
from kerbside.llm.substring_dedup import remove_duplicate_substrings
from kerbside.llm.toxicity import ToxicityModel, drop_toxic
from kerbside.session import build_session


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    model = ToxicityModel.train(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_toxic(docs, model, TOXIC_FROM)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group, one row per ID. All texts without words are kept."""
    return drop_near_duplicates(
        docs, find_near_duplicate_groups(docs, threshold=0.8, shingle_words=5)
    )


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings found in an earlier document and update ``n_chars``. Drop documents that lose every word."""
    docs, restore_columns = alias_passthrough_columns(docs, "doc_id", "text", "n_chars")
    deduped = remove_duplicate_substrings(docs, min_words=13).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        deduped = deduped.withColumn(
            "n_chars", F.expr("IF(n_removed > 0, length(text), n_chars)")
        )
    return restore_columns(deduped.select(*docs.columns))


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain or quote a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    leaks = find_leaks(
        docs, benchmark_items(spark, sf_dir), min_run_words=LEAKING_RUN_WORDS
    )
    return drop_contaminated(docs, leaks)


def as_packed_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack into sequences of 1024 token IDs. A null or empty text yields only the end token."""
    return pack_sequences(docs, packing_encoder(), sequence_length=1024)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_dedup", without_near_copies),
    ("substring_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_leaks),
    ("packing", as_packed_pieces),
]


def _resolve_stage_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the stage's committed output path, or the first unused path if no attempt has committed."""
    paths = (
        join_path(folder, f"{name}-retry{attempt}" if attempt else name)
        for attempt in count()
    )
    return next(
        path
        for path in paths
        if not exists(spark, path) or finished_at(spark, path) is not None
    )


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed output.

    Each stage writes a Parquet table under ``folder``, which defaults to a new shared scratch directory. Passing the
    directory of an interrupted run resumes after its last committed stage. Existing output is never overwritten: if
    a stage's path holds an uncommitted table, the stage writes to ``<name>-retry1``, and so on.
    """
    folder = folder or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = _resolve_stage_path(spark, folder, name)
        if finished_at(spark, path) is None:
            with releasing_pins(spark):
                write_parquet(stage(spark, docs, sf_dir), path, mode="errorifexists")
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="folder for the stages' results; give it again to resume a stopped run",
    )
    args = parser.parse_args()
    run(build_session("kerbside-corpus"), args.tables, args.output)


if __name__ == "__main__":
    main()
