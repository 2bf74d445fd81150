"""Queries of ``(spark, data_dir)`` that run each corpus operator over a full table with its production settings.

``data_dir`` contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.cluster.scratch import new_scratch_path
from kerbside.llm.corpus import read_corpus_table
from kerbside.llm.decontamination import find_leaks
from kerbside.llm.language_id import LanguageModel, identify_languages
from kerbside.llm.license_scan import scan_licenses
from kerbside.llm.license_templates import COMMON_NAMES
from kerbside.llm.near_duplicates import find_near_duplicate_groups
from kerbside.llm.packing import pack_sequences
from kerbside.llm.substring_dedup import remove_duplicate_substrings
from kerbside.llm.token_files import read_token_files, write_token_files
from kerbside.llm.tokens import Encoder, get_tokenizer_path
from kerbside.llm.toxicity import ToxicityModel, score_toxicity
from kerbside.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from kerbside.llm.vector_search import quantise, top_inner_products
from kerbside.sources.tables import create_small_df

TOXIC_FROM = 0.3
LEAKING_RUN_WORDS = 13

URL_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each benchmark text into question and answer. If it has several sentences, the last is the answer."""
    answer = F.regexp_extract("text", r"(?s)^.*[.?!]\s+(\S.*)", 1)
    question = F.left("text", F.length("text") - F.length(answer))
    items = read_corpus_table(spark, data_dir, "benchmark")
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def packing_encoder() -> Encoder:
    return Encoder(get_tokenizer_path("byte_bpe_50k.json"), end_id=0, by_word=True)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 13-gram from an earlier document, and hash the remaining words."""
    deduplicated = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        min_words=13,
    )
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(0, 5)
    )
    model = LanguageModel.train(docs.where("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    rules = create_small_df(spark, URL_RULES, "action string, host string, path string")
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and token id checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    encoder = Encoder(get_tokenizer_path("word_bpe_49k.json"), end_id=2, by_word=True)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), encoder, output_dir
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of 75% of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = ToxicityModel.train(
        docs, read_corpus_table(spark, data_dir, "labels").where(~_is_in_fold(2, 4))
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_in_fold(2, 4).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard threshold of 0.85, and whether the document is kept."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), threshold=0.85
    )
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th embedding, quantised to steps of 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's placement in 1024-token sequences, with a checksum of its token ids."""
    chunks = pack_sequences(
        read_corpus_table(spark, data_dir, "documents"),
        packing_encoder(),
        sequence_length=1024,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions one of the four common licenses, and all licenses it mentions or quotes."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    common_matches = F.filter(
        "matches", lambda match: match.template < len(COMMON_NAMES)
    )
    return scanned.withColumn("base", common_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.similarity), 0D) AS score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count, and the scores of its highest-overlap item.

    Rows with the same ``doc_id`` are reported as one. Null is treated as its own id, for both documents and items.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    score_columns = ["overlap", "question_overlap", "answer_overlap", "bm25"]
    leaks = find_leaks(
        docs, benchmark_items(spark, data_dir), min_run_words=LEAKING_RUN_WORDS
    )
    leaks = leaks.groupBy(F.col("doc_id").alias("leaking_id"))
    leaks = leaks.agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.max(F.struct(*score_columns)).alias("best"),
    )
    per_document = (
        docs.select("doc_id")
        .distinct()
        .join(leaks, F.expr("doc_id <=> leaking_id"), "left")
    )
    return per_document.selectExpr(
        "doc_id", "best IS NOT NULL AS contaminated", "n_items", "best.*"
    ).fillna(0, ["n_items", *score_columns])
