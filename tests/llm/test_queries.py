"""Validate corpus queries on full tables against reference SQL, held-out labels or tokenizer output."""

import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from kerbside.cluster.skew import BROADCAST_LIMIT
from kerbside.llm import queries, queries_sql
from kerbside.llm.tokens import get_tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.corpora import collect_by_id


@pytest.fixture(scope="module")
def sql(data_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "labels", "benchmark", "pages", "embeddings"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        yield connection.sql


def encode_documents(sql, tokenizer_name: str, eos_id: int) -> dict[int, np.ndarray]:
    doc_ids, texts = zip(
        *sql(
            "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"
        ).fetchall()
    )
    encodings = Tokenizer.from_file(
        get_tokenizer_path(tokenizer_name)
    ).encode_batch_fast(texts, add_special_tokens=False)
    return {
        doc_id: np.array([*encoding.ids, eos_id], "<u4")
        for doc_id, encoding in zip(doc_ids, encodings)
    }


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("repeated_passages", "REPEATED_PASSAGES"),
        ("url_verdicts", "URL_VERDICTS"),
        ("near_duplicates", "NEAR_DUPLICATES"),
        ("nearest_embeddings", "NEAREST_EMBEDDINGS"),
        ("license_mentions", "COMMON_LICENSE_MENTIONS"),
    ],
)
def test_query_matches_sql(spark, data_dir, sql, name, statement):
    expected = sql(getattr(queries_sql, statement))
    assert_same_rows(
        getattr(queries, name)(spark, data_dir).select(expected.columns),
        expected.fetchall(),
    )


def test_repeated_passages_with_spans_over_broadcast_limit(
    spark, data_dir, sql, configure
):
    configure(BROADCAST_LIMIT, 5000)
    result_df = queries.repeated_passages(spark, data_dir)
    assert any("marked-ids" in file for file in result_df.inputFiles())
    assert_same_rows(result_df, sql(queries_sql.REPEATED_PASSAGES).fetchall())


def test_near_duplicates_with_low_broadcast_limit(spark, data_dir, sql, configure):
    configure(BROADCAST_LIMIT, 4200)
    assert_same_rows(
        queries.near_duplicates(spark, data_dir),
        sql(queries_sql.NEAR_DUPLICATES).fetchall(),
    )


def test_language_accuracy_on_held_out_documents(spark, data_dir, sql):
    rows = collect_by_id(queries.document_languages(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows.items()
    )
    labels = sql(
        "SELECT doc_id, lang FROM documents WHERE lang IS NOT NULL AND text IS NOT NULL"
    ).fetchall()
    assert (
        np.mean(
            [
                rows[doc_id].lang_pred == lang
                for doc_id, lang in labels
                if rows[doc_id].held_out
            ]
        )
        > 0.95
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_dir, sql):
    rows = collect_by_id(queries.toxicity_scores(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in rows.items()
    )
    labels = sql("SELECT doc_id, toxic FROM labels WHERE toxic IS NOT NULL").fetchall()
    toxic, predicted = np.array(
        [
            (toxic, rows[doc_id].predicted)
            for doc_id, toxic in labels
            if rows[doc_id].held_out
        ]
    ).T
    assert toxic @ predicted >= max(0.6 * toxic.sum(), 0.9 * predicted.sum())


def test_token_file_index_matches_tokenizer(spark, data_dir, sql):
    token_ids = encode_documents(sql, "word_bpe_49k.json", 2)
    token_counts = list(map(len, token_ids.values()))
    expected = zip(
        token_ids,
        accumulate(token_counts, initial=0),
        token_counts,
        map(zlib.crc32, token_ids.values()),
    )
    assert_same_rows(queries.token_file_index(spark, data_dir), expected)


def test_packed_pieces_match_tokenizer(spark, data_dir, sql):
    token_ids = encode_documents(sql, "byte_bpe_50k.json", 0)
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert all(
        zlib.crc32(token_ids[p.doc_id][p.start : p.start + p.length]) == p.ids_crc32
        for p in pieces
    )
    total_tokens = sum(map(len, token_ids.values()))
    assert (
        sum(piece.length for piece in pieces)
        == total_tokens
        > 0.99 * 1024 * len({piece.sequence_id for piece in pieces})
    )


def test_detects_verbatim_benchmark_leaks_with_few_extra_matches(spark, data_dir, sql):
    flagged_ids = {
        doc_id
        for doc_id, row in collect_by_id(
            queries.benchmark_leaks(spark, data_dir)
        ).items()
        if row.contaminated
    }
    verbatim_ids = sql(
        "SELECT list(DISTINCT doc_id) FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    verbatim_ids = set(verbatim_ids.fetchall()[0][0])
    assert verbatim_ids <= flagged_ids and len(flagged_ids) <= 1.2 * len(verbatim_ids)
