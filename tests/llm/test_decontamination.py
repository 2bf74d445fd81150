import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import without_benchmark_leaks
from kerbside.llm.arrays import mix64
from kerbside.llm.bm25 import B, K1, BlockMaxIndex
from kerbside.llm.decontamination import drop_contaminated, find_leaks
from kerbside.llm.queries import benchmark_leaks
from kerbside.sources.tables import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    make_random_text,
)


def items(spark, rows):
    return create_small_df(spark, rows, "item_id long, question string, answer string")


@pytest.mark.parametrize("threshold", [0.15, 0.4, 1.0])
def test_block_max_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(1)
    texts = [(rng.zipf(1.2, rng.integers(1, 30)) % 400).tolist() for _ in range(150)]
    doc_freq = Counter(word for text in texts for word in set(text))
    queries = [set(rng.zipf(1.2, 60) % 400) & doc_freq.keys() for _ in range(100)] + [
        set(text) for text in texts[:20]
    ]
    mean_length = np.mean(list(map(len, texts)))

    def bm25(query, text):
        length_norm = K1 * (1 - B + B * len(text) / mean_length)
        idf = {
            word: math.log(1 + (150 - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5))
            for word in text
        }
        return sum(
            idf[word] * tf * (K1 + 1) / (tf + length_norm)
            for word, tf in Counter(text).items()
            if word in query
        )

    scores = {
        (q, t): bm25(query, text)
        for q, query in enumerate(queries)
        for t, text in enumerate(texts)
    }
    min_scores = [threshold * bm25(text, text) for text in texts]
    index = BlockMaxIndex(
        mix64(np.array(sum(texts, []), np.uint64)),
        np.array(list(map(len, texts))),
        threshold,
    )
    query_terms = [
        index.terms.find(mix64(np.array(list(query), np.uint64))) for query in queries
    ]
    hits = index.search(
        *np.array(
            sorted((q, term) for q, terms in enumerate(query_terms) for term in terms)
        ).T
    )
    expected = {
        pair: score for pair, score in scores.items() if score >= min_scores[pair[1]]
    }
    assert {(q, t): score for q, t, score in zip(*hits)} == pytest.approx(expected)


@pytest.mark.parametrize("index_bytes", [1 << 20, 8000])
def test_finds_leaks_at_any_position_and_ignores_shared_vocabulary(spark, index_bytes):
    # Synthetic benchmark items.
    rng = random.Random(2)
    item_rows = [
        (item_id, make_random_text(rng, 30), make_random_text(rng, 10))
        for item_id in range(40)
    ]
    item_rows += [
        (40, make_random_text(rng, 400), None),
        (41, "x", "12 34"),
        (42, None, None),
        item_rows[0],
    ]
    item_texts = [f"{question} {answer or ''}" for _, question, answer in item_rows]
    texts = [
        f"{make_random_text(rng, 250_000)} {item_texts[0]}",
        item_texts[1].upper().replace(" ", ",\n"),
        f"{make_random_text(rng, 110)} {replace_random_words(rng, item_texts[2], 2)} {make_random_text(rng, 200)}",
        f"{item_rows[3][1]} {make_random_text(rng, 50)}",
        f"{make_random_text(rng, 33)} {item_texts[40]}",
        " ".join(rng.sample(item_texts[5].split(), 40)),
        f"{make_random_text(rng, 50)} {item_rows[6][2]}",
        *EDGE_CASE_TEXTS,
    ]
    leaks = sorted(
        find_leaks(
            make_documents_df(spark, texts),
            items(spark, item_rows),
            index_bytes=index_bytes,
        ).collect()
    )
    assert [leak[:2] for leak in leaks] == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 40)]
    assert [leaks[i][3:] for i in (1, 3, 4)] == [
        (1, 1, 1, 40),
        (0.75, 1, 0, 30),
        (1, 1, 0, 400),
    ]


def test_flags_long_but_not_short_excerpts_of_long_item(spark):
    rng = random.Random(4)
    item_words = make_random_text(rng, 640).split()
    excerpts = [
        (length, " ".join(item_words[start : start + length]))
        for length in (64, 20)
        for start in range(0, 577, 9)
    ]
    docs = make_documents_df(
        spark,
        [
            (length, f"{make_random_text(rng, 70)} before {text} after")
            for length, text in excerpts
        ],
    )
    leaks_df = find_leaks(
        docs,
        items(spark, [(1, " ".join(item_words[:600]), " ".join(item_words[600:]))]),
    )
    assert_same_rows(
        leaks_df.select("doc_id", "overlap", "longest_run"), [(64, 0.1, 64)] * 65
    )


def test_flags_13_word_excerpts_and_answers_but_not_12_word_excerpts(spark, tmp_path):
    # Synthetic benchmark item.
    rng = random.Random(5)
    item = f"{make_random_text(rng, 46)}? {make_random_text(rng, 13)}"
    excerpts = [
        " ".join(item.split()[start : start + length])
        for length in (13, 12)
        for start in range(47)
    ]
    docs = make_documents_df(
        spark,
        [
            f"{make_random_text(rng, 3 * i)} before {text}"
            for i, text in enumerate(excerpts)
        ],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = create_small_df(
        spark, [(1, item), (2, f"again {item}")], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    report_df = (
        benchmark_leaks(spark, str(tmp_path))
        .where("contaminated")
        .selectExpr("doc_id", "n_items", "bm25 > 0")
    )
    assert_same_rows(report_df, [(doc_id, 2, True) for doc_id in range(47)])
    assert_same_rows(
        without_benchmark_leaks(spark, docs, str(tmp_path)), docs.where("doc_id >= 47")
    )


def test_finds_item_at_every_offset(spark):
    rng = random.Random(3)
    item = make_random_text(rng, 64)
    docs = make_documents_df(
        spark,
        [
            f"{make_random_text(rng, offset)} {item} {make_random_text(rng, offset % 70)}"
            for offset in range(200)
        ],
    )
    assert (
        find_leaks(docs, items(spark, [(None, item, "")]), min_score_share=1.0).count()
        == 200
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    item = "one two three four five six"
    docs = make_documents_df(
        spark, [(1, item), (1, item), (2, "a"), (2, "a"), (3, None), (None, item)]
    )
    docs = docs.withColumn("leaking_id", F.lit(2))
    clean_df = drop_contaminated(
        docs, find_leaks(docs, items(spark, [(1, item, None)]))
    )
    assert_same_rows(clean_df, docs.where("doc_id > 1"))


def test_drop_contaminated_keeps_null_id_rows_when_none_are_contaminated(spark):
    item = "one two three four five six"
    docs = make_documents_df(spark, [(1, item), (None, "a")])
    assert_same_rows(
        drop_contaminated(docs, find_leaks(docs, items(spark, [(1, item, None)]))),
        [(None, "a")],
    )


def test_leak_report_groups_null_ids_together(spark, tmp_path):
    item = "one two three four five six"
    make_documents_df(
        spark, [(None, item), (None, "a"), (1, "a"), (1, None)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    create_small_df(spark, [(None, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    report_df = benchmark_leaks(spark, str(tmp_path)).select(
        "doc_id", "contaminated", "n_items", "overlap"
    )
    assert_same_rows(report_df, [(None, True, 1, 1.0), (1, False, 0, 0.0)])


def test_empty_benchmark_or_corpus_has_no_leaks(spark):
    assert (
        find_leaks(make_documents_df(spark, ["a b c d e"]), items(spark, [])).collect()
        == []
    )
    assert (
        find_leaks(
            make_documents_df(spark, []), items(spark, [(1, "a b c d", "e")])
        ).collect()
        == []
    )
