import random
import re

import numpy as np

from kerbside.cluster.skew import BROADCAST_LIMIT
from kerbside.llm import places, suffix_trees
from kerbside.llm.substring_dedup import remove_duplicate_substrings
from kerbside.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    replace_random_words,
    make_random_text,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_matches_brute_force(result_df, texts: dict[int, str], ngram_size: int):
    seen, rows = set(), collect_by_id(result_df)
    assert rows.keys() == texts.keys()
    for doc_id in sorted(texts):
        words, row = split_words(texts[doc_id]), rows[doc_id]
        ngrams = [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(ngram_size)
        }
        seen.update(ngrams)
        assert split_words(row.text) == [
            word for position, word in enumerate(words) if position not in removed
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert [
            span.start + offset for span in row.removed for offset in range(span.length)
        ] == sorted(removed)


def test_duplicates_repeated_passages_and_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    original = make_random_text(rng, 300)
    passage = make_random_text(rng, 60)
    long_text = make_random_text(rng, 250_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        original,
        original,
        original.upper(),
        long_text,
        long_text[600_000:700_000],
    ]
    texts += [
        replace_random_words(rng, original, rng.randrange(1, 20)).replace(
            " w1", "\n\tw1"
        )
        for _ in range(20)
    ]
    texts += [
        f"{make_random_text(rng, 20)} {' '.join(passage.split()[skip:])} {make_random_text(rng, 5)}"
        for skip in range(0, 60, 4)
    ]
    texts += ["la " * 12, "la " * 13, "la " * 500, f"{make_random_text(rng, 30)} " * 3]
    texts_by_id = dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    assert_matches_brute_force(
        remove_duplicate_substrings(
            make_documents_df(spark, list(texts_by_id.items()))
        ),
        texts_by_id,
        13,
    )


def test_splits_frequent_prefixes_and_handles_skewed_nodes_separately(
    spark, configure, monkeypatch
):
    # Simulate a large corpus: disable broadcasts and route positions to their groups in two hops.
    configure(BROADCAST_LIMIT, 0)
    monkeypatch.setattr(places, "GROUPS_PER_HOP", 2)
    chosen_prefixes = []
    original_choose = suffix_trees._Prefixes.choose
    monkeypatch.setattr(
        suffix_trees._Prefixes,
        "choose",
        lambda *args: chosen_prefixes.append(original_choose(*args))
        or chosen_prefixes[0],
    )
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices("abcdef", [30, 3, 2, 1, 1, 1], k=rng.randrange(80)))
        for _ in range(300)
    ]
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, texts), min_words=6, group_suffixes=500
    )
    assert_matches_brute_force(result_df, dict(enumerate(texts)), 6)
    assert (
        chosen_prefixes[0].has_crowded_nodes and len(chosen_prefixes[0].lengthened) > 6
    )


def test_handles_whitespace_extra_columns_and_duplicate_ids(spark):
    rows = [
        (1, "a b c", 7, "first"),
        (2, " keep\n\nthis a  b\nc and\tthat \n a b c\n", 7, "second"),
        (2, " a", 7, "smaller text"),
        (3, "a b c", None, None),
        (4, None, 7, "no text"),
        (None, "keep this a", 7, "no id"),
    ]
    result_df = remove_duplicate_substrings(
        create_small_df(
            spark, rows, "doc_id long, text string, n_words int, spans string"
        ),
        3,
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "spans",
        "n_words",
        "n_removed",
        "removed",
    ]
    assert {doc_id: row[1:5] for doc_id, row in collect_by_id(result_df).items()} == {
        1: ("a b c", "first", 3, 0),
        2: (" keep\n\nthis and\tthat", "second", 10, 6),
        3: ("", None, 3, 3),
        4: (None, "no text", 0, 0),
    }


def test_no_documents(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []


def test_deepest_nodes_group_identical_suffixes():
    suffixes = [[1, 2, 3], [1, 2, 4], [5, 2, 3], [1, 2, 3], [0, 0, 0], [0, 0, 0]]
    leaves, nodes = suffix_trees.find_deepest_nodes(np.array(suffixes))
    assert sorted(leaves[nodes == node].tolist() for node in set(nodes)) == [
        [0, 3],
        [4, 5],
    ]
