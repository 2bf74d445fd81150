import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa

from kerbside.cluster.skew import BROADCAST_LIMIT
from kerbside.llm.confirmation import CandidateVerifier
from kerbside.llm.lsh_forest import LSHForest
from kerbside.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from kerbside.llm.shingles import minhash_signatures, build_shingle_sets
from kerbside.sources.tables import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    make_random_text,
)


def brute_force_clusters(texts: list[str], threshold: str) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            - {()}
        )
    roots = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= Fraction(threshold) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root) for doc_id, root in enumerate(roots)
    ]


def make_signatures_df(spark, forest: LSHForest, texts: list[str]):
    signatures = minhash_signatures(
        *build_shingle_sets(pa.array(texts), 5), forest.signature_length
    )
    return create_small_df(
        spark, list(enumerate(map(bytes, signatures))), "doc_id long, signature binary"
    )


def test_clusters_chains_duplicates_borderline_pairs_and_edge_cases(spark):
    rng = random.Random(1)
    chain = [make_random_text(rng, 200)]
    long_text = make_random_text(rng, 60_000)
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *[make_random_text(rng, 50)] * 30,
        long_text,
        replace_random_words(rng, long_text, 100),
    ]
    texts += ["a b c", "A\tB  C", "a b c d", "É b", "é b", "la " * 5, "la " * 50]
    # Each pair shares 85 or 84 of its 100 shingles, so its Jaccard similarity is at or just below the threshold.
    for prefix_length in (89, 88) * 10:
        full_text = make_random_text(rng, 104)
        texts += [full_text, " ".join(full_text.split()[:prefix_length])]
    rng.shuffle(texts)
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, texts), 0.85),
        brute_force_clusters(texts, "0.85"),
    )


def test_candidate_groups_exceeding_block_size_match_brute_force(spark, configure):
    configure(BROADCAST_LIMIT, 20_000)
    rng = random.Random(2)
    original = make_random_text(rng, 150)
    texts = [
        replace_random_words(rng, original, rng.randrange(1, 5)) for _ in range(150)
    ]
    texts += [replace_random_words(rng, text, 1) for text in texts[:40]] + [
        replace_random_words(rng, make_random_text(random.Random(3), 90), 1)
        for _ in "ab"
    ]
    rng.shuffle(texts)
    expected = brute_force_clusters(texts, "0.8")
    assert 10 < len({root for _, _, root in expected}) < 120
    assert_same_rows(
        find_near_duplicate_groups(
            make_documents_df(spark, texts), 0.8, block_documents=16
        ),
        expected,
    )


def test_candidate_group_with_multiple_clusters_needs_few_comparisons(
    spark, monkeypatch
):
    rng = random.Random(4)
    compared_row_counts = []
    original_compare = CandidateVerifier._compare
    monkeypatch.setattr(
        CandidateVerifier,
        "_compare",
        lambda *args: compared_row_counts.append(args[2].count())
        or original_compare(*args),
    )
    template = make_random_text(rng, 160)
    variants = [f"{template} {make_random_text(rng, 22)}" for _ in range(103)]
    texts = [
        replace_random_words(rng, text, 1)
        for text in variants[:3] * 150 + variants[3:] * 2
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), 0.85, block_documents=24
    )
    assert_same_rows(groups_df, brute_force_clusters(texts, "0.85"))
    all_block_pairs_row_count = len(texts) ** 2 / 24
    assert (
        len(compared_row_counts) > 2
        and sum(compared_row_counts) < all_block_pairs_row_count / 4
    )


def test_finds_near_duplicates_among_dissimilar_documents_sharing_a_passage(spark):
    rng, forest = random.Random(5), LSHForest(0.85)
    passage = make_random_text(rng, 204)
    first, last = (
        f"{passage} {make_random_text(random.Random(seed), 15)}" for seed in (36, 37)
    )
    texts = [
        first,
        *(f"{passage} {make_random_text(rng, 150)}" for _ in range(30_000)),
        last,
    ]
    # Keep only the pair and its neighbours in each tree so that the brute-force reference stays fast enough.
    paths = np.tile(
        minhash_signatures(
            *build_shingle_sets(pa.array(texts), 5), forest.signature_length
        ),
        2,
    )
    neighbour_ids = set()
    for start in range(0, forest.signature_length, forest.min_depth):
        order = np.lexsort(paths[:, start : start + forest.max_depth].T[::-1])
        is_pair = np.isin(order, [0, len(texts) - 1])
        neighbour_ids.update(
            order[np.convolve(is_pair, np.ones(2 * forest.region_size + 1), "same") > 0]
        )
    texts = [texts[doc_id] for doc_id in sorted(neighbour_ids)]
    expected = brute_force_clusters(texts, "0.85")
    assert [(doc_id, root) for doc_id, _, root in expected if doc_id != root] == [
        (len(texts) - 1, 0)
    ]
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, texts), 0.85), expected
    )


def test_forest_finds_borderline_pairs_and_bounds_candidates_in_large_cluster(spark):
    rng, forest = random.Random(3), LSHForest(0.85)
    full_texts = [make_random_text(rng, 104) for _ in range(1000)]
    original = make_random_text(rng, 400)
    near_duplicates = [replace_random_words(rng, original, 1) for _ in range(1000)]
    texts = [
        *full_texts,
        *(" ".join(full_text.split()[:89]) for full_text in full_texts),
        *near_duplicates,
    ]
    pairs = set(
        map(
            tuple, forest.candidates(make_signatures_df(spark, forest, texts)).collect()
        )
    )
    assert {pair for pair in pairs if pair[0] < 2000} == {
        (doc_id, doc_id + 1000) for doc_id in range(1000)
    }
    assert len(pairs) < 1000 * forest.trees * forest.region_size


def test_drop_near_duplicates_keeps_passthrough_columns_and_one_row_per_id(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, "A B", "y"),
        (3, None, None),
        (4, None, "z"),
        (None, "c", "no id"),
    ]
    docs = create_small_df(spark, rows, "doc_id long, text string, component_id string")
    assert_same_rows(
        drop_near_duplicates(docs, find_near_duplicate_groups(docs)),
        [rows[0], rows[3], rows[4]],
    )


def test_empty_corpus_has_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_large_cluster_is_connected_by_about_one_candidate_pair_per_document(spark):
    rng, forest = random.Random(6), LSHForest(0.8)
    original = make_random_text(rng, 120)
    pairs = forest.candidates(
        make_signatures_df(
            spark, forest, [replace_random_words(rng, original, 1) for _ in range(2000)]
        )
    ).collect()
    assert len(pairs) < 1.25 * 2000
    visited = {0}
    while (
        frontier := {
            doc_id for pair in pairs if visited.intersection(pair) for doc_id in pair
        }
        - visited
    ):
        visited |= frontier
    assert visited == set(range(2000))
