import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbside.llm import vector_search
from kerbside.llm.vector_search import quantise, top_inner_products
from kerbside.sources.tables import create_small_df
from tests.comparison import assert_same_rows


def make_vectors_df(spark, rows):
    return create_small_df(spark, list(rows), "vec_id long, vector array<long>")


def brute_force_top_k(query_ids, vectors: dict[int, list[int]], k: int) -> list[tuple]:
    expected = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), candidate_id)
            for candidate_id, vector in vectors.items()
        ]
        top_k = sorted(entry for entry in scores if entry[1] != query_id)[:k]
        expected += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(top_k, start=1)
        ]
    return [
        (*row, score if -(2**63) <= score < 2**63 else None) for *row, score in expected
    ]


@pytest.mark.parametrize(("largest", "width"), [(1, 3), (100, 70), (300_000_000, 40)])
def test_matches_brute_force_with_ties_and_duplicates(spark, largest, width):
    rng = random.Random(largest)
    vectors = {
        vec_id: [rng.randint(-largest, largest) for _ in range(width)]
        for vec_id in range(-300, 600)
    }
    vectors |= dict.fromkeys(range(-300, 600, 3), vectors[0])
    vectors_df = make_vectors_df(spark, vectors.items())
    result_df = top_inner_products(vectors_df.where("vec_id % 25 = 0"), vectors_df, 5)
    assert_same_rows(result_df, brute_force_top_k(range(-300, 600, 25), vectors, 5))


def test_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_vectors = {1: [1, 2], 2: [-3], 3: [], 4: [0, 5, 9], 7: [2**62]}
    edge_case_rows = [
        (4, [0, 5, 9]),
        (4, [0, 1]),
        (5, None),
        (6, [1, None]),
        (None, [9, 9]),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_vectors.items(), *edge_case_rows]
    ).withColumn("score", F.lit("other"))
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 5),
        brute_force_top_k(valid_vectors, valid_vectors, 5),
    )
    assert top_inner_products(vectors_df, vectors_df.limit(0), 5).collect() == []
    assert (
        top_inner_products(vectors_df.limit(0), vectors_df.limit(0), 5).collect() == []
    )


def test_ranking_is_exact_for_large_magnitude_queries_and_candidates(spark):
    rng = random.Random(2)
    vectors = {
        vec_id: [rng.randint(-256, 256) for _ in range(3)] for vec_id in range(60)
    }
    vectors |= {
        60: [4 * 10**9, 1, 0],
        61: [4 * 10**9, 2, 0],
        62: [4 * 10**9, 3, 0],
        63: [-(2**63)] * 3,
        64: [1, 0, 0],
    }
    vectors_df = make_vectors_df(spark, vectors.items())
    assert sorted(
        map(tuple, top_inner_products(vectors_df, vectors_df, 5).collect())
    ) == brute_force_top_k(vectors, vectors, 5)


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    input_df = create_small_df(
        spark,
        [([0.5, -0.001, math.nan, -math.inf, None, 3e38],)],
        "embedding array<float>",
    )
    assert input_df.select(quantise(F.col("embedding"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_skips_remaining_dimensions_of_pruned_candidates():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-1000, 1000, (500, 64)) // np.repeat([1, 200], [16, 48])
    candidates = vector_search._Vertical.of(np.arange(500), pa.array(vectors.tolist()))
    scores = vectors @ vectors[0]
    threshold = np.sort(scores)[-6]
    # Inflate the later dimensions of prunable candidates so they would rank highest if those values were read.
    candidates.blocks[1:, scores < threshold - 10_000] = 1e6 * candidates.blocks[1:, :1]
    _, matches, _ = vector_search._find_pairs_above_thresholds(
        candidates.take(slice(1)), candidates, np.array([threshold], float)
    )
    assert sorted(matches) == sorted(np.argsort(scores)[-5:])
