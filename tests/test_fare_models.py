"""Tests for train/test splits, fare models, their persisted outputs and anomaly (oddness) scoring."""

import random

import numpy as np
import pytest
from kerbside.models.oddness import OddnessModel
from kerbside.models.splits import assign_split, with_row_split
from kerbside.plans.samples import sample_predictions
from kerbside.schemas import RIDE_KEY
from tests.builders import at, ride, rides
from tests.comparison import collect_tuples


def make_metered_rides(count, seed, noise=0.0, **overrides):
    """Generate rides priced at $2.50 plus $0.005 per second and $1.20 per kilometre."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        km = rng.lognormvariate(1, 0.5)
        seconds = int(km * rng.uniform(120, 300))
        fare = 2.5 + 0.005 * seconds + 1.2 * km + rng.gauss(0, noise)
        measures = {
            "trip_distance_km": km,
            "great_circle_distance_km": km * rng.uniform(0.7, 0.9),
            "average_speed_kmh": km / seconds * 3600,
            "fare_amount": fare,
            "total_amount": fare + 2.5,
        }
        rows.append(ride(60 * i, seconds, **(measures | overrides)))
    return rows


def test_split_uses_ride_key_and_is_independent_of_partitioning(spark):
    rows = make_metered_rides(2000, seed=1)
    keys_df = rides(spark, rows + [row | {"fare_amount": 1.0} for row in rows]).select(
        RIDE_KEY
    )
    assignments = set(collect_tuples(keys_df.withColumn("split", assign_split())))
    assert assignments == set(
        collect_tuples(keys_df.repartition(5).withColumn("split", assign_split()))
    )
    assert len(assignments) == 2000
    assert sum(
        assignment[-1] == "train" for assignment in assignments
    ) == pytest.approx(1400, abs=70)


def test_row_split_distinguishes_duplicates_and_is_independent_of_partitioning(spark):
    input_df = spark.range(75_000).selectExpr("IF(id % 3 = 0, NULL, id) AS value")
    split_df = with_row_split(input_df)
    assert sorted(collect_tuples(split_df), key=repr) == sorted(
        collect_tuples(with_row_split(input_df.repartition(5))), key=repr
    )
    assert split_df.select("row_hash").distinct().count() == split_df.count() == 75_000
    assert split_df.where("value IS NULL AND split = 'train'").count() == pytest.approx(
        0.7 * 25_000, rel=0.02
    )


def test_held_out_anomalies_rank_near_top_with_correct_feature_attribution(spark):
    anomalies = {
        "fare_against_tariff": {"fare_amount": 60.0, "total_amount": 62.5},
        "detour": {"great_circle_distance_km": 0.05},
        "clock_against_meter": {"dropoff_datetime": at(-3000)},
        "tip": {"tip_amount": 90.0, "total_amount": 100.5},
        "total_against_items": {"total_amount": 19.0},
        "speed": {"average_speed_kmh": 1.5},
        "passengers": {"passenger_count": 208},
    }
    model = OddnessModel.learn(
        rides(spark, make_metered_rides(3000, seed=7, noise=0.3))
    )
    held_out = make_metered_rides(500, seed=8, noise=0.3) + [
        ride(medallion=name, **overrides) for name, overrides in anomalies.items()
    ]
    ranked = (
        model.score(rides(spark, held_out))
        .orderBy("oddness", ascending=False)
        .collect()
    )
    assert len(ranked) == len(held_out) and all(
        0 <= row.oddness < np.inf for row in ranked
    )
    assert {
        row.medallion for row in ranked[:10] if row.medallion == row.oddest_trait
    } == anomalies.keys()
