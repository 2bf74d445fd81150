"""Evaluate the congestion model and ride type clustering on held-out rides."""

import random

import numpy as np
import pytest

from kerbside.functions.clock import DAY, HOUR
from kerbside.models import ride_types
from kerbside.models.splits import TRAINING_ROWS_PER_PARTITION, checkpoint_training_data
from kerbside.plans.samples import sample_predictions
from tests.builders import ride, rides
from tests.comparison import assert_same_rows, collect_tuples

OUT_OF_COHORT_RIDES = [
    ride(rate_code=2),
    ride(average_speed_kmh=70.0),
    ride(dropoff_borough="manhattan"),
]


def make_congested_rides(count, seed):
    """Generate rides that are half as fast on weekdays as at the weekend."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        start = rng.randrange(7 * DAY)
        km = rng.uniform(0.5, 8)
        speed = (12 if DAY <= start < 6 * DAY else 24) * rng.uniform(0.9, 1.1)
        rows.append(
            ride(
                start,
                int(km / speed * HOUR),
                trip_distance_km=km,
                average_speed_kmh=speed,
            )
        )
    return rows


@pytest.mark.parametrize(("count", "tasks"), [(100, 2), (1000, 20)])
def test_training_partition_count_scales_with_row_count(spark, configure, count, tasks):
    configure(TRAINING_ROWS_PER_PARTITION, 50)
    assert (
        checkpoint_training_data(spark.range(count), count).rdd.getNumPartitions()
        == tasks
    )


def test_clusters_are_recovered_and_numbered_by_distance(spark):
    rng = random.Random(3)
    rows = []
    for cluster_id, (mean_km, mean_speed) in enumerate(
        [(0.4, 2), (0.9, 15), (3, 45), (6, 6), (30, 60)]
    ):
        for _ in range(100):
            km = mean_km * rng.uniform(0.9, 1.1)
            speed = mean_speed * rng.uniform(0.9, 1.1)
            rows.append(
                ride(
                    0,
                    int(km / speed * HOUR),
                    rate_code=cluster_id,
                    trip_distance_km=km,
                    average_speed_kmh=speed,
                )
            )
    train_df = rides(
        spark, [*rows[::2], ride(0, 0), ride(trip_distance_km=-1.0)]
    ).where(ride_types.is_moving())
    model = ride_types.RideTypes.learn(train_df)
    assignments_df = (
        rides(spark, rows[1::2]).select("rate_code", model.cluster()).distinct()
    )
    assert_same_rows(
        assignments_df, [(cluster_id, cluster_id) for cluster_id in range(5)]
    )


@pytest.mark.parametrize("count", [0, 20])
def test_identical_rides_form_one_cluster(spark, count):
    rides_df = rides(spark, [ride()] * count)
    assert (
        collect_tuples(rides_df.select(ride_types.RideTypes.learn(rides_df).cluster()))
        == [(0,)] * count
    )


def test_fewer_distinct_rides_than_clusters(spark):
    rides_df = rides(spark, [ride(trip_distance_km=km) for km in (9.0, 1.0, 3.0, 1.0)])
    assert collect_tuples(
        rides_df.select(ride_types.RideTypes.learn(rides_df).cluster())
    ) == [(2,), (0,), (1,), (0,)]
