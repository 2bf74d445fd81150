"""Tests for grouped statistics, quantiles, rankings, trends and sketches."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np

from kerbside.functions.clock import DAY
from kerbside.operators import rankings, sketches, statistics, trends
from kerbside.operators.quantiles import exact_quantiles
from kerbside.sources.tables import create_small_df
from tests.builders import make_dirty_rides, ride, rides
from tests.comparison import assert_same_rows, collect_tuples


def test_bins_skip_null_keys_and_means_skip_null_values(spark):
    rows = [
        ride(taxi_revenue=5.0, tip_amount=None),
        ride(taxi_revenue=9.99, tip_amount=3.0),
        ride(taxi_revenue=-0.01, tip_amount=None),
        ride(taxi_revenue=None),
    ]
    stats_df = statistics.compute_ride_stats(rides(spark, rows), "revenue_bin")
    assert_same_rows(
        stats_df.select("revenue_bin", "count", "avg_tip_amount"),
        [(1, 2, 3.0), (-1, 1, None)],
    )


def test_roll_up_matches_direct_aggregation(spark):
    rides_df = rides(spark, make_dirty_rides(200, seed=2))
    pre_aggregated_df = statistics.pre_aggregate_rides(
        rides_df, ["hour", "revenue_bin", "pickup_borough"]
    )
    assert_same_rows(
        statistics.roll_up(pre_aggregated_df, "hour"),
        statistics.compute_ride_stats(rides_df, "hour"),
    )


def test_efficiency_is_null_without_revenue_or_time(spark):
    rows = [
        ride(seconds=0, hack_license="still"),
        ride(hack_license="unknown", taxi_revenue=None),
    ]
    totals_df = statistics.compute_driver_totals(rides(spark, rows)).select(
        "hack_license", *rankings.EFFICIENCY_METRICS
    )
    assert_same_rows(totals_df, [("still", None, 4.0), ("unknown", None, None)])


def test_leaderboards_break_near_ties_by_name_and_skip_nulls(spark):
    rows = [("b", 0.1 + 0.2), ("B", 0.3), ("c", None), ("d", 0.2), ("e", 0.1)]
    totals_df = create_small_df(spark, rows, "name string, m double")
    leaderboard_df = rankings.build_leaderboards(totals_df, "name", ["m"], size=3)
    assert_same_rows(
        leaderboard_df.select("rank", "name"), [(1, "B"), (2, "b"), (3, "d")]
    )


def test_exact_quantiles(spark):
    rng = random.Random(3)
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "signs": [
            rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-9, 9) for _ in range(500)
        ],
        "narrow": [1 + rng.random() * 1e-6 for _ in range(301)],
        "ties": [float(rng.randrange(3)) for _ in range(100)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    probabilities = {"least": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "most": 1.0}
    assert_same_rows(
        exact_quantiles(
            create_small_df(spark, rows, "name string, value double"),
            ["name"],
            probabilities,
        ),
        [
            (name, *np.quantile(values, list(probabilities.values())).tolist())
            for name, values in groups.items()
        ],
        tolerance=1e-13,
    )


def test_tip_rates_normalize_payment_types(spark):
    tips = [
        ("CRD", 1.0),
        (" crd", 1.0),
        ("Crd ", 2.0),
        ("CRD", 4.0),
        ("CRD", None),
        (" ", 0.0),
        (None, 0.0),
    ]
    rides_df = rides(
        spark,
        [ride(payment_type=payment_type, tip_amount=tip) for payment_type, tip in tips],
    )
    assert_same_rows(
        statistics.compute_tip_rates(rides_df),
        [("CRD", 0, 4, 4, 20.0, 1.5), ("UNKNOWN", 0, 2, 0, 0.0, 0.0)],
    )


def test_median_tip_with_all_distinct_values(spark):
    rng = random.Random(7)
    tips = [rng.uniform(-1, 9) for _ in range(1000)]
    tip_rates_df = statistics.compute_tip_rates(
        rides(spark, [ride(tip_amount=tip) for tip in tips])
    )
    assert_same_rows(
        tip_rates_df.select("rides", "median_tip"), [(1000, float(np.median(tips)))]
    )


def test_daily_trend_fills_dates_without_rides(spark):
    rides_df = rides(spark, [ride(0), ride(0, taxi_revenue=None), ride(9 * DAY)])
    trend = sorted(collect_tuples(trends.compute_daily_trend(rides_df)))
    assert trend[:2] == [
        (date(2013, 3, 10), 2, 12.0, 2.0, None),
        (date(2013, 3, 11), 0, 0.0, 1.0, None),
    ]
    assert [row[3:] for row in trend[6:]] == [
        (2 / 7, None),
        (0.0, 2),
        (0.0, 0),
        (1 / 7, 0),
    ]


def test_year_over_year_requires_consecutive_years(spark):
    fares = {2010: 0.0, 2011: 4.0, 2012: 6.0, 2014: 8.0}
    rides_df = rides(
        spark,
        [
            ride(pickup_datetime=datetime(year, 5, 1), fare_amount=fare)
            for year, fare in fares.items()
        ],
    )
    assert_same_rows(
        trends.compute_year_over_year(rides_df).select(
            "year", "rides_ratio", "fare_ratio"
        ),
        [(2010, None, None), (2011, 1.0, None), (2012, 1.0, 1.5), (2014, None, None)],
    )


def test_driver_sketches_estimate_distinct_drivers_per_period(spark):
    rng = random.Random(4)
    rows = [
        ride(rng.randrange(40) * DAY, hack_license=str(rng.randrange(6000)))
        for _ in range(12_000)
    ]
    rows.append(ride(400 * DAY, hack_license=""))
    licences_by_period = defaultdict(list)
    for row in rows:
        day = row["pickup_datetime"].date()
        for period in (
            ("day", day),
            ("month", day.replace(day=1)),
            ("year", day.replace(month=1, day=1)),
        ):
            licences_by_period[period].append(row["hack_license"])
    estimates = collect_tuples(
        sketches.estimate_active_drivers(
            sketches.build_daily_driver_sketches(rides(spark, rows))
        )
    )
    assert len(estimates) == len(licences_by_period)
    for grain, period_start, ride_count, estimated_drivers in estimates:
        assert ride_count == len(licences_by_period[grain, period_start])
        assert (
            abs(
                estimated_drivers / len(set(licences_by_period[grain, period_start]))
                - 1
            )
            < 0.03
        )


def test_duration_quantiles_are_within_rank_error_bound(spark):
    rng = random.Random(5)
    durations = {
        "Bronx": [77],
        "Queens": sorted(int(rng.lognormvariate(6, 1)) for _ in range(10_000)),
    }
    rows = [
        ride(0, seconds, dropoff_borough=borough)
        for borough, values in durations.items()
        for seconds in values
    ]
    rng.shuffle(rows)
    for _, borough, count, *estimates in collect_tuples(
        sketches.estimate_duration_quantiles(rides(spark, rows))
    ):
        values, tolerance = durations.pop(borough), 0.002 * count + 1
        for probability, estimate in zip(
            sketches.DURATION_QUANTILES.values(), estimates, strict=True
        ):
            assert estimate in values
            assert (
                bisect_left(values, estimate) + 1 - tolerance
                <= probability * count
                <= bisect_right(values, estimate) + tolerance
            )
    assert not durations


def test_finds_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    rng = random.Random(6)
    cells = (
        [-7400] * 15_000
        + [cell for cell in range(40) for _ in range(4 * cell)]
        + list(range(100, 30_000))
    )
    rng.shuffle(cells)
    schema = "pickup_longitude double, pickup_latitude double, dropoff_longitude double, dropoff_latitude double"
    rides_df = create_small_df(
        spark, [((cell + 0.5) / 100, 0.005, 0.015, -0.005) for cell in cells], schema
    )
    estimates = {
        tuple(route): count
        for *route, count in collect_tuples(sketches.estimate_frequent_routes(rides_df))
    }
    exact_counts = Counter((cell, 0, 1, -1) for cell in cells)
    total = len(cells)
    assert {
        route for route, count in exact_counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for route, estimate in estimates.items():
        assert (
            exact_counts[route] >= 0.001 * total
            and abs(estimate - exact_counts[route]) <= 0.0005 * total
        )
