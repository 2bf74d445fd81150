"""Compare ride ordering, wait times, shifts and intervals with brute-force implementations."""

from datetime import datetime
from itertools import combinations

import pytest
from kerbside.operators import intervals, shifts
from tests.builders import make_dirty_rides, ride, rides
from tests.comparison import assert_same_rows

ROWS = make_dirty_rides(300, seed=1)


def elapsed_seconds(start, end):
    return int((end - start).total_seconds())


def test_overlaps_include_multi_year_rides(spark):
    rows = ROWS + [
        ride(-86_400 * 40, 86_400 * 42),
        ride(7200, dropoff_datetime=datetime(9999, 12, 31)),
    ]
    ride_intervals = {
        (r["medallion"], r["pickup_datetime"], r["dropoff_datetime"], r["hack_license"])
        for r in rows
        if r["dropoff_datetime"] and r["dropoff_datetime"] > r["pickup_datetime"]
    }
    expected = [
        (
            a[0],
            a[3],
            a[1],
            a[2],
            b[3],
            b[1],
            b[2],
            elapsed_seconds(b[1], min(a[2], b[2])),
        )
        for a, b in combinations(sorted(ride_intervals), 2)
        if a[0] == b[0] and b[1] < a[2]
    ]
    assert_same_rows(intervals.find_vehicle_overlaps(rides(spark, rows)), expected)


def test_peak_concurrency_includes_rides_started_on_earlier_days(spark):
    rows = ROWS + [ride(-86_400 * 3, 86_400 * 5), ride(86_400 * 9, 0)]
    peaks = {}
    for borough, timestamp in sorted(
        {(r["pickup_borough"], r["pickup_datetime"]) for r in rows}
    ):
        active_rides = sum(
            r["pickup_borough"] == borough
            and 0
            <= elapsed_seconds(r["pickup_datetime"], timestamp)
            < r["trip_time_in_secs"]
            for r in rows
        )
        if active_rides > peaks.get((borough, timestamp.date()), [-1])[0]:
            peaks[borough, timestamp.date()] = active_rides, timestamp
    assert_same_rows(
        intervals.compute_daily_peak_concurrency(rides(spark, rows)),
        [(*key, *peak) for key, peak in peaks.items()],
    )
