"""Streaming results must match the batch operators despite late data, restarts and a replayed micro-batch."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from statistics import fmean

import pytest

from kerbside.cluster.skew import BROADCAST_LIMIT
from kerbside.functions.clock import DAY, HOUR
from kerbside.operators import shifts, statistics
from kerbside.schemas import RAW_FARE_SCHEMA, RAW_TRIP_SCHEMA, RIDE_SCHEMA
from kerbside.sources.incremental import MONTH_COLUMN
from kerbside.spatial.index import ZoneIndex
from kerbside.streaming import drivers, trips, waits, windows
from kerbside.streaming.feeds import read_parquet_stream, start
from tests.builders import (
    make_boroughs_df,
    make_dirty_rides,
    make_raw_fare,
    make_raw_trip,
    ride,
    rides,
    make_df,
)
from tests.comparison import assert_same_rows

END_OF_MARCH = 22 * DAY


def replay_deliveries(store, job, *feeds):
    """Run the job once per batch of the (schema, batches) feeds, deleting the second commit to force a replay."""
    input_dirs = [f"{store.root}/inbox-{index}" for index in range(len(feeds))]
    for batch_id in range(len(feeds[0][1])):
        for input_dir, (schema, batches) in zip(input_dirs, feeds):
            make_df(store.spark, batches[batch_id], schema).coalesce(1).write.parquet(
                input_dir, mode="append"
            )
        streams = (
            read_parquet_stream(store.spark, input_dir, schema)
            for input_dir, (schema, _) in zip(input_dirs, feeds)
        )
        job(*streams, store=store).awaitTermination()
        if batch_id == 1:
            (commits_dir,) = Path(store.root).glob("*.checkpoint/commits")
            (commits_dir / "1").unlink()
            (commits_dir / ".1.crc").unlink()


@pytest.fixture(scope="module")
def deliveries():
    """Out-of-order ride batches. The last merges two shifts across a month boundary and voids a week-long ride's wait."""
    rows = make_dirty_rides(150, seed=9, hours=200)
    random.Random(9).shuffle(rows)
    merged_shift_ride = partial(ride, hack_license="bridged")
    long_hire_ride = partial(ride, hack_license="hired")
    return [
        [
            *rows[0::3],
            merged_shift_ride(END_OF_MARCH - 3 * HOUR),
            long_hire_ride(-11 * DAY, 7 * DAY),
            long_hire_ride(-4 * DAY + 60),
        ],
        [
            *rows[1::3],
            merged_shift_ride(END_OF_MARCH + 3 * HOUR),
            ride(-9 * DAY - HOUR, hack_license="moved"),
        ],
        [
            *rows[2::3],
            merged_shift_ride(END_OF_MARCH),
            long_hire_ride(-6 * DAY),
            ride(-9 * DAY, hack_license="moved"),
        ],
    ]


@pytest.fixture(scope="module")
def all_rides(spark, deliveries):
    return rides(spark, sum(deliveries, []))


@pytest.fixture(scope="module")
def city(spark):
    return ZoneIndex.of_boroughs(make_boroughs_df(spark))


def test_driver_totals(store, deliveries, all_rides):
    replay_deliveries(store, drivers.keep_driver_totals, (RIDE_SCHEMA, deliveries))
    latest_pickup_df = all_rides.groupBy("hack_license").agg({"pickup_datetime": "max"})
    expected_df = statistics.compute_totals_by(all_rides, "hack_license").join(
        latest_pickup_df, "hack_license"
    )
    assert_same_rows(drivers.totals_table(store).read(), expected_df)


def test_merging_shifts_removes_superseded_rows(store, deliveries, all_rides):
    replay_deliveries(
        store, drivers.keep_driver_shifts, (RIDE_SCHEMA, [*deliveries, []])
    )
    assert_same_rows(
        drivers.shifts_table(store).read().drop(MONTH_COLUMN),
        shifts.driver_shifts(all_rides).drop("vehicles"),
    )


def test_far_future_dropoff_does_not_create_spurious_wait(store):
    long_duration = 900 * DAY
    batches = [
        [ride(0, long_duration, dropoff_borough="Bronx"), ride(400 * DAY)],
        [ride(-700), ride(long_duration + 60)],
        [ride(400 * DAY + 900)],
    ]
    replay_deliveries(store, waits.keep_wait_times, (RIDE_SCHEMA, batches))
    report_df = store.read(waits.WAITS_DATASET).select(
        "dropoff_borough", "waits", "average_wait"
    )
    assert_same_rows(report_df, [("Manhattan", 2, 200.0)])


def test_multi_year_last_ride_keeps_wait_and_later_batches_prune_partitions(
    store, monkeypatch
):
    long_duration = 900 * DAY
    long_hire_ride = partial(ride, hack_license="hired", dropoff_borough="Bronx")
    batches = [
        [
            long_hire_ride(0, long_duration),
            ride(100 * DAY),
            ride(200 * DAY),
            ride(60 * DAY + 90, hack_license="late"),
        ],
        [
            long_hire_ride(long_duration + 600),
            ride(0, 60 * DAY, hack_license="late", dropoff_borough="Queens"),
        ],
        [long_hire_ride(long_duration + 60), ride(200 * DAY + 900)],
    ]
    months_read = []
    original_narrow_to_keys = waits.narrow_to_keys

    def record_months_read(stored_df, *args):
        if "day" in stored_df.columns:
            months_read.append({row[MONTH_COLUMN] for row in stored_df.collect()})
        return original_narrow_to_keys(stored_df, *args)

    monkeypatch.setattr(waits, "narrow_to_keys", record_months_read)
    replay_deliveries(store, waits.keep_wait_times, (RIDE_SCHEMA, batches))
    report_df = store.read(waits.WAITS_DATASET).select(
        "dropoff_borough", "waits", "average_wait"
    )
    assert_same_rows(
        report_df, [("Bronx", 1, 60.0), ("Queens", 1, 90.0), ("Manhattan", 1, 300.0)]
    )
    assert months_read[-1] == {201309, 201508}


def test_late_ride_rewrites_only_affected_shift_partition(store):
    file_listings = []

    def list_files_and_start_job(stream_df, store):
        file_listings.append(
            set(Path(drivers.shifts_table(store).path).glob("*/part-*"))
        )
        return drivers.keep_driver_shifts(stream_df, store)

    batches = [
        [ride(days * DAY) for days in (0, 30, 60, 90)],
        [ride(HOUR), ride(120 * DAY)],
        [],
    ]
    replay_deliveries(store, list_files_and_start_job, (RIDE_SCHEMA, batches))
    assert {file.parent.name for file in file_listings[1] ^ file_listings[2]} == {
        f"{MONTH_COLUMN}=201303",
        f"{MONTH_COLUMN}=201307",
    }
    assert sorted(
        row.rides for row in drivers.shifts_table(store).read().collect()
    ) == [1, 1, 1, 1, 2]


def test_congestion_windows(spark, configure, store, deliveries, monkeypatch):
    configure("spark.sql.shuffle.partitions", 200)

    def check_config_and_start(*args, **kwargs):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
        return start(*args, **kwargs)

    monkeypatch.setattr(windows, "start", check_config_and_start)
    replay_deliveries(store, windows.keep_congestion_windows, (RIDE_SCHEMA, deliveries))
    assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    assert len(list(Path(store.root).glob("*.checkpoint/state/0/[0-9]*"))) == 4
    speeds_by_window = defaultdict(list)
    for row in sum(deliveries, []):
        if (
            row["average_speed_kmh"] < 70
            and row["pickup_borough"] == row["dropoff_borough"] == "Manhattan"
        ):
            pickup_time = row["pickup_datetime"]
            for minutes in range(pickup_time.minute % 15, 60, 15):
                speeds_by_window[pickup_time - timedelta(minutes=minutes)].append(
                    row["average_speed_kmh"]
                )
    expected = [
        (start, start + timedelta(hours=1), len(speeds), fmean(speeds))
        for start, speeds in speeds_by_window.items()
    ]
    assert_same_rows(
        windows.congestion_table(store).read().drop(MONTH_COLUMN), expected
    )


def test_hourly_demand(store, city):
    batches = [
        [
            make_raw_trip(),
            make_raw_trip(pickup_latitude=""),
            make_raw_trip(pickup_datetime="noon"),
        ],
        [
            make_raw_trip(
                pickup_datetime="2013-07-01 10:59:59",
                pickup_longitude="0",
                passenger_count="?",
            ),
            make_raw_trip(),
        ],
        [
            make_raw_trip(
                pickup_datetime="2013-03-10 02:00:00",
                passenger_count="3",
                dropoff_latitude=None,
            )
        ],
    ]
    replay_deliveries(
        store,
        partial(windows.keep_hourly_demand, boroughs=city),
        (RAW_TRIP_SCHEMA, batches),
    )
    assert_same_rows(
        windows.demand_table(store).read().drop(MONTH_COLUMN),
        [
            (datetime(2013, 3, 10, 2), "Manhattan", 3, 5),
            (datetime(2013, 7, 1, 10), "NA", 1, None),
        ],
    )


@pytest.mark.parametrize("broadcast_limit", [2**27, 0])
def test_deduplicates_trips_within_and_across_batches(
    store, configure, broadcast_limit
):
    configure(BROADCAST_LIMIT, broadcast_limit)
    # The second and third trips have the same hash because hashing skips nulls.
    unique_trips = [
        make_raw_trip(),
        make_raw_trip(medallion="X", hack_license=None),
        make_raw_trip(medallion=None, hack_license="X"),
        make_raw_trip(medallion="", hack_license="X"),
        make_raw_trip(pickup_datetime="noon"),
        dict.fromkeys(make_raw_trip()),
    ]
    replay_deliveries(
        store,
        trips.keep_distinct_trips,
        (
            RAW_TRIP_SCHEMA,
            [unique_trips[:2] * 2 + unique_trips[4:], unique_trips[1:3], unique_trips],
        ),
    )
    assert_same_rows(
        trips.distinct_trips_table(store).read().drop(MONTH_COLUMN),
        [trip.values() for trip in unique_trips],
    )


def test_joins_trips_and_fares_exactly_once_across_batches(store, city):
    trip_batches = [
        [make_raw_trip(passenger_count="1")],
        [make_raw_trip(passenger_count="2")],
        [make_raw_trip(medallion="late")],
    ]
    trip_batches[1] += [
        make_raw_trip(passenger_count="0"),
        make_raw_trip(medallion="unpaid"),
    ]
    fare_batches = [
        [make_raw_fare(medallion="late")],
        [make_raw_fare(fare_amount="7")],
        [make_raw_fare(fare_amount="8")],
    ]
    replay_deliveries(
        store,
        partial(trips.keep_rides, boroughs=city),
        (RAW_TRIP_SCHEMA, trip_batches),
        (RAW_FARE_SCHEMA, fare_batches),
    )
    assert_same_rows(
        store.rides(trips.STREAMED_DATASET).select(
            "medallion", "passenger_count", "fare_amount"
        ),
        [
            ("M1", 1, 7.0),
            ("M1", 2, 7.0),
            ("M1", 1, 8.0),
            ("M1", 2, 8.0),
            ("late", 1, 10.0),
        ],
    )
