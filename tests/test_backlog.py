"""Tests for loading multiple batches in one run. All trips and fares, including malformed ones, are synthetic."""

import random
from pathlib import Path

import pytest

from kerbside.cluster.skew import BROADCAST_LIMIT
from kerbside.plans import loads
from kerbside.sources.incremental import AppendTable
from kerbside.sources.tables import TABLE_SCHEMAS
from kerbside.spatial.index import ZoneIndex
from tests import builders
from tests.builders import make_raw_fare, make_raw_trip
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def index(spark):
    return ZoneIndex.of_boroughs(builders.make_boroughs_df(spark))


def make_key_fields(medallion: str | None, month: int, file_month: int) -> dict:
    return {
        "medallion": medallion,
        "pickup_datetime": f"2013-{month:02d}-01 12:00:00",
        "file_month": file_month,
    }


def make_raw_dfs(spark, trips: list[dict], fares: list[dict]):
    rows_by_table = {"trip_data": trips, "trip_fare": fares}
    return [
        builders.make_df(spark, rows, TABLE_SCHEMAS[name]).coalesce(1)
        for name, rows in rows_by_table.items()
    ]


def read_merged_rides(store):
    return store.read(loads.MERGED_DATASET).select("batch", "medallion", "fare_amount")


@pytest.fixture
def searches(monkeypatch):
    """Record the number of rows looked up in each archive search."""
    lookup_counts = []
    original_read_matching = AppendTable.read_matching

    def spy_read_matching(table, batches, lookup_df, *args):
        lookup_counts.append(lookup_df.count())
        return original_read_matching(table, batches, lookup_df, *args)

    monkeypatch.setattr(AppendTable, "read_matching", spy_read_matching)
    return lookup_counts


def test_backlog_load_reads_input_once_and_searches_archive_once(
    spark, store, index, searches
):
    months = range(1, 5)
    on_time_keys = [
        make_key_fields(f"M{n}", month, month) for month in months for n in range(50)
    ]
    late_keys = [
        make_key_fields(f"M{file_month}", month, file_month)
        for month in months
        for file_month in months
        if file_month > month
    ]
    trips_df, fares_df = make_raw_dfs(
        spark,
        [make_raw_trip(**row) for row in on_time_keys],
        [make_raw_fare(**row) for row in on_time_keys + late_keys],
    )
    trips_read = spark.sparkContext.accumulator(0)

    def count_trip_read(trip):
        trips_read.add(1)
        return trip

    table = loads.GrowingRides(store)
    loads.load_months(
        table,
        trips_df.rdd.map(count_trip_read).toDF(trips_df.schema),
        fares_df,
        index,
        months,
    )
    assert table.read().count() == len(on_time_keys + late_keys)
    assert (trips_read.value, searches) == (len(on_time_keys), [len(late_keys)])


@pytest.mark.parametrize("broadcast_limit", [2**27, 2000], ids=["at once", "in parts"])
def test_ride_is_appended_in_later_of_its_trip_and_fare_batches(
    spark, store, index, configure, broadcast_limit
):
    configure(BROADCAST_LIMIT, broadcast_limit)
    rng = random.Random(3)
    load_order = [2, 5, 1, 9, 4]

    def make_random_keys() -> list[dict]:
        """Generate keys with nulls, empty strings, duplicates and invalid timestamps (month 13). Batch 9 is empty."""
        medallions = ["A", "a", "B", "C", "", None]
        months = [1, 2, 3, 13]
        file_months = [1, 2, 4, 5]
        return [
            make_key_fields(
                rng.choice(medallions), rng.choice(months), rng.choice(file_months)
            )
            for _ in range(60)
        ]

    trips = [
        make_raw_trip(passenger_count=str(n % 5), **row)
        for n, row in enumerate(make_random_keys() + [make_key_fields("D", 4, 1)] * 2)
    ]
    fares = [
        make_raw_fare(fare_amount=str(n), **row)
        for n, row in enumerate(make_random_keys() + [make_key_fields("D", 4, 2)] * 200)
    ]
    table = loads.GrowingRides(store)
    raw_dfs = make_raw_dfs(spark, trips, fares)
    for months in (load_order[:1], load_order + load_order[-1:], load_order):
        loads.load_months(table, *raw_dfs, index, months)
    expected = [
        (
            max(trip["file_month"], fare["file_month"], key=load_order.index),
            trip["medallion"],
            float(fare["fare_amount"]),
        )
        for trip in trips
        for fare in fares
        if (trip["medallion"], trip["pickup_datetime"])
        == (fare["medallion"], fare["pickup_datetime"])
        if trip["medallion"] and "-13-" not in trip["pickup_datetime"]
        if "0" not in (trip["passenger_count"], fare["fare_amount"])
    ]
    assert_same_rows(read_merged_rides(store), expected)


def test_uncommitted_batch_leaves_no_stale_records(spark, store, index):
    initial_trips = [
        make_raw_trip(**make_key_fields("kept", 1, 1)),
        make_raw_trip(**make_key_fields("withdrawn", 2, 2)),
    ]
    loads.load_months(
        loads.GrowingRides(store), *make_raw_dfs(spark, initial_trips, []), index
    )
    Path(store.path(loads.MERGED_DATASET), "batch=2", "_SUCCESS").unlink()
    fares = [
        make_raw_fare(**make_key_fields("withdrawn", 2, 3)),
        make_raw_fare(**make_key_fields("kept", 1, 4)),
    ]
    loads.load_months(
        loads.GrowingRides(store),
        *make_raw_dfs(spark, initial_trips[:1], fares),
        index,
        [1, 2, 3, 4],
    )
    assert_same_rows(read_merged_rides(store), [(4, "kept", 10.0)])
