"""End-to-end tests for the batch jobs, including failures, restarts and duplicate deliveries."""

import json
import random
from pathlib import Path

import pytest

from kerbside import cli
from kerbside.operators.cleaning import clean
from kerbside.operators.records import build_rides
from kerbside.plans import loads
from kerbside.plans.restatements import CurrentFares
from kerbside.spatial.index import ZoneIndex
from tests import builders
from tests.builders import (
    make_raw_fare,
    make_raw_fares_df,
    make_raw_trip,
    make_raw_trips_df,
    ride,
    rides,
)
from tests.comparison import assert_same_rows, collect_tuples


class SimulatedFailure(Exception):
    pass


def get_file_mtimes(directory: str) -> dict:
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_incremental_load_matches_full_load(spark, store, monkeypatch):
    rng = random.Random(1)

    def make_keys():
        times = ["2013-01-31 23:59:59", "2013-02-01 00:00:00", "soon"]
        return [
            {
                "medallion": rng.choice(["A", "B", None]),
                "pickup_datetime": rng.choice(times),
            }
            for _ in range(8)
        ]

    trips = {
        n: [
            make_raw_trip(passenger_count=str(i % 4), **key)
            for i, key in enumerate(make_keys())
        ]
        for n in (1, 2, 3)
    }
    fares = {
        n: [
            make_raw_fare(fare_amount=f"{n}.{i}", **key)
            for i, key in enumerate(make_keys())
        ]
        for n in (1, 2, 3)
    }
    index = ZoneIndex.of_boroughs(builders.make_boroughs_df(spark))
    table = loads.GrowingRides(store)
    history_df = rides(spark, [ride(-(10**8))])

    def load_and_check(delivery_id, loaded_ids):
        table.start_from(history_df)
        delivery_dfs = make_raw_trips_df(spark, trips[delivery_id]), make_raw_fares_df(
            spark, fares[delivery_id]
        )
        table.load(delivery_id, loads.union_trips_and_fares(*delivery_dfs, index))
        all_trips, all_fares = (
            [row for n in loaded_ids for row in source[n]] for source in (trips, fares)
        )
        full_load_df = clean(
            build_rides(
                make_raw_trips_df(spark, all_trips),
                make_raw_fares_df(spark, all_fares),
                index,
            )
        )
        assert_same_rows(table.read(), full_load_df.union(history_df))

    def simulate_failure(*args):
        raise SimulatedFailure

    load_and_check(1, [1])
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(loads, "clean", simulate_failure)
        load_and_check(2, [1])
    load_and_check(3, [1, 3])
    load_and_check(2, [1, 2, 3])
    load_and_check(1, [1, 2, 3])


@pytest.mark.parametrize("order", [(2, 3, 4, 4), (4, 2, 3, 4)])
def test_fare_upsert_keeps_latest_month_then_highest_amounts_in_any_load_order(
    spark, store, order
):
    fares_by_month = {
        2: [make_raw_fare(), make_raw_fare()],
        3: [
            make_raw_fare(total_amount="99"),
            make_raw_fare(medallion="M2", pickup_datetime="2013-02-01 00:00:00"),
        ],
        4: [
            make_raw_fare(total_amount="", fare_amount="50"),
            make_raw_fare(total_amount="-12.5", fare_amount="-10", tip_amount=""),
            make_raw_fare(total_amount="-12.5", fare_amount="-11"),
            make_raw_fare(pickup_datetime="2013-02-30 00:00:00"),
        ],
    }
    table = CurrentFares(store)
    for month in order:
        table.apply(month, make_raw_fares_df(spark, fares_by_month[month]))
    result_df = table.read().select(
        "medallion", "file_month", "fare_amount", "tip_amount", "versions"
    )
    assert_same_rows(result_df, [("M1", 4, -10.0, None, 6), ("M2", 3, 10.0, 2.0, 1)])
    assert collect_tuples(table.quarantined()) == [
        tuple(fares_by_month[4][-1].values())
    ]


def test_cli_runs_named_query(spark, data_dir, tmp_path):
    cli.main(["query", data_dir, "pickup_share", "--output", str(tmp_path / "shares")])
    assert spark.read.parquet(str(tmp_path / "shares")).groupBy().sum(
        "percent"
    ).first()[0] == pytest.approx(100)
