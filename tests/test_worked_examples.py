"""Test named queries on small synthetic datasets against hand-calculated results."""

import json
import math
from datetime import date, datetime, timedelta
from functools import partial

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from kerbside.functions.clock import DAY, HOUR
from kerbside.queries import activity, geography, modelling, quality, reports
from kerbside.schemas import RIDE_COLUMNS
from kerbside.sources.tables import TABLE_SCHEMAS, read_table
from tests.builders import (
    BOROUGH_FEATURES,
    at,
    box,
    feature_collection,
    feature,
    polygon,
    make_raw_fare,
    make_raw_trip,
    ride,
)
from tests.comparison import assert_same_rows

KM_PER_DEGREE = 6378.137 * math.pi / 180

# Two adjacent quarters and an airport that overlaps their shared boundary.
DISTRICTS = [
    feature(polygon(box(0, 0, 1, 1)), kind="quarter"),
    feature(polygon(box(1, 0, 2, 1)), kind="quarter"),
    feature(polygon(box(0.75, 0, 1.25, 1)), kind="airport"),
]


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes input tables and returns a function to run a query on them."""

    def write_tables(**tables):
        tables["boroughs"] = [
            {"feature_no": n, "feature": json.dumps(item)}
            for n, item in enumerate(BOROUGH_FEATURES)
        ]
        tables["districts"] = [
            {"district_id": n, "feature": json.dumps(item)}
            for n, item in enumerate(DISTRICTS)
        ]
        for name, rows in tables.items():
            rows, schema = [{"file_month": 3} | row for row in rows], to_arrow_schema(
                TABLE_SCHEMAS[name]
            )
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet"
            )
        return lambda query, *args: query(spark, str(tmp_path), *args)

    return write_tables


def between(x1: float, x2: float, start: int = 0, y: float = 0.5, **overrides) -> dict:
    return ride(
        start,
        pickup_longitude=x1,
        pickup_latitude=y,
        dropoff_longitude=x2,
        dropoff_latitude=y,
        **overrides,
    )


def test_calendar_keys(given):
    pickup_times = [
        datetime(2012, 2, 29),
        datetime(2011, 3, 1),
        datetime(2012, 12, 30),
        datetime(2011, 12, 31, 23, 59, 59),
    ]
    run = given(
        rides=[ride(pickup_datetime=pickup_time) for pickup_time in pickup_times]
    )
    assert_same_rows(
        run(reports.weekday_stats).select("day_week", "count"),
        [(4, 1), (3, 1), (1, 1), (7, 1)],
    )
    assert_same_rows(
        run(reports.day_of_year_stats).select("day_year", "count"), [(60, 2), (365, 2)]
    )
    assert_same_rows(
        run(reports.month_stats).select("month", "count"), [(2, 1), (3, 1), (12, 2)]
    )


def test_boundary_value_falls_in_upper_bin(given):
    below_boundary = ride(
        0, 29, trip_distance_km=0.999, average_speed_kmh=4.999, fare_amount=54.99
    )
    on_boundary = ride(
        0, 30, trip_distance_km=1.0, average_speed_kmh=5.0, fare_amount=55.0
    )
    negative = ride(
        0,
        -1,
        trip_distance_km=-0.1,
        average_speed_kmh=119.9,
        fare_amount=90.0,
        rate_code=2,
    )
    run = given(rides=[below_boundary, on_boundary, on_boundary, negative])
    assert_same_rows(
        run(reports.distance_histogram).select("distance_bin", "count"),
        [(0, 1), (1, 2), (-1, 1)],
    )
    assert_same_rows(
        run(reports.duration_histogram).select("duration_class", "count"),
        [(0, 1), (1, 2), (-1, 1)],
    )
    assert_same_rows(
        run(reports.speed_histogram).select("speed_class", "count"),
        [(0, 1), (1, 2), (23, 1)],
    )
    assert_same_rows(run(reports.standard_fare_histogram), [(11, 2)])


def test_counts_and_totals_are_case_sensitive_and_skip_nulls(given):
    null_amounts = {"tip_amount": None, "taxi_revenue": None}
    run = given(
        rides=[
            ride(),
            ride(
                average_speed_kmh=70.0,
                payment_type="crd",
                passenger_count=2,
                **null_amounts,
            ),
            ride(
                medallion="m1",
                hack_license="H2",
                rate_code=210,
                vendor_id=None,
                **null_amounts,
            ),
            ride(medallion="m1", rate_code=5, payment_type=None, **null_amounts),
        ]
    )
    assert_same_rows(run(reports.ride_counts), [(4, 2, 2, 3, 2, 1)])
    assert_same_rows(run(reports.rate_code_counts), [(1, 2), (210, 1), (5, 1)])
    assert_same_rows(
        run(reports.vehicle_totals),
        [
            ("M1", 2, 3, 6.0, 12.0, 2.0, 20.0, 1200, 44.0),
            ("m1", 2, 2, 6.0, None, None, 20.0, 1200, 18.0),
        ],
    )
    assert_same_rows(
        run(reports.stats_by_any_column).select(
            "group_column", "group_value", "count", "avg_tip_amount"
        ),
        [
            ("vendor_id", "V1", 3, 2.0),
            ("payment_type", "CRD", 2, 2.0),
            ("payment_type", "crd", 1, None),
            ("passenger_count", "1", 3, 2.0),
            ("passenger_count", "2", 1, None),
        ],
    )


def test_dashboard_series_sorts_hours_numerically_and_borough_pairs_by_pickup(given):
    rows = [
        ride(
            10 * HOUR, pickup_borough="Queens", dropoff_borough="Bronx", tip_amount=None
        ),
        ride(9 * HOUR),
    ]
    series_df = given(rides=rows)(reports.dashboard_series)
    assert_same_rows(
        series_df.where(
            "report IN ('hourStats', 'boroughPairs') AND measure = 'avg_tip_amount' OR report = 'waitTimes'"
        ),
        [
            ("hourStats", "avg_tip_amount", 1, "9", 2.0),
            ("hourStats", "avg_tip_amount", 2, "10", None),
            ("boroughPairs", "avg_tip_amount", 1, "Manhattan => Manhattan", 2.0),
            ("boroughPairs", "avg_tip_amount", 2, "Queens => Bronx", None),
            ("waitTimes", "average_wait", 1, "Manhattan", 3000.0),
        ],
    )


def test_driver_at_iqr_threshold_is_not_an_outlier(given):
    # Q1 is 30 and Q3 is 70, so the upper threshold (Q3 + 1.5 * IQR) is 130.
    revenues = [10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 70.0, 130.0, 150.0, None]
    run = given(
        rides=[
            ride(hack_license=str(revenue), taxi_revenue=revenue)
            for revenue in revenues
        ]
    )
    assert_same_rows(
        run(reports.driver_efficiency_outliers),
        [
            ("time_efficiency", "150.0", 1, 0.25, 130 / 600),
            ("distance_efficiency", "150.0", 1, 50.0, 130 / 3),
        ],
    )


def test_empty_running_and_pickup_heatmap(given):
    equator_ride = partial(between, y=0.0)
    run = given(
        rides=[
            equator_ride(-0.0005, 1.0),
            equator_ride(2.0, 2.0, 700, pickup_borough="Queens", taxi_revenue=None),
            equator_ride(2.0, 2.0, 1300),
            equator_ride(2.0, 2.0, 1900 + 14_399),
            equator_ride(2.0, 2.0, 2500 + 14_399 + 14_400),
        ]
    )
    assert_same_rows(
        run(activity.empty_running),
        [
            ("Manhattan", "Queens", 1, 100.0, KM_PER_DEGREE, 0.5),
            ("Manhattan", "Manhattan", 1, 14_399.0, 0.0, 0.5),
        ],
    )
    assert_same_rows(
        run(activity.pickup_heatmap),
        [(-1, 0, 1, 0, 12.0), (1000, 0, 0, 1, None), (2000, 0, 4, 4, 36.0)],
    )


def test_flows_include_only_quarters_and_speeds_include_all_districts(given):
    run = given(
        rides=[
            between(0.5, 1.5, average_speed_kmh=10.0),
            between(
                0.5,
                1.5,
                average_speed_kmh=20.0,
                trip_time_in_secs=300,
                taxi_revenue=None,
            ),
            between(0.9, 0.5, 6 * DAY + 23 * HOUR, average_speed_kmh=60.0),
            between(1.0, 0.5, average_speed_kmh=20.0),
        ]
    )
    assert_same_rows(
        run(geography.district_flows),
        [(0, 1, 2, 450.0, 12.0, 2 / 3), (0, 0, 1, 600.0, 12.0, 1 / 3)],
    )
    assert_same_rows(
        run(geography.weekly_speed_by_district),
        [
            (0, 1, 0, 2, 15.0, 0.5),
            (0, 7, 23, 1, 60.0, 2.0),
            (2, 7, 23, 1, 60.0, 1.5),
            (2, 1, 0, 1, 20.0, 0.5),
        ],
    )


def test_district_ranking_requires_ten_waits_and_breaks_ties_by_lowest_id(given):
    def make_rides_with_waits(num_waits: int, x: float, first_hour: int) -> list[dict]:
        starts = (first_hour * HOUR + 660 * index for index in range(num_waits + 1))
        return [
            between(x, x, start, hack_license=f"{x} {first_hour}") for start in starts
        ]

    run = given(
        rides=make_rides_with_waits(11, 1.5, 0)
        + make_rides_with_waits(10, 0.5, 0)
        + make_rides_with_waits(9, 0.5, 6)
    )
    assert_same_rows(
        run(geography.best_districts_to_wait),
        [(0, 1, 0, 10, 60.0), (0, 2, 1, 11, 60.0)],
    )


def test_valid_boundary_uploads_are_evaluated_independently(given):
    wide = feature(
        polygon(box(0, 0, 2, 1), box(1.4, 0.4, 1.6, 0.6)), boroughCode=2, borough="Wide"
    )
    narrow = feature(polygon(box(0, 0, 1, 1)[::-1]), boroughCode=1, borough="Manhattan")
    documents = [
        feature_collection(wide, narrow),
        wide,
        wide,
        feature_collection(wide, feature(None)),
        feature_collection(),
    ]
    rows = [
        between(0.5, 0),
        between(0.5, 0, y=0.001),
        between(1.0, 0, taxi_revenue=None),
        between(1.5, 0),
    ]
    uploads = [
        {"file_id": file_id, "content": json.dumps(document)}
        for file_id, document in enumerate(documents)
    ]
    assert_same_rows(
        given(rides=rows * 1000, geo_files=uploads)(
            geography.boundary_upload_impact
        ).drop("pickup_borough"),
        [
            (0, "Manhattan", 2000, 24_000.0),
            (0, "Wide", 1000, None),
            *((n, "Wide", 3000, 24_000.0) for n in (1, 2)),
        ],
    )
    assert given(rides=[], geo_files=[])(geography.boundary_upload_impact).isEmpty()


def test_offshore_pickups_are_assigned_to_nearest_borough(given):
    longitudes = ["-74.022", "-74.022", "-74.02", "-74.03", "-74", "-73.799"]
    run = given(
        trip_data=[
            make_raw_trip(pickup_longitude=longitude) for longitude in longitudes
        ]
    )
    assert_same_rows(
        run(geography.offshore_pickups).select(
            "longitude", "borough", "distance", "pickups"
        ),
        [
            (-74.022, "Manhattan", 0.002, 2),
            (-74.02, "Manhattan", 0.0, 1),
            (-73.799, "Queens", 0.001, 1),
        ],
    )


def test_fare_outliers_and_drift_against_a_known_tariff(given):
    def priced_ride(seconds: int, km: float, residual: float = 0) -> dict:
        return ride(
            0, seconds, trip_distance_km=km, fare_amount=3 + 0.01 * seconds + residual
        )

    # The outliers' residuals cancel, so the fit recovers the tariff: $3 plus $0.01 per second.
    rows = [
        priced_ride(100, 1.0),
        priced_ride(200, 1.0),
        priced_ride(100, 2.0),
    ] * 10 + [priced_ride(600, 3.0, residual) for residual in (5, -5)]
    run = given(
        rides=rows,
        trip_data=[make_raw_trip()],
        trip_fare=[make_raw_fare(fare_amount="12"), make_raw_fare(fare_amount="8")],
    )
    assert_same_rows(
        run(modelling.fare_outliers).select("fare_amount", "expected_fare"),
        [(14.0, 9.0), (4.0, 9.0)],
    )
    assert_same_rows(
        run(modelling.fare_model_drift), [(date(2013, 3, 1), 1, 2, 10.0, -1.0, 2.0)]
    )


def test_reconciliation_and_parse_audit(given):
    trips = [
        make_raw_trip(medallion=medallion)
        for medallion in ("paired", "unpaid", "twice", "twice", None, "")
    ]
    tips_by_medallion = {"paired": "1e2", "stray": " ", None: "12,5"}
    fares = [
        make_raw_fare(medallion=medallion, tip_amount=tip)
        for medallion, tip in tips_by_medallion.items()
    ]
    fares += [
        make_raw_fare(medallion="twice", tip_amount=tip) for tip in ("", None, "2")
    ]
    run = given(trip_data=trips, trip_fare=fares)
    assert_same_rows(
        run(quality.trip_fare_reconciliation).drop("hack_license", "pickup_datetime"),
        [
            ("unpaid", 1, 0, "no_fare", 0),
            ("stray", 0, 1, "no_trip", 0),
            ("twice", 2, 3, "repeated", 6),
            (None, 2, 1, "incomplete_key", 0),
        ],
    )
    audit_df = run(quality.field_parse_audit)
    assert audit_df.count() == 10 + 7
    assert_same_rows(
        audit_df.where("readable <> 6"), [("trip_fare", 3, "tip_amount", 2, 2, 2)]
    )


def test_very_large_amounts_are_not_counted_as_incomplete(given):
    fares = [
        make_raw_fare(
            vendor_id="adds up",
            fare_amount="1e30",
            total_amount="1e30",
            mta_tax="0",
            tip_amount="0",
        ),
        make_raw_fare(vendor_id="far off", total_amount="1e30"),
        make_raw_fare(vendor_id="ordinary", total_amount="12.505"),
        make_raw_fare(vendor_id="ordinary", total_amount="1e30", tip_amount=""),
    ]
    assert_same_rows(
        given(trip_fare=fares)(quality.fare_total_mismatches).drop("file_month"),
        [("adds up", 1, 0, 0, 0), ("far off", 1, 0, 1, None), ("ordinary", 2, 1, 1, 1)],
    )


def test_waiting_meter_split_preserves_all_rows_and_columns(given, store):
    waiting_rides = [ride(0, 1200, average_speed_kmh=4.9)] * 2
    ordinary_rides = [
        ride(0, 1199, average_speed_kmh=1.0),
        ride(0, 1200, average_speed_kmh=5.0),
    ]
    given(rides=waiting_rides + ordinary_rides)(quality.waiting_meter_split, store.root)
    assert_same_rows(
        store.read("waiting_rides"), [row.values() for row in waiting_rides]
    )
    assert_same_rows(
        store.read("ordinary_rides"), [row.values() for row in ordinary_rides]
    )


def test_rejected_rides_are_stored_with_all_columns(given, store):
    trips = [
        make_raw_trip(),
        make_raw_trip(rate_code="5", passenger_count="", dropoff_longitude="-73.99"),
    ]
    given(trip_data=trips, trip_fare=[make_raw_fare()])(
        quality.rejected_rides, store.root
    )
    trip = (
        "M1",
        "H1",
        at(9000),
        5,
        "N",
        at(9600),
        None,
        600,
        2.0,
        -73.99,
        40.75,
        -73.99,
        40.76,
        3.21868,
        19.31208,
    )
    location = ("Manhattan", "Manhattan", KM_PER_DEGREE / 100)
    fare = ("V2", "CRD", 10.0, 0.0, 0.5, 2.0, 0.0, 12.5, 12.0)
    assert store.read("rejected_rides").columns == [*RIDE_COLUMNS, "failed_rules"]
    assert_same_rows(
        store.read("rejected_rides"),
        [(*trip, *location, *fare, ["not_negotiated", "has_passengers"])],
    )


def test_forecast_predicts_daily_pattern_and_is_empty_without_prior_year(given):
    history = [
        ride(pickup_datetime=datetime(2011, 1, 1, 2, 30) + timedelta(days))
        for days in range(365)
    ]
    holdout = [
        ride(pickup_datetime=datetime(2012, 2, 29, 9), pickup_borough=borough)
        for borough in ("Manhattan", "Bronx")
    ]
    hours = [datetime(2012, 1, 1) + timedelta(hours=hour) for hour in range(366 * 24)]
    assert_same_rows(
        given(rides=history + holdout)(modelling.demand_forecast),
        [
            (
                "Manhattan",
                hour,
                int(hour == datetime(2012, 2, 29, 9)),
                float(hour.hour == 2),
            )
            for hour in hours
        ],
    )
    assert given(rides=history)(modelling.demand_forecast).isEmpty()
    assert given(rides=[])(modelling.demand_forecast).isEmpty()


def test_forecast_is_as_accurate_as_seasonal_baseline_on_holdout_year(spark, data_dir):
    pickups = (
        read_table(spark, data_dir, "rides")
        .select("pickup_borough", "pickup_datetime")
        .toPandas()
    )
    for borough, holdout in (
        modelling.demand_forecast(spark, data_dir).toPandas().groupby("pickup_borough")
    ):
        hours = pd.date_range(
            str(pickups.pickup_datetime.min().year), holdout.hour_start.min(), freq="h"
        )[:-1]
        borough_pickup_times = pickups.pickup_datetime[
            pickups.pickup_borough == borough
        ]
        history = (
            borough_pickup_times.dt.floor("h")
            .value_counts()
            .reindex(hours, fill_value=0)
        )
        baseline = history.mean()
        for date_part in ("month", "dayofweek", "hour"):
            seasonal_ratios = (
                history.groupby(getattr(hours, date_part)).mean() / history.mean()
            )
            baseline = baseline * getattr(holdout.hour_start.dt, date_part).map(
                seasonal_ratios
            )
        assert ((holdout.forecast - holdout.pickups) ** 2).mean() <= 1.01 * (
            (baseline - holdout.pickups) ** 2
        ).mean()
