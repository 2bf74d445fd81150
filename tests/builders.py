"""Builders for small test datasets. All vehicles, licences and locations are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from kerbside.schemas import (
    FARE_FIELDS,
    RAW_FARE_SCHEMA,
    RAW_TRIP_SCHEMA,
    RIDE_SCHEMA,
    TRIP_FIELDS,
)
from kerbside.sources.tables import create_small_df
from kerbside.spatial.zones import to_boroughs, to_zones, parse_feature_table

# Daylight saving time started in New York on this date: clocks skipped from 02:00 to 03:00.
START = datetime(2013, 3, 10)


def at(seconds: int) -> datetime:
    return START + timedelta(seconds=seconds)


def make_df(spark, rows: list[dict], schema):
    return create_small_df(
        spark, [[row[name] for name in schema.names] for row in rows], schema
    )


def ride(start: int = 0, seconds: int = 600, **overrides) -> dict:
    """Build a ride record with default values and a pickup ``start`` seconds after ``START``."""
    return {
        "medallion": "M1",
        "hack_license": "H1",
        "pickup_datetime": at(start),
        "rate_code": 1,
        "store_and_fwd_flag": None,
        "dropoff_datetime": at(start + seconds),
        "passenger_count": 1,
        "trip_time_in_secs": seconds,
        "trip_distance": 2.0,
        "pickup_longitude": -73.99,
        "pickup_latitude": 40.75,
        "dropoff_longitude": -73.98,
        "dropoff_latitude": 40.76,
        "trip_distance_km": 3.0,
        "average_speed_kmh": 18.0,
        "pickup_borough": "Manhattan",
        "dropoff_borough": "Manhattan",
        "great_circle_distance_km": 2.4,
        "vendor_id": "V1",
        "payment_type": "CRD",
        "fare_amount": 10.0,
        "surcharge": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "total_amount": 12.5,
        "taxi_revenue": 12.0,
    } | overrides


def rides(spark, rows: list[dict]):
    return make_df(spark, rows, RIDE_SCHEMA)


def make_dirty_rides(count: int, seed: int, hours: int = 96) -> list[dict]:
    """Generate rides with a shared licence, tied pickups, duplicates, and null, pre-pickup or outlier dropoff times."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        start = 600 * rng.randrange(6 * hours)
        seconds = rng.choice([0, -900, 300, 600, 600, 1500, 2400, 2400, 20_000])
        row = ride(
            start,
            seconds,
            hack_license=rng.choice(["GARAGE"] * 3 + list("ABCDEFG")),
            medallion=rng.choice(["M1", "M2", "M3", "m1"]),
            pickup_borough=rng.choice(["Manhattan", "Queens"]),
            dropoff_borough=rng.choice(["Manhattan", "Queens", "Bronx"]),
            average_speed_kmh=rng.uniform(2, 80),
            taxi_revenue=rng.choice([None, 7.5, 20.0]),
        )
        if rng.random() < 0.1:
            row["dropoff_datetime"] = None
        rows += [row] * rng.choice([1, 1, 1, 1, 3])
    return rows


def make_raw_trip(**overrides) -> dict:
    csv_line = "M1,H1,V1,1,N,2013-03-10 02:30:00,2013-03-10 02:40:00,1,600,2.0,-73.99,40.75,-73.98,40.76"
    return dict(zip(TRIP_FIELDS, csv_line.split(","))) | overrides


def make_raw_fare(**overrides) -> dict:
    return (
        dict(
            zip(
                FARE_FIELDS,
                "M1,H1,V2,2013-03-10 02:30:00,CRD,10,0,0.5,2,0,12.5".split(","),
            )
        )
        | overrides
    )


def make_raw_trips_df(spark, rows: list[dict]):
    return make_df(spark, rows, RAW_TRIP_SCHEMA)


def make_raw_fares_df(spark, rows: list[dict]):
    return make_df(spark, rows, RAW_FARE_SCHEMA)


def write_csv(path: Path, rows: list[dict], header_separator: str = ",") -> None:
    lines = [
        header_separator.join(rows[0]),
        *(",".join(value or "" for value in row.values()) for row in rows),
    ]
    path.write_text("\n".join(lines) + "\n")


def box(x0: float, y0: float, x1: float, y1: float) -> list[list[float]]:
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def polygon(*rings) -> dict:
    return {"type": "Polygon", "coordinates": list(rings)}


def multi_polygon(*polygons) -> dict:
    return {"type": "MultiPolygon", "coordinates": list(polygons)}


def feature(geometry, **properties) -> dict:
    return {"type": "Feature", "properties": properties, "geometry": geometry}


def feature_collection(*features) -> dict:
    return {"type": "FeatureCollection", "features": list(features)}


BOROUGH_FEATURES = [
    feature(polygon(box(-73.95, 40.7, -73.8, 40.8)), boroughCode=4, borough="Queens"),
    feature(
        polygon(box(-74.02, 40.7, -73.93, 40.82)), boroughCode=1, borough="Manhattan"
    ),
]


def make_features_df(spark, features: list[dict]):
    rows = [(i, json.dumps(item)) for i, item in enumerate(features)]
    return parse_feature_table(
        create_small_df(spark, rows, "number long, feature string"), "number"
    )


def make_zones_df(spark, geometries: list[dict]):
    return to_zones(
        make_features_df(spark, [feature(geometry) for geometry in geometries])
    )


def make_boroughs_df(spark, features: list[dict] = BOROUGH_FEATURES):
    return to_boroughs(make_features_df(spark, features))
