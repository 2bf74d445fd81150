"""Tests for parsing, joining, cleaning and auditing raw trips and fares. The malformed values are synthetic."""

import math
import re
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from kerbside.functions import clock, parsing
from kerbside.operators import audits, cleaning, records
from kerbside.schemas import RIDE_SCHEMA
from kerbside.sources.tables import create_small_df
from kerbside.spatial.index import ZoneIndex
from tests.builders import (
    make_boroughs_df,
    make_raw_fare,
    make_raw_fares_df,
    make_raw_trip,
    make_raw_trips_df,
    ride,
    rides,
)
from tests.comparison import assert_same_rows, collect_tuples

UNPARSEABLE_CASES = dict.fromkeys(
    [
        None,
        "",
        " ",
        "abc",
        "12,5",
        "$7",
        "1.2.3",
        "４２",
        ".",
        "-",
        "NaN",
        "1d",
        "1\n",
        "\t1",
    ]
)

PARSER_CASES = {
    parsing.parse_int: UNPARSEABLE_CASES
    | {
        " 4 ": 4,
        "+5": 5,
        "1.9": 1,
        "-1.9": -1,
        "5.": 5,
        "-.5": 0,
        "1e3": None,
        "1.99999999999999999999": 1,
    }
    | {
        "2147483647.9": 2147483647,
        "2147483648": None,
        "-2147483648": -2147483648,
        "000000000000007": 7,
    },
    parsing.parse_double: UNPARSEABLE_CASES
    | {
        " 3.5": 3.5,
        "5.": 5.0,
        "-.5": -0.5,
        "2.48E0": 2.48,
        "1e-2": 0.01,
        "1e": None,
        "Infinity": None,
        "0x1p3": None,
    },
    parsing.parse_time: UNPARSEABLE_CASES
    | {
        "2013-03-10 02:30:00": datetime(2013, 3, 10, 2, 30),
        "2012-02-29 23:59:59": datetime(2012, 2, 29, 23, 59, 59),
    }
    | dict.fromkeys(
        [
            "2013-02-30 10:15:00",
            "2013-06-07 24:00:00",
            "2013-06-07T08:09:10",
            "2013-06-07",
        ]
    )
    | dict.fromkeys(
        [
            " 2013-06-07 08:09:10",
            "2013-06-07 08:09:10 pm",
            "2013-6-7 08:09:10",
            "0000-01-01 00:00:00",
        ]
    ),
    parsing.parse_text: {None: None, "": None, " ": " ", " Créd": " Créd"},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parser", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parsers(spark, configure, parser, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    input_df = create_small_df(
        spark, [(text,) for text in PARSER_CASES[parser]], "text string"
    )
    assert (
        dict(input_df.select("text", parser("text")).collect()) == PARSER_CASES[parser]
    )


def test_parse_double_matches_decimal_regex_on_short_strings(spark):
    tokens = [*"07+-.e,dfp \t", "0x", "0X", "inf", "NaN", "４"]
    texts = [
        "".join(sequence)
        for length in range(1, 5)
        for sequence in product(tokens, repeat=length)
    ]
    decimal_pattern = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)? *")
    input_df = create_small_df(
        spark, [(text,) for text in texts], "text string"
    ).repartition(4)
    parsed_df = input_df.select(
        "text", parsing.parse_double("text").alias("number")
    ).dropna()
    assert dict(parsed_df.collect()) == {
        text: float(text) for text in texts if decimal_pattern.fullmatch(text)
    }


def test_clock_ignores_daylight_saving_gap(spark):
    times = [(datetime(2013, 3, 10, 1, 59), datetime(2013, 3, 10, 2, 30))]
    start, end = F.col("a"), F.col("b")
    result_df = create_small_df(
        spark, times, "a timestamp_ntz, b timestamp_ntz"
    ).select(
        clock.seconds_between(start, end),
        clock.period_start(end, clock.HOUR),
        clock.year_month(end),
    )
    assert collect_tuples(result_df) == [(1860, datetime(2013, 3, 10, 2), 201303)]


def test_parse_trips_derives_distance_and_speed(spark):
    equator_coords = {
        "pickup_longitude": "0",
        "pickup_latitude": "0",
        "dropoff_latitude": "0",
    }
    trips = [
        make_raw_trip(
            trip_distance="10",
            trip_time_in_secs="1800",
            dropoff_longitude="1",
            **equator_coords
        ),
        make_raw_trip(
            trip_distance="-1",
            trip_time_in_secs="0",
            dropoff_longitude="180",
            **equator_coords
        ),
        make_raw_trip(
            trip_distance="0",
            trip_time_in_secs="0",
            dropoff_longitude="0",
            **equator_coords
        ),
        make_raw_trip(
            trip_distance="1",
            trip_time_in_secs="",
            dropoff_longitude="",
            **equator_coords
        ),
    ]
    parsed_df = records.parse_trips(make_raw_trips_df(spark, trips))
    assert_same_rows(
        parsed_df.select(
            "trip_distance_km", "average_speed_kmh", "great_circle_distance_km"
        ),
        [
            (16.0934, 32.1868, 111.319490793),
            (-1.60934, -math.inf, math.pi * 6378.137),
            (0.0, math.nan, 0.0),
            (1.60934, None, None),
        ],
    )


def test_join_fans_out_on_duplicate_keys_and_drops_null_keys(spark):
    keys = [{}, {}, {"medallion": ""}, {"pickup_datetime": "yesterday"}]
    trips = [make_raw_trip(**key) for key in [*keys, {"hack_license": "h1"}]]
    fares = [
        make_raw_fare(tip_amount="", **key) for key in [*keys, {"hack_license": "H1 "}]
    ]
    index = ZoneIndex.of_boroughs(make_boroughs_df(spark))
    joined_df = records.build_rides(
        make_raw_trips_df(spark, trips), make_raw_fares_df(spark, fares), index
    )
    assert joined_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in RIDE_SCHEMA
    ]
    valid_df = cleaning.clean(joined_df).select(
        "vendor_id", "pickup_borough", "taxi_revenue"
    )
    assert collect_tuples(valid_df) == [("V2", "Manhattan", None)] * 4


RULE_VIOLATION_CASES = [
    ({}, []),
    ({"tip_amount": None, "dropoff_datetime": None}, []),
    ({"rate_code": 5}, ["not_negotiated"]),
    ({"rate_code": None}, ["not_negotiated", "plausible_distance"]),
    ({"average_speed_kmh": 120.0}, ["speed_ceiling"]),
    ({"average_speed_kmh": math.nan}, ["speed_ceiling"]),
    ({"average_speed_kmh": 1.0}, ["speed_floor"]),
    ({"average_speed_kmh": None}, ["speed_ceiling", "speed_floor"]),
    ({"dropoff_borough": "NA"}, ["in_boroughs"]),
    ({"pickup_borough": None}, ["in_boroughs"]),
    ({"great_circle_distance_km": 3.5}, ["plausible_distance"]),
    ({"great_circle_distance_km": None, "rate_code": 2}, []),
    ({"passenger_count": 0, "fare_amount": 0.0}, ["has_passengers", "positive_fare"]),
    ({"trip_time_in_secs": 86400}, ["under_a_day"]),
    ({"trip_time_in_secs": 86399}, []),
]


def test_every_ride_is_valid_or_rejected_with_failed_rules(spark):
    rides_df = rides(
        spark,
        [
            ride(medallion=str(i), **overrides)
            for i, (overrides, _) in enumerate(RULE_VIOLATION_CASES)
        ],
    )
    results = collect_tuples(
        cleaning.get_rejected_rides(rides_df).select("medallion", "failed_rules")
    )
    results += [(row.medallion, []) for row in cleaning.clean(rides_df).collect()]
    assert_same_rows(
        results,
        [
            (str(i), failed_rules)
            for i, (_, failed_rules) in enumerate(RULE_VIOLATION_CASES)
        ],
    )


def test_cleaning_thresholds_are_configurable(spark):
    assert cleaning.clean(
        rides(spark, [ride()]), cleaning.CleaningRules(max_speed_kmh=18)
    ).isEmpty()


def test_rule_audit_lists_every_rule_for_empty_input(spark):
    audit_df = cleaning.audit_rules(rides(spark, [])).drop("rule")
    assert collect_tuples(audit_df) == [
        (rule_number, 0, 0, 0) for rule_number in range(1, 9)
    ]


def test_half_cents_round_away_from_zero(spark):
    fares = [
        make_raw_fare(tip_amount="1.005", total_amount="11.51"),
        make_raw_fare(tip_amount="-1.005", total_amount="9.49"),
        make_raw_fare(total_amount="12.47"),
        make_raw_fare(surcharge="--"),
    ]
    parsed_df = records.parse_fares(make_raw_fares_df(spark, fares)).withColumn(
        "file_month", F.lit(3)
    )
    assert collect_tuples(audits.audit_totals(parsed_df)) == [("V2", 3, 4, 1, 1, -3)]


def test_delivery_audit_handles_month_with_only_duplicates(spark):
    months = F.explode(F.lit([3, 4, 4]))
    fares_df = make_raw_fares_df(
        spark, [make_raw_fare(), make_raw_fare(pickup_datetime=None)]
    ).withColumn("file_month", months)
    assert_same_rows(
        audits.audit_deliveries(fares_df), [(3, 2, 1, 0, 0), (4, 4, 2, 2, 4)]
    )
