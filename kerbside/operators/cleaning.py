"""Data-quality rules that filter out rides with meter and GPS faults."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.cluster.scratch import Checkpoint
from kerbside.functions.clock import DAY
from kerbside.operators.records import (
    NO_BOROUGH,
    find_skewed_ride_keys,
    join_trips_and_fares,
    parse_fares,
    parse_trips,
    with_boroughs,
)
from kerbside.spatial.index import ZoneIndex

STANDARD_RATE = 1
NEGOTIATED_RATE = 5

# Rules grouped by required input: a parsed trip, its boroughs, or a parsed fare.
TRIP_RULES = [
    "not_negotiated",
    "has_passengers",
    "under_a_day",
    "speed_ceiling",
    "speed_floor",
    "plausible_distance",
]
ZONE_RULES = ["in_boroughs"]
FARE_RULES = ["positive_fare"]


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds for a valid ride. All bounds are exclusive, and a null fails any rule that depends on it."""

    max_speed_kmh: float = 120
    min_speed_kmh: float = 1
    max_seconds: int = DAY
    gps_margin_km: float = 0.5

    def conditions(self) -> dict[str, Column]:
        """Return the pass condition for each rule, in rule-number order."""
        rate = F.col("rate_code")
        speed = F.col("average_speed_kmh")
        is_plausible_distance = (
            F.col("great_circle_distance_km")
            < F.col("trip_distance_km") + self.gps_margin_km
        )
        return {
            "not_negotiated": rate != NEGOTIATED_RATE,
            "speed_ceiling": speed < self.max_speed_kmh,
            "in_boroughs": (F.col("pickup_borough") != NO_BOROUGH)
            & (F.col("dropoff_borough") != NO_BOROUGH),
            "plausible_distance": F.when(
                rate == STANDARD_RATE, is_plausible_distance
            ).otherwise(rate.isNotNull()),
            "has_passengers": F.col("passenger_count") > 0,
            "positive_fare": F.col("fare_amount") > 0,
            "under_a_day": F.col("trip_time_in_secs") < self.max_seconds,
            "speed_floor": speed > self.min_speed_kmh,
        }

    def passed(self, rule_names: Sequence[str] | None = None) -> Column:
        """Check whether a row passes the named rules (all by default). A null result counts as a failure."""
        conditions = self.conditions()
        return reduce(
            operator.and_, (conditions[name] for name in rule_names or conditions)
        )


DEFAULT_RULES = CleaningRules()


def _failure_bitmask(conditions: dict[str, Column]) -> Column:
    """Build a bitmask of failed rules, with the first rule in the least significant bit."""
    bits = (
        F.when(condition, 0).otherwise(1 << index)
        for index, condition in enumerate(conditions.values())
    )
    return reduce(operator.add, bits)


def clean(
    df: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    rule_names: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the parsed rows that pass the named rules (all by default)."""
    return df.where(rules.passed(rule_names))


def _with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown with a generator, so that downstream filters do not recompute the columns."""
    return df.selectExpr("inline(array(struct(*)))")


def build_clean_rides(
    raw_trips: DataFrame,
    raw_fares: DataFrame,
    boroughs: ZoneIndex,
    rules: CleaningRules = DEFAULT_RULES,
    skewed_keys: Checkpoint | None = None,
) -> DataFrame:
    """Parse, clean and join raw trips and fares. Invalid rows are dropped early, before the lookups and the shuffle."""
    trips = clean(_with_pushdown_barrier(parse_trips(raw_trips)), rules, TRIP_RULES)
    trips = clean(
        _with_pushdown_barrier(with_boroughs(trips, boroughs)), rules, ZONE_RULES
    )
    fares = clean(_with_pushdown_barrier(parse_fares(raw_fares)), rules, FARE_RULES)
    return join_trips_and_fares(
        trips, fares, skewed_keys or find_skewed_ride_keys(raw_fares)
    )


def get_rejected_rides(
    rides: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rides that ``clean`` removes, listing every rule they fail in ``failed_rules``."""
    conditions = rules.conditions()
    failed_rules = (
        F.when(condition, None).otherwise(name)
        for name, condition in conditions.items()
    )
    return rides.where(_failure_bitmask(conditions) != 0).withColumn(
        "failed_rules", F.array_compact(F.array(*failed_rules))
    )


def audit_rules(rides: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """For each rule, count the rides that fail it, that fail only it, and that pass it and all earlier rules."""
    conditions = rules.conditions()
    failure_mask = F.col("failures")

    def count_rides_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    rule_stats = (
        F.struct(
            F.lit(index + 1).alias("rule_no"),
            F.lit(name).alias("rule"),
            count_rides_where(failure_mask.bitwiseAND(1 << index) != 0).alias("failed"),
            count_rides_where(failure_mask == 1 << index).alias("failed_alone"),
            count_rides_where(failure_mask % (2 << index) == 0).alias("remaining"),
        )
        for index, name in enumerate(conditions)
    )
    mask_counts = rides.groupBy(_failure_bitmask(conditions).alias("failures")).count()
    return mask_counts.agg(F.array(*rule_stats).alias("rules")).select(
        F.inline("rules")
    )


def is_waiting_ride(min_seconds: int = 1200, max_speed_kmh: float = 5) -> Column:
    """Check whether the taxi was mostly stationary with the meter running.

    Never null, so the predicate and its negation together cover every row.
    """
    is_waiting = (F.col("trip_time_in_secs") >= min_seconds) & (
        F.col("average_speed_kmh") < max_speed_kmh
    )
    return F.coalesce(is_waiting, F.lit(False))
