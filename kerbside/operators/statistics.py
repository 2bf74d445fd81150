"""Grouped ride statistics.

Statistics are derived from sums and counts, so fine-grained aggregates can be rolled up to coarser ones, and
stored totals can be updated incrementally, without rescanning the rides.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.cluster.scratch import pin
from kerbside.functions.measures import bin_index
from kerbside.operators.cleaning import STANDARD_RATE
from kerbside.operators.quantiles import exact_quantiles_from_counts

# Derived grouping keys: date parts of the pickup time, and histogram bins given as (column, bin width).
CALENDAR_KEYS = {
    "day_year": F.dayofyear,
    "day_week": F.dayofweek,
    "month": F.month,
    "hour": F.hour,
}
HISTOGRAM_KEYS = {
    "distance_bin": ("trip_distance_km", 1),
    "speed_class": ("average_speed_kmh", 5),
    "duration_class": ("trip_time_in_secs", 30),
    "revenue_bin": ("taxi_revenue", 5),
}

_AVG_COLUMNS = ["tip_amount", "trip_time_in_secs", "trip_distance_km", "taxi_revenue"]
_SUM_COLUMNS = ["trip_time_in_secs", "trip_distance_km", "taxi_revenue"]

TOTAL_SOURCE_COLUMNS = {
    "total_passengers": "passenger_count",
    "total_distance_km": "trip_distance_km",
    "total_revenue": "taxi_revenue",
    "total_tips": "tip_amount",
    "total_fares": "fare_amount",
    "total_duration": "trip_time_in_secs",
}


def grouping(name: str) -> Column:
    """Resolve ``name`` to a calendar or histogram key, falling back to the ride column of that name."""
    if name in CALENDAR_KEYS:
        return CALENDAR_KEYS[name]("pickup_datetime").alias(name)
    if name in HISTOGRAM_KEYS:
        return bin_index(*HISTOGRAM_KEYS[name]).alias(name)
    return F.col(name)


def pre_aggregate_rides(rides: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the sums and counts from which ``roll_up`` derives statistics for any subset of ``keys``."""
    return rides.groupBy(*map(grouping, keys)).agg(
        F.count("*").alias("count"),
        F.sum("passenger_count").alias("sum_passengers"),
        *(F.sum(name).alias(f"sum_{name}") for name in _AVG_COLUMNS),
        *(F.count(name).alias(f"known_{name}") for name in _AVG_COLUMNS),
    )


def _finalize_stats(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sums.dropna(subset=list(keys)).selectExpr(
        *(f"`{key}`" for key in keys),
        *(
            f"try_divide(sum_{name}, known_{name}) AS avg_{name}"
            for name in _AVG_COLUMNS
        ),
        "count",
        *(f"sum_{name}" for name in _SUM_COLUMNS),
        "sum_passengers",
    )


def roll_up(sums: DataFrame, *keys: str) -> DataFrame:
    """Roll up the output of ``pre_aggregate_rides`` to the standard statistics for a subset of its keys."""
    additive_cols = [
        name
        for name in sums.columns
        if name == "count" or name.startswith(("sum_", "known_"))
    ]
    return _finalize_stats(
        sums.groupBy(*keys).agg(
            *(F.expr(f"sum({name}) AS {name}") for name in additive_cols)
        ),
        keys,
    )


def compute_ride_stats(rides: DataFrame, *keys: str) -> DataFrame:
    """Compute the ride count and tip, duration, distance, revenue and passenger statistics. Null keys are dropped."""
    return _finalize_stats(pre_aggregate_rides(rides, keys), keys)


def compute_stats_per_column(rides: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the standard statistics by each column separately in one pass, keyed by ``group_column, group_value``."""
    groups = (
        F.struct(
            F.lit(name).alias("group_column"),
            grouping(name).cast("string").alias("group_value"),
        )
        for name in columns
    )
    return compute_ride_stats(
        rides.select("*", F.inline(F.array(*groups))), "group_column", "group_value"
    )


def additive_agg_exprs() -> list[Column]:
    """Return the aggregate expressions for driver or vehicle totals that are additive across batches."""
    return [
        F.count("*").alias("count"),
        *(F.sum(column).alias(name) for name, column in TOTAL_SOURCE_COLUMNS.items()),
    ]


def compute_totals_by(rides: DataFrame, key: str) -> DataFrame:
    """Compute totals per key. Speed is the unweighted mean over rides, not total distance over total time."""
    avg_speed = F.avg("average_speed_kmh").alias("global_average_speed_kmh")
    return rides.groupBy(key).agg(*additive_agg_exprs(), avg_speed)


def compute_vehicle_totals(rides: DataFrame) -> DataFrame:
    return compute_totals_by(rides, "medallion")


def compute_driver_totals(rides: DataFrame) -> DataFrame:
    """Compute totals per driver, including revenue per second and per kilometre."""
    return compute_totals_by(rides, "hack_license").withColumns(
        {
            "time_efficiency": F.try_divide("total_revenue", "total_duration"),
            "distance_efficiency": F.try_divide("total_revenue", "total_distance_km"),
        }
    )


def compute_group_percentages(rides: DataFrame, key: str) -> DataFrame:
    """Return each group's ``count`` and its ``percent`` of all rides."""
    total = rides.select(F.count("*")).scalar()
    return (
        rides.groupBy(key).count().withColumn("percent", 100 * (F.col("count") / total))
    )


def compute_high_fare_histogram(
    rides: DataFrame, bin_width: float = 5, above_bin: int = 10
) -> DataFrame:
    """Return the histogram of standard-rate fares for bins greater than ``above_bin``."""
    # The fare_amount filter is redundant with the bin filter, but enables Parquet predicate pushdown.
    high_fares = rides.where(
        (F.col("rate_code") == STANDARD_RATE)
        & (F.col("fare_amount") >= above_bin * bin_width)
    )
    histogram = high_fares.groupBy(
        bin_index("fare_amount", bin_width).alias("fare_bin")
    ).count()
    return histogram.where(F.col("fare_bin") > above_bin)


def compute_tip_rates(rides: DataFrame) -> DataFrame:
    """Compute tip statistics by normalised payment type and pickup hour, excluding rides with a null tip."""
    keys = ["payment", "hour"]
    tip_counts = (
        rides.where("tip_amount IS NOT NULL")
        .groupBy("payment_type", grouping("hour"), F.col("tip_amount").alias("value"))
        .agg(F.count("*").alias("size"), F.sum("fare_amount").alias("fares"))
        .withColumn(
            "payment",
            F.expr("coalesce(nullif(upper(trim(payment_type)), ''), 'UNKNOWN')"),
        )
    )
    tip_counts = pin(tip_counts, "tips").frame
    totals = tip_counts.groupBy(*keys).agg(
        F.sum("size").alias("rides"),
        F.expr("sum(IF(value > 0, size, 0)) AS tipped_rides"),
        F.expr("try_divide(100 * sum(value * size), sum(fares)) AS tip_percent"),
    )
    return totals.join(
        exact_quantiles_from_counts(tip_counts, keys, {"median_tip": 0.5}), keys
    )
