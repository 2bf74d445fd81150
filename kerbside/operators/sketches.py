"""Approximate aggregations using sketches whose size is bounded regardless of the ride count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.measures import grid_index
from kerbside.schemas import DROPOFF_COORDS, PICKUP_COORDS

DURATION_QUANTILES = {"p50_secs": 0.5, "p90_secs": 0.9, "p99_secs": 0.99}
ROUTE_COLUMNS = ["pickup_x", "pickup_y", "dropoff_x", "dropoff_y"]

# Per-partition sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def build_daily_driver_sketches(rides: DataFrame, precision: int = 14) -> DataFrame:
    """Return the ride count and a HyperLogLog sketch of drivers for each pickup date.

    At the default precision a sketch takes at most 16 KiB and its standard error is 0.8%.
    """
    # Hash first so that an empty licence is counted; the sketch ignores empty strings.
    driver_sketch = F.hll_sketch_agg(F.xxhash64("hack_license"), precision)
    by_date = rides.groupBy(F.col("pickup_datetime").cast("date").alias("pickup_date"))
    return by_date.agg(
        F.count("*").alias("rides"), driver_sketch.alias("driver_sketch")
    )


def estimate_active_drivers(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into ride counts and approximate distinct driver counts per day, month and year."""
    date = F.col("pickup_date")
    period_starts = {
        "day": date,
        "month": F.trunc(date, "month"),
        "year": F.trunc(date, "year"),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), day.alias("period_start"))
        for grain, day in period_starts.items()
    )
    driver_count = F.hll_sketch_estimate(F.hll_union_agg("driver_sketch"))
    return (
        daily_sketches.select(F.inline(F.array(*periods)), "rides", "driver_sketch")
        .groupBy("grain", "period_start")
        .agg(F.sum("rides").alias("rides"), driver_count.alias("drivers"))
    )


def estimate_duration_quantiles(rides: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 ride durations per borough pair, with a rank error of at most ``rides / accuracy``."""
    quantiles = F.percentile_approx(
        "trip_time_in_secs", list(DURATION_QUANTILES.values()), accuracy
    )
    return rides.groupBy("pickup_borough", "dropoff_borough").agg(
        F.count("*").alias("rides"),
        *(quantiles[i].alias(name) for i, name in enumerate(DURATION_QUANTILES)),
    )


def estimate_frequent_routes(
    rides: DataFrame, min_support: float = 0.002, cells_per_degree: int = 100
) -> DataFrame:
    """Return all cell-to-cell routes with at least ``min_support`` of the rides, and none with under half of that.

    A fixed-size frequent-items sketch bounds the error in each route's support to a quarter of ``min_support``,
    so the reporting threshold is three quarters of ``min_support``.
    """
    max_tracked = round(20 / min_support)
    top_k = round(2 / min_support)
    cells = (
        grid_index(coord, cells_per_degree) for coord in PICKUP_COORDS + DROPOFF_COORDS
    )
    # Group by a constant so empty input yields no rows; a global aggregate would fail with no sketches to merge.
    merged_sketch = (
        rides.select(
            F.concat_ws(" ", *cells).alias("route"),
            F.spark_partition_id().alias("task"),
        )
        .groupBy(F.col("task") % _MERGE_GROUPS)
        .agg(
            F.count("*").alias("rides"),
            F.expr(f"approx_top_k_accumulate(route, {max_tracked}) AS sketch"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.sum("rides").alias("rides"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        )
    )
    indices = F.split("item", " ").cast("array<long>")
    return (
        merged_sketch.select(
            "rides", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .where(F.col("count") >= 0.75 * min_support * F.col("rides"))
        .select(
            *(indices[i].alias(name) for i, name in enumerate(ROUTE_COLUMNS)),
            F.col("count").alias("estimated_rides"),
        )
    )
