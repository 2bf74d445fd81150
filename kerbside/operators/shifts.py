"""Sessionize rides into driver shifts: consecutive rides with no break between them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import period_number, seconds_between
from kerbside.operators.sequences import BREAK_SECONDS

# The aggregate function applied to each column when merging partial shifts.
_SHIFT_AGGREGATIONS = {
    "shift_start": "min",
    "shift_end": "max",
    "rides": "sum",
    "occupied_seconds": "sum",
    "revenue": "sum",
}


def _to_partial_shifts(rides: DataFrame, break_seconds: int) -> DataFrame:
    """Map each ride to a single-ride shift, bucketed by pickup time into a ``block`` of ``break_seconds``."""
    return rides.select(
        "hack_license",
        "medallion",
        period_number(F.col("pickup_datetime"), break_seconds).alias("block"),
        F.col("pickup_datetime").alias("shift_start"),
        F.greatest("pickup_datetime", "dropoff_datetime").alias("shift_end"),
        F.lit(1).alias("rides"),
        F.col("trip_time_in_secs").alias("occupied_seconds"),
        F.col("taxi_revenue").alias("revenue"),
    )


def _shift_agg_exprs(over_clause: str = "") -> list[Column]:
    return [
        F.expr(f"{agg_fn}({name}) {over_clause} AS {name}")
        for name, agg_fn in _SHIFT_AGGREGATIONS.items()
    ]


def _with_shift_no(partial_shifts: DataFrame, break_seconds: int) -> DataFrame:
    driver_window = Window.partitionBy("hack_license").orderBy("shift_start")
    latest_end = F.max("shift_end").over(
        driver_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_after_break = seconds_between(latest_end, F.col("shift_start")) >= break_seconds
    return partial_shifts.withColumn("after_break", is_after_break).withColumn(
        "shift_no", F.count_if("after_break").over(driver_window)
    )


def build_partial_shifts(
    rides: DataFrame, break_seconds: int = BREAK_SECONDS
) -> DataFrame:
    """Pre-aggregate rides into one partial shift per driver and time block.

    Rides that start in the same block cannot have a break between them, so a simple aggregation merges them.
    This limits skew: even a licence with a third of all rides is reduced to a few rows per day.
    """
    return (
        _to_partial_shifts(rides, break_seconds)
        .groupBy("hack_license", "block")
        .agg(*_shift_agg_exprs())
        .drop("block")
    )


def merge_partial_shifts(
    partial_shifts: DataFrame, break_seconds: int = BREAK_SECONDS
) -> DataFrame:
    """Merge partial or complete shifts with no break between them. The result is independent of batching."""
    numbered = _with_shift_no(partial_shifts, break_seconds)
    return (
        numbered.groupBy("hack_license", "shift_no")
        .agg(*_shift_agg_exprs())
        .drop("shift_no")
    )


def driver_shifts(rides: DataFrame, break_seconds: int = BREAK_SECONDS) -> DataFrame:
    """Return one row per shift with its start, end, ride count, occupied seconds, revenue and vehicle count."""
    block_keys = ["hack_license", "block"]
    partial_shifts = _to_partial_shifts(rides, break_seconds)
    blocks = _with_shift_no(
        partial_shifts.groupBy(*block_keys).agg(*_shift_agg_exprs()), break_seconds
    )
    shift_totals = blocks.select(
        *block_keys, *_shift_agg_exprs("OVER (PARTITION BY hack_license, shift_no)")
    )
    return (
        partial_shifts.select(*block_keys, "medallion")
        .distinct()
        .join(shift_totals, block_keys)
        .groupBy("hack_license", *_SHIFT_AGGREGATIONS)
        .agg(F.count_distinct("medallion").alias("vehicles"))
    )
