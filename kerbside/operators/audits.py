"""Data-quality reports on raw trips and fares, which carry the ``file_month`` of their source file."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from kerbside.functions.parsing import parse_column, parse_time
from kerbside.operators.records import parse_columns
from kerbside.schemas import (
    AMOUNT_COLUMNS,
    FARE_ITEM_COLUMNS,
    RIDE_KEY,
    TEXT,
    TRIP_FIELDS,
)

# The smallest amount that overflows decimal(28,2).
_DECIMAL_RANGE = 1e26


def audit_fields(raw_df: DataFrame, fields: dict[str, DataType]) -> DataFrame:
    """Count missing, unparseable and parseable values per month and non-text field."""
    typed_fields = {
        name: data_type for name, data_type in fields.items() if data_type != TEXT
    }
    counts = (
        F.struct(
            F.lit(name),
            F.expr(f"count_if({name} <> '')"),
            F.count(parse_column(name, data_type)),
        )
        for name, data_type in typed_fields.items()
    )
    return (
        raw_df.groupBy("file_month")
        .agg(F.count("*").alias("delivered"), F.array(*counts).alias("counts"))
        .selectExpr("*", "inline_outer(counts) AS (field, filled, readable)")
        .selectExpr(
            "file_month",
            "field",
            "delivered - filled AS missing",
            "filled - readable AS unreadable",
            "readable",
        )
    )


def audit_deliveries(raw_df: DataFrame) -> DataFrame:
    """Count delivered rows, rows without a parseable pickup time, late-arriving rows and duplicates per month.

    Among identical rows, one in the earliest month is the original and the others count as ``repeated``.
    """
    pickup_month = F.month(parse_time("pickup_datetime"))
    monthly_counts = raw_df.groupBy("file_month").agg(
        F.count("*").alias("delivered"),
        F.count_if(pickup_month.isNull()).alias("undated"),
        F.count_if(pickup_month < F.col("file_month")).alias("late"),
    )
    first_seen = raw_df.groupBy(*raw_df.drop("file_month").columns).agg(
        F.min("file_month").alias("file_month")
    )
    first_seen_counts = first_seen.groupBy("file_month").count()
    duplicate_count = F.col("delivered") - F.coalesce("count", F.lit(0))
    return monthly_counts.join(first_seen_counts, "file_month", "left").select(
        *monthly_counts.columns, duplicate_count.alias("repeated")
    )


def reconcile_trips_and_fares(raw_trips: DataFrame, raw_fares: DataFrame) -> DataFrame:
    """Return the ride keys without a one-to-one trip/fare match, with the number of rows a join would produce.

    Both sides are counted rather than joined, so a skewed key costs no more than any other.
    """
    key_cols = parse_columns(TRIP_FIELDS, RIDE_KEY)
    is_trip = F.col("is_trip")
    trip_count = F.col("trips")
    fare_count = F.col("fares")
    key_counts = (
        raw_trips.select(*key_cols, F.lit(True).alias("is_trip"))
        .unionByName(raw_fares.select(*key_cols, F.lit(False).alias("is_trip")))
        .groupBy(*RIDE_KEY)
        .agg(F.count_if(is_trip).alias("trips"), F.count_if(~is_trip).alias("fares"))
    )
    has_null_key = (
        F.isnull("medallion") | F.isnull("hack_license") | F.isnull("pickup_datetime")
    )
    status = (
        F.when(has_null_key, "incomplete_key")
        .when(fare_count == 0, "no_fare")
        .when(trip_count == 0, "no_trip")
        .otherwise("repeated")
    )
    return key_counts.where(
        has_null_key | (trip_count != 1) | (fare_count != 1)
    ).withColumns(
        {
            "status": status,
            "joined_rows": F.when(has_null_key, 0).otherwise(
                F.try_multiply(trip_count, fare_count)
            ),
        }
    )


def _to_cents(amount_col: str) -> Column:
    """Convert an amount to whole cents. Decimals round ties such as 1.005 away from zero; doubles may not."""
    return F.col(amount_col).try_cast("decimal(28,2)") * 100


def audit_totals(fares: DataFrame) -> DataFrame:
    """Report per vendor and month how many parsed fare totals differ from the sum of their items, and by how much.

    Amounts outside the decimal range are compared as doubles. The net difference is null if it overflows a long.
    """

    def subtract_items_from_total(to_amount: Callable[[str], Column]) -> Column:
        return to_amount("total_amount") - sum(map(to_amount, FARE_ITEM_COLUMNS))

    is_complete = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in AMOUNT_COLUMNS))
    cents_diff = subtract_items_from_total(
        lambda name: F.coalesce(_to_cents(name), F.lit(0))
    )
    overflow_diff = subtract_items_from_total(
        lambda name: F.when(F.abs(name) >= _DECIMAL_RANGE, F.col(name)).otherwise(0)
    )
    differences = F.when(is_complete, cents_diff).alias("cents"), F.when(
        is_complete, overflow_diff
    ).otherwise(0).alias("beyond")
    net_cents = F.when(
        F.sum("beyond") == 0, F.coalesce(F.sum("cents"), F.lit(0)).try_cast("long")
    )
    return (
        fares.select("vendor_id", "file_month", *differences)
        .groupBy("vendor_id", "file_month")
        .agg(
            F.count("*").alias("fares"),
            F.count_if(F.isnull("cents")).alias("incomplete"),
            F.expr("count_if(cents <> 0 OR beyond <> 0) AS mismatched"),
            net_cents.alias("net_difference_cents"),
        )
    )
