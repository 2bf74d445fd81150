"""Demand trends. Rides are pre-aggregated by calendar period to keep window function inputs small."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.cluster.scratch import pin


def compute_daily_trend(rides: DataFrame) -> DataFrame:
    """Return gap-filled daily rides and revenue, with a 7-day moving average and a 7-day lag of the ride count."""
    date, lag = F.col("pickup_date"), F.col("lag")
    daily = rides.groupBy(
        F.col("pickup_datetime").cast("date").alias("pickup_date")
    ).agg(F.count("*").alias("rides"), F.sum("taxi_revenue").alias("revenue"))
    daily = pin(daily, "daily-rides").frame
    date_spine = daily.agg(F.sequence(F.min(date), F.max(date)).alias("dates")).select(
        F.posexplode("dates").alias("day_no", "pickup_date")
    )
    # Explode each day over lags 0-7 so that it contributes to its own date and the next seven.
    rolling_totals = (
        daily.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(7))))
        .groupBy(F.date_add(date, lag).alias("pickup_date"))
        .agg(
            F.sum(F.when(lag == 0, F.col("rides"))).alias("rides"),
            F.sum(F.when(lag == 0, F.col("revenue"))).alias("revenue"),
            F.sum(F.when(lag < 7, F.col("rides"))).alias("rides_7d"),
            F.sum(F.when(lag == 7, F.col("rides"))).alias("rides_week_before"),
        )
    )
    return (
        date_spine.join(rolling_totals, "pickup_date", "left")
        .fillna(0)
        .select(
            date,
            "rides",
            "revenue",
            (F.col("rides_7d") / F.least(F.col("day_no") + 1, F.lit(7))).alias(
                "avg_rides_7d"
            ),
            F.when(F.col("day_no") >= 7, F.col("rides_week_before")).alias(
                "rides_week_before"
            ),
        )
    )


def compute_year_over_year(rides: DataFrame) -> DataFrame:
    """Return monthly ride counts and mean fares per borough, with ratios to the same month of the previous year."""
    monthly = rides.groupBy(
        F.year("pickup_datetime").alias("year"),
        F.month("pickup_datetime").alias("month"),
        "pickup_borough",
    ).agg(F.count("*").alias("rides"), F.avg("fare_amount").alias("avg_fare"))
    prior_year_window = (
        Window.partitionBy("month", "pickup_borough")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )

    def yoy_ratio(column: str) -> Column:
        return F.try_divide(column, F.max(column).over(prior_year_window))

    return monthly.withColumns(
        {"rides_ratio": yoy_ratio("rides"), "fare_ratio": yoy_ratio("avg_fare")}
    )


def compute_daily_control_totals(rides: DataFrame) -> DataFrame:
    """Compute control totals for a loaded table: rides, fares and revenue per pickup date and borough."""
    return rides.groupBy(
        F.col("pickup_datetime").cast("date").alias("pickup_date"), "pickup_borough"
    ).agg(
        F.count("*").alias("rides"),
        F.sum("fare_amount").alias("sum_fare_amount"),
        F.sum("taxi_revenue").alias("sum_taxi_revenue"),
    )
