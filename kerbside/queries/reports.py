"""Statistics, rankings and trends on the rides table. Row order is not guaranteed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.models import duration, fares
from kerbside.operators import rankings, sketches, statistics, trends
from kerbside.operators.cleaning import build_clean_rides
from kerbside.plans import reports
from kerbside.plans.ingest import read_raw_tables
from kerbside.sources.tables import Store, read_table


def _compute_stats(spark: SparkSession, data_dir: str, *group_keys: str) -> DataFrame:
    return statistics.compute_ride_stats(
        read_table(spark, data_dir, "rides"), *group_keys
    )


def ride_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides, distinct drivers and vehicles, and the rides used by the models."""
    rides = read_table(spark, data_dir, "rides")
    # Multiple distinct counts expand their input rows, so pre-aggregate by driver, vehicle and rate code.
    grouped_counts = rides.groupBy("hack_license", "medallion", "rate_code").agg(
        F.count("*").alias("count"), F.count_if(duration.in_cohort()).alias("in_cohort")
    )
    is_modelled = fares.is_modelled()
    return grouped_counts.agg(
        F.sum("count").alias("rides"),
        F.count_distinct("hack_license").alias("drivers"),
        F.count_distinct("medallion").alias("vehicles"),
        F.sum(F.when(is_modelled, F.col("count"))).alias("fare_model_rides"),
        F.count_distinct(F.when(is_modelled, F.col("rate_code"))).alias(
            "fare_model_codes"
        ),
        F.sum("in_cohort").alias("duration_model_rides"),
    ).fillna(0)


def rate_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per rate code, including unrecognised codes."""
    return read_table(spark, data_dir, "rides").groupBy("rate_code").count()


def pickup_borough_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ride counts, tips, duration, distance and revenue by pickup borough."""
    return _compute_stats(spark, data_dir, "pickup_borough")


def dropoff_borough_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ride counts, tips, duration, distance and revenue by dropoff borough."""
    return _compute_stats(spark, data_dir, "dropoff_borough")


def borough_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the origin-destination matrix of rides, tips and revenue between boroughs."""
    return _compute_stats(spark, data_dir, "pickup_borough", "dropoff_borough").drop(
        "sum_passengers"
    )


def delivered_borough_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the borough origin-destination matrix from raw trips and fares to preview a year before ingestion."""
    rides = build_clean_rides(*read_raw_tables(spark, data_dir))
    return statistics.compute_ride_stats(
        rides, "pickup_borough", "dropoff_borough"
    ).drop("sum_passengers")


def day_of_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride statistics by day of year (1-based) across all years."""
    return _compute_stats(spark, data_dir, "day_year")


def weekday_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride statistics by day of week (1 = Sunday)."""
    return _compute_stats(spark, data_dir, "day_week")


def month_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride statistics by month across all years."""
    return _compute_stats(spark, data_dir, "month")


def hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride statistics by pickup hour in local time."""
    return _compute_stats(spark, data_dir, "hour")


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride statistics by distance, in 1 km bins."""
    return _compute_stats(spark, data_dir, "distance_bin")


def speed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride statistics by speed, in 5 km/h bins."""
    return _compute_stats(spark, data_dir, "speed_class")


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride statistics by duration, in 30-second bins."""
    return _compute_stats(spark, data_dir, "duration_class")


def revenue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride statistics by revenue, in $5 bins, excluding rides with null revenue."""
    return _compute_stats(spark, data_dir, "revenue_bin")


def stats_by_any_column(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("vendor_id", "payment_type", "passenger_count"),
) -> DataFrame:
    """Compute ride statistics by each column separately (default: vendor, payment type and passenger count)."""
    return statistics.compute_stats_per_column(
        read_table(spark, data_dir, "rides"), columns
    )


def standard_fare_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count standard-rate fares of $55 or more, in $5 bins."""
    return statistics.compute_high_fare_histogram(read_table(spark, data_dir, "rides"))


def longest_duration_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride statistics for the five highest non-empty duration bins."""
    return rankings.top_n(
        duration_histogram(spark, data_dir), [F.desc("duration_class")], 5
    )


def pickup_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borough's percentage of all pickups."""
    return statistics.compute_group_percentages(
        read_table(spark, data_dir, "rides"), "pickup_borough"
    )


def tip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tip rates by payment type and hour. Cash tips are rarely recorded."""
    return statistics.compute_tip_rates(read_table(spark, data_dir, "rides"))


def driver_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ride counts, revenue and distance by driver, with revenue per second and per kilometre."""
    return statistics.compute_driver_totals(read_table(spark, data_dir, "rides"))


def vehicle_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ride counts, revenue and distance by vehicle."""
    return statistics.compute_vehicle_totals(read_table(spark, data_dir, "rides"))


def driver_leaderboards(
    spark: SparkSession, data_dir: str, size: int = 100
) -> DataFrame:
    """Return the top ``size`` drivers for each of seven metrics."""
    return rankings.build_leaderboards(
        driver_totals(spark, data_dir), "hack_license", rankings.DRIVER_METRICS, size
    )


def vehicle_leaderboard(
    spark: SparkSession, data_dir: str, size: int = 100
) -> DataFrame:
    """Return the top ``size`` vehicles by distance driven with passengers."""
    sort_order = rankings.ranking_order("total_distance_km", "medallion")
    return rankings.top_n(vehicle_totals(spark, data_dir), sort_order, size)


def driver_efficiency_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drivers with implausibly high revenue per second or per kilometre."""
    return rankings.find_efficiency_outliers(driver_totals(spark, data_dir))


def daily_ride_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily demand with a 7-day moving average to smooth out weekly seasonality."""
    return trends.compute_daily_trend(read_table(spark, data_dir, "rides"))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each borough's monthly demand and fares with the same month of the previous year."""
    return trends.compute_year_over_year(read_table(spark, data_dir, "rides"))


def approx_active_drivers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write one sketch per day and merge them to estimate distinct drivers per day, month and year."""
    daily_sketches = sketches.build_daily_driver_sketches(
        read_table(spark, data_dir, "rides")
    )
    return sketches.estimate_active_drivers(
        Store.at(spark, root).write("daily_driver_sketches", daily_sketches)
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of ride duration for each borough pair."""
    return sketches.estimate_duration_quantiles(read_table(spark, data_dir, "rides"))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent routes between grid cells, with approximate counts."""
    return sketches.estimate_frequent_routes(read_table(spark, data_dir, "rides"))


def analysis_reports(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the fifteen standard reports and return all their values in long format."""
    store = Store.at(spark, root)
    reports.run_reports(store, read_table(spark, data_dir, "rides"))
    return reports.report_values(store)


def dashboard_series(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the dashboard reports and return the ordered, labelled series for their bar charts."""
    store = Store.at(spark, root)
    reports.run_reports(
        store, read_table(spark, data_dir, "rides"), names=reports.CHARTED_MEASURES
    )
    return reports.chart_series(store)
