"""DuckDB SQL equivalents of the queries in ``reports``."""

from kerbside.queries.activity_sql import WAIT_BY_BOROUGH
from kerbside.queries.quality_sql import CLEANED_RIDES

_PAIR_MEASURES = """
    avg(tip_amount) AS avg_tip_amount, avg(trip_time_in_secs) AS avg_trip_time_in_secs,
    avg(trip_distance_km) AS avg_trip_distance_km, avg(taxi_revenue) AS avg_taxi_revenue, count(*) AS count,
    sum(trip_time_in_secs)::BIGINT AS sum_trip_time_in_secs, sum(trip_distance_km) AS sum_trip_distance_km,
    sum(taxi_revenue) AS sum_taxi_revenue"""
_MEASURES = f"{_PAIR_MEASURES}, sum(passenger_count)::BIGINT AS sum_passengers"

TOTAL_MEASURES = """
    count(*) AS count, sum(passenger_count)::BIGINT AS total_passengers,
    sum(trip_distance_km) AS total_distance_km, sum(taxi_revenue) AS total_revenue,
    sum(tip_amount) AS total_tips, sum(fare_amount) AS total_fares,
    sum(trip_time_in_secs)::BIGINT AS total_duration, avg(average_speed_kmh) AS global_average_speed_kmh"""

IN_CONGESTION_COHORT = """
    rate_code = 1 AND average_speed_kmh < 70 AND pickup_borough = 'Manhattan' AND dropoff_borough = 'Manhattan'"""


def _stats_sql(name: str, expression: str) -> str:
    return f"SELECT {expression} AS {name}, {_MEASURES} FROM rides WHERE {expression} IS NOT NULL GROUP BY 1"


RIDE_COUNTS = f"""
SELECT count(*) AS rides, count(DISTINCT hack_license) AS drivers, count(DISTINCT medallion) AS vehicles,
       count(*) FILTER (rate_code BETWEEN 1 AND 5) AS fare_model_rides,
       count(DISTINCT rate_code) FILTER (rate_code BETWEEN 1 AND 5) AS fare_model_codes,
       count(*) FILTER ({IN_CONGESTION_COHORT}) AS duration_model_rides
FROM rides"""

RATE_CODE_COUNTS = "SELECT rate_code, count(*) AS count FROM rides GROUP BY 1"
PICKUP_BOROUGH_STATS = _stats_sql("pickup_borough", "pickup_borough")
DROPOFF_BOROUGH_STATS = _stats_sql("dropoff_borough", "dropoff_borough")
BOROUGH_PAIR_STATS = (
    f"SELECT pickup_borough, dropoff_borough, {_PAIR_MEASURES} FROM rides GROUP BY 1, 2"
)
DELIVERED_BOROUGH_PAIRS = f"WITH rides AS ({CLEANED_RIDES}) {BOROUGH_PAIR_STATS}"
DAY_OF_YEAR_STATS = _stats_sql("day_year", "dayofyear(pickup_datetime)::INT")
WEEKDAY_STATS = _stats_sql("day_week", "(dayofweek(pickup_datetime) + 1)::INT")
MONTH_STATS = _stats_sql("month", "month(pickup_datetime)::INT")
HOUR_STATS = _stats_sql("hour", "hour(pickup_datetime)::INT")
DISTANCE_HISTOGRAM = _stats_sql("distance_bin", "floor(trip_distance_km)::BIGINT")
SPEED_HISTOGRAM = _stats_sql("speed_class", "floor(average_speed_kmh / 5)::BIGINT")
DURATION_HISTOGRAM = _stats_sql(
    "duration_class", "floor(trip_time_in_secs / 30)::BIGINT"
)
REVENUE_HISTOGRAM = _stats_sql("revenue_bin", "floor(taxi_revenue / 5)::BIGINT")

STATS_BY_ANY_COLUMN = " UNION ALL ".join(
    f"SELECT '{column}' AS group_column, * FROM ({_stats_sql('group_value', f'{column}::VARCHAR')})"
    for column in ("vendor_id", "payment_type", "passenger_count")
)

STANDARD_FARE_HISTOGRAM = """
SELECT floor(fare_amount / 5)::BIGINT AS fare_bin, count(*) AS count
FROM rides WHERE rate_code = 1 AND fare_bin > 10 GROUP BY 1"""

LONGEST_DURATION_CLASSES = f"""
SELECT (row_number() OVER (ORDER BY duration_class DESC))::INT AS rank, *
FROM ({DURATION_HISTOGRAM}) QUALIFY rank <= 5"""

PICKUP_SHARE = """
SELECT pickup_borough, count(*) AS count, 100 * count(*) / (SELECT count(*) FROM rides) AS percent
FROM rides GROUP BY 1"""

TIP_RATES = """
SELECT coalesce(nullif(upper(trim(payment_type, ' ')), ''), 'UNKNOWN') AS payment,
       hour(pickup_datetime)::INT AS hour, count(*) AS rides, count(*) FILTER (tip_amount > 0) AS tipped_rides,
       100 * sum(tip_amount) / nullif(sum(fare_amount), 0) AS tip_percent, median(tip_amount) AS median_tip
FROM rides WHERE tip_amount IS NOT NULL GROUP BY 1, 2"""

VEHICLE_TOTALS = f"SELECT medallion, {TOTAL_MEASURES} FROM rides GROUP BY 1"

DRIVER_TOTALS = f"""
SELECT hack_license, {TOTAL_MEASURES}, total_revenue / nullif(total_duration, 0) AS time_efficiency,
       total_revenue / nullif(total_distance_km, 0) AS distance_efficiency
FROM rides GROUP BY 1"""

_DRIVER_VALUES = f"""
UNPIVOT (SELECT *, count AS rides FROM ({DRIVER_TOTALS}))
ON total_revenue, total_tips, total_distance_km, count, total_duration, time_efficiency, distance_efficiency
INTO NAME metric VALUE value"""

DRIVER_LEADERBOARDS = f"""
SELECT metric, (row_number() OVER (PARTITION BY metric ORDER BY round(value, 6) DESC, hack_license))::INT AS rank,
       hack_license, value
FROM ({_DRIVER_VALUES}) QUALIFY rank <= 100"""

VEHICLE_LEADERBOARD = f"""
SELECT (row_number() OVER (ORDER BY round(total_distance_km, 6) DESC, medallion))::INT AS rank, *
FROM ({VEHICLE_TOTALS}) QUALIFY rank <= 100"""

DRIVER_EFFICIENCY_OUTLIERS = f"""
SELECT metric, hack_license, rides, value,
       2.5 * quantile_cont(value, 0.75) OVER peers - 1.5 * quantile_cont(value, 0.25) OVER peers AS fence
FROM ({_DRIVER_VALUES}) WHERE metric LIKE '%efficiency'
WINDOW peers AS (PARTITION BY metric) QUALIFY value - fence > 1e-9"""

DAILY_RIDE_TREND = """
WITH daily AS (
    SELECT pickup_datetime::DATE AS pickup_date, count(*) AS n, sum(taxi_revenue) AS earned FROM rides GROUP BY 1
), calendar AS (
    SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE AS pickup_date
    FROM daily
)
SELECT pickup_date, coalesce(n, 0) AS rides, coalesce(earned, 0) AS revenue,
       avg(coalesce(n, 0)) OVER (ORDER BY pickup_date ROWS 6 PRECEDING) AS avg_rides_7d,
       lag(coalesce(n, 0), 7) OVER (ORDER BY pickup_date) AS rides_week_before
FROM calendar LEFT JOIN daily USING (pickup_date)"""

YEAR_OVER_YEAR = """
WITH monthly AS (
    SELECT year(pickup_datetime)::INT AS year, month(pickup_datetime)::INT AS month, pickup_borough,
           count(*) AS rides, avg(fare_amount) AS avg_fare
    FROM rides GROUP BY ALL
)
SELECT m.*, m.rides / b.rides AS rides_ratio, m.avg_fare / nullif(b.avg_fare, 0) AS fare_ratio
FROM monthly m
LEFT JOIN monthly b ON b.year = m.year - 1 AND b.month = m.month AND b.pickup_borough = m.pickup_borough"""

# Maps each stored report's name to its key columns and query.
REPORTS = {
    "rateCodes": ("rate_code", RATE_CODE_COUNTS),
    "pickups": ("pickup_borough", PICKUP_BOROUGH_STATS),
    "dropoffs": ("dropoff_borough", DROPOFF_BOROUGH_STATS),
    "boroughPairs": ("pickup_borough, dropoff_borough", BOROUGH_PAIR_STATS),
    "topDrivers": ("hack_license", DRIVER_TOTALS),
    "topMedallions": ("medallion", VEHICLE_TOTALS),
    "dayStats": ("day_year", DAY_OF_YEAR_STATS),
    "dayWeekStats": ("day_week", WEEKDAY_STATS),
    "monthStats": ("month", MONTH_STATS),
    "hourStats": ("hour", HOUR_STATS),
    "distStats": ("distance_bin", DISTANCE_HISTOGRAM),
    "speedStats": ("speed_class", SPEED_HISTOGRAM),
    "durationStats": ("duration_class", DURATION_HISTOGRAM),
    "revenueStats": ("revenue_bin", REVENUE_HISTOGRAM),
    "waitTimes": ("dropoff_borough", WAIT_BY_BOROUGH),
}

_REPORT_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS report, measure, (dense_rank() OVER (ORDER BY {group_keys}))::INT AS position,
           concat_ws(' => ', {group_keys}) AS label, value::DOUBLE AS value
    FROM ({query}) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE ({group_keys}))))"""
    for name, (group_keys, query) in REPORTS.items()
)

ANALYSIS_REPORTS = (
    f"SELECT report, label AS group_key, measure, value FROM ({_REPORT_VALUES})"
)

DASHBOARD_SERIES = f"""
SELECT * FROM ({_REPORT_VALUES})
WHERE (report IN ('rateCodes', 'dayStats', 'distStats', 'durationStats') AND measure = 'count')
   OR (report IN ('pickups', 'dropoffs', 'boroughPairs')
       AND measure IN ('count', 'avg_tip_amount', 'avg_taxi_revenue'))
   OR (report IN ('monthStats', 'dayWeekStats')
       AND measure IN ('count', 'sum_passengers', 'avg_trip_time_in_secs', 'avg_trip_distance_km'))
   OR (report = 'hourStats' AND measure IN ('count', 'avg_tip_amount'))
   OR (report = 'waitTimes' AND measure = 'average_wait')"""
