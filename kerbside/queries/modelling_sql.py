"""DuckDB SQL equivalents of the deterministic queries in ``modelling``."""

from kerbside.queries.quality_sql import CLEANED_RIDES
from kerbside.queries.reports_sql import IN_CONGESTION_COHORT

EXPECTED_FARE = (
    "(intercept + per_second * trip_time_in_secs + per_km * trip_distance_km)"
)

_ROUNDED_FIT = ", ".join(
    f"round({name}, 8) AS {name}"
    for name in ("intercept", "per_second", "per_km", "mse")
)
_DATED_RIDES = "(SELECT *, year(pickup_datetime)::INT AS year FROM rides)"


def least_squares_sql(source: str, group_keys: str = "rate_code") -> str:
    """Build least-squares SQL for the modelled rate codes, first partialling duration out of fare and distance."""
    return f"""
    SELECT {group_keys}, count(*) AS n,
           CASE WHEN var_pop(s) > 0 AND min(k) < max(k) AND 1 - regr_r2(k, s) > 1e-12
                THEN (covar_pop(f, k) - regr_slope(k, s) * covar_pop(f, s)) / (var_pop(k) * (1 - regr_r2(k, s)))
           END AS per_km,
           regr_slope(f, s) - per_km * regr_slope(k, s) AS per_second,
           avg(f) - per_second * avg(s) - per_km * avg(k) AS intercept
    FROM (SELECT {group_keys}, trip_time_in_secs AS s, trip_distance_km AS k, fare_amount AS f FROM {source})
    WHERE rate_code BETWEEN 1 AND 5 GROUP BY {group_keys}"""


def _residuals_sql(source: str, group_keys: str) -> str:
    return f"""
    SELECT *, fare_amount - {EXPECTED_FARE} AS residual, avg(residual * residual) OVER (PARTITION BY {group_keys}) AS mse,
           coalesce(abs(residual) > 0.01 AND abs(residual) > 3 * sqrt(mse), false) AS is_off
    FROM {source} JOIN ({least_squares_sql(source, group_keys)}) USING ({group_keys})"""


FARE_MODEL_INPUTS = """
SELECT fare_amount AS cost, rate_code, trip_time_in_secs AS duration, trip_distance_km AS distance, surcharge,
       total_amount, tolls_amount, tip_amount
FROM rides WHERE rate_code BETWEEN 1 AND 5"""

FARE_FORMULA_BY_YEAR = f"""
SELECT DISTINCT year, rate_code, n AS rides, {_ROUNDED_FIT} FROM ({_residuals_sql(_DATED_RIDES, "year, rate_code")})"""

FARE_OUTLIERS = f"""
SELECT medallion, hack_license, pickup_datetime, rate_code, fare_amount, {EXPECTED_FARE} AS expected_fare
FROM ({_residuals_sql(_DATED_RIDES, "year, rate_code")}) WHERE is_off"""

_FIT_INPUTS = "rate_code, trip_time_in_secs, trip_distance_km, fare_amount"
_TRIMS = ", ".join(
    f"""kept_{iteration + 1} AS MATERIALIZED (
        SELECT {_FIT_INPUTS} FROM ({_residuals_sql(f"kept_{iteration}", "rate_code")}) WHERE NOT is_off)"""
    for iteration in range(10)
)
_SIZES = " UNION ".join(
    f"SELECT rate_code, count(*) AS size FROM kept_{iteration} GROUP BY 1"
    for iteration in range(11)
)

FARE_TRIMMED_REFIT = f"""
WITH kept_0 AS MATERIALIZED (SELECT {_FIT_INPUTS} FROM rides), {_TRIMS}
SELECT DISTINCT rate_code, largest AS rides, n AS kept, shrinks AS rounds, {_ROUNDED_FIT}
FROM ({_residuals_sql("kept_10", "rate_code")})
JOIN (SELECT rate_code, max(size) AS largest, count(*)::INT - 1 AS shrinks FROM ({_SIZES}) GROUP BY 1)
USING (rate_code)"""

FARE_BATCH_SCORING = f"""
SELECT medallion, hack_license, pickup_datetime, rate_code, trip_time_in_secs AS duration,
       trip_distance_km AS distance, fare_amount AS label, {EXPECTED_FARE} AS prediction
FROM ({CLEANED_RIDES}) LEFT JOIN ({least_squares_sql("rides")}) USING (rate_code)"""

FARE_MODEL_DRIFT = f"""
SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month, rate_code, count(*) AS rides,
       avg(label) AS avg_fare, avg(prediction) - avg(label) AS bias, avg(abs(prediction - label)) AS mae
FROM ({FARE_BATCH_SCORING}) WHERE prediction IS NOT NULL GROUP BY 1, 2"""

DURATION_FEATURES = f"""
SELECT trip_time_in_secs, trip_distance_km, average_speed_kmh, pickup_borough, dropoff_borough, pickup_latitude,
       pickup_longitude, dropoff_latitude, dropoff_longitude, month(pickup_datetime)::INT AS month,
       ((dayofweek(pickup_datetime) + 1) * 24 + hour(pickup_datetime))::INT AS pickup_week_hour,
       floor(average_speed_kmh / 10)::BIGINT AS speed_class,
       round(sin(2 * pi() * pickup_week_hour / max(pickup_week_hour) OVER ()), 9) AS sin_pickup_hour_week,
       round(cos(2 * pi() * pickup_week_hour / max(pickup_week_hour) OVER ()), 9) AS cos_pickup_hour_week
FROM rides WHERE {IN_CONGESTION_COHORT}"""
