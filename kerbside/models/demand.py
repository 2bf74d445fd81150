"""Hourly demand forecast per borough, with multiplicative seasonality by month, weekday and hour of day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.cluster.scratch import pin
from kerbside.functions.clock import HOUR, period_start

_SEASONAL_FEATURES = {"month": F.month, "weekday": F.dayofweek, "hour": F.hour}


def forecast_latest_year(rides: DataFrame, prior_pickups: float = 100) -> DataFrame:
    """Forecast every hour of the latest year from earlier years, as ``pickup_borough, hour_start, pickups, forecast``.

    The forecast is the borough's mean over all training hours, empty ones included, times its seasonal indices for
    month, weekday and hour. A weekday-hour interaction term distinguishes Friday night from Monday night: the ratio of
    actual to expected pickups for each hour of the week. ``prior_pickups`` is added to both, which shrinks the ratio
    towards 1 where data is sparse. Boroughs without earlier rides are omitted, so a single year of data yields no rows.

    Rides are aggregated to hourly counts first, so the size of every later step is bounded by the calendar.
    """
    hourly = rides.groupBy(
        "pickup_borough",
        period_start(F.col("pickup_datetime"), HOUR).alias("hour_start"),
    ).count()
    hourly, _, _, years = pin(
        hourly,
        "hourly-pickups",
        first="year(min(hour_start))",
        last="year(max(hour_start))",
    )
    is_train = F.year("hour_start") < F.lit(years["last"])
    first_day, last_day = (
        F.make_date(*map(F.lit, day))
        for day in ((years["first"], 1, 1), (years["last"], 12, 31))
    )
    calendar = (
        hourly.where(is_train)
        .select("pickup_borough")
        .distinct()
        .withColumn("day", F.explode(F.sequence(first_day, last_day)))
        .withColumn("hour", F.expr("explode(sequence(0, 23))"))
        .selectExpr(
            "pickup_borough",
            "day::timestamp_ntz + hour * INTERVAL 1 HOUR AS hour_start",
        )
        .join(hourly, ["pickup_borough", "hour_start"], "left")
        .select(
            "pickup_borough",
            "hour_start",
            F.coalesce("count", F.lit(0)).alias("pickups"),
        )
        .withColumns(
            {
                name: extract("hour_start")
                for name, extract in _SEASONAL_FEATURES.items()
            }
        )
        .repartition("pickup_borough")
    )

    def aggregate_history(agg_func, col_name: str, *seasonal_cols: str) -> Column:
        return agg_func(F.when(is_train, F.col(col_name))).over(
            Window.partitionBy("pickup_borough", *seasonal_cols)
        )

    mean = expected = aggregate_history(F.avg, "pickups")
    for feature in _SEASONAL_FEATURES:
        expected = expected * aggregate_history(F.avg, "pickups", feature) / mean
    actual_sum, expected_sum = (
        aggregate_history(F.sum, name, "weekday", "hour") + prior_pickups
        for name in ("pickups", "expected")
    )
    forecast = F.round(F.col("expected") * actual_sum / expected_sum, 9).alias(
        "forecast"
    )
    forecasts = calendar.withColumn("expected", expected).select(
        "pickup_borough", "hour_start", "pickups", forecast
    )
    return forecasts.where(~is_train)
