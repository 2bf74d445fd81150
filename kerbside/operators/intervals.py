"""Time interval analysis of rides: peak concurrency and overlap detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.cluster.copies import salted_join
from kerbside.cluster.ordering import exclusive_running_sum
from kerbside.cluster.scratch import pin
from kerbside.functions.clock import DAY, epoch_seconds, from_epoch_seconds

# The base time bucket is a few typical rides long. Abnormally long rides use higher levels, each _LEVEL_FACTOR
# times coarser than the last. That factor also bounds the number of buckets one ride can span.
_BUCKET_SECONDS = 1800
_LEVEL_FACTOR = 128


def compute_daily_peak_concurrency(rides: DataFrame) -> DataFrame:
    """Return the peak concurrent rides at any pickup time, and its first occurrence, per borough and pickup date.

    Start and end events are netted per second, then a sweep line runs over each day independently. Rides carried
    over from earlier days are a constant offset to that day's counts, so they are added afterwards.
    """
    start = epoch_seconds(F.col("pickup_datetime"))
    duration = F.greatest("trip_time_in_secs", F.lit(0))
    events = F.array(
        F.struct(start.alias("second"), F.lit(1).alias("change")),
        F.struct((start + duration).alias("second"), F.lit(-1).alias("change")),
    )
    day_window = Window.partitionBy("pickup_borough", "day").orderBy("second")
    peak_candidate = F.when(
        F.col("has_pickup"), F.struct("net", (-F.col("second")).alias("earliness"))
    )
    daily_peaks = (
        rides.select("pickup_borough", F.inline(events))
        .groupBy("pickup_borough", "second")
        .agg(F.sum("change").alias("change"), (F.max("change") > 0).alias("has_pickup"))
        .withColumn("day", F.floor(F.col("second") / DAY).cast("int"))
        .withColumn(
            "net",
            F.sum("change").over(day_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("pickup_borough", "day")
        .agg(F.sum("change").alias("change"), F.max(peak_candidate).alias("peak"))
    )
    carryover = exclusive_running_sum(
        "change", Window.partitionBy("pickup_borough").orderBy("day")
    )
    return daily_peaks.select(
        "pickup_borough",
        F.date_from_unix_date("day").alias("pickup_date"),
        (carryover + F.col("peak.net")).alias("peak_rides"),
        from_epoch_seconds(-F.col("peak.earliness")).alias("peak_time"),
    ).where(F.col("peak_time").isNotNull())


def find_vehicle_overlaps(rides: DataFrame) -> DataFrame:
    """Return every pair of rides by the same vehicle that overlap in time. Rides are deduplicated first.

    This is a bucketed range join: the earlier ride is exploded into every time bucket it spans, while the later
    ride uses only its start bucket, so each pair matches exactly once and only rides close in time are compared.
    Skewed buckets, e.g. from a placeholder medallion or a stuck clock, are salted across tasks.
    """
    intervals = rides.where(
        "dropoff_datetime > pickup_datetime AND medallion IS NOT NULL"
    ).select(
        "medallion",
        F.col("hack_license").alias("license"),
        epoch_seconds(F.col("pickup_datetime")).alias("pickup"),
        epoch_seconds(F.col("dropoff_datetime")).alias("dropoff"),
    )
    ride_level_sql = f"int(greatest(log({_LEVEL_FACTOR}, (dropoff - pickup) / {_BUCKET_SECONDS}), 0))"
    deduped = pin(
        intervals.distinct(),
        "spans",
        levels=f"concat_ws(', ', collect_set(string({ride_level_sql})))",
    )

    def bucket_sql(time_col: str) -> str:
        return f"floor({time_col} / ({_BUCKET_SECONDS} * pow({_LEVEL_FACTOR}, level)))"

    def build_side(prefix: str, level_expr: str, bucket_expr: str) -> DataFrame:
        prefixed_cols = (
            f"{column} AS {prefix}_{column}"
            for column in ("license", "pickup", "dropoff")
        )
        with_level = deduped.frame.selectExpr("*", f"{level_expr} AS level")
        return with_level.selectExpr(
            f"{bucket_expr} AS bucket", "level", "medallion", *prefixed_cols
        )

    first = build_side(
        "first",
        ride_level_sql,
        f"explode(sequence({bucket_sql('pickup')}, {bucket_sql('dropoff')}))",
    )
    second = build_side(
        "second", f"explode(array({deduped.measures['levels']}))", bucket_sql("pickup")
    )
    time_cols = ["first_pickup", "first_dropoff", "second_pickup", "second_dropoff"]
    return (
        salted_join(first, second, ["bucket", "level", "medallion"])
        .where("second_pickup < first_dropoff")
        .where(
            "(first_pickup, first_dropoff, first_license) < (second_pickup, second_dropoff, second_license)"
        )
        .selectExpr(
            "*",
            "least(first_dropoff, second_dropoff) - second_pickup AS overlap_seconds",
        )
        .withColumns({name: from_epoch_seconds(F.col(name)) for name in time_cols})
        .drop("level", "bucket")
    )
