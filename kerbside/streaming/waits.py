"""Wait times per borough, corrected when a late-arriving ride falls between two previously consecutive rides.

A batch affects only the waits adjacent to its own rides. The job therefore reads the same drivers' stored rides
from around the same times, retracts the waits computed without the batch and adds those computed with it.
Unaffected waits appear in both sets and cancel out.

This requires an upper bound on ride duration. The few longer rides, such as those with a dropoff years ahead, are kept
in a small separate table with their driver's next pickup, so they never widen the lookup window for later batches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from kerbside.cluster.scratch import pin
from kerbside.cluster.skew import narrow_to_keys
from kerbside.functions.clock import (
    DAY,
    from_epoch_seconds,
    period_number,
    seconds_between,
    year_month,
)
from kerbside.operators.sequences import BREAK_SECONDS, RIDE_ORDER, with_waits
from kerbside.schemas import INT, LONG, RIDE_FIELDS, TEXT, TIME, to_struct_type
from kerbside.sources.incremental import MONTH_COLUMN, AppendTable
from kerbside.sources.tables import Store
from kerbside.streaming.feeds import start

WAITS_DATASET = "wait_times"

_RIDE_COLUMNS = ["hack_license", *RIDE_ORDER]
_RIDE = {name: RIDE_FIELDS[name] for name in _RIDE_COLUMNS}
_HISTORY = to_struct_type({**_RIDE, MONTH_COLUMN: INT})
_LONG_RIDES = to_struct_type(
    {**_RIDE, "next_pickup_datetime": TIME, "wait_seconds": LONG}
)

# Use exact integer arithmetic so that retracting a wait leaves no rounding error.
_EXACT = DecimalType(38, 0)
_SUMS = to_struct_type(
    {"dropoff_borough": TEXT, "waits": LONG, "seconds": _EXACT, "squares": _EXACT}
)

# A normal-length ride plus a break fits within a day, so its wait depends only on the same and adjacent days.
_LONGEST_USUAL_RIDE = DAY - BREAK_SECONDS


def _is_long_ride() -> Column:
    return (
        seconds_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))
        > _LONGEST_USUAL_RIDE
    )


def _sums(waits: DataFrame, sign: Column) -> DataFrame:
    wait = F.col("wait_seconds")
    return (
        waits.where((wait > 0) & (wait < BREAK_SECONDS))
        .groupBy("dropoff_borough", wait)
        .agg(F.sum(sign).alias("waits"))
        .withColumn("seconds", F.col("waits").cast(_EXACT) * wait)
        .withColumn("squares", F.col("seconds") * wait)
        .select(_SUMS.names)
    )


def _compute_wait_deltas(stored: DataFrame, new_rides: DataFrame) -> DataFrame:
    """Compute the wait sums for stored and new rides minus those for stored rides alone, excluding long rides."""

    def with_sign(rides: DataFrame, sign: int) -> DataFrame:
        # Prefixing the licence with the sign lets one pass sort both versions of a driver's day under separate keys.
        signed_key = F.concat(F.lit(f"{sign:+}"), "hack_license")
        return rides.withColumns({"hack_license": signed_key, "sign": F.lit(sign)})

    signed_waits = with_waits(
        with_sign(stored.unionByName(new_rides), +1).unionByName(with_sign(stored, -1)),
        "sign",
    )
    return _sums(signed_waits.where(~_is_long_ride()), F.col("sign"))


def _merge_wait_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy("dropoff_borough").agg(
        *(F.sum(name).alias(name) for name in ("waits", "seconds", "squares"))
    )


def _finalize_wait_stats(sums: DataFrame) -> DataFrame:
    return sums.where("waits > 0").selectExpr(
        "dropoff_borough",
        "waits",
        "double(seconds) / waits AS average_wait",
        "sqrt(try_divide(double(waits * squares - seconds * seconds) / waits, waits - 1)) AS stdDev_wait",
    )


def _get_adjacent_day_rides(stored: DataFrame, new_rides: DataFrame) -> DataFrame:
    """Return a superset of the stored rides that start within one calendar day of a new ride by the same driver."""
    day = period_number(F.col("pickup_datetime"), DAY)
    driver_days = new_rides.select(
        "hack_license", F.explode(F.sequence(day - 1, day + 1)).alias("day")
    ).distinct()
    driver_days = driver_days.withColumn(
        MONTH_COLUMN, year_month(from_epoch_seconds(F.col("day") * DAY))
    )
    driver_days = pin(driver_days, "nearby-days", months=f"collect_set({MONTH_COLUMN})")
    candidates = stored.where(
        F.col(MONTH_COLUMN).isin(list(driver_days.measures["months"]))
    ).withColumn("day", day)
    return narrow_to_keys(
        candidates, driver_days.frame, ["hack_license", "day"], driver_days.rows
    ).drop("day")


def _find_open_long_rides(
    known: DataFrame, stored: DataFrame, new_rides: DataFrame
) -> DataFrame:
    """Return the ``known`` and new long rides during which the driver started no other ride, with their next pickup.

    Only new long rides are looked up in the stored rides, and only in the months they span. Known ones need just the
    current batch. Once another ride starts during a long ride, no late-arriving ride can make its wait valid again.
    """
    new_long_rides = new_rides.where(_is_long_ride())
    cutoff = F.max("dropoff_datetime") + F.expr(f"INTERVAL {BREAK_SECONDS} SECONDS")
    new_count, min_month, max_month = new_long_rides.agg(
        F.count("*"), F.min(MONTH_COLUMN), year_month(cutoff)
    ).first()
    if not (total_count := new_count + known.count()):
        return known
    # Represent each known next pickup as a zero-duration placeholder ride.
    next_pickups = known.where("next_pickup_datetime IS NOT NULL").withColumns(
        dict.fromkeys(
            ["pickup_datetime", "dropoff_datetime"], F.col("next_pickup_datetime")
        )
    )
    drivers = known.select("hack_license").union(new_long_rides.select("hack_license"))
    rides = narrow_to_keys(new_rides, drivers, ["hack_license"], total_count).select(
        _RIDE_COLUMNS
    )
    stored_in_range = stored.where(F.col(MONTH_COLUMN).between(min_month, max_month))
    for source in (
        known,
        next_pickups,
        narrow_to_keys(stored_in_range, new_long_rides, ["hack_license"], new_count),
    ):
        rides = rides.union(source.select(_RIDE_COLUMNS))
    # Do not re-evaluate other stored long rides in those months, as their next ride may fall outside the range.
    candidates = known.select(_RIDE_COLUMNS).union(new_long_rides.select(_RIDE_COLUMNS))
    waits = (
        with_waits(rides)
        .where(_is_long_ride())
        .where("wait_seconds > 0 OR next_pickup_datetime IS NULL")
    )
    return waits.join(candidates, _RIDE_COLUMNS, "semi")


def keep_wait_times(
    rides: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the count, mean and sample standard deviation of wait times per dropoff borough."""
    history = AppendTable(
        store.spark, store.path(f"{WAITS_DATASET}_rides"), _HISTORY, [MONTH_COLUMN]
    )
    long_rides = AppendTable(
        store.spark, store.path(f"{WAITS_DATASET}_long_rides"), _LONG_RIDES
    )
    running_sums = AppendTable(store.spark, store.path(f"{WAITS_DATASET}_sums"), _SUMS)

    def update_state(batch_df: DataFrame, batch_id: int) -> None:
        history.write(
            batch_id, batch_df.withColumn(MONTH_COLUMN, year_month("pickup_datetime"))
        )
        new_rides = history.read([batch_id])
        stored = history.read(history.batches_before(batch_id))
        previous_batch = [batch_id - 1] if batch_id else []
        long_rides.write(
            batch_id,
            _find_open_long_rides(long_rides.read(previous_batch), stored, new_rides),
        )
        deltas = _compute_wait_deltas(
            _get_adjacent_day_rides(stored, new_rides), new_rides
        )
        running_sums.write(
            batch_id,
            _merge_wait_sums(running_sums.read(previous_batch).unionByName(deltas)),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id not in running_sums.batches():
            update_state(batch_df, batch_id)
        long_ride_sums = _sums(long_rides.read([batch_id]), F.lit(1))
        store.write(
            WAITS_DATASET,
            _finalize_wait_stats(
                _merge_wait_sums(
                    running_sums.read([batch_id]).unionByName(long_ride_sums)
                )
            ),
        )

    return start(
        rides.select(*_RIDE_COLUMNS), store.path(WAITS_DATASET), process_batch, every
    )
