"""Driver totals and shifts, updated incrementally by merging each micro-batch of rides into a stored table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.cluster.scratch import Checkpoint, pin
from kerbside.cluster.skew import narrow_to_keys, split_by_keys
from kerbside.functions.clock import year_month
from kerbside.operators.sequences import BREAK_SECONDS
from kerbside.operators.shifts import merge_partial_shifts, build_partial_shifts
from kerbside.operators.statistics import TOTAL_SOURCE_COLUMNS, additive_agg_exprs
from kerbside.schemas import RIDE_SCHEMA
from kerbside.sources.incremental import MONTH_COLUMN, MergeTable, count_rows_by_month
from kerbside.sources.tables import Store, create_small_df
from kerbside.streaming.feeds import start


def _aggregate_driver_totals(rides: DataFrame) -> DataFrame:
    return rides.groupBy("hack_license").agg(
        *additive_agg_exprs(),
        F.avg("average_speed_kmh").alias("global_average_speed_kmh"),
        F.max("pickup_datetime").alias("last_pickup"),
    )


def _with_end_month(shifts: DataFrame) -> DataFrame:
    return shifts.withColumn(MONTH_COLUMN, year_month("shift_end"))


def totals_table(store: Store) -> MergeTable:
    schema = _aggregate_driver_totals(
        create_small_df(store.spark, [], RIDE_SCHEMA)
    ).schema
    return MergeTable(store.spark, store.path("driver_totals"), schema)


def shifts_table(store: Store) -> MergeTable:
    schema = _with_end_month(
        build_partial_shifts(create_small_df(store.spark, [], RIDE_SCHEMA))
    ).schema
    return MergeTable(store.spark, store.path("driver_shifts"), schema)


def _merge_totals(totals: DataFrame) -> DataFrame:
    speed_column = "global_average_speed_kmh"
    return totals.groupBy("hack_license").agg(
        *(F.sum(name).alias(name) for name in ("count", *TOTAL_SOURCE_COLUMNS)),
        (F.sum(F.col(speed_column) * F.col("count")) / F.sum("count")).alias(
            speed_column
        ),
        F.max("last_pickup").alias("last_pickup"),
    )


def keep_driver_totals(
    rides: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per driver with running totals and the latest pickup time."""
    table = totals_table(store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.apply(
            batch_id,
            lambda stored: _merge_totals(
                stored.unionByName(_aggregate_driver_totals(batch_df))
            ),
        )

    return start(rides, table.path, process_batch, every)


def _find_affected_months(stored: DataFrame, new_shifts: Checkpoint) -> set[int]:
    """Return the end months of the new partial shifts and of any stored shifts they may merge with."""
    max_gap = F.expr(f"INTERVAL {BREAK_SECONDS} SECONDS")
    bounds = (F.min("shift_start") - max_gap).cast("string"), (
        F.max("shift_end") + max_gap
    ).cast("string")
    # Collects one row per month. Literal bounds can be pushed down, so the reader skips other months using file stats.
    spans = new_shifts.frame.groupBy(MONTH_COLUMN).agg(*bounds).collect()
    filters = (
        f"shift_end > TIMESTAMP_NTZ '{low}' AND shift_start < TIMESTAMP_NTZ '{high}'"
        for _, low, high in spans
    )
    candidates = narrow_to_keys(
        stored.where(" OR ".join(filters) or "false"),
        new_shifts.frame,
        ["hack_license"],
        new_shifts.rows,
    )
    return {span[MONTH_COLUMN] for span in spans} | count_rows_by_month(
        candidates
    ).keys()


def keep_driver_shifts(
    rides: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of all shifts, including open ones. A late-arriving ride that bridges two shifts merges them.

    Shifts are partitioned by end month. A batch rewrites only the partitions around its own rides, however old
    those rides are, and shuffles only the shifts of drivers in the batch.
    """
    table = shifts_table(store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            return
        new_shifts = pin(_with_end_month(build_partial_shifts(batch_df)), "spells")

        def merge_shifts(stored: DataFrame) -> DataFrame:
            matched, unmatched = split_by_keys(
                stored, new_shifts.frame, ["hack_license"], new_shifts.rows
            )
            return _with_end_month(
                merge_partial_shifts(matched.unionByName(new_shifts.frame))
            ).unionByName(unmatched)

        table.apply(
            batch_id, merge_shifts, _find_affected_months(table.read(), new_shifts)
        )

    return start(rides, table.path, process_batch, every)
