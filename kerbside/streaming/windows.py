"""Streaming aggregations over pickup-time windows, updated whenever late data arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.cluster.skew import get_shuffle_partitions
from kerbside.functions.clock import HOUR, period_start, year_month
from kerbside.models.duration import in_cohort
from kerbside.operators.records import NO_BOROUGH, parse_trips
from kerbside.schemas import (
    DOUBLE,
    INT,
    LONG,
    PICKUP_COORDS,
    TEXT,
    TIME,
    to_struct_type,
)
from kerbside.session import with_session_conf
from kerbside.sources.incremental import MONTH_COLUMN, MergeTable, count_rows_by_month
from kerbside.sources.tables import Store
from kerbside.spatial.index import ZoneIndex
from kerbside.spatial.points import with_first_zone
from kerbside.streaming.feeds import start

# There are far fewer windows than rides, and every state store partition writes files in every micro-batch,
# so the state store uses only a fraction of the session's shuffle partitions.
_PARTITIONS_PER_STATE_PARTITION = 50
_FEWEST_STATE_PARTITIONS = 4


def demand_table(store: Store) -> MergeTable:
    columns = {
        "hour_start": TIME,
        "pickup_borough": TEXT,
        "trips": LONG,
        "passengers": LONG,
        MONTH_COLUMN: INT,
    }
    return MergeTable(store.spark, store.path("hourly_demand"), to_struct_type(columns))


def congestion_table(store: Store) -> MergeTable:
    columns = {
        "window_start": TIME,
        "window_end": TIME,
        "rides": LONG,
        "avg_speed_kmh": DOUBLE,
        MONTH_COLUMN: INT,
    }
    return MergeTable(
        store.spark, store.path("congestion_windows"), to_struct_type(columns)
    )


def _upsert_windows(
    windows_df: DataFrame, keys: list[str], table: MergeTable, every: str | None
) -> StreamingQuery:
    """Upsert the windows updated by each micro-batch. The first key must be the window start."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Persist because the batch is read twice. Even a replayed batch must be read so that its state is committed.
        batch_df.persist()
        try:
            table.apply(
                batch_id,
                lambda existing_df: existing_df.join(
                    batch_df, keys, "anti"
                ).unionByName(batch_df),
                count_rows_by_month(batch_df),
            )
        finally:
            batch_df.unpersist()

    # A streaming query's partition count is fixed by the session config when the query first starts.
    state_partitions = max(
        _FEWEST_STATE_PARTITIONS,
        get_shuffle_partitions(windows_df) // _PARTITIONS_PER_STATE_PARTITION,
    )
    windows_df = with_session_conf(
        windows_df, {"spark.sql.shuffle.partitions": state_partitions}
    )
    return start(
        windows_df.withColumn(MONTH_COLUMN, year_month(keys[0])),
        table.path,
        upsert_batch,
        every,
        mode="update",
    )


def keep_hourly_demand(
    raw_trips: DataFrame, boroughs: ZoneIndex, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain trip and passenger counts per pickup hour and borough (including ``NA``) from raw trips."""
    trips_df = parse_trips(raw_trips).dropna(subset=["pickup_datetime", *PICKUP_COORDS])
    demand_df = (
        with_first_zone(trips_df, boroughs, PICKUP_COORDS, "pickup_borough", NO_BOROUGH)
        .groupBy(
            period_start(F.col("pickup_datetime"), HOUR).alias("hour_start"),
            "pickup_borough",
        )
        .agg(F.count("*").alias("trips"), F.sum("passenger_count").alias("passengers"))
    )
    return _upsert_windows(
        demand_df, ["hour_start", "pickup_borough"], demand_table(store), every
    )


def keep_congestion_windows(
    rides: DataFrame,
    store: Store,
    every: str | None = None,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Maintain the ride count and average speed per sliding window for the congestion model's cohort."""
    speeds_df = (
        rides.where(in_cohort())
        .groupBy(F.window("pickup_datetime", length, slide))
        .agg(
            F.count("*").alias("rides"),
            F.avg("average_speed_kmh").alias("avg_speed_kmh"),
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "rides",
            "avg_speed_kmh",
        )
    )
    return _upsert_windows(speeds_df, ["window_start"], congestion_table(store), every)
