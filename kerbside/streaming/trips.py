"""Streaming jobs on the raw feeds: deduplicating trips, and joining trips with fares to produce rides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.clock import year_month
from kerbside.functions.parsing import parse_time
from kerbside.plans.loads import GrowingRides, union_trips_and_fares
from kerbside.schemas import INT, TEXT, TRIP_FIELDS, to_struct_type
from kerbside.sources.incremental import MONTH_COLUMN, AppendTable
from kerbside.sources.tables import Store
from kerbside.spatial.index import ZoneIndex
from kerbside.streaming.feeds import start

STREAMED_DATASET = "rides_streamed"


def distinct_trips_table(store: Store) -> AppendTable:
    schema = to_struct_type({**dict.fromkeys(TRIP_FIELDS, TEXT), MONTH_COLUMN: INT})
    return AppendTable(
        store.spark, store.path("distinct_trips"), schema, [MONTH_COLUMN]
    )


def keep_distinct_trips(
    raw_trips: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Deduplicate raw trips on all fields, within and across batches, and append the new ones.

    Duplicates share a pickup month (0 if unparseable), so each batch is compared only with its own month partitions.
    """
    table = distinct_trips_table(store)
    month = F.coalesce(year_month(parse_time("pickup_datetime")), F.lit(0))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.batches():
            return
        batch_df = batch_df.select(*TRIP_FIELDS, month.alias(MONTH_COLUMN))
        stored_trips = table.read_matching(
            table.batches_before(batch_id), batch_df, list(TRIP_FIELDS)
        )
        new_trips = (
            stored_trips.withColumn("seen", F.lit(True))
            .unionByName(batch_df.withColumn("seen", F.lit(False)))
            .groupBy(*batch_df.columns)
            .agg(F.bool_or("seen").alias("seen"))
            .where("NOT seen")
        )
        table.write(batch_id, new_trips)

    return start(raw_trips, table.path, process_batch, every)


def keep_rides(
    raw_trips: DataFrame,
    raw_fares: DataFrame,
    boroughs: ZoneIndex,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Append a cleaned ride as soon as both its trip and its fare have arrived, in either order."""
    table = GrowingRides(store, STREAMED_DATASET)
    stream = union_trips_and_fares(raw_trips, raw_fares, boroughs)
    return start(
        stream,
        store.path(STREAMED_DATASET),
        lambda batch_df, batch_id: table.load(batch_id, batch_df),
        every,
    )
