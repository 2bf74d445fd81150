"""Incrementally load the ride table in batches, joining trips and fares that may arrive months apart."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.cluster.copies import estimate_skewed_keys, salted_join
from kerbside.cluster.scratch import Checkpoint, pin, releasing_pins
from kerbside.cluster.skew import (
    can_prune_by_keys,
    narrow_to_keys,
    get_shuffle_partitions,
)
from kerbside.functions.clock import year_month
from kerbside.operators import records
from kerbside.operators.cleaning import (
    DEFAULT_RULES,
    FARE_RULES,
    TRIP_RULES,
    ZONE_RULES,
    CleaningRules,
    clean,
)
from kerbside.schemas import (
    INT,
    RIDE_FIELDS,
    RIDE_KEY,
    RIDE_SCHEMA,
    TEXT,
    to_struct_type,
)
from kerbside.session import with_session_conf
from kerbside.sources.incremental import (
    BATCH_COLUMN,
    MONTH_COLUMN,
    AppendTable,
    count_rows_by_month,
)
from kerbside.sources.tables import Store
from kerbside.spatial.index import ZoneIndex

log = logging.getLogger(__name__)

MERGED_DATASET = "rides_merged"
STARTING_BATCH = -1

_ARRIVALS = to_struct_type({**RIDE_FIELDS, "side": TEXT, MONTH_COLUMN: INT})
_ARCHIVE_SETTINGS = {
    # One or two tasks may parse a whole batch. Small row groups let the join read it back in parallel.
    "parquet.block.size": 4 * 1024 * 1024,
    # Each task keeps a writer open per batch and month to avoid a sort. Small pages limit the writers' memory use.
    "spark.sql.maxConcurrentOutputFileWriters": 128,
    "parquet.page.size": 128 * 1024,
}


def union_trips_and_fares(
    raw_trips: DataFrame,
    raw_fares: DataFrame,
    boroughs: ZoneIndex,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Union parsed, borough-labelled trips with parsed fares, tagging each row's ``side``. Supports streaming."""
    trips = records.with_boroughs(records.parse_trips(raw_trips, carry), boroughs)
    fares = records.parse_fares(raw_fares, carry)
    return (
        trips.withColumn("side", F.lit("trip"))
        .unionByName(fares.withColumn("side", F.lit("fare")), allowMissingColumns=True)
        .withColumn(MONTH_COLUMN, F.coalesce(year_month("pickup_datetime"), F.lit(0)))
    )


class GrowingRides:
    """A ride table backed by an archive of all ingested trips and fares, partitioned by pickup month.

    Matched rows stay in the archive, because a late-arriving duplicate key joins with them again. A batch
    counts as loaded once its rides are committed; until then a retry reprocesses it from scratch.
    """

    def __init__(
        self,
        store: Store,
        name: str = MERGED_DATASET,
        rules: CleaningRules = DEFAULT_RULES,
    ):
        self._rides = AppendTable(store.spark, store.path(name), RIDE_SCHEMA)
        self._arrivals = AppendTable(
            store.spark,
            store.path(f"{name}_arrivals"),
            _ARRIVALS,
            ["side", MONTH_COLUMN],
        )
        self._rules = rules

    def read(self) -> DataFrame:
        return self._rides.read()

    def start_from(self, rides: DataFrame) -> None:
        """Seed the table with historical rides, unless it is already seeded."""
        if STARTING_BATCH not in self._rides.batches():
            self._rides.write(STARTING_BATCH, rides)

    def load(self, batch_id: int, arrivals: DataFrame) -> None:
        """Append the rides newly matched by a batch. Reloading a committed batch is a no-op."""
        self.load_all([batch_id], arrivals.withColumn(BATCH_COLUMN, F.lit(batch_id)))

    def load_all(self, batch_ids: Sequence[int], arrivals: DataFrame) -> None:
        """Load batches in the given order, taking each row's batch ID from the ``batch`` column.

        The batches are parsed and looked up together, but joined and committed one at a time.
        """
        loaded_ids = [
            batch_id for batch_id in self._rides.batches() if batch_id != STARTING_BATCH
        ]
        pending_ids = [
            batch_id
            for batch_id in dict.fromkeys(batch_ids)
            if batch_id not in loaded_ids
        ]
        log.info(
            "%d of %d deliveries are not loaded yet", len(pending_ids), len(batch_ids)
        )
        if pending_ids:
            self._archive(pending_ids, arrivals)
            self._pair(pending_ids, loaded_ids)

    def _archive(self, pending_ids: list[int], arrivals: DataFrame) -> None:
        self._arrivals.write_all(
            pending_ids, with_session_conf(arrivals, _ARCHIVE_SETTINGS)
        )

    def _pair(self, pending_ids: list[int], loaded_ids: list[int]) -> None:
        """Join archived batches into rides, sharing one archive scan among batches whose keys fit in a broadcast."""
        if len(pending_ids) == 1:
            new_df = self._arrivals.read(pending_ids)
            self._add_rides(
                pending_ids[0],
                new_df,
                self._arrivals.read_matching(loaded_ids, new_df, RIDE_KEY),
            )
            return
        late_df = self._arrivals.read_strays(pending_ids, loaded_ids).dropna(
            subset=RIDE_KEY
        )
        late_counts = count_rows_by_month(late_df)
        if can_prune_by_keys(late_df, sum(late_counts.values())):
            matching_df = self._arrivals.numbered().read_matching(
                loaded_ids + pending_ids, late_df, RIDE_KEY, late_counts
            )
            with releasing_pins(self._rides.spark):
                self._pair_in_turn(pending_ids, loaded_ids, matching_df)
        else:
            mid = len(pending_ids) // 2
            self._pair(pending_ids[:mid], loaded_ids)
            self._pair(pending_ids[mid:], loaded_ids + pending_ids[:mid])

    def _pair_in_turn(
        self, pending_ids: list[int], loaded_ids: list[int], matching_df: DataFrame
    ) -> None:
        """Join and commit the pending batches sequentially.

        ``matching_df`` holds all rows for the keys that a pending batch shares with any other batch.
        """
        count_exprs = ", ".join(
            f"count_if({BATCH_COLUMN} = {batch_id})" for batch_id in pending_ids
        )
        # Few of the scanned rows match, so coalesce to avoid writing a nearly empty file per input split.
        checkpoint = pin(
            matching_df.coalesce(get_shuffle_partitions(matching_df)),
            "shared-arrivals",
            counts=f"array({count_exprs})",
        )

        def get_matches(batch_ids: list[int]) -> DataFrame:
            return checkpoint.frame.where(F.col(BATCH_COLUMN).isin(batch_ids)).drop(
                BATCH_COLUMN
            )

        fares = (
            self._arrivals.read(pending_ids)
            .unionByName(get_matches(loaded_ids))
            .where("side = 'fare'")
        )
        skewed_keys = estimate_skewed_keys(
            clean(fares, self._rules, FARE_RULES), records.TRIP_FARE_JOIN_KEY
        )
        for i, (batch_id, count) in enumerate(
            zip(pending_ids, checkpoint.measures["counts"])
        ):
            existing_df = narrow_to_keys(
                get_matches(loaded_ids + pending_ids[:i]),
                get_matches([batch_id]),
                RIDE_KEY,
                count,
            )
            self._add_rides(
                batch_id, self._arrivals.read([batch_id]), existing_df, skewed_keys
            )

    def _add_rides(
        self,
        batch_id: int,
        new_df: DataFrame,
        existing_df: DataFrame,
        skewed_keys: Checkpoint | None = None,
    ) -> None:
        combined_df = new_df.withColumn("is_new", F.lit(True)).unionByName(
            existing_df.withColumn("is_new", F.lit(False))
        )
        trips = combined_df.where("side = 'trip'").selectExpr(
            *records.TRIP_COLUMNS, "is_new AS new_trip"
        )
        fares = combined_df.where("side = 'fare'").selectExpr(
            *records.FARE_COLUMNS, "is_new AS new_fare"
        )
        join_inputs = clean(trips, self._rules, TRIP_RULES + ZONE_RULES), clean(
            fares, self._rules, FARE_RULES
        )
        joined_df = salted_join(*join_inputs, records.TRIP_FARE_JOIN_KEY, skewed_keys)
        write_result = self._rides.write(
            batch_id, joined_df.where("new_trip OR new_fare")
        )
        log.info("Delivery %d added %d rides", batch_id, write_result.rows)


def list_file_months(*raw_dfs: DataFrame) -> list[int]:
    """Return the distinct ``file_month`` values across the DataFrames, in ascending order."""
    return sorted(
        {
            row[0]
            for df in raw_dfs
            for row in df.select("file_month").distinct().collect()
        }
    )


def load_months(
    table: GrowingRides,
    raw_trips: DataFrame,
    raw_fares: DataFrame,
    boroughs: ZoneIndex,
    months: Sequence[int] | None = None,
) -> None:
    """Load raw trips and fares as one batch per ``file_month``. Defaults to all months in ascending order."""
    arrivals = union_trips_and_fares(
        raw_trips, raw_fares, boroughs, carry=["file_month"]
    )
    months = list_file_months(raw_trips, raw_fares) if months is None else months
    table.load_all(months, arrivals.withColumnRenamed("file_month", BATCH_COLUMN))
