"""Maintain the current fare per ride from monthly files that include duplicates, late tips and reversals.

A file restates about 1% of fares, but from any earlier month, so updating rows in place would rewrite most of
the table for every file. The table uses merge-on-read instead: each file appends the full current row for every
key that it upserts, and an updated row supersedes the key's earlier one at read time.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.cluster.concurrency import run_concurrently
from kerbside.cluster.skew import split_by_keys
from kerbside.functions.clock import year_month
from kerbside.operators.records import (
    FARE_COLUMNS,
    TRIP_FARE_JOIN_KEY,
    parse_columns,
    parse_fares,
)
from kerbside.schemas import (
    FARE_FIELDS,
    FLAG,
    INT,
    LONG,
    RAW_FARE_SCHEMA,
    RIDE_FIELDS,
    RIDE_KEY,
    to_struct_type,
)
from kerbside.sources.incremental import MONTH_COLUMN, AppendTable
from kerbside.sources.tables import Store

CURRENT_DATASET = "current_fares"
QUARANTINE_DATASET = "fares_without_key"

# The highest version takes precedence, with nulls lowest. The remaining columns are deterministic tie-breakers.
_PRECEDENCE_COLUMNS = ["file_month", "total_amount", "fare_amount", "tip_amount"]
_VERSION_COLUMNS = [
    *_PRECEDENCE_COLUMNS,
    *(name for name in FARE_COLUMNS if name not in _PRECEDENCE_COLUMNS + RIDE_KEY),
]
_CURRENT_FARE_FIELDS = {
    **{name: RIDE_FIELDS[name] for name in FARE_COLUMNS},
    "file_month": INT,
    "versions": LONG,
}


def _get_latest_records(df: DataFrame) -> DataFrame:
    """Deduplicate existing and incoming rows to the latest record per key. Incoming rows have null ``versions``.

    Only max and count aggregates are used, so this works for any file order and any number of duplicates.
    """
    return (
        df.groupBy(*TRIP_FARE_JOIN_KEY, MONTH_COLUMN)
        .agg(
            F.max(F.struct(*_VERSION_COLUMNS)).alias("current"),
            F.max("versions").alias("stored"),
            F.count_if(F.isnull("versions")).alias("delivered"),
        )
        .selectExpr(
            "*",
            "current.*",
            "coalesce(stored, 0) + delivered AS versions",
            "stored IS NOT NULL AS is_update",
        )
    )


class CurrentFares:
    """A table of the latest fare per ride key, with its source ``file_month`` and its ``versions`` count."""

    def __init__(self, store: Store):
        schema = to_struct_type(
            {**_CURRENT_FARE_FIELDS, "is_update": FLAG, MONTH_COLUMN: INT}
        )
        self._table = AppendTable(
            store.spark, store.path(CURRENT_DATASET), schema, [MONTH_COLUMN]
        )
        self._quarantine = AppendTable(
            store.spark, store.path(QUARANTINE_DATASET), RAW_FARE_SCHEMA
        )

    def read(self) -> DataFrame:
        """Return the current row for each ride key. Only keys that have been updated are shuffled."""
        df = self._table.read()
        updates_df = df.where("is_update")
        restated_df, unchanged_df = split_by_keys(
            df, updates_df, RIDE_KEY, updates_df.count()
        )
        return unchanged_df.select(*_CURRENT_FARE_FIELDS).unionByName(
            _get_latest_records(restated_df).select(*_CURRENT_FARE_FIELDS)
        )

    def quarantined(self) -> DataFrame:
        """Return the raw rows whose ride key was incomplete or could not be parsed."""
        return self._quarantine.read()

    def apply(self, file_month: int, raw_fares: DataFrame) -> None:
        """Upsert the fares from one monthly file. Reapplying a file is a no-op."""
        applied_months = self._table.batches()
        if file_month in applied_months:
            return
        key = F.struct(*parse_columns(FARE_FIELDS, RIDE_KEY))
        has_invalid_key = (
            key.medallion.isNull()
            | key.hack_license.isNull()
            | key.pickup_datetime.isNull()
        )
        incoming_df = parse_fares(raw_fares.where(~has_invalid_key)).withColumns(
            {
                "file_month": F.lit(file_month),
                MONTH_COLUMN: year_month("pickup_datetime"),
            }
        )
        read_existing = partial(
            self._table.read_matching, applied_months, incoming_df, RIDE_KEY
        )
        write_quarantine = partial(
            self._quarantine.write, file_month, raw_fares.where(has_invalid_key)
        )
        existing_df, _ = run_concurrently(
            self._table.spark, [read_existing, write_quarantine]
        )
        merged_df = _get_latest_records(
            existing_df.unionByName(incoming_df, allowMissingColumns=True)
        )
        self._table.write(file_month, merged_df.where("delivered > 0"))
