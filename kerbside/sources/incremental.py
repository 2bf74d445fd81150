"""Plain Parquet tables with exactly-once batch writes across job failures and retries.

Each table supports only one writer at a time.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kerbside.cluster import storage
from kerbside.cluster.concurrency import run_concurrently
from kerbside.cluster.skew import narrow_to_keys
from kerbside.cluster.storage import join_path
from kerbside.sources.tables import (
    get_batch_path,
    list_committed_batches,
    create_small_df,
)

# Partition column (e.g. 201307) that lets a batch read and rewrite only the affected months.
MONTH_COLUMN = "year_month"
BATCH_COLUMN = "batch"


class WriteResult(NamedTuple):
    rows: int
    months: list[int]


def _parse_partition_value(path: str, column: str) -> int:
    return int(path.rpartition(f"/{column}=")[2].partition("/")[0])


def _write(
    df: DataFrame, schema: StructType, path: str, partition_by: Sequence[str] = ()
) -> WriteResult:
    months_expr = (
        f"collect_set({MONTH_COLUMN if MONTH_COLUMN in schema.names else 'int(NULL)'})"
    )
    metrics = storage.write_with_metrics(
        df.selectExpr(*schema.names),
        path,
        partition_by,
        rows="count(*)",
        months=months_expr,
    )
    return WriteResult(metrics["rows"], sorted(metrics["months"]))


@dataclass(frozen=True)
class AppendTable:
    """A table with one ``batch=<id>`` partition per batch. Writes are idempotent: a retry overwrites its batch."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def _folder(self, batch_id: int | str) -> str:
        return get_batch_path(self.path, batch_id)

    def _month_folders(self, batch_ids: Collection[int]) -> dict[str, tuple[int, int]]:
        """Map each leaf partition path in the given batches to its batch ID and month."""
        partition_globs = (f"{name}=*" for name in self.partition_by)
        paths = storage.glob_paths(
            self.spark, join_path(self._folder("*"), *partition_globs)
        )
        partitions = {
            path: (
                _parse_partition_value(path, BATCH_COLUMN),
                _parse_partition_value(path, MONTH_COLUMN),
            )
            for path in paths
        }
        return {
            path: (batch_id, month)
            for path, (batch_id, month) in partitions.items()
            if batch_id in batch_ids
        }

    def numbered(self) -> "AppendTable":
        """Return a view of this table whose schema includes the ``batch`` column."""
        return replace(
            self,
            schema=StructType([*self.schema, StructField(BATCH_COLUMN, LongType())]),
        )

    def batches(self) -> list[int]:
        """Return the IDs of all committed batches."""
        return list_committed_batches(self.spark, self.path)

    def write(self, batch_id: int, df: DataFrame) -> WriteResult:
        return _write(df, self.schema, self._folder(batch_id), self.partition_by)

    def write_all(self, batch_ids: Sequence[int], df: DataFrame) -> None:
        """Write the given batches from a DataFrame with a ``batch`` column. New batches are written in one pass.

        A batch whose directory already exists is overwritten separately to clear the previous attempt's output.
        """
        new_ids = [
            batch_id
            for batch_id in batch_ids
            if not storage.exists(self.spark, self._folder(batch_id))
        ]
        bulk_ids = new_ids if len(new_ids) > 1 else []
        individual_ids = [
            batch_id for batch_id in batch_ids if batch_id not in bulk_ids
        ]
        writes = [
            partial(self.write, batch_id, df.where(F.col(BATCH_COLUMN) == batch_id))
            for batch_id in individual_ids
        ]
        if bulk_ids:
            writes.append(partial(self._write_new, bulk_ids, df))
        run_concurrently(self.spark, writes)

    def _write_new(self, batch_ids: list[int], df: DataFrame) -> None:
        batches_df = df.where(F.col(BATCH_COLUMN).isin(batch_ids)).select(
            BATCH_COLUMN, *self.schema.names
        )
        # Unlike an append, a dynamic partition overwrite never commits orphaned files from a killed job.
        writer = batches_df.write.partitionBy(BATCH_COLUMN, *self.partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite")
        for batch_id in batch_ids:
            storage.touch(
                self.spark, join_path(self._folder(batch_id), storage.SUCCESS_MARKER)
            )

    def read(self, batch_ids: Collection[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        paths = [
            self._folder(batch_id)
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*self.schema.names)

    def batches_before(self, batch_id: int) -> list[int]:
        return [
            committed_id for committed_id in self.batches() if committed_id < batch_id
        ]

    def read_strays(
        self, batch_ids: Collection[int], previous_ids: Collection[int]
    ) -> DataFrame:
        """Read early- and late-arriving rows: those stored outside their month's primary (largest) batch.

        A row is included only if its own batch or its month's primary batch is in ``batch_ids``. A key determines
        its month, and each month has one primary batch, so the result covers every key that one of these batches
        shares with another or with a batch in ``previous_ids``.
        """
        sizes = Counter()
        for path, (batch_id, month) in self._month_folders(
            {*batch_ids, *previous_ids}
        ).items():
            sizes[batch_id, month] += storage.get_folder_size(self.spark, path)
        primary_by_month = {
            month: batch_id for batch_id, month in sorted(sizes, key=sizes.get)
        }
        secondary_partitions = [
            (batch_id, month)
            for batch_id, month in sizes
            if batch_id != primary_by_month[month]
        ]
        secondary_partitions = [
            (batch_id, month)
            for batch_id, month in secondary_partitions
            if batch_id in batch_ids or primary_by_month[month] in batch_ids
        ]
        df = self.numbered().read(
            sorted({batch_id for batch_id, _ in secondary_partitions})
        )
        return df.where(
            F.concat_ws("/", BATCH_COLUMN, MONTH_COLUMN).isin(
                [f"{batch_id}/{month}" for batch_id, month in secondary_partitions]
            )
        )

    def read_matching(
        self,
        batch_ids: Collection[int],
        incoming_df: DataFrame,
        join_keys: list[str],
        late_counts: dict[int, int] | None = None,
    ) -> DataFrame:
        """Read a superset of the rows in the given batches that match ``incoming_df`` on ``join_keys``.

        The join key must determine the month. Most incoming rows fall in a month with at most a few early-arriving
        rows stored. Months with no more stored than incoming rows are returned in full, so only the keys of
        late-arriving rows are broadcast. Only batches containing the incoming months are scanned.

        If all incoming rows are known to be late, pass their ``count_rows_by_month`` result as ``late_counts`` to
        avoid counting both sides.
        """
        partitions = set(self._month_folders(batch_ids).values())
        incoming_counts = late_counts
        if incoming_counts is None:
            stored_months = {month for _, month in partitions}
            incoming_counts = (
                count_rows_by_month(
                    incoming_df.where(F.col(MONTH_COLUMN).isin(list(stored_months)))
                )
                if stored_months
                else {}
            )
        candidate_ids = {
            batch_id for batch_id, month in partitions if month in incoming_counts
        }
        candidates_df = self.read(sorted(candidate_ids)).where(
            F.col(MONTH_COLUMN).isin(list(incoming_counts))
        )
        if late_counts is None and incoming_counts:
            late_counts = {
                month: incoming_counts[month]
                for month, stored_count in count_rows_by_month(candidates_df).items()
                if stored_count > incoming_counts[month]
            }
        if not late_counts:
            return candidates_df
        is_late_month = F.col(MONTH_COLUMN).isin(list(late_counts))
        matched_df = narrow_to_keys(
            candidates_df.where(is_late_month),
            incoming_df.where(is_late_month),
            join_keys,
            sum(late_counts.values()),
        )
        return matched_df.unionByName(candidates_df.where(~is_late_month))


@dataclass(frozen=True)
class MergeTable:
    """A mutable table, partitioned by ``year_month`` if it has that column.

    Parquet cannot be updated in place, so each change is fully written to a staging directory and then published
    to the table. A failure during staging leaves the table unchanged. After a failure during publishing, the next
    ``apply`` or ``has_applied`` call completes the publish first.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def _working(self, *parts: str) -> str:
        return join_path(f"{self.path}.changes", *parts)

    def read(self) -> DataFrame:
        if not storage.exists(self.spark, self.path):
            return create_small_df(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .selectExpr(*self.schema.names)
        )

    def months(self) -> list[int]:
        paths = storage.glob_paths(
            self.spark, join_path(self.path, f"{MONTH_COLUMN}=*")
        )
        return sorted(_parse_partition_value(path, MONTH_COLUMN) for path in paths)

    def has_applied(self, change_id: int) -> bool:
        self._publish_staged()
        return storage.exists(self.spark, self._working("applied", str(change_id)))

    def apply(
        self,
        change_id: int,
        merge_fn: Callable[[DataFrame], DataFrame],
        months: Collection[int] | None = None,
    ) -> None:
        """Rewrite the table, or only the given months, by applying ``merge_fn``. Idempotent per ``change_id``."""
        if self.has_applied(change_id):
            return
        existing_df = (
            self.read()
            if months is None
            else self.read().where(F.col(MONTH_COLUMN).isin(list(months)))
        )
        write_result = _write(
            merge_fn(existing_df), self.schema, self._working("staged")
        )
        replaced_months = [
            month for month in self.months() if months is None or month in months
        ]
        manifest = {
            "change": change_id,
            "emptied": sorted(set(replaced_months) - set(write_result.months)),
        }
        storage.write_line_atomically(
            self.spark, self._working("staged", "_change.json"), json.dumps(manifest)
        )
        self._publish_staged()

    def _publish_staged(self) -> None:
        manifest_path = self._working("staged", "_change.json")
        if not storage.exists(self.spark, manifest_path):
            return
        manifest = json.loads(storage.read_first_line(self.spark, manifest_path))
        commit_marker = self._working("applied", str(manifest["change"]))
        if storage.exists(self.spark, commit_marker):
            return
        staged_df = self.spark.read.schema(self.schema).parquet(self._working("staged"))
        if MONTH_COLUMN in self.schema.names:
            writer = staged_df.hint("rebalance", MONTH_COLUMN).write.partitionBy(
                MONTH_COLUMN
            )
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, mode="overwrite"
            )
        else:
            staged_df.write.parquet(self.path, mode="overwrite")
        # Dynamic partition overwrite skips months with no staged rows, so clear those explicitly.
        for month in manifest["emptied"]:
            staged_df.drop(MONTH_COLUMN).limit(0).write.parquet(
                join_path(self.path, f"{MONTH_COLUMN}={month}"), mode="overwrite"
            )
        storage.touch(self.spark, commit_marker)


def count_rows_by_month(df: DataFrame) -> dict[int, int]:
    """Return the row count per month. Safe to collect because the number of months is bounded."""
    return dict(df.groupBy(MONTH_COLUMN).count().collect())
