"""Row numbers and successors for groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbside.cluster.copies import COPIES_PER_CHUNK
from kerbside.cluster.scratch import Checkpoint, pin
from kerbside.cluster.skew import (
    broadcast_if_small,
    find_heavy_keys,
    is_heavy,
    get_shuffle_partitions,
)
from kerbside.functions.clock import period_number

SLICE_SECONDS = 1800
BOUNDS_PER_PARTITION = 8


def exclusive_running_sum(value: Column | str, window: WindowSpec) -> Column:
    """Sum over the earlier rows of an ordered window; 0 for its first row."""
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def with_global_row_number(
    rows: DataFrame, blocks: list[str], order: list[Column | str], name: str
) -> DataFrame:
    """Number all rows from 1, by their non-null ``blocks`` columns and then by ``order``.

    Blocks are sorted in parallel; only their sizes, one row per block, are added up in sequence.
    """
    sizes = rows.groupBy(*blocks).count()
    offsets = sizes.select(
        *blocks, exclusive_running_sum("count", Window.orderBy(*blocks)).alias("offset")
    )
    numbered = rows.withColumn(
        name, F.row_number().over(Window.partitionBy(*blocks).orderBy(*order))
    )
    return numbered.join(offsets, blocks).selectExpr(
        *rows.columns, f"offset + {name} AS {name}"
    )


def with_next_row(
    rows: DataFrame, key: str, time: str, ahead: Sequence[str] = ()
) -> DataFrame:
    """Add ``seq``, the row's position in its key from 1, and the next row's time and ``ahead`` columns.

    Those are named ``next_<column>``. Rows are ordered by ``time`` and then by their other columns from left
    to right, nulls last. Key, time and ``ahead`` columns must not be null.

    The rows of a heavy key are cut into slices of time. Each slice is sorted alone, and learns its offset and
    the first row after it from a table of one row per slice. If time does not spread the rows, as with a
    stuck clock or many copies of one row, copies are merged and the slices are cut at sampled rows instead.
    """
    order = [time, *rows.drop(key, time).columns]
    ahead = [time, *ahead]

    def window(*partition: str) -> WindowSpec:
        return Window.partitionBy(*partition).orderBy(*map(F.asc_nulls_last, order))

    def leads(*partition: str) -> dict[str, Column]:
        return {f"next_{name}": F.lead(name).over(window(*partition)) for name in ahead}

    heavy = [row[key] for row in find_heavy_keys(rows, [key]).collect()]
    if not heavy:
        return rows.withColumns(
            {"seq": F.row_number().over(window(key)).cast("long"), **leads(key)}
        )

    is_sliced = F.col(key).isin(heavy)
    sliced = rows.withColumn(
        "slice",
        F.when(is_sliced, period_number(F.col(time), SLICE_SECONDS)).otherwise(0),
    )
    slices = _summarize_slices(sliced.where(is_sliced), key, order, ahead)
    crowded = is_heavy(rows, slices.measures["largest"], slices.measures["total"])
    if crowded:
        sliced = _assign_range_slices(rows, is_sliced, [key, *order])
        slices = _summarize_slices(sliced.where(is_sliced), key, order, ahead)
        sliced = sliced.groupBy(*sliced.columns).agg(F.count("*").alias("copies"))
    in_slice = window(key, "slice")
    seq = (
        exclusive_running_sum("copies", in_slice) + 1
        if crowded
        else F.row_number().over(in_slice)
    )
    linked = sliced.withColumns({"seq": seq, **leads(key, "slice")})
    linked = linked.join(
        broadcast_if_small(slices.frame, slices.size_bytes), [key, "slice"], "left"
    ).selectExpr(
        *sliced.drop("slice").columns,
        "seq + coalesce(offset, 0) AS seq",
        *(f"coalesce(next_{name}, following_{name}) AS next_{name}" for name in ahead),
    )
    return _expand_duplicate_runs(linked, key, ahead) if crowded else linked


def _sort_key(order: list[str]) -> Column:
    """One value that compares as the columns do from left to right, nulls last."""
    return F.struct(*(F.struct(F.isnull(name), name) for name in order))


def _assign_range_slices(
    rows: DataFrame, is_sliced: Column, order: list[str]
) -> DataFrame:
    """Add ``slice``: how many of a sample of the distinct sliced rows do not come after the row.

    The sample, a few rows per shuffle partition, is those with the lowest hashes. So slices hold about equally
    many distinct rows, and a task that is run again finds the same ones.
    """
    size = BOUNDS_PER_PARTITION * get_shuffle_partitions(rows)
    sample = (
        rows.where(is_sliced).distinct().orderBy(F.xxhash64(*order), *order).limit(size)
    )
    bounds = (
        pin(sample, "slice-bounds")
        .frame.agg(F.sort_array(F.collect_list(_sort_key(order))))
        .scalar()
    )
    sliced = rows.withColumn("slice", F.lit(0))
    passed = F.col("slice")
    # A binary search, unrolled so that it stays in generated code.
    for step in (1 << bit for bit in reversed(range(size.bit_length()))):
        is_beyond = is_sliced & (F.get(bounds, passed + step - 1) <= _sort_key(order))
        sliced = sliced.withColumn(
            "slice", passed + F.when(is_beyond, step).otherwise(0)
        )
    return sliced


def _summarize_slices(
    sliced: DataFrame, key: str, order: list[str], ahead: list[str]
) -> Checkpoint:
    """Per slice, the ``offset`` of its rows and the values ``following_<column>`` of the next slice's first."""
    firsts = [
        (F.min(name) if name == order[0] else F.min_by(name, _sort_key(order))).alias(
            name
        )
        for name in ahead
    ]
    in_key = Window.partitionBy(key).orderBy("slice")
    slices = (
        sliced.groupBy(key, "slice")
        .agg(F.count("*").alias("size"), *firsts)
        .select(
            *(key, "slice", "size"),
            exclusive_running_sum("size", in_key).alias("offset"),
            *(F.lead(name).over(in_key).alias(f"following_{name}") for name in ahead),
        )
    )
    return pin(slices, "slices", largest="max(size)", total="sum(size)")


def _expand_duplicate_runs(runs: DataFrame, key: str, ahead: list[str]) -> DataFrame:
    """Turn merged copies back into rows, in chunks that are dealt out so that no task expands them all."""
    return (
        runs.selectExpr(
            "*", f"explode(sequence(1, copies, {COPIES_PER_CHUNK})) AS chunk"
        )
        .repartition(key, "seq", "chunk")
        .selectExpr(
            "*",
            f"explode(sequence(chunk, least(chunk + {COPIES_PER_CHUNK - 1}, copies))) AS copy",
        )
        .withColumns(
            {
                "seq": F.expr("seq + copy - 1"),
                **{
                    f"next_{name}": F.expr(f"IF(copy < copies, {name}, next_{name})")
                    for name in ahead
                },
            }
        )
        .drop("copies", "chunk", "copy")
    )
