"""Check that each crossing-detection task processes a bounded number of line segments, regardless of input size."""

import re

import pytest
from pyspark.sql import functions as F

from kerbside.sources.tables import create_small_df
from kerbside.spatial import segments
from kerbside.spatial.index import ZoneIndex
from tests.builders import box, polygon, make_zones_df
from tests.comparison import assert_same_rows
from tests.test_execution_plans import get_query_plan

LINES, LINES_PER_TASK = 3000, 100


@pytest.fixture
def lines(spark):
    rows = [(line_id, -1.0, 1 + line_id / 1000, 9.0, 4.5) for line_id in range(LINES)]
    return create_small_df(
        spark, rows, "id long, x1 double, y1 double, x2 double, y2 double"
    )


@pytest.fixture
def square(spark):
    return ZoneIndex.build(make_zones_df(spark, [polygon(box(0, 0, 8, 8))]))


@pytest.fixture
def task_sizes(monkeypatch):
    partition_sizes = []
    find_intersections = segments._meetings

    def record_partition_sizes(*args):
        intersections_df = find_intersections(*args)
        partition_sizes.extend(
            size
            for _, size in intersections_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        return intersections_df

    monkeypatch.setattr(segments, "SEGMENTS_PER_TASK", LINES_PER_TASK, raising=False)
    monkeypatch.setattr(segments, "_meetings", record_partition_sizes)
    return partition_sizes


def test_join_crossing_bounds_partition_size(lines, square, task_sizes):
    assert_same_rows(
        segments.join_crossing(lines, square),
        [(line_id, 0, False, False) for line_id in range(LINES)],
    )
    assert max(task_sizes) < 2 * LINES_PER_TASK


def test_count_crossings_bounds_partition_size(lines, square, task_sizes):
    assert_same_rows(
        segments.count_crossings(lines.drop("id"), square), [(0, LINES, LINES)]
    )
    assert max(task_sizes) < 2 * LINES_PER_TASK


def get_segment_shuffle_partition_counts(df) -> list[int]:
    return [
        int(num_partitions)
        for num_partitions in re.findall(
            r"hashpartitioning\(.*\bx1#.*, (\d+)\)", get_query_plan(df)
        )
    ]


def test_duplicate_counting_and_crossing_detection_share_one_shuffle(
    spark, monkeypatch, lines, square
):
    monkeypatch.setattr(segments, "SEGMENTS_PER_TASK", LINES_PER_TASK)
    num_partitions = max(LINES // LINES_PER_TASK, spark.sparkContext.defaultParallelism)
    assert get_segment_shuffle_partition_counts(segments._meetings(lines, square)) == [
        num_partitions
    ]


def test_tracing_partition_count_scales_with_lines_starting_at_vertex(
    spark, monkeypatch, lines, square
):
    monkeypatch.setattr(segments, "SEGMENTS_PER_TASK", LINES_PER_TASK)
    num_partitions = max(LINES // LINES_PER_TASK, spark.sparkContext.defaultParallelism)
    counts_df = segments.count_crossings(
        lines.selectExpr("0D AS x1", "0D AS y1", "x2", "y1 AS y2"), square
    )
    assert get_segment_shuffle_partition_counts(counts_df) == [num_partitions]
    assert_same_rows(counts_df, [(0, LINES, LINES)])


@pytest.mark.parametrize("y1", [1.0, -1.0], ids=["through an edge", "through a corner"])
def test_duplicates_across_partitions_are_counted_without_skew(spark, square, y1):
    duplicates_df = create_small_df(
        spark,
        [(-1.0, y1, 4.0, 4.0)] * 120,
        "x1 double, y1 double, x2 double, y2 double",
    )
    duplicates_df = duplicates_df.repartition(12)
    assert_same_rows(segments.count_crossings(duplicates_df, square), [(0, 120, 0)])
    assert_same_rows(
        segments.join_crossing(duplicates_df, square), [(0, False, True)] * 120
    )
    partition_counts_df = (
        segments._meetings(duplicates_df, square)
        .groupBy(F.spark_partition_id())
        .sum("count")
    )
    assert max(size for _, size in partition_counts_df.collect()) <= 60
