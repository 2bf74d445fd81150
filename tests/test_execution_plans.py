"""Check the physical plan properties that performance at scale depends on."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbside.cluster.skew import BROADCAST_LIMIT, HEAVY_KEY_ROWS, join_lookup
from kerbside.operators import grid, intervals, records
from kerbside.queries import geography, modelling, quality, reports
from kerbside.schemas import RIDE_FIELDS, RIDE_KEY
from kerbside.sources.tables import read_table
from kerbside.spatial.index import ZoneIndex
from tests.builders import (
    make_boroughs_df,
    make_raw_fare,
    make_raw_fares_df,
    make_raw_trip,
    make_raw_trips_df,
    ride,
    rides,
)
from tests.comparison import assert_same_rows


def get_query_plan(df, mode: str = "formatted") -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)


def count_plan_nodes(df, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", get_query_plan(df), re.MULTILINE))


def get_scanned_columns(df) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", get_query_plan(df))
    ]


def test_report_uses_one_column_pruned_scan_and_one_shuffle(spark, data_dir):
    report_df = reports.speed_histogram(spark, data_dir)
    measure_columns = {
        "tip_amount",
        "trip_time_in_secs",
        "trip_distance_km",
        "taxi_revenue",
        "passenger_count",
    }
    assert get_scanned_columns(report_df) == [measure_columns | {"average_speed_kmh"}]
    assert count_plan_nodes(report_df, "Exchange") == 1


def test_heatmap_reads_pickups_and_dropoffs_in_one_scan(spark, data_dir):
    assert (
        count_plan_nodes(
            grid.build_heatmap(read_table(spark, data_dir, "rides")), "Scan parquet"
        )
        == 1
    )


def test_cohort_filters_are_pushed_down(spark, data_dir):
    assert "EqualTo(pickup_borough,Manhattan)" in get_query_plan(
        modelling.duration_features(spark, data_dir)
    )


def test_borough_lookup_does_not_shuffle_and_trip_fare_join_shuffles_each_side_once(
    spark, configure, data_dir
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert (
        count_plan_nodes(geography.trip_borough_lookup(spark, data_dir), "Exchange")
        == 0
    )
    assert count_plan_nodes(quality.paired_rides(spark, data_dir), "Exchange") == 2


def test_trip_fare_join_uses_aqe_skew_join_for_hot_key(spark, configure, data_dir):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.shuffle.partitions", 64)
    trips_df = records.parse_trips(
        read_table(spark, data_dir, "trip_data")
    ).repartition(8)
    fares_df = records.parse_fares(read_table(spark, data_dir, "trip_fare"))
    hot_key = fares_df.select(RIDE_KEY).first().asDict()
    hot_key_df = trips_df.withColumns(
        {
            name: F.lit(str(value)).cast(RIDE_FIELDS[name])
            for name, value in hot_key.items()
        }
    )
    skewed_trips_df = (
        trips_df.union(trips_df)
        .union(hot_key_df)
        .selectExpr("*", "'NA' AS pickup_borough", "'NA' AS dropoff_borough")
    )
    joined_df = records.join_trips_and_fares(skewed_trips_df, fares_df)
    joined_df.collect()
    assert "skew=true" in get_query_plan(joined_df)


def measure_partition_skew(df) -> tuple[int, float]:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return sum(partition_sizes), max(partition_sizes) / sum(partition_sizes)


def test_trip_fare_join_distributes_key_skewed_on_both_sides(spark):
    unique_keys = [{"medallion": f"other {i}"} for i in range(100)]
    trips_df = make_raw_trips_df(
        spark, [make_raw_trip()] * 3000 + [make_raw_trip(**key) for key in unique_keys]
    )
    fares_df = make_raw_fares_df(
        spark, [make_raw_fare()] * 3000 + [make_raw_fare(**key) for key in unique_keys]
    )
    row_count, max_partition_share = measure_partition_skew(
        records.build_rides(
            trips_df, fares_df, ZoneIndex.of_boroughs(make_boroughs_df(spark))
        )
    )
    assert row_count == 3000 * 3000 + 100 and max_partition_share < 0.3


def test_placeholder_medallion_overlaps_are_distributed_across_partitions(spark):
    skewed_rides_df = rides(spark, [ride(hack_license=f"H{i}") for i in range(2000)])
    row_count, max_partition_share = measure_partition_skew(
        intervals.find_vehicle_overlaps(skewed_rides_df)
    )
    assert row_count == 2000 * 1999 // 2 and max_partition_share < 0.35


@pytest.mark.parametrize(
    "query",
    [
        quality.trips_typed,
        quality.fare_csv_scan,
        quality.cleaning_rule_audit,
        reports.delivered_borough_pairs,
    ],
)
def test_parsing_codegen_stays_within_jit_method_size_limit(
    spark, configure, data_dir, query
):
    """The JVM does not JIT-compile methods over 8000 bytes; interpreting them doubles the cost of parsing."""
    configure("spark.sql.adaptive.enabled", "false")
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(query(spark, data_dir), "codegen")
    )
    assert max(map(int, method_sizes)) <= 8000


def test_leaderboard_limit_is_applied_before_shuffle(spark, data_dir):
    assert "row_number(), 100, Partial" in get_query_plan(
        reports.driver_leaderboards(spark, data_dir)
    )


def test_geojson_documents_are_parsed_once(spark, data_dir):
    assert (
        get_query_plan(geography.geojson_scan(spark, data_dir)).count(
            "from_json(StructField(document"
        )
        == 1
    )


def test_lookup_join_over_broadcast_limit_distributes_hot_and_null_keys(
    spark, configure
):
    configure(BROADCAST_LIMIT, 1000)
    configure(HEAVY_KEY_ROWS, 100)
    configure("spark.sql.adaptive.enabled", "false")
    facts_df = spark.range(0, 900, numPartitions=12).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(800).selectExpr("id AS key", "-id AS value")
    joined_df = join_lookup(facts_df, lookup_df, ["key"], 1001, "left")
    assert count_plan_nodes(joined_df, "SortMergeJoin") == 1
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", "left"))
    partitions_per_key = Counter(
        key
        for key, _ in set(joined_df.selectExpr("key", "spark_partition_id()").collect())
    )
    assert partitions_per_key[0] > 2 and partitions_per_key[None] > 2
