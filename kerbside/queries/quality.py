"""Queries that read, parse and validate raw trips and fares."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators import audits, cleaning, records
from kerbside.plans.ingest import DAMAGED_DATASET, read_raw_tables
from kerbside.schemas import FARE_FIELDS, RIDE_KEY, TRIP_FIELDS
from kerbside.sources import csv_lines
from kerbside.sources.csv_files import FARE_FILES, TRIP_FILES
from kerbside.sources.tables import Store, read_table


def _union_with_source_table(trips: DataFrame, fares: DataFrame) -> DataFrame:
    trips = trips.select(F.lit("trip_data").alias("source_table"), "*")
    return trips.unionByName(fares.withColumn("source_table", F.lit("trip_fare")))


def trip_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a delivery's trip files as string columns, regardless of column order, quoting and line endings."""
    lines = csv_lines.files_named(read_table(spark, data_dir, "csv_lines"), TRIP_FILES)
    return csv_lines.Delivery.of_numbered_lines(lines).scan(TRIP_FIELDS)


def fare_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a delivery's fare files into typed columns, handling their space-padded header names."""
    lines = csv_lines.files_named(read_table(spark, data_dir, "csv_lines"), FARE_FILES)
    fares = csv_lines.Delivery.of_numbered_lines(lines).scan(FARE_FIELDS)
    return records.parse_fares(fares, carry=["file_name", "line_no"])


def csv_delivery_validation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count valid and malformed lines per delivered file and quarantine the malformed ones."""
    delivery = csv_lines.Delivery.of_numbered_lines(
        read_table(spark, data_dir, "csv_lines")
    )
    malformed_lines = Store.at(spark, root).write(DAMAGED_DATASET, delivery.damaged())
    return csv_lines.summarise_files(delivery.headers, malformed_lines)


def trips_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse trips and add distance in km, speed and great-circle distance; unparseable values become null."""
    return records.parse_trips(read_table(spark, data_dir, "trip_data"))


def fares_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse fares and add taxi revenue; unparseable values become null."""
    return records.parse_fares(read_table(spark, data_dir, "trip_fare"))


def paired_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and join raw trips and fares and add borough labels, without applying the cleaning rules."""
    return records.build_rides(*read_raw_tables(spark, data_dir))


def field_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable values per monthly file and field."""
    return _union_with_source_table(
        audits.audit_fields(read_table(spark, data_dir, "trip_data"), TRIP_FIELDS),
        audits.audit_fields(read_table(spark, data_dir, "trip_fare"), FARE_FIELDS),
    )


def late_and_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving and duplicate rows per monthly file."""
    return _union_with_source_table(
        audits.audit_deliveries(read_table(spark, data_dir, "trip_data")),
        audits.audit_deliveries(read_table(spark, data_dir, "trip_fare")),
    )


def trip_fare_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the join keys for which the trip-fare join drops rows or fans out."""
    return audits.reconcile_trips_and_fares(
        read_table(spark, data_dir, "trip_data"),
        read_table(spark, data_dir, "trip_fare"),
    )


def fare_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fares whose total differs from the sum of their line items, per vendor and monthly file."""
    return audits.audit_totals(
        records.parse_fares(
            read_table(spark, data_dir, "trip_fare"), carry=["file_month"]
        )
    )


def cleaning_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides each cleaning rule rejects, individually and in sequence."""
    return cleaning.audit_rules(paired_rides(spark, data_dir))


def rejected_rides(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return rejected rides with the cleaning rules they failed, and quarantine the full records."""
    quarantined = Store.at(spark, root).write(
        "rejected_rides", cleaning.get_rejected_rides(paired_rides(spark, data_dir))
    )
    return quarantined.select(
        *RIDE_KEY,
        "rate_code",
        "passenger_count",
        "trip_time_in_secs",
        "trip_distance_km",
        "pickup_borough",
        "dropoff_borough",
        "fare_amount",
        "failed_rules",
    )


def waiting_meter_split(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write waiting (mostly stationary) and ordinary rides to separate tables and return the waiting rides."""
    rides = read_table(spark, data_dir, "rides")
    store = Store.at(spark, root)
    store.write("ordinary_rides", rides.where(~cleaning.is_waiting_ride()))
    return store.write("waiting_rides", rides.where(cleaning.is_waiting_ride())).select(
        *RIDE_KEY,
        "pickup_borough",
        "trip_time_in_secs",
        "trip_distance_km",
        "average_speed_kmh",
        "fare_amount",
    )
