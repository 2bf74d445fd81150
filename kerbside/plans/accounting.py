"""Ingest with reconciliation: every input line is either loaded into the ride table or quarantined with a reason."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.cluster.concurrency import run_concurrently
from kerbside.cluster.scratch import pin
from kerbside.cluster.skew import join_lookup
from kerbside.operators import records
from kerbside.operators.cleaning import (
    DEFAULT_RULES,
    FARE_RULES,
    TRIP_RULES,
    ZONE_RULES,
    CleaningRules,
)
from kerbside.plans.ingest import (
    index_boundary_file,
    read_deliveries,
    refuse_to_replace,
)
from kerbside.schemas import FARE_FIELDS, RIDE_KEY, TRIP_FIELDS
from kerbside.sources.csv_lines import Delivery
from kerbside.sources.tables import RIDES_DATASET, Store

QUARANTINE_DATASET = "quarantined_lines"
RECONCILIATION_DATASET = "delivery_account"

# In order of precedence: each line is assigned the first matching class.
LINE_CLASSES = ["unreadable", "incomplete_key", "no_partner", "rejected", "loaded"]

_BASE_NAME_SQL = "url_decode(replace(substring_index(file_name, '/', -1), '+', '%2B'))"


def run_reconciled_ingest(
    store: Store,
    rules: CleaningRules = DEFAULT_RULES,
    boundaries: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Write the ride table as ``run_ingest`` does, quarantine all other lines, and return a reconciliation report.

    For each file, the report has its ``data_lines`` count, a count for each of the ``LINE_CLASSES``, and the
    count and total fare of the ``rides`` loaded from it. The ride table is written last.
    """
    refuse_to_replace(store)
    spark = store.spark
    deliveries = read_deliveries(store.spark, store.root, multi_line, missing_ok=True)
    trip_files, fare_files = deliveries
    boroughs = index_boundary_file(store, boundaries, sized_for=trip_files.lines)
    audit_cols = ["file_name", "line_text"]
    trips = records.with_boroughs(
        records.parse_trips(trip_files.scan(TRIP_FIELDS, with_text=True), audit_cols),
        boroughs,
    )
    fares = records.parse_fares(
        fare_files.scan(FARE_FIELDS, with_text=True), audit_cols
    )
    # Each rule applies to only one side of the join, so a ride is clean if and only if both its lines are.
    validated = trips.withColumn("is_clean", rules.passed(TRIP_RULES + ZONE_RULES))
    validated = [validated, fares.withColumn("is_clean", rules.passed(FARE_RULES))]
    trips, fares = (
        side.frame
        for side in run_concurrently(
            spark, (partial(pin, side, "typed-lines") for side in validated)
        )
    )

    unreadable = run_concurrently(
        spark, (partial(_get_unreadable_lines, delivery) for delivery in deliveries)
    )
    lines = _classify_lines(trips, fares).unionByName(
        unreadable[0].union(unreadable[1]), allowMissingColumns=True
    )
    lines = pin(
        lines.withColumn(
            "line_text", F.expr("IF(line_class = 'loaded', NULL, line_text)")
        ),
        "fates",
    ).frame
    files = trip_files.headers.frame.union(fare_files.headers.frame).select("file_name")
    quarantined = lines.where("line_class <> 'loaded'").select(
        "file_name", "line_text", "line_class"
    )
    outputs = {
        RECONCILIATION_DATASET: _build_reconciliation_report(files, lines),
        QUARANTINE_DATASET: quarantined,
    }
    outputs = {
        name: df.withColumn("file_name", F.expr(_BASE_NAME_SQL))
        for name, df in outputs.items()
    }
    report, _ = run_concurrently(
        spark, (partial(store.write, *output) for output in outputs.items())
    )
    clean_inputs = trips.where("is_clean").select(records.TRIP_COLUMNS), fares.where(
        "is_clean"
    ).select(records.FARE_COLUMNS)
    store.write(
        RIDES_DATASET, records.join_trips_and_fares(*clean_inputs), "errorifexists"
    )
    return report


def _get_unreadable_lines(delivery: Delivery) -> DataFrame:
    unreadable = delivery.damaged().where("line_class NOT IN ('short', 'long')")
    return unreadable.withColumn("line_class", F.lit("unreadable"))


def _classify_lines(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Return each parsed line's class, ride count and fare total. Matches are counted per key to avoid join fan-out."""
    common_cols = ["file_name", "line_text", *RIDE_KEY, "is_clean"]
    lines = trips.selectExpr(
        *common_cols, "true AS is_trip", "double(NULL) AS fare_amount"
    ).unionByName(fares.selectExpr(*common_cols, "false AS is_trip", "fare_amount"))
    matches = lines.dropna(subset=RIDE_KEY).groupBy(
        *RIDE_KEY, F.expr("NOT is_trip AS is_trip")
    )
    matches = matches.agg(
        F.expr("count_if(is_clean) AS clean"),
        F.expr("sum(IF(is_clean, fare_amount, 0)) AS fares"),
    )
    matches = pin(matches, "partners")
    join_keys = [*records.TRIP_FARE_JOIN_KEY, "is_trip"]
    return join_lookup(
        lines, matches.frame, join_keys, matches.size_bytes, "left"
    ).selectExpr(
        "file_name",
        "line_text",
        f"""CASE WHEN {" OR ".join(f"{name} IS NULL" for name in RIDE_KEY)} THEN 'incomplete_key'
            WHEN clean IS NULL THEN 'no_partner' WHEN is_clean AND clean > 0 THEN 'loaded'
            ELSE 'rejected' END AS line_class""",
        "IF(line_class = 'loaded', clean, 0) AS rides",
        "IF(line_class = 'loaded', IF(is_trip, fares, clean * fare_amount), 0) AS sum_fare_amount",
    )


def _build_reconciliation_report(files: DataFrame, lines: DataFrame) -> DataFrame:
    totals = lines.groupBy("file_name").agg(
        F.count("*").alias("data_lines"),
        *(F.count_if(F.col("line_class") == name).alias(name) for name in LINE_CLASSES),
        *(F.sum(name).alias(name) for name in ("rides", "sum_fare_amount")),
    )
    return files.join(totals, "file_name", "left").fillna(0)
