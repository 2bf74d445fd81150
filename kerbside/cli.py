"""Command-line interface: ``python -m kerbside <command> ...``. Paths may be any Hadoop URI."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbside.cluster.scratch import releasing_pins
from kerbside.cluster.storage import join_path
from kerbside.operators.cleaning import DEFAULT_RULES
from kerbside.plans import (
    accounting,
    duration_model,
    fare_models,
    full_run,
    ingest,
    loads,
    samples,
)
from kerbside.plans.reports import chart_series, run_reports
from kerbside.plans.restatements import CurrentFares
from kerbside.queries import activity, geography, modelling, quality, reports
from kerbside.schemas import (
    FARE_FIELDS,
    RAW_FARE_SCHEMA,
    RAW_TRIP_SCHEMA,
    RIDE_SCHEMA,
    TRIP_FIELDS,
)
from kerbside.session import build_session
from kerbside.sources.csv_files import FARE_FILES, read_delivery
from kerbside.sources.tables import RIDES_DATASET, Store
from kerbside.streaming import alerts, drivers, trips, waits, windows
from kerbside.streaming.feeds import read_parquet_stream

# Job name -> (streaming function, inbox subdirectories it reads, whether it needs the borough index).
_STREAMS = {
    "rides": (trips.keep_rides, ["trip_data", "trip_fare"], True),
    "distinct-trips": (trips.keep_distinct_trips, ["trip_data"], False),
    "hourly-demand": (windows.keep_hourly_demand, ["trip_data"], True),
    "congestion": (windows.keep_congestion_windows, ["rides"], False),
    "driver-totals": (drivers.keep_driver_totals, ["rides"], False),
    "driver-shifts": (drivers.keep_driver_shifts, ["rides"], False),
    "wait-times": (waits.keep_wait_times, ["rides"], False),
    "fare-alerts": (alerts.keep_fare_alerts, ["rides"], False),
}
_FEED_SCHEMAS = {
    "trip_data": RAW_TRIP_SCHEMA,
    "trip_fare": RAW_FARE_SCHEMA,
    "rides": RIDE_SCHEMA,
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in (quality, geography, reports, activity, modelling)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _ingest(store: Store, args: argparse.Namespace) -> None:
    """Build the ride table from the CSV and boundary files under the root."""
    ingest.run_ingest(
        store,
        None if args.no_clean else DEFAULT_RULES,
        args.boundaries,
        args.multi_line,
    )


def _ingest_damaged(store: Store, args: argparse.Namespace) -> DataFrame:
    """Ingest, quarantine every line that does not produce a ride, and reconcile line counts per file."""
    return accounting.run_reconciled_ingest(
        store, DEFAULT_RULES, args.boundaries, args.multi_line
    ).orderBy("file_name")


def _reports(store: Store, args: argparse.Namespace) -> None:
    """Write the fifteen standard reports."""
    print(f"{run_reports(store, store.rides(args.rides))} rides")


def _dashboard(store: Store, args: argparse.Namespace) -> DataFrame:
    """Show the chart series of the stored reports."""
    return chart_series(store).orderBy("report", "measure", "position")


def _fare_models(store: Store, args: argparse.Namespace) -> DataFrame:
    """Train and save one fare model per rate code."""
    return fare_models.run_fare_models(store, store.rides(args.rides)).orderBy(
        "rateCode"
    )


def _hand_over(store: Store, args: argparse.Namespace) -> DataFrame:
    """Check that stock MLlib reproduces the stored fare predictions from the saved models."""
    return fare_models.check_saved_models(store)


def _duration_model(store: Store, args: argparse.Namespace) -> None:
    """Train and save the congestion model."""
    result = duration_model.run_duration_model(
        store, store.rides(args.rides), args.period
    )
    print(f"{result.rides} rides, test MSE {result.mse}")


def _tune(store: Store, args: argparse.Namespace) -> DataFrame:
    """Cross-validate the congestion model and save the best candidate."""
    return duration_model.run_tuning(store, store.rides(args.rides))


def _score(store: Store, args: argparse.Namespace) -> None:
    """Score a ride table with the saved models and write the fare and duration predictions."""
    fare_models.price_rides(store, store.rides(args.rides))
    duration_model.forecast_durations(store, store.rides(args.rides), args.tuned)


def _sample(store: Store, args: argparse.Namespace) -> DataFrame:
    """Show samples of the stored test predictions."""
    return samples.sample_predictions(store)


def _run_all(store: Store, args: argparse.Namespace) -> DataFrame:
    """Run ingest, reports and both model jobs, skipping completed steps."""
    full_run.run_all(store, args.boundaries, args.multi_line)
    return full_run.inventory(store)


def _load(store: Store, args: argparse.Namespace) -> None:
    """Merge one delivery of trip files, fare files or both into the incremental ride table."""
    trip_files, fare_files = ingest.read_deliveries(
        store.spark, args.folder, args.multi_line, missing_ok=True
    )
    if not trip_files.headers.rows + fare_files.headers.rows:
        raise FileNotFoundError(f"{args.folder} holds no trip or fare file")
    ingest.quarantine_damaged(
        store,
        [trip_files, fare_files],
        f"{ingest.DAMAGED_DATASET}_of_load_{args.number}",
    )
    boroughs = ingest.index_boundary_file(store, args.boundaries, trip_files.lines)
    table = loads.GrowingRides(store)
    if args.start_from:
        table.start_from(store.rides(args.start_from))
    table.load(
        args.number,
        loads.union_trips_and_fares(
            trip_files.scan(TRIP_FIELDS), fare_files.scan(FARE_FIELDS), boroughs
        ),
    )


def _restate(store: Store, args: argparse.Namespace) -> None:
    """Apply one delivery of fare files to the current fares table."""
    fare_files = read_delivery(
        store.spark, join_path(args.folder, FARE_FILES), args.multi_line
    )
    ingest.quarantine_damaged(
        store, [fare_files], f"{ingest.DAMAGED_DATASET}_of_restatement_{args.number}"
    )
    CurrentFares(store).apply(
        args.number, fare_files.scan(FARE_FIELDS).drop("file_name")
    )


def _stream(store: Store, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from Parquet files arriving in the inbox."""
    job, feeds, needs_boroughs = _STREAMS[args.job]
    inputs = [
        read_parquet_stream(
            store.spark, join_path(args.inbox, feed), _FEED_SCHEMAS[feed]
        )
        for feed in feeds
    ]
    if needs_boroughs:
        inputs.append(ingest.index_boundary_file(store, args.boundaries))
    job(*inputs, store, args.every).awaitTermination()


def _query(store: Store, args: argparse.Namespace) -> DataFrame:
    """Run a named query on the Parquet input tables under the root."""
    return get_named_queries()[args.name](store.spark, store.root)


_ARGUMENTS = {
    "name": {
        "choices": sorted(get_named_queries()),
        "metavar": "name",
        "help": "one of the queries below",
    },
    "job": {"choices": list(_STREAMS)},
    "inbox": {"help": "folder with the subfolders trip_data, trip_fare and rides"},
    "number": {
        "type": int,
        "help": "the delivery's number, such as 201401; each is taken in once",
    },
    "folder": {"help": "folder with the delivery's CSV files"},
    "--boundaries": {
        "help": f"GeoJSON file of the boroughs (default: <root>/{ingest.BOUNDARY_FILE})"
    },
    "--multi-line": {
        "action": "store_true",
        "help": "allow line breaks in quoted CSV fields",
    },
    "--no-clean": {
        "action": "store_true",
        "help": "keep the rides that fail a cleaning rule",
    },
    "--rides": {
        "default": RIDES_DATASET,
        "help": "ride dataset to read (default: %(default)s)",
    },
    "--start-from": {"help": "ride dataset of earlier years to begin with"},
    "--period": {
        "type": int,
        "help": "period of the hour-of-week encoding (default: the largest hour seen)",
    },
    "--tuned": {
        "action": "store_true",
        "help": "use the congestion model that tune saved",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute' (default: catch up and stop)"
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}

_COMMANDS = {
    "ingest": (_ingest, ["--boundaries", "--multi-line", "--no-clean"]),
    "ingest-damaged": (_ingest_damaged, ["--boundaries", "--multi-line"]),
    "reports": (_reports, ["--rides"]),
    "dashboard": (_dashboard, ["--output"]),
    "fare-models": (_fare_models, ["--rides"]),
    "hand-over": (_hand_over, ["--output"]),
    "duration-model": (_duration_model, ["--rides", "--period"]),
    "tune": (_tune, ["--rides", "--output"]),
    "score": (_score, ["--rides", "--tuned"]),
    "sample": (_sample, ["--output"]),
    "run-all": (_run_all, ["--boundaries", "--multi-line"]),
    "load": (
        _load,
        ["number", "folder", "--boundaries", "--multi-line", "--start-from"],
    ),
    "restate": (_restate, ["number", "folder", "--multi-line"]),
    "stream": (_stream, ["job", "inbox", "--boundaries", "--every"]),
    "query": (_query, ["name", "--output"]),
}


def _add_choices_epilog(
    parser: argparse.ArgumentParser, functions: dict[str, Callable]
) -> None:
    """Set the help epilog to list each function with the first line of its docstring."""
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"  {name:30} {func.__doc__.splitlines()[0]}"
        for name, func in functions.items()
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbside", description="Taxi trip analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, output=None)
        subparser.add_argument("root", help="storage root")
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    _add_choices_epilog(subparsers.choices["query"], get_named_queries())
    _add_choices_epilog(
        subparsers.choices["stream"],
        {name: job for name, (job, _, _) in _STREAMS.items()},
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with releasing_pins(spark):
        result = args.run(Store(spark, args.root), args)
        if args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(50, truncate=80)
