"""Alerts for rides that were charged far more than the saved fare formulas predict."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.models import fares
from kerbside.schemas import DOUBLE, RIDE_FIELDS, RIDE_KEY, to_struct_type
from kerbside.sources.incremental import AppendTable
from kerbside.sources.tables import Store
from kerbside.streaming.feeds import start

log = logging.getLogger(__name__)

_ALERT_RIDE_COLUMNS = [*RIDE_KEY, "rate_code", "fare_amount"]


def alerts_table(store: Store) -> AppendTable:
    schema = to_struct_type(
        {
            **{name: RIDE_FIELDS[name] for name in _ALERT_RIDE_COLUMNS},
            "expected_fare": DOUBLE,
        }
    )
    return AppendTable(store.spark, store.path("fare_alerts"), schema)


def save_baseline_formulas(store: Store, rides: DataFrame) -> None:
    """Fit fare formulas on the earliest pickup year and save them as the baseline for later fares."""
    first_year = rides.select(F.year(F.min("pickup_datetime"))).scalar()
    fares.save_formulas(
        store,
        fares.fit_by_rate_code(rides.where(F.year("pickup_datetime") == first_year)),
    )


def keep_fare_alerts(
    rides: DataFrame,
    store: Store,
    every: str | None = None,
    factor: float = 1.5,
    margin: float = 5.001,
) -> StreamingQuery:
    """Append an alert for each ride whose fare exceeds ``factor`` times the expected fare by over ``margin`` dollars.

    The saved formulas are loaded once, when the query starts. Rate codes without a formula never trigger an alert.
    """
    formulas = fares.load_formulas(store)
    if not formulas:
        log.warning(
            "No fare formula is saved under %s, so no alert can be raised", store.root
        )
    expected = fares.expected_fare(formulas).alias("expected_fare")
    alerts = rides.select(*_ALERT_RIDE_COLUMNS, expected).where(
        F.col("fare_amount") - factor * F.col("expected_fare") > margin
    )
    table = alerts_table(store)
    return start(
        alerts,
        table.path,
        lambda batch_df, batch_id: table.write(batch_id, batch_df),
        every,
    )
