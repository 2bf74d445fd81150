"""Leaderboards and outlier detection for drivers and vehicles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.cluster.scratch import pin
from kerbside.operators.quantiles import exact_quantiles

EFFICIENCY_METRICS = ["time_efficiency", "distance_efficiency"]
DRIVER_METRICS = [
    "total_revenue",
    "total_tips",
    "total_distance_km",
    "count",
    "total_duration",
    *EFFICIENCY_METRICS,
]


def ranking_order(value_col: str, id_col: str) -> list[Column]:
    """Order by value descending, then by ID. Rounding keeps floating-point summation order from breaking ties."""
    return [F.round(value_col, 6).desc(), F.col(id_col).asc()]


def top_n(
    df: DataFrame, order_by: Sequence[Column], size: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``size`` rows, overall or ``per`` group, with their ``rank``.

    Each task emits only its local top ``size`` rows per group, which avoids sorting any group in full.
    """
    candidates = df if per else df.orderBy(*order_by).limit(size)
    rank = (
        F.row_number().over(Window.partitionBy(*per).orderBy(*order_by)).alias("rank")
    )
    other_cols = [name for name in df.columns if name not in per]
    return candidates.select(*per, rank, *other_cols).where(F.col("rank") <= size)


def _unpivot_metrics(
    totals: DataFrame, id_cols: Sequence[Column | str], metrics: Sequence[str]
) -> DataFrame:
    metric_cols = [F.col(name).cast("double").alias(name) for name in metrics]
    return totals.unpivot(list(id_cols), metric_cols, "metric", "value").where(
        F.col("value").isNotNull()
    )


def build_leaderboards(
    totals: DataFrame, id_col: str, metrics: Sequence[str], size: int = 100
) -> DataFrame:
    """Return ``metric, rank, <id_col>, value`` for the top ``size`` rows of ``totals`` by each metric."""
    return top_n(
        _unpivot_metrics(totals, [id_col], metrics),
        ranking_order("value", id_col),
        size,
        per=["metric"],
    )


def find_efficiency_outliers(
    driver_totals: DataFrame, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return the drivers whose revenue per second or per kilometre exceeds Tukey's upper fence."""
    efficiencies = _unpivot_metrics(
        driver_totals,
        ["hack_license", F.col("count").alias("rides")],
        EFFICIENCY_METRICS,
    )
    efficiencies = pin(efficiencies, "efficiencies").frame
    quartiles = exact_quantiles(efficiencies, ["metric"], {"q1": 0.25, "q3": 0.75})
    fences = quartiles.select(
        "metric",
        (F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))).alias("fence"),
    )
    # There is one fence per metric, so only two rows are broadcast.
    outliers = efficiencies.join(F.broadcast(fences), "metric").where(
        F.col("value") - F.col("fence") > 1e-9
    )
    return outliers.select("metric", "hack_license", "rides", "value", "fence")
