"""Exact quantiles from value counts. Unlike Spark's ``percentile``, these never hold a group's values in memory."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.cluster.ordering import exclusive_running_sum

# Log-scale bucket index, non-decreasing in ``value``, with buckets about 0.02% wide. The 1075 offset keeps
# the logarithm term positive even for the smallest positive double.
_LOG_BUCKET_SQL = "coalesce(floor(signum(value) * (log2(abs(value)) + 1075) * 4096), 0)"


def _with_cumulative_counts(
    counts: DataFrame, keys: list[str], order_col: str
) -> DataFrame:
    """Add the exclusive running sum (``before``) and the overall sum (``total``) of ``size`` per key."""
    key_window = Window.partitionBy(*keys).orderBy(order_col)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "before": exclusive_running_sum("size", key_window),
            "total": F.sum("size").over(full_window),
        }
    )


def _bounding_rank_predicates(quantile: float) -> list[str]:
    """Return SQL predicates matching the rows at the floor and the ceiling of a quantile's rank."""
    return [
        f"{round_fn}((total - 1) * {quantile}D) - before BETWEEN 0 AND size - 1"
        for round_fn in ("floor", "ceil")
    ]


def _interpolate_quantile(quantile: float) -> Column:
    """Return an aggregate expression that linearly interpolates a quantile of ``value`` from ranked rows."""
    low, high = (
        f"max(value) FILTER (WHERE {predicate})"
        for predicate in _bounding_rank_predicates(quantile)
    )
    return F.expr(f"{low} + ({high} - {low}) * ((max(total) - 1) * {quantile}D % 1)")


def exact_quantiles(
    df: DataFrame, keys: list[str], quantiles: dict[str, float]
) -> DataFrame:
    """Return one row per non-null key with the named quantiles of ``value``, which may have any cardinality."""
    counts = (
        df.where("value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("size"))
    )
    return exact_quantiles_from_counts(counts, keys, quantiles)


def exact_quantiles_from_counts(
    counts: DataFrame, keys: list[str], quantiles: dict[str, float]
) -> DataFrame:
    """Compute ``exact_quantiles`` from pre-aggregated rows of a non-null ``value`` and its count, ``size``.

    A fine-grained histogram identifies the buckets that contain the target ranks, and only those are sorted.
    """
    bucketed = counts.withColumn("band", F.expr(_LOG_BUCKET_SQL))
    histogram = _with_cumulative_counts(
        bucketed.groupBy(*keys, "band").agg(F.sum("size").alias("size")), keys, "band"
    )
    target_buckets = histogram.where(
        " OR ".join(
            pred for q in quantiles.values() for pred in _bounding_rank_predicates(q)
        )
    )
    bucket_window = Window.partitionBy(*keys, "band").orderBy("value")
    return (
        bucketed.join(target_buckets.drop("size"), [*keys, "band"])
        .withColumn(
            "before", F.col("before") + exclusive_running_sum("size", bucket_window)
        )
        .groupBy(*keys)
        .agg(
            *(
                _interpolate_quantile(quantile).alias(name)
                for name, quantile in quantiles.items()
            )
        )
    )
