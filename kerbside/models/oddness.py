"""Anomaly scores for rides, based on how rare their feature values are.

This is a histogram-based outlier score (Goldstein and Dengel, 2012). It is fitted from two aggregates, needs no
labels, and reports which feature contributed most. Most features compare two measurements that should agree,
which fixed thresholds on single columns cannot do.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.cluster.scratch import pin
from kerbside.models.fares import fit_by_year, with_yearly_fare
from kerbside.schemas import FARE_ITEM_COLUMNS

# SQL expression for each feature, scaled so that its histogram has a bin width of 1.
ANOMALY_FEATURES = {
    "duration": "4 * ln(trip_time_in_secs)",
    "speed": "5 * ln(average_speed_kmh)",
    "detour": "5 * ln(try_divide(trip_distance_km + 0.5, great_circle_distance_km + 0.5))",
    "fare_against_tariff": "5 * ln(try_divide(fare_amount, expected_fare))",
    "tip": "5 * asinh(try_divide(tip_amount, fare_amount))",
    "clock_against_meter": "asinh((bigint(dropoff_datetime - pickup_datetime) - trip_time_in_secs) / 120)",
    "total_against_items": f"asinh(10 * (total_amount - ({' + '.join(FARE_ITEM_COLUMNS)})))",
    "passengers": "passenger_count / 4",
}

# One bin is centred on each integer within this distance of zero. There are also underflow and overflow bins,
# and a final bin for nulls.
_BIN_RADIUS = 64
_NUM_BINS = 2 * _BIN_RADIUS + 4


def _bin_feature(feature: str) -> Column:
    bucket_sql = f"width_bucket({ANOMALY_FEATURES[feature]}, -{_BIN_RADIUS}.5, {_BIN_RADIUS}.5, {2 * _BIN_RADIUS + 1})"
    return F.expr(f"int(coalesce({bucket_sql}, {_NUM_BINS - 1}))")


@dataclass(frozen=True)
class OddnessModel:
    """Histogram-based outlier model. ``surprises`` holds ``log(max bin count / bin count)`` per feature and bin."""

    tariffs: DataFrame
    surprises: dict[str, list[float]]

    @classmethod
    def learn(cls, rides: DataFrame) -> "OddnessModel":
        tariffs = pin(fit_by_year(rides), "tariffs").frame
        bins = with_yearly_fare(rides, tariffs).select(
            F.posexplode(F.array(*map(_bin_feature, ANOMALY_FEATURES)))
        )
        # Add-one smoothing keeps the score of an empty bin finite.
        histograms = [[1] * _NUM_BINS for _ in ANOMALY_FEATURES]
        for feature_index, bin_index, count in (
            bins.groupBy("pos", "col").count().collect()
        ):
            histograms[feature_index][bin_index] += count
        bin_scores = (
            [math.log(max(counts) / count) for count in counts] for counts in histograms
        )
        return cls(tariffs, dict(zip(ANOMALY_FEATURES, bin_scores)))

    def score(self, rides: DataFrame) -> DataFrame:
        """Add the anomaly score, ``oddness``, and the highest-scoring feature, ``oddest_trait``.

        The score is the L2 norm of the feature scores, so that one very rare value outweighs several
        slightly unusual ones. It is 0 when every feature falls in its most common bin.
        """

        def score_feature(feature: str) -> Column:
            bin_scores = F.expr(
                f"array({', '.join(f'{value!r}D' for value in self.surprises[feature])})"
            )
            return bin_scores[_bin_feature(feature)]

        score_cols = [f"surprise_{feature}" for feature in ANOMALY_FEATURES]
        scored = with_yearly_fare(rides, self.tariffs).withColumns(
            dict(zip(score_cols, map(score_feature, ANOMALY_FEATURES)))
        )
        max_score = F.greatest(*score_cols)
        top_feature = F.coalesce(
            *(
                F.when(F.col(name) == max_score, feature)
                for name, feature in zip(score_cols, ANOMALY_FEATURES)
            )
        )
        anomaly_score = F.sqrt(sum(F.col(name) ** 2 for name in score_cols))
        return scored.select(
            *rides.columns,
            anomaly_score.alias("oddness"),
            F.when(max_score > 0, top_feature).alias("oddest_trait"),
        )
