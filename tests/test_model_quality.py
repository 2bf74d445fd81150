"""Check that queries without an exact expected result stay within their error bounds on the shared test data."""

import numpy as np
import pandas as pd
import pytest

from kerbside.models.ride_types import CLUSTERING_FEATURES
from kerbside.queries import modelling
from kerbside.schemas import RIDE_KEY


@pytest.fixture(scope="module")
def stored(data_dir):
    return pd.read_parquet(f"{data_dir}/rides.parquet")


@pytest.fixture(scope="module")
def cohort(stored):
    manhattan_pdf = stored.query("pickup_borough == dropoff_borough == 'Manhattan'")
    return manhattan_pdf.query("rate_code == 1 and average_speed_kmh < 70")


def relative_error(pdf, baseline):
    return (pdf.label - pdf.prediction).abs().mean(skipna=False) / (
        pdf.label - baseline
    ).abs().mean()


def test_train_fraction_is_consistent_across_rate_codes_and_years(
    spark, data_dir, stored
):
    split_pdf = modelling.train_test_split(spark, data_dir).toPandas()
    assert (
        len(split_pdf) == len(stored)
        and split_pdf.groupby(RIDE_KEY).split.nunique().max() == 1
    )
    deduplicated_pdf = split_pdf.drop_duplicates(RIDE_KEY)
    for _, group in [
        *deduplicated_pdf.groupby("rate_code"),
        *deduplicated_pdf.groupby(deduplicated_pdf.pickup_datetime.dt.year),
    ]:
        assert (
            abs((group.split == "train").sum() - 0.7 * len(group))
            <= 2.5 * len(group) ** 0.5
        )


def test_fare_models_are_close_to_least_squares_optimum(spark, data_dir, stored):
    for model in (
        modelling.fare_models_train(spark, data_dir).where("rides >= 1000").collect()
    ):
        rides_pdf = stored[stored.rate_code == model.rateCode]
        design_matrix = np.column_stack(
            [
                np.ones(len(rides_pdf)),
                rides_pdf.trip_time_in_secs,
                rides_pdf.trip_distance_km,
            ]
        )
        min_sse = np.linalg.lstsq(design_matrix, rides_pdf.fare_amount)[1][0]
        assert (
            model.rides == len(rides_pdf)
            and 0.64 <= model.train_rows / len(rides_pdf) <= 0.76
        )
        assert (
            (design_matrix @ [model.intercept, *model.coeffs] - rides_pdf.fare_amount)
            ** 2
        ).sum() <= 1.1 * min_sse


def test_duration_model_beats_mean_baseline_on_test_split(spark, data_dir, cohort):
    predictions_pdf = modelling.duration_model_train(spark, data_dir).toPandas()
    train_pdf = predictions_pdf[predictions_pdf.split == "train"]
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    assert (
        len(train_pdf) + len(test_pdf) == len(cohort)
        and train_pdf.prediction.isna().all()
    )
    assert relative_error(test_pdf, train_pdf.label.mean()) <= 0.6
    assert predictions_pdf.mse.unique() == pytest.approx(
        [((test_pdf.label - test_pdf.prediction) ** 2).mean()]
    )


def test_duration_model_beats_mean_baseline_on_unseen_year(spark, data_dir):
    predictions_pdf = modelling.duration_batch_scoring(spark, data_dir).toPandas()
    assert relative_error(predictions_pdf, predictions_pdf.label.mean()) <= 0.6


def test_every_tuning_candidate_beats_mean_baseline(spark, data_dir, cohort):
    candidates_pdf = modelling.duration_model_tuning(spark, data_dir).toPandas()
    variance = cohort.trip_time_in_secs.var(ddof=0)
    assert candidates_pdf.label_variance.tolist() == pytest.approx([variance] * 4)
    assert (
        candidates_pdf.cv_mse.max() < variance
        and candidates_pdf.cv_mse.min() < variance / 2
    )


def test_ride_type_clustering_converges_with_low_inertia(spark, data_dir):
    clustered_pdf = modelling.ride_type_clusters(spark, data_dir).toPandas()
    log_features = np.log(clustered_pdf[CLUSTERING_FEATURES])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(clustered_pdf.cluster).mean().to_numpy()
    squared_distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )
    assert (
        len(centroids) == 5
        and clustered_pdf.groupby("cluster")
        .trip_distance_km.mean()
        .is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == clustered_pdf.cluster).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(clustered_pdf)), clustered_pdf.cluster].sum()
        <= 0.4 * scaled_features.size
    )


def test_anomaly_scores_are_finite_and_high_for_highest_fare_per_km(
    spark, data_dir, stored
):
    scored_pdf = modelling.odd_ride_discovery(spark, data_dir).toPandas()
    assert len(scored_pdf) == len(stored) and np.isfinite(scored_pdf.oddness).all()
    standard_rate_pdf = scored_pdf[scored_pdf.rate_code == 1]
    outlier_index = (
        standard_rate_pdf.fare_amount / (2 + standard_rate_pdf.trip_distance_km)
    ).idxmax()
    assert scored_pdf.oddness[outlier_index] > scored_pdf.oddness.quantile(0.97)
