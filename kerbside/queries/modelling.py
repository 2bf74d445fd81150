"""Model training, evaluation and batch scoring queries."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.cluster.concurrency import run_concurrently
from kerbside.models import demand, duration, fares, ride_types
from kerbside.models.oddness import OddnessModel
from kerbside.models.splits import TEST, TRAIN, assign_split
from kerbside.operators.cleaning import build_clean_rides
from kerbside.plans.duration_model import (
    forecast_durations,
    run_duration_model,
    run_tuning,
)
from kerbside.plans.fare_models import (
    check_saved_models,
    model_inputs,
    price_rides,
    run_fare_models,
)
from kerbside.plans.ingest import read_raw_tables
from kerbside.plans.samples import sample_predictions
from kerbside.schemas import RIDE_KEY
from kerbside.sources.tables import Store, read_table


def _train_and_load_new_rides(
    train_fn: Callable[[], object], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the incoming year's cleaned rides, building the borough index concurrently with training."""
    _, rides = run_concurrently(
        spark, [train_fn, lambda: build_clean_rides(*read_raw_tables(spark, data_dir))]
    )
    return rides


def train_test_split(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a deterministic 70/30 train/test split of the rides to two tables and return the assignments."""
    rides = read_table(spark, data_dir, "rides")
    store = Store.at(spark, root)

    def write_split(split_name: str) -> DataFrame:
        split_rides = store.write(
            f"rides_{split_name}", rides.where(assign_split() == split_name)
        )
        return split_rides.select(
            *RIDE_KEY, "rate_code", "fare_amount", F.lit(split_name).alias("split")
        )

    train, test = run_concurrently(
        spark, [partial(write_split, TRAIN), partial(write_split, TEST)]
    )
    return train.unionByName(test)


def fare_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fare model inputs: cost, duration, distance and the other amounts for rate codes 1 to 5."""
    return model_inputs(read_table(spark, data_dir, "rides"))


def fare_models_train(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Train, evaluate and save one linear fare model per rate code."""
    return run_fare_models(Store.at(spark, root), read_table(spark, data_dir, "rides"))


def fare_models_handover(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Train the fare models, then verify that standard MLlib loads them and reproduces the saved predictions."""
    store = Store.at(spark, root)
    run_fare_models(store, read_table(spark, data_dir, "rides"))
    return check_saved_models(store)


def fare_formula_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit fare regression coefficients for each year and rate code."""
    return fares.rounded(fares.fit_by_year(read_table(spark, data_dir, "rides")))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides with large residuals under the fare model for their year and rate code."""
    return fares.fare_outliers(read_table(spark, data_dir, "rides"))


def fare_trimmed_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rate code's tariff by iteratively removing outliers and refitting."""
    return fares.rounded(fares.trimmed_fits(read_table(spark, data_dir, "rides")))


def fare_batch_scoring(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Fit and save fare models on historical rides, then score the incoming year's cleaned rides."""
    rides = read_table(spark, data_dir, "rides")
    store = Store.at(spark, root)
    new_rides = _train_and_load_new_rides(
        lambda: fares.save_formulas(store, fares.fit_by_rate_code(rides)),
        spark,
        data_dir,
    )
    return price_rides(store, new_rides)


def fare_model_drift(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute monthly fare prediction errors for the incoming year to detect drift that calls for retraining."""
    return fares.errors_by_month(fare_batch_scoring(spark, data_dir, root))


def duration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the congestion model's features, with a cyclical encoding of the hour of the week."""
    features = duration.feature_table(read_table(spark, data_dir, "rides"))
    return features.withColumns(
        {name: F.round(name, 9) for name in duration.WEEK_INPUTS}
    )


def duration_model_train(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Train, evaluate and save the congestion model; return both splits, with predictions for the test set."""
    result = run_duration_model(
        Store.at(spark, root), read_table(spark, data_dir, "rides")
    )
    output_columns = [
        *RIDE_KEY,
        "trip_distance_km",
        F.col("trip_time_in_secs").cast("double").alias("label"),
    ]
    train = result.cohort.where(F.col("split") == TRAIN).select(
        *output_columns, "split"
    )
    test = result.predictions.select(
        *output_columns, F.lit(TEST).alias("split"), "prediction"
    )
    return train.unionByName(test, allowMissingColumns=True).withColumn(
        "mse", F.lit(result.mse).cast("double")
    )


def duration_model_errors(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Train the congestion model and compute its test errors by hour of day."""
    result = run_duration_model(
        Store.at(spark, root), read_table(spark, data_dir, "rides")
    )
    return duration.errors_by_hour(result.predictions)


def duration_model_tuning(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute cross-validation error by depth and number of trees, then refit and save the best model."""
    return run_tuning(Store.at(spark, root), read_table(spark, data_dir, "rides"))


def duration_batch_scoring(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Train and save the congestion model on historical rides, then score the incoming year's Manhattan rides."""
    store = Store.at(spark, root)
    train_fn = partial(run_duration_model, store, read_table(spark, data_dir, "rides"))
    return forecast_durations(
        store, _train_and_load_new_rides(train_fn, spark, data_dir)
    )


def prediction_sample(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Train the fare and congestion models and return small samples of their saved test predictions."""
    rides = read_table(spark, data_dir, "rides")
    store = Store.at(spark, root)
    run_concurrently(
        spark,
        [
            partial(run_fare_models, store, rides),
            partial(run_duration_model, store, rides),
        ],
    )
    return sample_predictions(store)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each borough's hourly pickups in the latest year with a forecast based on earlier years."""
    return demand.forecast_latest_year(read_table(spark, data_dir, "rides"))


def ride_type_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each moving ride to one of five clusters fitted on distance, duration and speed."""
    moving_rides = read_table(spark, data_dir, "rides").where(ride_types.is_moving())
    cluster = ride_types.RideTypes.learn(moving_rides).cluster()
    return moving_rides.select(
        *RIDE_KEY, *ride_types.CLUSTERING_FEATURES, cluster.alias("cluster")
    )


def duration_models_per_ride_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-cluster duration models with the global congestion model."""
    return ride_types.compare_duration_models(read_table(spark, data_dir, "rides"))


def odd_ride_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's anomaly score and most anomalous feature."""
    rides = read_table(spark, data_dir, "rides")
    output_columns = [
        "rate_code",
        "trip_time_in_secs",
        "trip_distance_km",
        "fare_amount",
        "oddness",
        "oddest_trait",
    ]
    return OddnessModel.learn(rides).score(rides).select(*RIDE_KEY, *output_columns)
