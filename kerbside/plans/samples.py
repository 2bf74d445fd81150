"""Small samples of the stored test predictions, for plotting against the true values."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.measures import uniform_hash
from kerbside.models.splits import ROW_HASH_COL, SEED
from kerbside.operators.rankings import top_n
from kerbside.plans.duration_model import PREDICTIONS_DATASET
from kerbside.plans.fare_models import predictions_dataset
from kerbside.sources.tables import Store, create_small_df

_SAMPLE_SCHEMA = f"model string, {ROW_HASH_COL} long, duration int, distance double, label double, prediction double"
_FARE_COLUMNS = [ROW_HASH_COL, "duration", "distance"]
_DURATION_COLUMNS = [ROW_HASH_COL, "trip_time_in_secs", "trip_distance_km"]


def sample_predictions(
    store: Store,
    fare_codes: Sequence[int] = (1, 2, 3),
    fraction: float = 0.2,
    max_rows: int = 500,
) -> DataFrame:
    """Deterministically sample predictions with probability ``fraction``, capped at ``max_rows`` per model.

    The cap keeps the lowest hash values, so a capped sample is still uniform. Missing models are skipped.
    """
    sources = {
        f"fare_{code}": (predictions_dataset(code), _FARE_COLUMNS)
        for code in fare_codes
    }
    sources["duration"] = (PREDICTIONS_DATASET, _DURATION_COLUMNS)
    prediction_dfs = (
        store.read(dataset).selectExpr(f"'{model}'", *columns, "label", "prediction")
        for model, (dataset, columns) in sources.items()
        if store.finished_at(dataset)
    )
    sampled_df = (
        reduce(
            DataFrame.union,
            prediction_dfs,
            create_small_df(store.spark, [], _SAMPLE_SCHEMA),
        )
        .withColumn("draw", uniform_hash(["model", ROW_HASH_COL], f"sample {SEED}"))
        .where((F.col("draw") < fraction) & F.col("prediction").isNotNull())
    )
    sort_columns = [
        F.col(name) for name in ("draw", "duration", "distance", "label", "prediction")
    ]
    return top_n(sampled_df, sort_columns, max_rows, per=["model"]).drop(
        "rank", ROW_HASH_COL, "draw"
    )
