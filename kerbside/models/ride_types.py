"""Clustering of rides by distance, duration and speed, with a duration model for each cluster."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.cluster.concurrency import run_concurrently
from kerbside.models import duration
from kerbside.models.splits import (
    SEED,
    TRAIN,
    WEIGHT_COL,
    assign_split,
    checkpoint_training_data,
)
from kerbside.sources.tables import create_small_df

CLUSTERING_FEATURES = ["trip_distance_km", "trip_time_in_secs", "average_speed_kmh"]

_APPROACHES = ["single", "routed", "hindsight"]
_ROUTER_DEPTH = 7


def is_moving() -> Column:
    """Check that all clustering features are positive, as the log transform requires."""
    return F.expr(" AND ".join(f"{name} > 0" for name in CLUSTERING_FEATURES))


@dataclass(frozen=True)
class RideTypes:
    """Cluster centres in standardised log-feature space, in ascending order of mean trip distance."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def learn(cls, moving_rides: DataFrame, num_clusters: int = 5) -> "RideTypes":
        """Cluster moving rides with k-means. Fewer clusters are returned only if the rides are too similar."""
        scales = (
            F.when(F.min(n) < F.max(n), F.try_divide(F.lit(1), F.stddev_pop(F.log(n))))
            for n in CLUSTERING_FEATURES
        )
        means = (F.avg(F.log(name)) for name in CLUSTERING_FEATURES)
        count, means, scales = moving_rides.agg(
            F.count("*"), F.array(*means), F.array(*scales)
        ).first()
        model = cls(
            [mean or 0.0 for mean in means],
            [scale or 0.0 for scale in scales],
            [[0.0] * len(CLUSTERING_FEATURES)],
        )
        if not count:
            return model
        scaled = checkpoint_training_data(
            moving_rides.select(CLUSTERING_FEATURES), count
        ).withColumns(dict(zip(CLUSTERING_FEATURES, model.position())))
        vectors = VectorAssembler(
            inputCols=CLUSTERING_FEATURES, outputCol="features"
        ).transform(scaled)
        # The block solver fails if there are fewer distinct rides than clusters.
        kmeans = KMeans(
            k=num_clusters,
            weightCol=WEIGHT_COL,
            seed=SEED,
            maxIter=50,
            tol=0.01,
            solver="row",
        ).fit(vectors)
        model = replace(
            model, centres=[centre.tolist() for centre in kmeans.clusterCenters()]
        )
        mean_distances = (
            moving_rides.groupBy(model.cluster())
            .agg(F.avg("trip_distance_km"))
            .collect()
        )
        sorted_clusters = sorted(mean_distances, key=lambda row: (row[1], row[0]))
        return replace(
            model,
            centres=[model.centres[cluster_id] for cluster_id, _ in sorted_clusters],
        )

    def position(self) -> list[Column]:
        return [
            (F.log(name) - mean) * scale
            for name, mean, scale in zip(CLUSTERING_FEATURES, self.means, self.scales)
        ]

    def cluster(self) -> Column:
        """Return the index of the nearest cluster centre."""
        point = self.position()
        distances = F.array(
            *(
                sum((p - c) ** 2 for p, c in zip(point, centre))
                for centre in self.centres
            )
        )
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _fit_router(
    rides: DataFrame, count: int, period: int
) -> DecisionTreeClassificationModel:
    """Fit a classifier that predicts cluster probabilities from features known before a ride starts."""
    tree = DecisionTreeClassifier(
        maxDepth=_ROUTER_DEPTH, minInstancesPerNode=20, seed=SEED
    )
    tree.setParams(
        labelCol="cluster", weightCol=WEIGHT_COL, predictionCol="likely_cluster"
    )
    return tree.fit(duration.training_examples(rides, count, period, target="cluster"))


def compare_duration_models(
    rides: DataFrame,
    num_clusters: int = 5,
    settings: duration.TreeSettings = duration.DEFAULT_TREES,
) -> DataFrame:
    """Compare the test errors of three duration predictors, per ride cluster and overall (null cluster).

    ``single`` is the global congestion model. ``hindsight`` uses the model of the ride's actual cluster; the cluster
    depends on the duration, so this is an oracle bound, not a forecast. ``routed`` avoids that target leakage by
    weighting the per-cluster models by the cluster probabilities predicted before the ride starts. Clusters and
    models are fitted on the training split only.
    """
    cohort = rides.where(duration.in_cohort() & is_moving()).withColumn(
        "is_train", assign_split() == TRAIN
    )
    cohort = cohort.withColumn(
        "cluster", RideTypes.learn(cohort.where("is_train"), num_clusters).cluster()
    )
    train = cohort.where("is_train")
    cluster = F.col("cluster")
    cluster_sizes = dict(sorted(train.groupBy(cluster).count().collect()))
    metric_cols = [
        f"{approach}_{metric}" for approach in _APPROACHES for metric in ("mse", "mae")
    ]
    if not cluster_sizes:
        columns = [
            "cluster int",
            "train_rides long",
            "test_rides long",
            *(f"{name} double" for name in metric_cols),
        ]
        return create_small_df(rides.sparkSession, [], ", ".join(columns))

    period = cohort.agg(duration.observed_period()).first()[0]
    count = sum(cluster_sizes.values())
    fit_tasks = [
        partial(_fit_router, train, count, period),
        partial(duration.fit, train, count, period, settings),
    ]
    fit_tasks += [
        partial(duration.fit, train.where(cluster == cluster_id), n, period, settings)
        for cluster_id, n in cluster_sizes.items()
    ]
    router, global_model, *cluster_models = run_concurrently(
        rides.sparkSession, fit_tasks
    )

    scored = router.transform(global_model.transform(cohort.where("NOT is_train")))
    for cluster_id, model in zip(cluster_sizes, cluster_models):
        scored = (
            model.stages[-1].setPredictionCol(f"kind_{cluster_id}").transform(scored)
        )
    probabilities = vector_to_array(F.col("probability"))
    predictions = scored.select(
        cluster,
        "label",
        F.col("prediction").alias("single"),
        sum(
            probabilities[cluster_id] * F.col(f"kind_{cluster_id}")
            for cluster_id in cluster_sizes
        ).alias("routed"),
        F.coalesce(
            *(
                F.when(cluster == cluster_id, F.col(f"kind_{cluster_id}"))
                for cluster_id in cluster_sizes
            )
        ).alias("hindsight"),
    )
    metric_exprs = []
    for approach in _APPROACHES:
        metric_exprs += [
            duration.mean_squared_error(approach),
            f"avg(abs({approach} - label))",
        ]
    return (
        predictions.unionByName(train.select(cluster), allowMissingColumns=True)
        .rollup("cluster")
        .agg(
            F.count_if(F.isnull("label")).alias("train_rides"),
            F.count("label").alias("test_rides"),
            *(
                F.expr(f"{expr} AS {name}")
                for expr, name in zip(metric_exprs, metric_cols)
            ),
        )
    )
