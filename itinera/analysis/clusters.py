"""Cluster provinces by baseline weekly travel pattern, e.g. commuter belts, urban centres, resorts and rural areas."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.functions.numeric import sum_where
from itinera.functions.periods import SLOT_HOURS, SLOTS_PER_DAY
from itinera.operators.flows import is_interprovincial
from itinera.operators.joins import skew_join, with_group_totals
from itinera.session import materialize, materialize_with_metrics, run_concurrently

_N_PERIODS = 2 * SLOTS_PER_DAY


def build_departure_profiles(flows: DataFrame) -> DataFrame:
    """Build a ``profile`` per origin: its shares of baseline departures by weekday/weekend and 8-hour slot."""
    period = F.when(F.weekday("date_time") >= 5, SLOTS_PER_DAY).otherwise(0) + F.floor(
        F.hour("date_time") / SLOT_HOURS
    )
    shares = [
        sum_where(F.col("period") == index, "n_baseline") / F.sum("n_baseline")
        for index in range(_N_PERIODS)
    ]
    baseline_flows = flows.filter(
        is_interprovincial() & (F.col("n_baseline") > 0)
    ).withColumn("period", period)
    return baseline_flows.groupBy(F.col("start_id").alias("province_id")).agg(
        F.array(*shares).alias("profile")
    )


def _fit_best_kmeans(points: DataFrame, n_clusters: int, n_starts: int) -> KMeansModel:
    """Fit k-means with several seeds and return the best model, as one run can converge to a poor local optimum."""

    def fit(seed: int) -> tuple[int, float, KMeansModel]:
        model = KMeans(
            k=n_clusters,
            seed=seed,
            weightCol="count",
            initSteps=n_clusters - 1,
            tol=1e-6,
        ).fit(points)
        n_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return -n_nonempty, model.summary.trainingCost, model

    fits = run_concurrently(
        points.sparkSession, [partial(fit, seed) for seed in range(n_starts)]
    )
    return min(fits, key=lambda result: result[:2])[2]


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, n_starts: int = 6
) -> DataFrame:
    """Return each province's cluster ID (the cluster's smallest ``province_id``) and distance to the centroid."""
    profiles = materialize(profiles)
    distinct_profiles = (
        profiles.groupBy("profile")
        .count()
        .withColumn("features", array_to_vector("profile"))
    )
    points, metrics = materialize_with_metrics(distinct_profiles, n=F.count("*"))
    if metrics["n"] <= n_clusters:
        assignments = profiles.withColumn("prediction", F.col("profile"))
    else:
        clusters = (
            _fit_best_kmeans(points, n_clusters, n_starts)
            .transform(points)
            .select("profile", "prediction")
        )
        assignments = skew_join(profiles, clusters, ["profile"])
    centroid = F.array(*[F.avg(F.col("profile")[index]) for index in range(_N_PERIODS)])
    members = with_group_totals(
        assignments, ["prediction"], cluster_id=F.min("province_id"), mean=centroid
    )
    squared_distance = sum(
        F.pow(F.col("profile")[index] - F.col("mean")[index], 2)
        for index in range(_N_PERIODS)
    )
    return members.select(
        "province_id", "cluster_id", F.sqrt(squared_distance).alias("distance")
    )
