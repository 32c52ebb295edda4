"""Evaluate clustering quality by cost and silhouette score, and compare values of k."""

import math
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.operators.frames import collect_bounded, create_small_dataframe
from cohortwise.operators.kmeans import KMeansFit, fit_kmeans, build_training_set
from cohortwise.operators.model import ClusterModel, FeatureSpace, Point
from cohortwise.session import run_concurrently

CANDIDATE_KS = range(2, 11)
MAX_CLUSTERS = 1_000

# Mean squared distances below this are floating-point error between identical points.
_ZERO_DISTANCE_TOLERANCE = 1e-20

_COMPARISON_SCHEMA = "k int, size bigint, cost double, silhouette double, centres array<array<double>>, rounds int"


def compute_cost_per_cluster(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Compute size, cost (sum of squared distances) and total cost per cluster, even if empty."""
    assigned_costs = (
        model.assign(df)
        .groupBy("prediction")
        .agg(F.count("*").alias("size"), F.sum("squared_distance").alias("cost"))
    )
    labels = create_small_dataframe(
        df.sparkSession, zip(model.labels), "prediction bigint"
    )
    all_costs = labels.join(assigned_costs, "prediction", "left").fillna(
        0, ["size", "cost"]
    )
    return all_costs.withColumn("total_cost", F.sum("cost").over(Window.partitionBy()))


class ClusterStats(NamedTuple):
    """Per-cluster statistics needed to compute silhouette scores."""

    label: int
    size: int
    mean: Point
    variance: float


def _compute_cluster_stats(
    df: DataFrame, space: FeatureSpace, label_col: str
) -> list[ClusterStats]:
    coordinates = space.coordinates()
    aggregations = (
        F.count("*"),
        F.array(*map(F.avg, coordinates)),
        sum(map(F.var_pop, coordinates)),
    )
    rows = collect_bounded(
        df.groupBy(label_col).agg(*aggregations), MAX_CLUSTERS, "clusters"
    )
    return [ClusterStats(*row) for row in rows]


def _get_cluster_stats_from_fit(fit: KMeansFit) -> list[ClusterStats]:
    """Derive cluster statistics from a fit without another pass over the data.

    Variance is the mean cost minus the squared distance between the cluster's mean and centre.
    """
    stats = []
    for label, (size, cost, mean) in fit.clusters.items():
        variance = cost / size - math.dist(mean, fit.model.centres[label]) ** 2
        stats.append(ClusterStats(label, size, mean, max(variance, 0.0)))
    return stats


def _with_silhouette_score(
    df: DataFrame,
    space: FeatureSpace,
    label_col: str,
    cluster_stats: list[ClusterStats],
) -> DataFrame:
    """Add each row's silhouette ``score`` using squared Euclidean distance.

    The mean squared distance from a row to a cluster is its squared distance to the cluster's
    mean plus the cluster's variance, so the score is exact without computing pairwise distances.
    Rows in singleton clusters score 0. If there is only one cluster, all scores are null.
    """
    if len(cluster_stats) < 2:
        return df.withColumn("score", F.lit(None).cast("double"))

    labels, sizes, means, variances = map(list, zip(*cluster_stats, strict=True))
    distances_df = space.with_distances(df, means).withColumns(
        {
            "distances": F.zip_with(
                "distances",
                F.lit(variances),
                lambda sq_dist, variance: sq_dist + variance,
            ),
            "own": F.array_position(F.lit(labels), F.col(label_col)).cast("int") - 1,
        }
    )
    cluster_size = F.get(F.lit(sizes), "own")
    # Exclude the row itself from the mean intra-cluster distance.
    intra_cluster_dist = F.get("distances", "own") * F.try_divide(
        cluster_size, cluster_size - 1
    )
    nearest_cluster_dist = F.array_min(
        F.filter("distances", lambda _, index: index != F.col("own"))
    )
    max_dist = F.greatest("within", "nearest")
    score = F.when(
        max_dist > _ZERO_DISTANCE_TOLERANCE,
        (F.col("nearest") - F.col("within")) / max_dist,
    )
    score_inputs = distances_df.withColumns(
        {"within": intra_cluster_dist, "nearest": nearest_cluster_dist}
    )
    return score_inputs.select(
        *df.columns, F.coalesce(score, F.lit(0.0)).alias("score")
    )


def compute_mean_silhouette(points: DataFrame, fit: KMeansFit) -> float | None:
    """Compute the weighted mean silhouette score of the points that ``fit`` was evaluated on."""
    scored = _with_silhouette_score(
        fit.model.assign(points),
        fit.model.space,
        "prediction",
        _get_cluster_stats_from_fit(fit),
    )
    return scored.agg(
        F.sum(F.col("score") * F.col("weight")) / F.sum("weight")
    ).first()[0]


def compute_silhouette_per_cluster(
    df: DataFrame, space: FeatureSpace, label_col: str
) -> DataFrame:
    """Compute each cluster's size and mean silhouette score, plus the mean over all labelled rows.

    The labels can come from any source. The input is scanned twice.
    """
    labelled_df = df.filter(F.col(label_col).isNotNull())
    scores = (
        _with_silhouette_score(
            labelled_df,
            space,
            label_col,
            _compute_cluster_stats(labelled_df, space, label_col),
        )
        .groupBy(label_col)
        .agg(F.count("*").alias("size"), F.avg("score").alias("silhouette"))
    )
    global_window = Window.partitionBy()
    weighted_sum = F.sum(F.col("silhouette") * F.col("size")).over(global_window)
    return scores.withColumn(
        "overall_silhouette", weighted_sum / F.sum("size").over(global_window)
    )


def evaluate_k_values(
    df: DataFrame,
    space: FeatureSpace,
    k_values: Iterable[int] = CANDIDATE_KS,
    silhouette: bool = True,
) -> DataFrame:
    """Fit k-means for each k and return its cost, silhouette score and centres.

    Values of k above the number of distinct points are skipped. All fits share one cached
    training set and run concurrently.
    """
    spark = df.sparkSession
    with build_training_set(df, space) as training_set:

        def evaluate_k(k: int) -> tuple:
            fit = fit_kmeans(training_set, k)
            score = (
                compute_mean_silhouette(training_set.points, fit)
                if silhouette
                else None
            )
            return k, fit.size, fit.cost, score, fit.model.points, fit.model.iterations

        tasks = [partial(evaluate_k, k) for k in k_values if k <= training_set.distinct]
        return create_small_dataframe(
            spark, run_concurrently(spark, tasks), _COMPARISON_SCHEMA
        )


def compute_elbow_curve(
    df: DataFrame, space: FeatureSpace, k_values: Iterable[int] = CANDIDATE_KS
) -> DataFrame:
    """Run ``evaluate_k_values`` without silhouette scores, saving one pass per k."""
    return evaluate_k_values(df, space, k_values, silhouette=False).drop("silhouette")
