"""Tests for k-means training, scoring and evaluation against synthetic clusters and brute force."""

import math

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans

from cohortwise.errors import InvalidInputError
from cohortwise.operators import cluster_quality, kmeans
from cohortwise.operators.frames import create_small_dataframe
from cohortwise.operators.model import ClusterModel, FeatureSpace
from tests.support import brute_force

XY_FEATURE_SPACE = FeatureSpace.unscaled(["x", "y"])


def make_points_df(spark, points):
    return create_small_dataframe(
        spark, np.asarray(points, dtype=float).tolist(), "x double, y double"
    )


def test_synthetic_clusters_are_recovered_and_labelled_in_centroid_order(spark):
    cluster_origins = np.array([[0, 0], [100, 900], [500, 0], [900, 900]])
    points = np.repeat(cluster_origins, 50, axis=0) + np.random.default_rng(1).integers(
        0, 5, (200, 2)
    )
    fit = kmeans.train(make_points_df(spark, points), XY_FEATURE_SPACE)
    clusters = points.reshape(4, 50, 2)
    assert np.allclose(fit.model.points, clusters.mean(axis=1))
    assert fit.size == 200
    assert fit.cost == pytest.approx(50 * clusters.var(axis=1).sum())


def test_fit_does_not_depend_on_partitioning_or_row_order(spark):
    points = np.random.default_rng(2).random((400, 2))
    first_fit = kmeans.train(
        make_points_df(spark, points).coalesce(1), XY_FEATURE_SPACE, k=6
    )
    second_fit = kmeans.train(
        make_points_df(spark, points[::-1]).repartition(7), XY_FEATURE_SPACE, k=6
    )
    assert first_fit.model == second_fit.model


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_k_or_fewer_distinct_points_become_centroids(spark, distinct):
    points = [(float(n), 1.0) for n in range(distinct)]
    fit = kmeans.train(make_points_df(spark, points * 5), XY_FEATURE_SPACE)
    assert np.allclose(fit.model.points, points)
    assert fit.cost == pytest.approx(0)


def test_fit_returns_k_clusters_when_outliers_dominate_sampling(spark):
    outliers = [(100.0**power, 0.0) for power in range(1, 8)]
    points = np.array([*outliers, *np.random.default_rng(3).random((40, 2))])
    model = kmeans.train(make_points_df(spark, points), XY_FEATURE_SPACE, k=10).model
    brute_force.assert_valid_kmeans_fit(points, model.points, 10, model.iterations)


def test_points_identical_after_scaling_share_centroid(spark):
    df = make_points_df(spark, [(x, y) for x in range(2) for y in range(5)])
    assert kmeans.train(df, FeatureSpace(("x", "y"), (1.0, 0.0))).model.points == [
        (0, 0),
        (1, 0),
    ]


@pytest.mark.parametrize("bad", [math.nan, math.inf])
def test_non_finite_features_are_rejected(spark, bad):
    df = make_points_df(spark, [(0, 0), (1, bad), (2, 2)])
    with pytest.raises(InvalidInputError, match="NaN or infinite"):
        kmeans.train(df, FeatureSpace.standardized(df, ["x", "y"]))


def test_elbow_curve_reuses_cached_dataframe_across_fits(spark, monkeypatch):
    fit_calls, original_fit = [], KMeans.fit

    def spy_fit(estimator, df):
        fit_calls.append((id(df), df.storageLevel.useMemory))
        return original_fit(estimator, df)

    monkeypatch.setattr(KMeans, "fit", spy_fit)
    cluster_quality.compute_elbow_curve(
        make_points_df(spark, [(n, n * n) for n in range(9)]), XY_FEATURE_SPACE, [2, 3]
    )
    assert fit_calls == [(fit_calls[0][0], True)] * 2


def test_scaling_is_uncentred_and_zeroes_constant_features(spark):
    df = make_points_df(spark, [(0, 0.1), (2, 0.1), (4, 0.1)]).repartition(3)
    feature_space = FeatureSpace.standardized(df, ["x", "y"])
    assert sorted(df.select(feature_space.coordinates()).collect()) == [
        (0, 0),
        (1, 0),
        (2, 0),
    ]


def test_assign_breaks_ties_by_smallest_label(spark):
    model = ClusterModel(
        XY_FEATURE_SPACE, {7: (0.0, 0.0), -2: (2.0, 0.0), 2**40: (-9.0, 0.0)}
    )
    predictions = model.assign(make_points_df(spark, [(1, 0), (-8, 0)])).collect()
    assert [(row.prediction, row.squared_distance) for row in predictions] == [
        (-2, 1.0),
        (2**40, 1.0),
    ]


def test_null_feature_yields_null_prediction(spark):
    df = create_small_dataframe(spark, [(1.0, None)], "x double, y double")
    (row,) = (
        ClusterModel(XY_FEATURE_SPACE, {0: (0.0, 0.0), 1: (1.0, 1.0)})
        .assign(df)
        .collect()
    )
    assert (row.prediction, row.squared_distance) == (None, None)


def test_filter_on_prediction_with_many_features(spark):
    feature_cols = [f"f{n}" for n in range(24)]
    df = spark.range(10).selectExpr(
        *[f"id + {n} AS {name}" for n, name in enumerate(feature_cols)]
    )
    model = ClusterModel(
        FeatureSpace.unscaled(feature_cols), {0: (0.0,) * 24, 1: (32.0,) * 24}
    )
    assert model.assign(df).filter("prediction = 1").count() == 5


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    points = rng.integers(0, 6, (61, 2)).astype(float)
    labels = np.array([*rng.integers(0, 3, 60), 8])
    df = create_small_dataframe(
        spark, zip(*points.T, labels, strict=True), "x double, y double, c bigint"
    )
    expected = brute_force.silhouette_scores(points, labels)
    actual = cluster_quality.compute_silhouette_per_cluster(
        df, XY_FEATURE_SPACE, "c"
    ).collect()
    assert {row.c for row in actual} == {0, 1, 2, 8}
    for row in actual:
        assert row.silhouette == pytest.approx(expected[labels == row.c].mean())
        assert row.overall_silhouette == pytest.approx(expected.mean())


@pytest.mark.parametrize(
    ("labels", "score"), [([0] * 3 + [1] * 7, 0.0), ([0] * 3, None)]
)
def test_silhouette_for_identical_points_and_single_cluster(spark, labels, score):
    df = create_small_dataframe(
        spark, [(0.1, 0.7, c) for c in labels], "x double, y double, c bigint"
    )
    actual = cluster_quality.compute_silhouette_per_cluster(
        df, XY_FEATURE_SPACE, "c"
    ).collect()
    assert {(row.silhouette, row.overall_silhouette) for row in actual} == {
        (score, score)
    }


@pytest.mark.parametrize(("points", "tasks"), [(3, 1), (25_000, 3), (400_000, 40)])
def test_partition_count_scales_with_training_set_size(spark, points, tasks):
    df = spark.range(points).selectExpr("double(id) AS x", "0D AS y")
    with kmeans.build_training_set(df, XY_FEATURE_SPACE) as training_set:
        assert (
            training_set.points.selectExpr("spark_partition_id()").distinct().count()
            == tasks
        )
