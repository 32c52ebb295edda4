"""Operations that span several Spark jobs recover from losing all shuffle and cached data."""

import numpy as np
from pyspark.sql import SparkSession

from cohortwise.operators import joins, kmeans
from cohortwise.operators.frames import create_small_dataframe
from cohortwise.operators.model import FeatureSpace
from cohortwise.session import scoped_settings


def simulate_executor_loss(spark: SparkSession) -> None:
    """Remove the shuffle outputs and cached blocks of the local session's only executor."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_kmeans_fits_same_model_after_executor_loss(spark):
    points_df = create_small_dataframe(
        spark, np.random.default_rng(5).random((300, 2)), "x double, y double"
    )
    with kmeans.build_training_set(
        points_df, FeatureSpace.unscaled(["x", "y"])
    ) as training_set:
        expected_model = kmeans.fit_kmeans(training_set)
        simulate_executor_loss(spark)
        assert kmeans.fit_kmeans(training_set) == expected_model


def test_salted_join_returns_same_rows_after_executor_loss(spark):
    large_df = spark.range(0, 90, 1, 6).selectExpr("id", "least(id, 30) AS key")
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = joins.salted_join(
            large_df, large_df.groupBy("key").count(), "key", [30], 4
        )
        expected_rows = sorted(joined_df.collect())
        simulate_executor_loss(spark)
        assert sorted(joined_df.collect()) == expected_rows
    assert len(expected_rows) == 90
