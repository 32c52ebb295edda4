"""Model selection, training and scoring for review clustering."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.jobs import reviews as review_jobs
from cohortwise.operators import (
    cluster_quality,
    cluster_reports,
    kmeans,
    review_features,
)
from cohortwise.operators.kmeans import DEFAULT_K
from cohortwise.operators.model import FeatureSpace
from cohortwise.operators.review_features import REVIEW_FEATURES
from cohortwise.operators.sizing import repartition_small_table
from cohortwise.sources.files import read_parquet
from cohortwise.sources.tables import read_table, table_path
from cohortwise.storage import join_path, unique_folder_path


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_table(
        read_table(spark, data_dir, "reviews_raw"), "review_id"
    )


def _materialize_features(
    spark: SparkSession, data_dir: str, *also: str
) -> tuple[DataFrame, FeatureSpace]:
    """Materialize valid feature rows for reuse and return them with their standardized space."""
    all_features = review_features.build_features_from_raw(_reviews(spark, data_dir))
    selected = all_features.select("review_id", *also, *REVIEW_FEATURES)
    features = review_jobs.store_valid_features(
        selected, unique_folder_path(spark, "review-features")
    )
    return features, FeatureSpace.standardized(features, REVIEW_FEATURES)


def review_feature_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feature table with category-based column names and return its catalog."""
    output = output or unique_folder_path(spark, "named-review-features")
    review_jobs.write_feature_table(_reviews(spark, data_dir), output, named=True)
    return read_parquet(spark, join_path(output, review_jobs.CATALOG))


def review_k_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clustering cost and silhouette score for k = 2 to 10 to help choose k."""
    k_metrics = cluster_quality.evaluate_k_values(
        *_materialize_features(spark, data_dir)
    )
    return k_metrics.withColumnRenamed("size", "num_reviews")


def review_cluster_report(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Fit ``k`` review clusters and return their profiles and personas without saving the model."""
    profile_columns = ("rating", "helpful_vote", "verified_purchase", "price")
    features, space = _materialize_features(spark, data_dir, *profile_columns)
    clustered = kmeans.train(features, space, k).model.assign(features, "cluster_id")
    profiles = cluster_reports.profiles(clustered)
    return profiles.withColumn("cluster_name", cluster_reports.persona_name())


def segment_review_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair, cluster and export raw review lines, and return each one's cluster and centroid."""
    output = output or unique_folder_path(spark, "review-line-clusters")
    review_jobs.segment_review_lines(
        spark, table_path(data_dir, "review_lines"), output
    )
    model, clustered = review_jobs.read_clustered(spark, output)
    labels = clustered.select(
        "line_id", "user_id", "parent_asin", "rating", "price", "cluster_id"
    )
    return model.with_centre(labels, "cluster_id")


def score_new_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a model on the stored reviews, then reload it to label the raw lines."""
    output = output or unique_folder_path(spark, "review-model")
    review_jobs.store_features(_reviews(spark, data_dir), output)
    review_jobs.train_review_model(spark, output)
    labels_path = join_path(output, "new_labels")
    review_jobs.label_new_reviews(
        spark, table_path(data_dir, "review_lines"), output, labels_path
    )
    return read_parquet(spark, labels_path)
