"""User segmentation: features from the ad logs, a k-means model, assignments and a summary."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cohortwise.errors import InvalidInputError
from cohortwise.jobs.stages import Stage, run_stages
from cohortwise.operators import kmeans, users
from cohortwise.operators.cluster_quality import compute_elbow_curve
from cohortwise.operators.frames import require_columns
from cohortwise.operators.kmeans import DEFAULT_K, KMeansFit
from cohortwise.operators.model import ClusterModel, FeatureSpace
from cohortwise.operators.segments import summarize_segments
from cohortwise.operators.sizing import materialize_for_join
from cohortwise.operators.users import USER_FEATURES
from cohortwise.sources.ad_logs import read_click_log, read_display_log
from cohortwise.sources.files import read_parquet, write_parquet, write_summary
from cohortwise.sources.models import load_model, save_model
from cohortwise.storage import join_path, require_no_input_overlap

log = logging.getLogger(__name__)

FEATURES = "user_features"
MODEL = "model"
SEGMENTS = "segments"
SUMMARY = "segment_summary"


def _read_logs(
    spark: SparkSession, displays: str, clicks: str, multiline: bool
) -> tuple[DataFrame, DataFrame]:
    """Read both CSV logs, materializing a large display log so join sampling won't reparse it."""
    displays_df = read_display_log(spark, displays, multiline)
    clicks_df = read_click_log(spark, clicks)
    return materialize_for_join(displays_df, "displays"), clicks_df


def build_display_features(
    spark: SparkSession,
    displays: str,
    clicks: str,
    features: str,
    multiline: bool = False,
) -> None:
    """Write per-user displays, clicks, clicks per display and feature vectors from CSV logs."""
    require_no_input_overlap(spark, features, [displays, clicks])
    logs = _read_logs(spark, displays, clicks, multiline)
    write_parquet(users.with_feature_vector(users.features_by_display(*logs)), features)
    log.info("Display-based user features in %s", features)


def build_impression_features(
    spark: SparkSession,
    displays: str,
    clicks: str,
    features: str,
    multiline: bool = False,
) -> None:
    """Write per-user impressions, clicks and clicks per impression from CSV logs."""
    require_no_input_overlap(spark, features, [displays, clicks])
    logs = _read_logs(spark, displays, clicks, multiline)
    write_parquet(users.features_by_impression(*logs), features)
    log.info("Impression-based user features in %s", features)


def read_features(spark: SparkSession, features: str) -> DataFrame:
    """Read the user feature table and validate that it has the required columns."""
    df = read_parquet(spark, features, "user feature table")
    require_columns(df, ["uuid", *USER_FEATURES], "the user feature table")
    return df


def _prepare_training_data(
    spark: SparkSession, features: str, scaled: bool
) -> tuple[DataFrame, FeatureSpace]:
    df = users.filter_known_clicks(read_features(spark, features))
    if scaled:
        return df, FeatureSpace.standardized(df, USER_FEATURES)
    return df, FeatureSpace.unscaled(USER_FEATURES)


def compare_user_models(
    spark: SparkSession, features: str, scaled: bool = False
) -> DataFrame:
    """Fit k-means for k = 2 to 10 on stored user features and return costs for choosing k."""
    return compute_elbow_curve(*_prepare_training_data(spark, features, scaled))


def train_user_model(
    spark: SparkSession,
    features: str,
    model: str,
    k: int = DEFAULT_K,
    scaled: bool = False,
) -> KMeansFit:
    """Fit k-means on stored user features, log the training cost and overwrite the saved model."""
    fit = kmeans.train(*_prepare_training_data(spark, features, scaled), k)
    save_model(spark, fit.model, model)
    log.info(
        "Trained on %d users at a cost of %.2f; model in %s", fit.size, fit.cost, model
    )
    return fit


def refine_model(
    features: DataFrame, initial_model: ClusterModel, refined: str
) -> KMeansFit:
    """Warm-start k-means from ``initial_model`` on the given users and save it as a new model."""
    with kmeans.build_training_set(
        users.filter_known_clicks(features), initial_model.space
    ) as training_set:
        fit = kmeans.refine_centres(training_set, initial_model)
    save_model(features.sparkSession, fit.model, refined)
    log.info("Refined in %d iterations; model in %s", fit.model.iterations, refined)
    return fit


def refine_user_model(
    spark: SparkSession, features: str, model: str, refined: str
) -> KMeansFit:
    """Retrain a saved model from its existing centroids, so segment ids stay stable."""
    if refined.rstrip("/") == model.rstrip("/"):
        raise InvalidInputError(
            "save the refined model to a new path; a stop would lose both"
        )
    return refine_model(
        read_features(spark, features), load_model(spark, model), refined
    )


def read_scored_users(spark: SparkSession, features: str, model: str) -> DataFrame:
    """Read stored user features and assign segments with a saved model."""
    return load_model(spark, model).assign(
        users.filter_known_clicks(read_features(spark, features))
    )


def write_segments(scored: DataFrame, segments: str) -> None:
    """Overwrite the Parquet table of ``uuid`` and ``prediction``."""
    write_parquet(scored.select("uuid", "prediction"), segments)
    log.info("User segments in %s", segments)


def score_users(spark: SparkSession, features: str, model: str, segments: str) -> None:
    """Assign every user to a segment with a saved model, without training."""
    write_segments(read_scored_users(spark, features, model), segments)


def segment_users(
    spark: SparkSession,
    displays: str,
    clicks: str,
    output: str,
    k: int = DEFAULT_K,
    scaled: bool = False,
    multiline: bool = False,
    stage: str | None = None,
    resume: bool = False,
) -> list[str]:
    """Segment users from CSV logs by running the features, train, assign and report stages.

    By default users are clustered on unscaled display-based features; with ``scaled``, on
    impression-based features scaled to unit variance. ``stage`` runs a single stage, and
    ``resume`` continues after the last completed stage of an interrupted run.
    """
    features = join_path(output, FEATURES)
    model = join_path(output, MODEL)
    segments = join_path(output, SEGMENTS)
    summary = join_path(output, SUMMARY)
    build_features = build_impression_features if scaled else build_display_features

    def write_report() -> None:
        write_summary(
            summarize_segments(read_scored_users(spark, features, model)),
            summary,
            ["prediction"],
        )

    stages = [
        Stage(
            "features",
            features,
            lambda: build_features(spark, displays, clicks, features, multiline),
        ),
        Stage(
            "train", model, lambda: train_user_model(spark, features, model, k, scaled)
        ),
        Stage(
            "assign", segments, lambda: score_users(spark, features, model, segments)
        ),
        Stage("report", summary, write_report),
    ]
    return run_stages(spark, output, stages, stage, resume)
