"""Review segmentation: feature engineering, k-means training and cluster report exports.

A run's ``output`` folder is also the saved review model. In addition to the centroids, it stores
the median price, top categories and per-author review counts, so new reviews get comparable
features. Each artifact is tagged with its run id. Artifacts from different runs, which an
interrupted job can leave behind, are rejected when used together.

Review text is written once, at ingestion. Later steps use only numeric data until the export.
"""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortwise.jobs.price_repair import read_repaired_reviews, repair_reviews
from cohortwise.jobs.stages import Stage, run_stages
from cohortwise.operators import cluster_reports, json_lines, kmeans, review_features
from cohortwise.operators.categories import with_category_columns
from cohortwise.operators.cluster_quality import (
    evaluate_k_values,
    compute_mean_silhouette,
)
from cohortwise.operators.frames import get_observed_counts, create_small_dataframe
from cohortwise.operators.kmeans import DEFAULT_K, KMeansFit
from cohortwise.operators.model import ClusterModel, FeatureSpace
from cohortwise.operators.review_features import COMPLETE, OVERFLOW, REVIEW_FEATURES
from cohortwise.operators.sizing import repartition_small_table
from cohortwise.session import run_concurrently
from cohortwise.sources import files
from cohortwise.sources.lines import read_lines
from cohortwise.sources.models import load_basis, load_model, save_basis, save_model
from cohortwise.sources.reviews import read_reviews, with_review_ids
from cohortwise.storage import (
    join_path,
    require_same_run,
    mark_run,
    materialize,
    require_no_input_overlap,
    create_scratch_folder,
)

log = logging.getLogger(__name__)

REPAIRED = "repaired"
REVIEWS = "reviews"
BASIS = "feature_basis"
AUTHORS = "authors"
FEATURES = "review_features"
MODEL = "model"
SCORES = "scores"
ASSIGNMENTS = "assignments"
PROFILES = "cluster_profiles"
PERSONAS = "cluster_personas"
SAMPLES = "cluster_samples"
CLUSTERED = "clustered_reviews"

# Side tables are nested in their parent table's folder; Spark skips underscore-prefixed paths.
CATALOG = "_catalog"
BAD_LINES = "_bad_lines"
OVERFLOW_ROWS = "_overflowing"

SCORES_SCHEMA = "num_reviews bigint, training_cost double, silhouette double"
EXPORT_COLUMNS = ("review_id", "user_id", "parent_asin", "rating", "cluster_id", "text")
_REPORT_COLUMNS = (
    "line_id",
    "review_id",
    "rating",
    "helpful_vote",
    "verified_purchase",
    "price",
)
_SAMPLE_COLUMNS = ("cluster_id", "sample_no", *cluster_reports.SAMPLE_COLUMNS[1:])
_TEXT_COLUMNS = ("user_id", "parent_asin", "text")


def _store_prepared(
    reviews: DataFrame, path: str, *drop_columns: str
) -> tuple[DataFrame, DataFrame | None]:
    """Write reviews with sanitized numeric columns and text metrics, and assign review ids.

    Returns the valid reviews and the malformed rows from ``read_reviews`` (None if there are none).
    """
    defaults = {
        "line_id": F.col("review_id"),
        "review_id": F.col("line_id"),
        "problem": F.lit(None).cast("string"),
        "line": F.lit(None).cast("string"),
    }
    reviews = reviews.withColumns(
        {c: defaults[c] for c in defaults if c not in reviews.columns}
    )
    observation = Observation()
    is_valid = F.isnull("problem")
    metrics = F.count("problem").alias("bad"), F.count_if(F.isnull("review_id")).alias(
        "unnamed"
    )
    prepared = (
        review_features.preprocess_reviews(reviews)
        .drop("title", *drop_columns)
        .observe(observation, *metrics)
    )
    stored = files.materialize_parquet(prepared, path)
    valid = stored.filter(is_valid)
    counts = get_observed_counts(observation)
    malformed = stored.filter(~is_valid).select("line_id", "problem", "line")
    return with_review_ids(valid) if counts["unnamed"] else valid, (
        malformed if counts["bad"] else None
    )


def _quarantine_rows(df: DataFrame | None, path: str, description: str) -> None:
    if df is not None:
        log.warning(
            "Set %d %s aside in %s",
            files.materialize_parquet(df, path).count(),
            description,
            path,
        )


def build_review_features(
    spark: SparkSession, reviews: str, features: str, named: bool = False
) -> None:
    """Write the model's 20 features for every complete review in the JSON Lines input.

    With ``named``, category flags are named after their categories and a ``_catalog`` side table
    is added. Malformed lines are quarantined in ``_bad_lines``.
    """
    require_no_input_overlap(spark, features, [reviews])
    write_feature_table(read_reviews(spark, reviews), features, named)


def write_feature_table(reviews: DataFrame, features: str, named: bool = False) -> None:
    """Write the feature table for a DataFrame of reviews. See ``build_review_features``."""
    scratch_dir = create_scratch_folder(reviews.sparkSession, "reviews")
    prepared, malformed = _store_prepared(
        reviews, join_path(scratch_dir, "table"), "text"
    )
    feature_params = review_features.fit_feature_params(prepared)
    author_counts = review_features.count_reviews_per_author(prepared)
    features_df = review_features.build_feature_table(
        prepared, feature_params, author_counts
    )
    if named:
        named_features = review_features.get_named_features(feature_params)
        features_df = with_category_columns(features_df, feature_params.categories)
        stored = files.materialize_parquet(
            features_df.select("review_id", *[f"`{f.name}`" for f in named_features]),
            features,
        )
        files.write_parquet(
            review_features.build_feature_catalog(stored, named_features),
            join_path(features, CATALOG),
        )
    else:
        files.write_parquet(features_df.select("review_id", *REVIEW_FEATURES), features)
    _quarantine_rows(
        malformed, join_path(features, BAD_LINES), "line(s) without a review"
    )
    log.info("Review features in %s", features)


def store_features(reviews: DataFrame, output: str) -> None:
    """Write the reviews, feature parameters, author counts and features of complete reviews.

    Malformed lines and reviews with feature overflow are quarantined without failing the job.
    """
    spark = reviews.sparkSession
    run_id = uuid.uuid4().hex
    prepared, malformed = _store_prepared(reviews, join_path(output, REVIEWS))
    _quarantine_rows(
        malformed, join_path(output, REVIEWS, BAD_LINES), "line(s) without a review"
    )

    def materialize_author_counts() -> DataFrame:
        return files.materialize_parquet(
            review_features.count_reviews_per_author(prepared),
            join_path(output, AUTHORS),
        )

    def fit_and_save_params() -> review_features.FeatureParams:
        feature_params = review_features.fit_feature_params(prepared)
        save_basis(spark, feature_params, join_path(output, BASIS))
        return feature_params

    feature_params, author_counts = run_concurrently(
        spark, [fit_and_save_params, materialize_author_counts]
    )
    features_df = review_features.build_feature_table(
        prepared, feature_params, author_counts
    )
    store_valid_features(
        features_df.select(*_REPORT_COLUMNS, *REVIEW_FEATURES),
        join_path(output, FEATURES),
    )
    for artifact in (REVIEWS, BASIS, AUTHORS, FEATURES):
        mark_run(spark, join_path(output, artifact), run_id)


def store_valid_features(features: DataFrame, path: str) -> DataFrame:
    """Write and return rows without feature overflow; quarantine the rest in ``_overflowing``."""
    observation = Observation()
    has_overflow = review_features.has_feature_overflow()
    observed = features.observe(observation, F.count_if(has_overflow).alias(OVERFLOW))
    valid = files.materialize_parquet(observed.filter(~has_overflow), path)
    if get_observed_counts(observation)[OVERFLOW]:
        _quarantine_rows(
            features.filter(has_overflow),
            join_path(path, OVERFLOW_ROWS),
            "overflowing review(s)",
        )
    return valid


def _read_features(spark: SparkSession, output: str) -> DataFrame:
    return files.read_parquet(
        spark, join_path(output, FEATURES), "review feature table"
    )


def _require_same_run(spark: SparkSession, output: str, *artifacts: str) -> str:
    return require_same_run(
        spark, *[join_path(output, artifact) for artifact in artifacts]
    )


def compare_review_models(spark: SparkSession, output: str) -> DataFrame:
    """Fit k-means for k = 2 to 10 on a run's stored features and return scores for choosing k."""
    features = _read_features(spark, output)
    return evaluate_k_values(
        features, FeatureSpace.standardized(features, REVIEW_FEATURES)
    )


def train_review_model(
    spark: SparkSession, output: str, k: int = DEFAULT_K
) -> KMeansFit:
    """Fit k-means on a run's stored features, scaled to unit variance.

    Saves the model, its scores and the cluster assignments that all exports share.
    """
    features = _read_features(spark, output)
    run_id = _require_same_run(spark, output, FEATURES)
    with kmeans.build_standardized_training_set(
        features, REVIEW_FEATURES
    ) as training_set:
        fit = kmeans.fit_kmeans(training_set, k)

        def write_scores() -> None:
            scores = (
                fit.size,
                fit.cost,
                compute_mean_silhouette(training_set.points, fit),
            )
            log.info("Trained on %d reviews: cost %.2f, silhouette %s", *scores)
            files.write_summary(
                create_small_dataframe(spark, [scores], SCORES_SCHEMA),
                join_path(output, SCORES),
            )

        def write_assignments() -> None:
            labels = fit.model.assign(features, "cluster_id")
            columns = (
                *_REPORT_COLUMNS,
                "review_length",
                "cluster_id",
                "squared_distance",
            )
            files.write_parquet(labels.select(*columns), join_path(output, ASSIGNMENTS))
            mark_run(spark, join_path(output, ASSIGNMENTS), run_id)

        run_concurrently(spark, [write_scores, write_assignments])
    save_model(spark, fit.model, join_path(output, MODEL))
    mark_run(spark, join_path(output, MODEL), run_id)
    return fit


def _join_review_texts(df: DataFrame, output: str) -> DataFrame:
    schema = "line_id bigint, " + ", ".join(f"{name} string" for name in _TEXT_COLUMNS)
    texts = df.sparkSession.read.schema(schema).parquet(join_path(output, REVIEWS))
    return texts.join(df, "line_id")


def read_clustered(spark: SparkSession, output: str) -> tuple[ClusterModel, DataFrame]:
    """Load a completed run's model and its reviews with their ``cluster_id``."""
    _require_same_run(spark, output, MODEL, ASSIGNMENTS, REVIEWS)
    assignments = files.read_parquet(spark, join_path(output, ASSIGNMENTS))
    return load_model(spark, join_path(output, MODEL)), _join_review_texts(
        assignments, output
    )


def export_profiles(clustered: DataFrame, path: str) -> DataFrame:
    """Overwrite the cluster profiles CSV and return its contents."""
    files.write_summary(cluster_reports.profiles(clustered), path, ["cluster_id"])
    return files.read_export(
        clustered.sparkSession, path, cluster_reports.PROFILE_SCHEMA
    )


def _write_report(
    summary: DataFrame, output: str, name: str, *sort_columns: str
) -> None:
    """Write a small per-cluster report as CSV and log its rows."""
    path = join_path(output, name)
    files.write_summary(summary, path, sort_columns)
    if log.isEnabledFor(logging.INFO):
        for row in files.read_export(
            summary.sparkSession, path, summary.schema
        ).collect():
            log.info("%s: %.300s", name, row.asDict())


def export_clusters(spark: SparkSession, output: str) -> None:
    """Export a run's cluster profiles, personas, samples and clustered reviews as CSV."""
    _require_same_run(spark, output, ASSIGNMENTS, REVIEWS)
    assignments = files.read_parquet(spark, join_path(output, ASSIGNMENTS))

    def write_profiles() -> DataFrame:
        return export_profiles(assignments, join_path(output, PROFILES))

    def write_samples() -> None:
        first_reviews = cluster_reports.get_first_reviews_per_cluster(assignments)
        samples = _join_review_texts(first_reviews, output).select(*_SAMPLE_COLUMNS)
        _write_report(samples, output, SAMPLES, "cluster_id", "sample_no")

    def write_clustered_reviews() -> None:
        clustered = _join_review_texts(assignments, output).select(*EXPORT_COLUMNS)
        files.write_csv(clustered, join_path(output, CLUSTERED))

    profiles, _, _ = run_concurrently(
        spark, [write_profiles, write_samples, write_clustered_reviews]
    )
    _write_report(
        cluster_reports.assign_personas(profiles), output, PERSONAS, "cluster_id"
    )


def _build_model_stages(
    spark: SparkSession, read_input: Callable[[], DataFrame], output: str, k: int
) -> list[Stage]:
    return [
        Stage(
            "features",
            join_path(output, FEATURES),
            lambda: store_features(read_input(), output),
        ),
        Stage(
            "train",
            join_path(output, MODEL),
            lambda: train_review_model(spark, output, k),
        ),
        Stage(
            "export",
            join_path(output, PERSONAS),
            lambda: export_clusters(spark, output),
        ),
    ]


def segment_reviews(
    spark: SparkSession,
    reviews: str,
    output: str,
    k: int = DEFAULT_K,
    stage: str | None = None,
    resume: bool = False,
) -> list[str]:
    """Cluster JSON Lines reviews by running the features, train and export stages.

    ``stage`` runs a single stage, and ``resume`` continues after the last completed stage.
    """
    stages = _build_model_stages(spark, lambda: read_reviews(spark, reviews), output, k)
    return run_stages(spark, output, stages, stage, resume)


def segment_review_lines(
    spark: SparkSession,
    lines: str,
    output: str,
    k: int = DEFAULT_K,
    stage: str | None = None,
    resume: bool = False,
) -> list[str]:
    """Cluster dirty JSON Lines reviews by running the repair, features, train and export stages.

    Line ids are used as review ids. ``stage`` and ``resume`` work as in ``segment_reviews``.
    """
    repaired_path = join_path(output, REPAIRED)
    stages = [
        Stage(
            "repair",
            repaired_path,
            lambda: repair_reviews(spark, lines, repaired_path, keep_ids=True),
        ),
        *_build_model_stages(
            spark, lambda: read_repaired_reviews(spark, repaired_path), output, k
        ),
    ]
    return run_stages(spark, output, stages, stage, resume)


def label_new_reviews(spark: SparkSession, lines: str, model: str, labels: str) -> None:
    """Label a new batch of dirty JSON Lines reviews with a saved model, without retraining.

    Prices are repaired first, and author counts include both historical and new reviews.
    Every record gets a row in the Parquet table ``labels``. Records that cannot be scored have a
    null cluster, and their ``status`` names the missing or invalid field, or is ``overflow``.
    """
    _require_same_run(spark, model, MODEL, BASIS, AUTHORS)
    require_no_input_overlap(spark, labels, [lines])
    cluster_model = load_model(spark, join_path(model, MODEL))
    feature_params = load_basis(spark, join_path(model, BASIS))
    raw_lines = repartition_small_table(
        read_lines(spark, lines, "JSON Lines input"), "line_id"
    )
    json_lines.warn_oversized_lines(json_lines.count_oversized_lines(raw_lines))
    prepared = review_features.preprocess_reviews(
        json_lines.parse_reviews(raw_lines, repair=True)
    )
    reviews = materialize(prepared.drop("text", "title"), "new-reviews")
    historical_counts = files.read_parquet(
        spark, join_path(model, AUTHORS), "table of authors"
    )
    author_counts = review_features.merge_author_counts(
        historical_counts, review_features.count_reviews_per_author(reviews)
    )
    features = review_features.with_features(reviews, feature_params, author_counts)
    scored = cluster_model.assign(features, "cluster_id")
    reason = review_features.drop_reason()
    status = F.when(
        (reason == COMPLETE) & review_features.has_feature_overflow(), OVERFLOW
    ).otherwise(reason)
    columns = [
        "line_id",
        "user_id",
        "parent_asin",
        "rating",
        "price",
        status.alias("status"),
    ]
    for name in ("cluster_id", "squared_distance"):
        columns.append(F.when(status == COMPLETE, F.col(name)).alias(name))
    files.write_parquet(scored.select(columns), labels)
    log.info("Labels in %s", labels)
