"""Reports on reviews labelled with a ``cluster_id``. Unlabelled reviews belong to no cluster."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.numbers import nan_to_null
from cohortwise.operators.frames import (
    conform_to_schema,
    require_columns,
    select_existing_columns,
)
from cohortwise.operators.ranking import with_row_number, get_top_n_per_group

PROFILE_SCHEMA = (
    "cluster_id bigint, size bigint, avg_rating double, avg_upvote double, "
    "avg_review_length double, verified_ratio double, avg_price double, std_rating double"
)

# Maps each persona name to a SQL predicate on the cluster profile. The first match wins.
PERSONAS = {
    "Enthusiastic Detailed Reviewers": "avg_rating >= 4.5 AND avg_review_length > 100",
    "Critical Detailed Reviewers": "avg_rating <= 2.5 AND avg_review_length > 100",
    "Helpful/Influential Reviewers": "avg_upvote > 10",
    "Quick Verified Buyers": "verified_ratio > 0.8 AND avg_review_length < 50",
    "Minimal Reviewers": "avg_review_length < 30",
    "Balanced Reviewers": "true",
}

SAMPLES_PER_CLUSTER = 3
SAMPLE_COLUMNS = (
    "cluster_id",
    "review_id",
    "rating",
    "text",
    "helpful_vote",
    "verified_purchase",
)


def labelled(reviews: DataFrame) -> DataFrame:
    """Return reviews with a non-null ``cluster_id``, raising an error if the column is missing."""
    require_columns(reviews, ["cluster_id"], "the review table")
    return reviews.filter(F.col("cluster_id").isNotNull())


def _rating() -> Column:
    return nan_to_null(F.col("rating"))


def compute_cluster_sizes(reviews: DataFrame) -> DataFrame:
    """Count reviews per cluster and rank the clusters by descending size."""
    counts = labelled(reviews).groupBy("cluster_id").agg(F.count("*").alias("size"))
    return with_row_number(counts, [F.desc("size"), "cluster_id"]).select(
        "cluster_id", "size", "place"
    )


def profiles(reviews: DataFrame) -> DataFrame:
    """Compute each cluster's size, mean review metrics and rating standard deviation.

    Null vote counts are treated as 0.
    """
    has_review_length = "review_length" in reviews.columns
    metrics = {
        "avg_rating": _rating(),
        "avg_upvote": F.coalesce("helpful_vote", F.lit(0)),
        "avg_review_length": (
            F.col("review_length") if has_review_length else F.length("text")
        ),
        "verified_ratio": F.col("verified_purchase").cast("int"),
        "avg_price": nan_to_null(F.col("price")),
    }
    return (
        labelled(reviews)
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("size"),
            *[F.avg(column).alias(name) for name, column in metrics.items()],
            F.stddev_samp(_rating()).alias("std_rating"),
        )
    )


def build_basic_profiles(reviews: DataFrame) -> DataFrame:
    """Compute each cluster's size and mean rating, requiring only the ``cluster_id`` column.

    ``size`` counts reviews with a non-null ``user_id``, or all reviews if that column is missing.
    ``avg_rating`` is null if there are no ratings.
    """
    size = F.count("user_id" if "user_id" in reviews.columns else "*")
    rating = _rating() if "rating" in reviews.columns else F.lit(None).cast("double")
    aggregations = size.alias("size"), F.avg(rating).alias("avg_rating")
    return labelled(reviews).groupBy("cluster_id").agg(*aggregations)


def rank_profiles(report: DataFrame) -> DataFrame:
    """Conform a stored report to ``PROFILE_SCHEMA`` and add its rank by size as ``place``.

    Missing metrics are filled with null. ``place`` is null if the report has no ``size`` column.
    """
    ranked = with_row_number(
        conform_to_schema(report, PROFILE_SCHEMA), [F.desc("size"), "cluster_id"]
    )
    rank = F.when(F.lit("size" in report.columns), F.col("place"))
    return ranked.select("cluster_id", rank.alias("place"), *ranked.columns[2:])


def persona_name() -> Column:
    """Return the name of the first persona that matches a ``profiles`` row."""
    return F.coalesce(
        *[F.when(F.expr(predicate), name) for name, predicate in PERSONAS.items()]
    )


def assign_personas(cluster_profiles: DataFrame) -> DataFrame:
    """Assign each profile a persona using unrounded means, then round the means for display."""
    return cluster_profiles.withColumn("cluster_name", persona_name()).select(
        "cluster_id",
        "size",
        "cluster_name",
        F.round("avg_rating", 2).alias("avg_rating"),
        F.round("avg_review_length", 1).alias("avg_length"),
        F.round("avg_upvote", 2).alias("avg_upvote"),
        (F.col("verified_ratio") * 100).alias("verified_pct"),
    )


def get_first_reviews_per_cluster(
    reviews: DataFrame, n: int = SAMPLES_PER_CLUSTER
) -> DataFrame:
    """Return each cluster's first ``n`` reviews by ``review_id``, numbered in ``sample_no``."""
    return get_top_n_per_group(
        labelled(reviews), "cluster_id", ["review_id"], n, "sample_no"
    )


def get_sample_reviews(reviews: DataFrame, n: int = SAMPLES_PER_CLUSTER) -> DataFrame:
    """Run ``get_first_reviews_per_cluster`` on the ``SAMPLE_COLUMNS`` present in the input."""
    return get_first_reviews_per_cluster(
        select_existing_columns(reviews, SAMPLE_COLUMNS), n
    )


def compute_rating_distribution(reviews: DataFrame, *group_cols: str) -> DataFrame:
    """Count reviews per rating within each group defined by ``group_cols``."""
    rated = reviews.filter(_rating().isNotNull())
    return rated.groupBy(*group_cols, "rating").agg(F.count("*").alias("num_reviews"))


def get_main_cluster_per_author(reviews: DataFrame) -> DataFrame:
    """Return each author's most frequent cluster, breaking ties by lowest ``cluster_id``."""
    reviews_with_author = labelled(reviews).filter(F.col("user_id").isNotNull())
    counts = reviews_with_author.groupBy("user_id", "cluster_id").agg(
        F.count("*").alias("reviews")
    )
    return counts.groupBy("user_id").agg(
        F.sum("reviews").alias("num_reviews"),
        F.count("*").alias("num_clusters"),
        F.min_by("cluster_id", F.struct(-F.col("reviews"), "cluster_id")).alias(
            "cluster_id"
        ),
        (F.max("reviews") / F.sum("reviews")).alias("cluster_share"),
    )
