"""Build the review model's 20 numeric features from scraped reviews."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cohortwise.functions import numbers, ratings
from cohortwise.functions.text import word_count
from cohortwise.operators.categories import (
    TOP_CATEGORIES,
    category_flag,
    build_category_columns,
    get_top_category_names,
)
from cohortwise.operators.frames import create_small_dataframe
from cohortwise.operators.joins import skew_aware_join
from cohortwise.operators.prices import PRICE_FLAGS, with_price_class
from cohortwise.operators.quantiles import compute_lower_median
from cohortwise.session import run_concurrently
from cohortwise.storage import materialize

COMPLETE = "complete"
OVERFLOW = "overflow"

# Larger feature values would overflow a double in sums of squares.
MAX_FEATURE_VALUE = 1e100

CATALOG_SCHEMA = (
    "position int, feature_name string, main_category string, num_reviews bigint, "
    "mean_value double, std_value double"
)

CATEGORY_FLAGS = tuple(f"cat_{rank}" for rank in range(1, TOP_CATEGORIES + 1))

# Model inputs in feature vector order. The rating itself is excluded.
REVIEW_FEATURES = (
    "review_length",
    "review_word_count",
    "title_length",
    "verified_purchase_int",
    "log_upvote",
    "log_product_reviews",
    "log_price",
    "rating_deviation",
    "user_review_number",
    "is_extreme_rating",
    "has_price_listed",
    *PRICE_FLAGS,
    *CATEGORY_FLAGS,
)


@dataclass(frozen=True)
class FeatureParams:
    """Feature parameters fitted on the full review table. Later batches must reuse them."""

    median_price: float | None
    categories: tuple[str | None, ...]


def fit_feature_params(reviews: DataFrame) -> FeatureParams:
    """Compute the exact median price and top categories of sanitized reviews, complete or not."""
    jobs = [
        lambda: compute_lower_median(reviews, "price"),
        lambda: get_top_category_names(reviews),
    ]
    return FeatureParams(*run_concurrently(reviews.sparkSession, jobs))


class NamedFeature(NamedTuple):
    """A feature's 1-based position in ``REVIEW_FEATURES``, descriptive name and category, if any."""

    position: int
    name: str
    category: str | None = None


def get_named_features(params: FeatureParams) -> list[NamedFeature]:
    """List the features, naming category flags after their category and omitting unused flags."""
    base_features = [name for name in REVIEW_FEATURES if name not in CATEGORY_FLAGS]
    return [
        NamedFeature(position, name)
        for position, name in enumerate(base_features, start=1)
    ] + [
        NamedFeature(len(base_features) + rank, name, category)
        for rank, category, name in build_category_columns(params.categories)
    ]


def build_feature_catalog(
    features_df: DataFrame, features: list[NamedFeature]
) -> DataFrame:
    """Return one row per feature with its metadata, mean and sample standard deviation."""
    # Detect constant features by min and max, since rounding error can make their stddev nonzero.
    agg_exprs = [
        F.struct(
            F.avg(value),
            F.stddev_samp(value) * numbers.flag(F.min(value) < F.max(value)),
        )
        for value in (F.col(f"`{feature.name}`") for feature in features)
    ]
    num_reviews, *feature_stats = features_df.agg(F.count("*"), *agg_exprs).first()
    rows = [
        (*feature, num_reviews, *stats)
        for feature, stats in zip(features, feature_stats, strict=True)
    ]
    return create_small_dataframe(features_df.sparkSession, rows, CATALOG_SCHEMA)


def sanitize_numerics(reviews: DataFrame) -> DataFrame:
    """Cast numeric product fields, setting malformed values to null and missing votes to 0.

    String columns must contain plain numbers. Numeric columns only have to be non-negative.
    """
    string_cols = {
        field.name for field in reviews.schema if isinstance(field.dataType, StringType)
    }

    def parse_decimal(name: str) -> Column:
        if name in string_cols:
            return numbers.strict_decimal(F.col(name))
        return numbers.non_negative_or_null(F.col(name).cast("double"))

    def parse_count(name: str) -> Column:
        if name in string_cols:
            return numbers.strict_count(F.col(name))
        int_value = F.col(name).try_cast("int")
        return F.when(int_value == parse_decimal(name), int_value)

    return reviews.withColumns(
        {
            "price": parse_decimal("price"),
            "average_rating": parse_decimal("average_rating"),
            "rating_number": parse_count("rating_number"),
            "helpful_vote": F.coalesce("helpful_vote", F.lit(0)),
        }
    )


def with_number_features(sanitized: DataFrame) -> DataFrame:
    """Add the ``has_price_listed`` flag and log transforms of the long-tailed numeric columns."""
    return sanitized.withColumns(
        {
            "has_price_listed": numbers.flag(F.col("price").isNotNull()),
            "log_price": numbers.log_scale(F.col("price")),
            "log_product_reviews": numbers.log_scale(F.col("rating_number")),
            "log_upvote": numbers.log_scale(F.col("helpful_vote")),
        }
    )


def with_text_metrics(reviews: DataFrame) -> DataFrame:
    """Add the lengths of text and title in code points, and the text's word count."""
    return reviews.withColumns(
        {
            "review_length": F.length("text"),
            "review_word_count": word_count(F.col("text")),
            "title_length": F.length("title"),
        }
    )


def preprocess_reviews(reviews: DataFrame) -> DataFrame:
    """Sanitize numeric columns and add text metrics, so later features don't need the raw text."""
    return with_text_metrics(sanitize_numerics(reviews))


def with_rating_signals(sanitized: DataFrame) -> DataFrame:
    """Add the rating's deviation from the product mean, an extreme rating flag and sentiment."""
    deviation = ratings.deviation(F.col("rating"), F.col("average_rating"))
    return sanitized.withColumns(
        {
            "rating_deviation": deviation,
            "is_extreme_rating": ratings.is_extreme(deviation),
            "simple_sentiment": ratings.sentiment(F.col("rating")),
        }
    )


def count_reviews_per_author(reviews: DataFrame) -> DataFrame:
    """Return ``(user_id, user_total_reviews)`` for each non-null ``user_id``."""
    attributed_df = reviews.filter(F.col("user_id").isNotNull())
    return attributed_df.groupBy("user_id").agg(
        F.count("*").alias("user_total_reviews")
    )


def merge_author_counts(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Merge two ``count_reviews_per_author`` results by summing the counts per author."""
    total = F.sum("user_total_reviews").alias("user_total_reviews")
    return existing_df.unionByName(new_df).groupBy("user_id").agg(total)


def with_author_activity(reviews: DataFrame, authors: DataFrame) -> DataFrame:
    """Join review counts from ``authors`` and add them as ``user_review_number``, defaulting to 1.

    A join avoids the skew of a window, which would send all of an author's reviews to one task.
    """
    joined_df = skew_aware_join(reviews, authors, "user_id", "left")
    return joined_df.withColumn(
        "user_review_number", F.coalesce("user_total_reviews", F.lit(1))
    )


def drop_reason() -> Column:
    """Return the name of a preprocessed review's first invalid field, or ``complete`` if none."""
    invalid_conditions = {
        "text": F.isnull("review_length"),
        "title": F.isnull("title_length"),
        "verified_purchase": F.isnull("verified_purchase"),
        "helpful_vote": F.col("helpful_vote") < 0,
        "rating_number": F.isnull("rating_number"),
        "price": F.isnull("price"),
        "average_rating": F.isnull("average_rating"),
        "rating": F.isnull("rating") | F.isnan("rating"),
    }
    return F.coalesce(
        *[F.when(cond, name) for name, cond in invalid_conditions.items()],
        F.lit(COMPLETE),
    )


def count_drop_reasons(preprocessed_df: DataFrame) -> DataFrame:
    """Return the count and share of reviews for each ``drop_reason``."""
    counts_df = preprocessed_df.groupBy(drop_reason().alias("reason")).agg(
        F.count("*").alias("num_reviews")
    )
    global_window = Window.partitionBy()
    return counts_df.withColumn(
        "share", F.col("num_reviews") / F.sum("num_reviews").over(global_window)
    )


def with_features(
    preprocessed_df: DataFrame, params: FeatureParams, authors: DataFrame
) -> DataFrame:
    """Add all ``REVIEW_FEATURES`` columns. Some features are null for incomplete reviews.

    Each category flag stores its ``main_category`` in column metadata, which Parquet preserves.
    """
    category_by_flag = dict(zip(CATEGORY_FLAGS, params.categories, strict=False))
    flags = [
        category_flag(category_by_flag.get(name)).alias(
            name, metadata={"main_category": category_by_flag.get(name)}
        )
        for name in CATEGORY_FLAGS
    ]
    return (
        preprocessed_df.transform(with_author_activity, authors)
        .transform(with_number_features)
        .transform(with_rating_signals)
        .transform(with_price_class, params.median_price)
        .select(
            "*",
            F.col("verified_purchase").cast("int").alias("verified_purchase_int"),
            *flags,
        )
    )


def has_feature_overflow() -> Column:
    """Return whether a review's features are too large to cluster, e.g. from a 400-digit price."""
    return F.greatest("log_price", "rating_deviation") > MAX_FEATURE_VALUE


def build_feature_table(
    preprocessed_df: DataFrame, params: FeatureParams, authors: DataFrame
) -> DataFrame:
    """Filter to complete reviews and add their features.

    Reviews without a valid price are incomplete, so in the result ``has_price_listed`` is
    always 1 and ``price_cat_no_price`` is always 0.
    """
    return with_features(
        preprocessed_df.filter(drop_reason() == COMPLETE), params, authors
    )


def build_features_from_raw(reviews: DataFrame) -> DataFrame:
    """Fit parameters on raw reviews and build their feature table, reading the text only once."""
    preprocessed_df = materialize(
        preprocess_reviews(reviews).drop("text", "title"), "reviews"
    )
    return build_feature_table(
        preprocessed_df,
        fit_feature_params(preprocessed_df),
        count_reviews_per_author(preprocessed_df),
    )
