"""Cleaning steps and numeric, text, author and category features for scraped reviews."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators import categories, prices, review_features
from cohortwise.operators.quantiles import compute_lower_median
from cohortwise.sources.tables import read_table


def _read_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews_raw")


def _read_sanitized_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_features.sanitize_numerics(_read_raw_reviews(spark, data_dir))


def _read_reviews_with_price_class(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = _read_sanitized_reviews(spark, data_dir)
    return prices.with_price_class(reviews, compute_lower_median(reviews, "price"))


def repair_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's raw price string and the numeric price parsed from it."""
    return prices.repair_price(_read_raw_reviews(spark, data_dir)).select(
        "review_id", "raw_price", "price"
    )


def price_repair_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare strictly parsed prices with those recovered only by repair, per category."""
    return prices.summarize_price_recovery(_read_raw_reviews(spark, data_dir))


def sanitize_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric columns and add their log transforms. Malformed values become null."""
    numeric_columns = ("price", "average_rating", "rating_number", "helpful_vote")
    derived_columns = (
        "has_price_listed",
        "log_price",
        "log_product_reviews",
        "log_upvote",
    )
    reviews = review_features.with_number_features(
        _read_sanitized_reviews(spark, data_dir)
    )
    return reviews.select("review_id", *numeric_columns, *derived_columns)


def price_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median price over all reviews in a single pass."""
    return prices.estimate_median(_read_sanitized_reviews(spark, data_dir))


def price_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each review's price relative to the exact median and one-hot encode the bucket."""
    columns = (
        "review_id",
        "price",
        "median_price",
        "price_category",
        *prices.PRICE_FLAGS,
    )
    return _read_reviews_with_price_class(spark, data_dir).select(*columns)


def category_price_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings and sentiment by product category and price class."""
    return prices.aggregate_sentiment_by_price_class(
        _read_reviews_with_price_class(spark, data_dir)
    )


def text_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's text length, word count and title length."""
    metrics = review_features.with_text_metrics(_read_raw_reviews(spark, data_dir))
    return metrics.select(
        "review_id", "review_length", "review_word_count", "title_length"
    )


def rating_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating's deviation from the product mean, extreme-rating flag and sentiment."""
    signals = review_features.with_rating_signals(
        _read_sanitized_reviews(spark, data_dir)
    )
    return signals.select(
        "review_id", "rating_deviation", "is_extreme_rating", "simple_sentiment"
    )


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review with its author's total review count."""
    reviews = _read_raw_reviews(spark, data_dir).select("review_id", "user_id")
    author_counts = review_features.count_reviews_per_author(reviews)
    enriched = review_features.with_author_activity(reviews, author_counts)
    return enriched.select(
        "review_id", "user_id", "user_total_reviews", "user_review_number"
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five product categories with the most reviews."""
    return categories.get_top_categories(_read_raw_reviews(spark, data_dir))


def category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the top categories per review, deriving column names from the categories."""
    reviews = _read_raw_reviews(spark, data_dir)
    return categories.one_hot_encode(
        reviews, categories.get_top_category_names(reviews)
    )


def review_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews excluded from the review model, by drop reason."""
    return review_features.count_drop_reasons(
        review_features.preprocess_reviews(_read_raw_reviews(spark, data_dir))
    )
