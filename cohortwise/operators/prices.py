"""Repair review prices, estimate their median and classify them relative to it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions import ratings
from cohortwise.functions.numbers import (
    flag,
    lenient_decimal,
    nan_to_null,
    strict_decimal,
)
from cohortwise.operators.quantiles import SKETCH_ACCURACY
from cohortwise.operators.sizing import coalesce_for_sketching

PRICE_CLASSES = ("no_price", "low", "medium", "high")
PRICE_FLAGS = tuple(f"price_cat_{name}" for name in PRICE_CLASSES)

# Lower bounds of the medium and high classes, as multiples of the median price.
MEDIUM_PRICE_MIN_RATIO = 0.5
HIGH_PRICE_MIN_RATIO = 1.5


def repair_price(reviews: DataFrame, column: str = "price") -> DataFrame:
    """Parse a scraped price string into a number, keeping the original as ``raw_<column>``."""
    raw_price = F.col(column)
    return reviews.withColumns(
        {f"raw_{column}": raw_price, column: lenient_decimal(raw_price)}
    )


def summarize_price_recovery(reviews: DataFrame) -> DataFrame:
    """Summarize strictly parsed, repaired and missing prices per category."""
    prices_df = reviews.withColumn("clean", strict_decimal(F.col("price"))).withColumn(
        "recovered", F.when(F.col("clean").isNull(), lenient_decimal(F.col("price")))
    )
    return prices_df.groupBy("main_category").agg(
        F.count("clean").alias("clean_prices"),
        F.count("recovered").alias("recovered_prices"),
        (F.count("*") - F.count("clean") - F.count("recovered")).alias(
            "missing_prices"
        ),
        F.avg("clean").alias("avg_clean_price"),
        F.avg("recovered").alias("avg_recovered_price"),
    )


def estimate_median(reviews: DataFrame) -> DataFrame:
    """Count numeric prices and estimate their median in one pass.

    The estimate is always a price that occurs in the input.
    """
    return coalesce_for_sketching(reviews).agg(
        F.count("price").alias("num_prices"),
        F.percentile_approx("price", 0.5, SKETCH_ACCURACY).alias("median_price"),
    )


def with_price_class(reviews: DataFrame, median: float | None) -> DataFrame:
    """Classify numeric prices, adding ``median_price``, ``price_category`` and one-hot flags."""
    price = F.col("price")
    median_price = F.lit(median).cast("double")
    category = (
        F.when(price.isNull(), "no_price")
        .when(price >= median_price * HIGH_PRICE_MIN_RATIO, "high")
        .when(price >= median_price * MEDIUM_PRICE_MIN_RATIO, "medium")
        .otherwise("low")
    )
    flags = [flag(F.col("price_category") == name) for name in PRICE_CLASSES]
    classified_df = reviews.withColumns(
        {"median_price": median_price, "price_category": category}
    )
    return classified_df.withColumns(dict(zip(PRICE_FLAGS, flags, strict=True)))


def aggregate_sentiment_by_price_class(classified_df: DataFrame) -> DataFrame:
    """Compute review count, mean rating and mean sentiment per product category and price class."""
    return classified_df.groupBy("main_category", "price_category").agg(
        F.count("*").alias("num_reviews"),
        F.avg(nan_to_null(F.col("rating"))).alias("avg_rating"),
        F.avg(ratings.sentiment(F.col("rating"))).alias("avg_sentiment"),
    )
