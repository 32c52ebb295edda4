"""Word frequencies in review text, excluding stop words and numeric tokens."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators import words
from cohortwise.operators.sizing import repartition_small_table
from cohortwise.plans.clusters import SAVED_KEYWORD, saved_search
from cohortwise.sources.tables import read_table


def _reviews(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return repartition_small_table(read_table(spark, data_dir, table), "review_id")


def top_words(
    spark: SparkSession, data_dir: str, n: int = words.TOP_WORDS
) -> DataFrame:
    """Return the most frequent words in the uploaded reviews, including unlabelled reviews."""
    return words.top_words(_reviews(spark, data_dir, "uploaded_reviews"), n)


def top_words_per_cluster(
    spark: SparkSession, data_dir: str, n: int = words.TOP_WORDS
) -> DataFrame:
    """Return the most frequent words in each review cluster."""
    return words.get_top_words_per_cluster(
        _reviews(spark, data_dir, "uploaded_reviews"), n
    )


def search_top_words(
    spark: SparkSession, data_dir: str, keyword: str = SAVED_KEYWORD
) -> DataFrame:
    """Return the most frequent words across all reviews matching the explorer's saved search."""
    return words.top_words(saved_search(spark, data_dir, keyword))


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for all words with a frequency of at least 0.1% in the scraped reviews."""
    return words.estimate_frequent_words(_reviews(spark, data_dir, "reviews_raw"))
