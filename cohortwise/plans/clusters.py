"""Cluster reports and explorer search queries over labelled reviews."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.jobs.explorer import export_path, write_cluster
from cohortwise.jobs.reviews import export_profiles
from cohortwise.operators import cluster_reports, explorer
from cohortwise.sources.files import read_export
from cohortwise.sources.labelled import read_labelled_reviews
from cohortwise.sources.tables import read_table, table_path
from cohortwise.storage import unique_folder_path

# The explorer's saved search: reviews rated 2 to 4 stars that mention drills.
SAVED_RATINGS = (2, 4)
SAVED_KEYWORD = "Drill"


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "uploaded_reviews")


def _read_uploaded_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table with its source schema; the explorer adapts to the available columns."""
    return read_labelled_reviews(spark, table_path(data_dir, "uploaded_reviews"))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per cluster and rank the clusters by size."""
    return cluster_reports.compute_cluster_sizes(_reviews(spark, data_dir))


def cluster_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each cluster's size, means and rating standard deviation, and export them as CSV."""
    return export_profiles(
        _reviews(spark, data_dir), output or unique_folder_path(spark, "profiles")
    )


def cluster_profiles_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cluster's size and mean rating, for files that came without a profile report."""
    return cluster_reports.build_basic_profiles(_reviews(spark, data_dir))


def cluster_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cluster a persona based on its mean rating, length, votes and verified share."""
    profiles = cluster_reports.profiles(_reviews(spark, data_dir))
    return cluster_reports.assign_personas(profiles).drop("size")


def cluster_samples(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the first ``n`` reviews of each cluster as samples."""
    return cluster_reports.get_sample_reviews(_reviews(spark, data_dir), n)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by cluster and rating."""
    labelled_reviews = cluster_reports.labelled(_reviews(spark, data_dir))
    return cluster_reports.compute_rating_distribution(labelled_reviews, "cluster_id")


def author_main_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's most frequent review cluster, for use as a customer segment."""
    return cluster_reports.get_main_cluster_per_author(_reviews(spark, data_dir))


def explorer_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters and rating range available as search filters."""
    return explorer.get_filter_options(_read_uploaded_reviews(spark, data_dir))


def saved_search(
    spark: SparkSession, data_dir: str, keyword: str = SAVED_KEYWORD
) -> DataFrame:
    """Return the first cluster's reviews that have 2 to 4 stars and contain ``keyword``."""
    reviews = cluster_reports.labelled(_read_uploaded_reviews(spark, data_dir))
    return explorer.search(
        reviews, explorer.get_min_cluster_id(reviews), SAVED_RATINGS, keyword
    )


def explore_reviews(
    spark: SparkSession, data_dir: str, keyword: str = SAVED_KEYWORD
) -> DataFrame:
    """Return the first page of saved search results, with the total match count."""
    return explorer.first_page(saved_search(spark, data_dir, keyword))


def search_rating_distribution(
    spark: SparkSession, data_dir: str, keyword: str = SAVED_KEYWORD
) -> DataFrame:
    """Count saved search results by rating."""
    return cluster_reports.compute_rating_distribution(
        saved_search(spark, data_dir, keyword)
    )


def export_cluster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the first cluster's reviews as CSV, then read back and return the exported rows."""
    reviews = _read_uploaded_reviews(spark, data_dir)
    cluster_id = explorer.get_min_cluster_id(reviews)
    if cluster_id is None:
        return reviews.limit(0)
    output = output or unique_folder_path(spark, "cluster-export")
    write_cluster(reviews, cluster_id, output)
    return read_export(spark, export_path(output, cluster_id), reviews.schema)
