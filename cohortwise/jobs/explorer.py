"""Jobs to search, summarise and export clusters from a labelled review file."""

import logging
import math
import posixpath
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortwise.errors import InvalidInputError
from cohortwise.operators.cluster_reports import (
    build_basic_profiles,
    rank_profiles,
    compute_rating_distribution,
)
from cohortwise.operators.explorer import (
    PAGE_SIZE,
    get_filter_options,
    first_page,
    search,
)
from cohortwise.operators.frames import conform_to_schema, create_small_dataframe
from cohortwise.operators.words import top_words
from cohortwise.sources.files import write_csv, write_parquet
from cohortwise.sources.labelled import read_labelled_reviews, read_profile_report
from cohortwise.storage import join_path, materialize, require_no_input_overlap

log = logging.getLogger(__name__)

UPLOADS_SCHEMA = (
    "upload string, review_id bigint, user_id string, parent_asin string, rating double, "
    "cluster_id bigint, text string"
)


class Overview(NamedTuple):
    """Cluster profiles and available filters for a labelled review file."""

    profiles: DataFrame
    filter_options: DataFrame


class SearchResult(NamedTuple):
    """Results of a review search. A field is ``None`` if its source column is missing."""

    first_page: DataFrame
    ratings: DataFrame | None
    top_words: DataFrame | None


def load_uploads(spark: SparkSession, uploads: list[str], table: str) -> dict[str, str]:
    """Overwrite the explorer's typed table with reviews from labelled CSV uploads.

    Each upload is read using its own header and named after its file or directory. Missing columns
    and empty strings become null. Uploads without a cluster column are rejected; the reasons are
    logged and returned, keyed by upload name.
    """
    require_no_input_overlap(spark, table, uploads)
    valid_dfs = [create_small_dataframe(spark, [], UPLOADS_SCHEMA)]
    rejections = {}
    for path in uploads:
        name = posixpath.basename(path.rstrip("/")).removesuffix(".csv")
        try:
            reviews_df = read_labelled_reviews(spark, path)
        except InvalidInputError as error:
            rejections[name] = str(error)
            log.warning("Rejected the upload %s: %s", name, error)
        else:
            valid_dfs.append(
                conform_to_schema(
                    reviews_df.withColumn("upload", F.lit(name)), UPLOADS_SCHEMA
                )
            )
    write_parquet(reduce(DataFrame.union, valid_dfs).replace("", None), table)
    log.info("Loaded %d upload(s) into %s", len(valid_dfs) - 1, table)
    return rejections


def open_profile_report(spark: SparkSession, report: str) -> DataFrame:
    """Read a CSV of cluster profiles and rank them by size. No review file is required."""
    return rank_profiles(read_profile_report(spark, report))


def describe_clusters(spark: SparkSession, reviews: str) -> Overview:
    """Summarise the clusters in a labelled review file and list the available filters."""
    reviews_df = read_labelled_reviews(spark, reviews)
    if "rating" not in reviews_df.columns:
        log.warning(
            "%s has no rating column, so its clusters have no mean rating", reviews
        )
    profiles_df = build_basic_profiles(reviews_df).orderBy(F.desc("size"), "cluster_id")
    return Overview(profiles_df, get_filter_options(reviews_df))


def search_reviews(
    spark: SparkSession,
    reviews: str,
    cluster: int | None = None,
    min_rating: float = -math.inf,
    max_rating: float = math.inf,
    keyword: str | None = None,
    rows: int = PAGE_SIZE,
) -> SearchResult:
    """Search a labelled review file.

    Return the first page of matches, plus the rating distribution and top words of all matches.
    """
    has_rating_filter = math.isfinite(min_rating) or math.isfinite(max_rating)
    rating_range = (min_rating, max_rating) if has_rating_filter else None
    reviews_df = read_labelled_reviews(spark, reviews)
    matches_df = materialize(
        search(reviews_df, cluster, rating_range, keyword), "search"
    )
    return SearchResult(
        first_page(matches_df, rows),
        (
            compute_rating_distribution(matches_df).orderBy("rating")
            if "rating" in reviews_df.columns
            else None
        ),
        top_words(matches_df) if "text" in reviews_df.columns else None,
    )


def export_path(folder: str, cluster: int) -> str:
    """Return the output path for a cluster export."""
    return join_path(folder, f"cluster_{cluster}_reviews")


def write_cluster(reviews: DataFrame, cluster: int, folder: str) -> int:
    """Overwrite a cluster's CSV export with all columns of its reviews and return the row count."""
    observation = Observation()
    cluster_df = search(reviews, cluster).observe(
        observation, F.count("*").alias("reviews")
    )
    write_csv(cluster_df, export_path(folder, cluster))
    row_count = observation.get["reviews"]
    log.info("Exported %d reviews to %s", row_count, export_path(folder, cluster))
    return row_count


def export_cluster(spark: SparkSession, reviews: str, cluster: int, folder: str) -> int:
    """Export all reviews in one cluster as CSV, preserving multi-line text."""
    return write_cluster(read_labelled_reviews(spark, reviews), cluster, folder)
