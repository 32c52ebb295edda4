"""Ad performance queries on the impression log. Unless noted, ads need at least ten views."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.jobs.ads import ad_totals, merge_latest_day
from cohortwise.operators import ads
from cohortwise.operators.ads import MIN_VIEWS
from cohortwise.sources.tables import read_table
from cohortwise.storage import unique_folder_path


def _load_ad_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.ad_stats(read_table(spark, data_dir, "ad_clicks"))


def ads_min_views(
    spark: SparkSession, data_dir: str, min_views: int = MIN_VIEWS
) -> DataFrame:
    """Return the performance matrix: views, clicks and CTR per ad with at least ``min_views``."""
    return ads.filter_by_min_views(_load_ad_stats(spark, data_dir), min_views)


def ad_kpis(
    spark: SparkSession, data_dir: str, min_views: int = MIN_VIEWS
) -> DataFrame:
    """Return total views, total clicks and overall CTR as a percentage."""
    return ads.kpis(ads_min_views(spark, data_dir, min_views))


def click_split(
    spark: SparkSession, data_dir: str, min_views: int = MIN_VIEWS
) -> DataFrame:
    """Break down total views into clicked and not clicked."""
    return ads.compute_click_split(ads_min_views(spark, data_dir, min_views))


def ad_filter_coverage(
    spark: SparkSession, data_dir: str, min_views: int = MIN_VIEWS
) -> DataFrame:
    """Return ad counts before and after the views filter, and the maximum useful threshold."""
    return ads.compute_filter_coverage(_load_ad_stats(spark, data_dir), min_views)


def ctr_histogram(
    spark: SparkSession, data_dir: str, min_views: int = MIN_VIEWS
) -> DataFrame:
    """Return a histogram of per-ad CTR with 50 equal-width bins."""
    return ads.compute_ctr_histogram(ads_min_views(spark, data_dir, min_views))


def top_ads(
    spark: SparkSession, data_dir: str, min_views: int = MIN_VIEWS
) -> DataFrame:
    """Return the ten most-clicked ads."""
    return ads.top_ads(ads_min_views(spark, data_dir, min_views))


def best_ad(
    spark: SparkSession, data_dir: str, min_views: int = MIN_VIEWS
) -> DataFrame:
    """Return the ad with the highest click-through rate."""
    return ads.get_highest_ctr_ad(ads_min_views(spark, data_dir, min_views))


def ad_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ad KPIs for each minimum-views threshold."""
    return ads.sweep_view_thresholds(_load_ad_stats(spark, data_dir))


def merge_daily_ad_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge impressions from the latest UTC arrival day into the per-ad totals and return them.

    Earlier days missing from the table in ``output`` are backfilled first (all of them on the
    initial run). Rerunning on the same day picks up rows that arrived since the previous run.
    """
    totals_path = output or unique_folder_path(spark, "ad-totals")
    merge_latest_day(read_table(spark, data_dir, "ad_clicks"), totals_path)
    return ad_totals(spark, totals_path).read()
