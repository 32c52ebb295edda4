"""Jobs that build the ad and segment dashboard tables and list expired table directories."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortwise.jobs.segments import SUMMARY_SCHEMA
from cohortwise.operators import ads, segments
from cohortwise.sources.ad_logs import read_click_log
from cohortwise.sources.files import read_csv
from cohortwise.sources.versioned import VersionedTable
from cohortwise.storage import materialize, require_input

log = logging.getLogger(__name__)


class AdOverview(NamedTuple):
    """Performance metrics for ads that meet the minimum view count."""

    coverage: DataFrame
    kpis: DataFrame
    click_split: DataFrame
    ctr_histogram: DataFrame
    best_ad: DataFrame
    top_ads: DataFrame


class SegmentOverview(NamedTuple):
    """Metrics for comparing segments."""

    kpis: DataFrame
    user_share: DataFrame
    metrics: DataFrame
    normalized: DataFrame
    ctr_ranking: DataFrame


def describe_ads(
    spark: SparkSession, clicks: str, min_views: int = ads.MIN_VIEWS
) -> AdOverview:
    """Compute KPIs, the CTR distribution and top ads from a single scan of a CSV click log."""
    stats_df = materialize(ads.ad_stats(read_click_log(spark, clicks)), "ad-stats")
    eligible_df = ads.filter_by_min_views(stats_df, min_views)
    return AdOverview(
        ads.compute_filter_coverage(stats_df, min_views),
        ads.kpis(eligible_df),
        ads.compute_click_split(eligible_df),
        ads.compute_ctr_histogram(eligible_df).orderBy("bin"),
        ads.get_highest_ctr_ad(eligible_df),
        ads.top_ads(eligible_df),
    )


def describe_segments(spark: SparkSession, summary: str) -> SegmentOverview:
    """Compute KPIs, user shares and the CTR ranking from a CSV segment summary."""
    summary_df = read_csv(spark, summary, SUMMARY_SCHEMA, description="segment summary")
    return SegmentOverview(
        segments.kpis(summary_df),
        segments.user_share(summary_df),
        segments.unpivot_metrics(summary_df),
        segments.min_max_scale(summary_df),
        segments.rank_by_ctr(summary_df),
    )


def list_expired(spark: SparkSession, table: str) -> list[str]:
    """List a versioned table's directories from earlier runs that readers no longer need."""
    require_input(spark, table, "maintained table")
    expired_paths = VersionedTable(spark, table, "key bigint", ["key"]).expired()
    for path in expired_paths:
        log.info("Expired: %s", path)
    return expired_paths
