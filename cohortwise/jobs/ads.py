"""Jobs that build the per-ad report, either in full or incrementally by day."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.numbers import sum_or_zero
from cohortwise.functions.times import since_utc_day, utc_date
from cohortwise.operators import ads
from cohortwise.operators.frames import cached
from cohortwise.sources.ad_logs import read_click_log
from cohortwise.sources.files import write_csv
from cohortwise.sources.versioned import VersionedTable
from cohortwise.storage import join_path

log = logging.getLogger(__name__)

CLOSED_DAYS = "closed_days"
_CLOSED_SCHEMA = (
    "ad_id bigint, rows bigint, total_views bigint, total_clicks bigint, open_day date"
)


class AdReportCounts(NamedTuple):
    """Input row count and distinct ad count for an ad report."""

    rows_read: int
    ads_found: int


def write_ad_report(spark: SparkSession, clicks: str, report: str) -> AdReportCounts:
    """Aggregate a CSV click log into a CSV of views, clicks and CTR per ad, most clicked first."""
    with cached(ads.aggregate_ad_totals(read_click_log(spark, clicks))) as totals_df:
        counts = AdReportCounts(
            *totals_df.agg(sum_or_zero("rows"), F.count("ad_id")).first()
        )
        write_csv(
            ads.compute_ad_ctr(totals_df, percent=True), report, ads.ad_ranking_order()
        )
    log.info("Read %d impressions and found %d ads; report in %s", *counts, report)
    return counts


def ad_totals(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of running per-ad totals, including each ad's last merge action."""
    return VersionedTable(
        spark, path, f"{ads.AD_STATS_SCHEMA}, merge_action string", ["ad_id"]
    )


def merge_latest_day(impressions: DataFrame, totals: str) -> None:
    """Incrementally update the stored totals from an append-only impressions table.

    The latest UTC day of ``arrived_at`` may be incomplete, so totals for earlier (closed) days are
    also stored separately, and each run merges the entire latest day into them. Rows from closed
    days are only counted, using Parquet footer metadata, and are rescanned only if the count grows.
    """
    spark = impressions.sparkSession
    arrived_at = F.col("arrived_at")
    closed_table = VersionedTable(
        spark, join_path(totals, CLOSED_DAYS), _CLOSED_SCHEMA, ["ad_id"]
    )
    closed_df = closed_table.read()
    recent_df = impressions
    open_day, closed_row_count = closed_df.agg(F.max("open_day"), F.sum("rows")).first()
    if open_day is not None:
        recent_df = impressions.filter(since_utc_day(arrived_at, open_day))
        if impressions.count() - recent_df.count() > closed_row_count:
            log.warning(
                "Rows were added to days before %s; counting those days again", open_day
            )
            closed_df = closed_df.limit(0)
            recent_df = impressions
            open_day = None

    latest_day = (
        recent_df.dropna(subset="ad_id").agg(utc_date(F.max(arrived_at))).first()[0]
    )
    if latest_day is None:
        return
    is_latest_day = since_utc_day(arrived_at, latest_day)
    if latest_day != open_day:
        union_df = closed_df.drop("open_day").unionByName(
            ads.aggregate_ad_totals(recent_df.filter(~is_latest_day))
        )
        rollup_df = union_df.groupBy("ad_id").agg(
            F.sum("rows").alias("rows"), *ads.rollup_aggregates()
        )
        closed_table.replace(
            rollup_df.withColumn("open_day", F.lit(latest_day)),
            closed_table.next_version(),
        )
    totals_table = ad_totals(spark, totals)
    merged_df = ads.merge_ad_stats(
        closed_table.read().dropna(subset="ad_id"), recent_df.filter(is_latest_day)
    )
    totals_table.replace(merged_df, totals_table.next_version())
    log.info("Merged %s in %s", latest_day, totals)


def merge_impressions(impressions: DataFrame, totals: str, day: date) -> bool:
    """Merge a full day of impressions into the stored totals; return False if already merged.

    Days must be merged in order. The day, as YYYYMMDD, is used as the table version.
    """
    table = ad_totals(impressions.sparkSession, totals)
    version = int(f"{day:%Y%m%d}")
    was_merged = table.replace(ads.merge_ad_stats(table.read(), impressions), version)
    log.info("%s %s in %s", "Merged" if was_merged else "Already had", day, totals)
    return was_merged


def merge_delivery(
    spark: SparkSession, clicks: str, totals: str, day: date, report: str | None = None
) -> bool:
    """Idempotently merge one day's CSV click log into the stored per-ad totals.

    If ``report`` is set, overwrite the CSV report at that path with the updated totals.
    """
    was_merged = merge_impressions(read_click_log(spark, clicks), totals, day)
    if report:
        totals_df = ad_totals(spark, totals).read().drop("merge_action")
        write_csv(totals_df, report, ads.ad_ranking_order())
    return was_merged
