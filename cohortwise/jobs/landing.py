"""Ingestion jobs for the raw, unvalidated ``clicks*`` and ``events*`` CSV files.

``landing`` is the path to the landing directory, or to a Parquet archive of its lines.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators import ads, csv_lines
from cohortwise.operators.csv_lines import Feed
from cohortwise.sources.files import write_csv, write_parquet, write_partitioned
from cohortwise.sources.lines import read_ordered_lines, write_files
from cohortwise.storage import join_path, materialize, require_no_input_overlap

log = logging.getLogger(__name__)

REPORT = "ad_stats"
BAD_LINES = "bad_lines"
UNUSABLE_FILES = "unusable_files"


def _read_landing(spark: SparkSession, landing: str) -> DataFrame:
    return read_ordered_lines(spark, landing, "landing folder")


def check_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Check that both logs have arrived and that each file has the columns the ad jobs need."""
    files_df = materialize(
        csv_lines.check_files(_read_landing(spark, landing)), "landing-check"
    )
    usable_feeds = files_df.filter("usable").agg(F.collect_set("feed")).first()[0]
    for feed in csv_lines.LOG_FEEDS:
        if feed.prefix not in usable_feeds:
            log.warning("No usable %s file in %s", feed.prefix, landing)
    return files_df


def load_feed(spark: SparkSession, landing: str, table: str, feed: Feed) -> DataFrame:
    """Overwrite a Parquet table with a feed's data lines, partitioned by status, and return it.

    ``status=ok`` contains the typed rows. The other partitions contain quarantined lines, each
    with its source file and raw text.
    """
    require_no_input_overlap(spark, table, [landing])
    lines_df = _read_landing(spark, landing).filter(feed.owns_file())
    parsed_df = csv_lines.parse_feed(lines_df, csv_lines.file_headers(lines_df), feed)
    write_partitioned(parsed_df, table, "status", "parquet")
    log.info("Loaded the %s files of %s into %s", feed.prefix, landing, table)
    return spark.read.schema(parsed_df.schema).parquet(table).select(parsed_df.columns)


def load_clicks(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Load the raw click files into a typed Parquet table, quarantining invalid lines."""
    return load_feed(spark, landing, table, csv_lines.CLICK_FEED)


def load_displays(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Load the raw display files into a typed Parquet table, quarantining invalid lines."""
    return load_feed(spark, landing, table, csv_lines.DISPLAY_FEED)


def write_daily_ad_report(spark: SparkSession, landing: str, output: str) -> None:
    """Rebuild the per-ad report from the raw click files (the scheduled daily job).

    Under ``output``, ``ad_stats`` contains the CSV report, ``bad_lines`` the invalid lines, and
    ``unusable_files`` unmodified copies of files missing a required column. All three are rebuilt
    solely from the landing directory, so rerunning an interrupted job produces the same result.
    """
    for name in (REPORT, BAD_LINES, UNUSABLE_FILES):
        require_no_input_overlap(spark, join_path(output, name), [landing])
    feed = csv_lines.AD_REPORT_FEED
    lines_df = _read_landing(spark, landing).filter(feed.owns_file())
    headers = csv_lines.file_headers(lines_df)
    parsed_df = csv_lines.parse_feed(lines_df, headers, feed)
    agg_df = csv_lines.aggregate_valid_lines(
        parsed_df, "ad_id", *ads.impression_aggregates()
    )
    agg_df = materialize(agg_df, "daily-totals")
    status = F.col("status")

    write_files(
        csv_lines.unusable_files(agg_df, headers, feed),
        join_path(output, UNUSABLE_FILES),
    )
    invalid_df = agg_df.filter(status.isin(csv_lines.FIELD_COUNT, csv_lines.BAD_VALUE))
    write_parquet(
        invalid_df.select("line_id", "file_name", "status", "line"),
        join_path(output, BAD_LINES),
    )
    stats_df = ads.compute_ad_ctr(agg_df.filter(status == csv_lines.OK), percent=True)
    write_csv(stats_df, join_path(output, REPORT), ads.ad_ranking_order())
    log.info("Daily ad report in %s", join_path(output, REPORT))
