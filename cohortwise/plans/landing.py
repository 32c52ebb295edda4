"""Queries over the raw ad log CSV lines archived in the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.jobs import landing
from cohortwise.operators import csv_lines
from cohortwise.operators.ads import AD_STATS_SCHEMA
from cohortwise.sources.files import read_export
from cohortwise.sources.tables import read_table, table_path
from cohortwise.storage import join_path, unique_folder_path

ARCHIVE = "ad_csv_lines"
HEAD_ROWS = 100_000


def landing_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed, missing columns and ragged lines per file; warn if a log has no usable file."""
    return landing.check_landing(spark, table_path(data_dir, ARCHIVE))


def csv_scan_clicks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the click files into a Parquet table and return each line's validation status."""
    output_path = output or unique_folder_path(spark, "clicks")
    return landing.load_clicks(spark, table_path(data_dir, ARCHIVE), output_path).drop(
        "line"
    )


def csv_scan_displays(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the display files into a Parquet table and return each line's validation status."""
    output_path = output or unique_folder_path(spark, "displays")
    return landing.load_displays(
        spark, table_path(data_dir, ARCHIVE), output_path
    ).drop("line")


def csv_scan_head(spark: SparkSession, data_dir: str, n: int = HEAD_ROWS) -> DataFrame:
    """Preview the first ``n`` valid impressions from the click files."""
    return csv_lines.get_first_valid_rows(
        read_table(spark, data_dir, ARCHIVE), csv_lines.CLICK_FEED, n
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema from all values, exposing numeric columns widened by dirty data."""
    return csv_lines.infer_column_types(read_table(spark, data_dir, ARCHIVE))


def daily_ad_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the daily job on the click files and return the per-ad report it writes."""
    output = output or unique_folder_path(spark, "daily-ad-report")
    landing.write_daily_ad_report(spark, table_path(data_dir, ARCHIVE), output)
    return read_export(spark, join_path(output, landing.REPORT), AD_STATS_SCHEMA)
