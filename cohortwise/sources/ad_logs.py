"""Readers for clean click and display log CSVs. For unvalidated input, see ``operators.csv_lines``."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.sources.files import read_csv

CLICK_LOG_SCHEMA = "display_id bigint, ad_id bigint, clicked int"
DISPLAY_LOG_SCHEMA = "display_id bigint, uuid string"


def read_click_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the click log, with one row per impression (an ad in a display, clicked or not)."""
    return read_csv(spark, path, CLICK_LOG_SCHEMA, description="click log")


def read_display_log(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read the display log, with one row per display (a block of ads shown to a user)."""
    return read_csv(spark, path, DISPLAY_LOG_SCHEMA, multiline, "display log")
