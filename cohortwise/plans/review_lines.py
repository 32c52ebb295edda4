"""Queries over the raw JSON Lines reviews archived in the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.jobs.price_repair import write_repaired
from cohortwise.operators import json_lines
from cohortwise.operators.frames import create_small_dataframe
from cohortwise.operators.sizing import repartition_small_table
from cohortwise.sources.tables import read_table
from cohortwise.storage import materialize, unique_folder_path

ARCHIVE = "review_lines"


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_table(read_table(spark, data_dir, ARCHIVE), "line_id")


def _read_checked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    json_lines.warn_oversized_lines(
        json_lines.count_oversized_lines(read_table(spark, data_dir, ARCHIVE))
    )
    return _read_lines(spark, data_dir)


def jsonl_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the records' fields and the value types found in each."""
    return json_lines.infer_fields(_read_checked_lines(spark, data_dir))


def jsonl_scan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records into a typed table, with null for malformed values."""
    return json_lines.parse_reviews(_read_checked_lines(spark, data_dir))


def price_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the price repair, counting cleaned prices and errors without writing output."""
    repaired = json_lines.repair_prices(_read_lines(spark, data_dir))
    summary = repaired.agg(
        *json_lines.repair_counts(), json_lines.oversized_line_aggregate()
    )
    *counts, oversized_count = summary.collect()[0]
    json_lines.warn_oversized_lines(oversized_count)
    return create_small_dataframe(spark, [counts], json_lines.REPAIR_COUNTS_SCHEMA)


def repair_jsonl(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the repaired JSON Lines and return each record with its price repair outcome."""
    repaired = materialize(
        json_lines.repair_prices(_read_lines(spark, data_dir)), "repaired-lines"
    )
    write_repaired(repaired, output or unique_folder_path(spark, "repaired"))
    written_records = repaired.filter(json_lines.has_record())
    return written_records.select("line_id", "outcome", "price", "record")
