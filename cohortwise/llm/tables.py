"""Schemas and readers for the warehouse's corpus tables, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators.sizing import repartition_small_table
from cohortwise.sources.tables import table_path
from cohortwise.storage import require_input

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema, avoiding a schema inference job."""
    path = table_path(data_dir, name)
    require_input(spark, path, f"table {name}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning so even a small, single-row-group table uses all cores."""
    return repartition_small_table(read_table(spark, data_dir, "documents"), "doc_id")
