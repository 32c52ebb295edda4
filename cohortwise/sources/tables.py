"""Schemas and readers for the warehouse, a directory of ``NAME.parquet`` tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.storage import join_path, require_input

LINES_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "ad_clicks": (
        "display_id bigint, ad_id bigint, clicked int, event_at timestamp, arrived_at timestamp"
    ),
    "ad_displays": "display_id bigint, uuid string, event_at timestamp, arrived_at timestamp",
    "ad_csv_lines": LINES_SCHEMA,
    "prior_segments": "uuid string, prediction bigint",
    "prior_centres": (
        "prediction bigint, centre_ads_seen double, centre_clicks double, centre_ctr double"
    ),
    "reviews_raw": (
        "review_id bigint, user_id string, parent_asin string, text string, title string, "
        "rating double, verified_purchase boolean, helpful_vote bigint, price string, "
        "rating_number string, average_rating string, main_category string, timestamp_ms bigint"
    ),
    "review_lines": LINES_SCHEMA,
    "uploaded_reviews": (
        "review_id bigint, user_id string, parent_asin string, rating double, cluster_id bigint, "
        "text string, helpful_vote bigint, verified_purchase boolean, price double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a warehouse table."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a warehouse table with its declared schema to avoid a schema inference job."""
    path = table_path(data_dir, name)
    require_input(spark, path, f"table {name}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_ad_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the display and impression logs, in the argument order the operators expect."""
    return read_table(spark, data_dir, "ad_displays"), read_table(
        spark, data_dir, "ad_clicks"
    )
