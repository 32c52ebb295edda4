"""Labelled review files and profile reports, from the segmentation jobs or from elsewhere."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators.cluster_reports import PROFILE_SCHEMA
from cohortwise.operators.frames import require_columns
from cohortwise.sources.files import read_csv_header, read_csv, read_parquet
from cohortwise.sources.tables import SCHEMAS
from cohortwise.storage import is_parquet

_DESCRIPTION = "labelled reviews"


def _column_types(schema: str) -> dict[str, str]:
    return {"cluster": "bigint", **dict(map(str.split, schema.split(",")))}


def _parse_integer(column: str) -> Column:
    """Parse "3" or "3.0" as an exact integer; pandas writes the latter in columns with nulls."""
    text = F.nullif(F.trim(column), F.lit(""))
    number = F.regexp_extract(text, r"\A([-+]?[0-9]+)(?:\.0*)?\z", 1).try_cast("bigint")
    parse_error = F.raise_error(
        F.concat(F.lit(f"{column} is not a whole number: "), text)
    )
    return F.when(text.isNotNull(), F.coalesce(number, parse_error))


def _read_typed_csv(
    spark: SparkSession, path: str, types: Mapping[str, str], description: str
) -> DataFrame:
    """Read known columns with their declared types and all others as strings.

    Schema inference is avoided because it would turn 007 into 7.
    """
    header = read_csv_header(spark, path, description)
    int_columns = {
        name: _parse_integer(name) for name in header if types.get(name) == "bigint"
    }
    read_types = {
        name: "string" if name in int_columns else types.get(name, "string")
        for name in header
    }
    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in read_types.items()
    )
    return read_csv(spark, path, schema or None, multiline=True).withColumns(
        int_columns
    )


def _with_cluster_id(df: DataFrame, path: str) -> DataFrame:
    if "cluster_id" not in df.columns:
        df = df.withColumnRenamed("cluster", "cluster_id")
    require_columns(df, ["cluster_id"], f"the file {path}")
    return df


def read_labelled_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read labelled reviews from a ``.parquet`` table or CSV, keeping all input columns.

    The label column may be ``cluster_id`` or ``cluster``. If there is no ``review_id`` column,
    monotonically increasing IDs are assigned in read order.
    """
    if is_parquet(path):
        reviews = read_parquet(spark, path, _DESCRIPTION)
    else:
        reviews = _read_typed_csv(
            spark, path, _column_types(SCHEMAS["uploaded_reviews"]), _DESCRIPTION
        )
    if "review_id" not in reviews.columns:
        reviews = reviews.select(
            F.monotonically_increasing_id().alias("review_id"), "*"
        )
    return _with_cluster_id(reviews, path)


def read_profile_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a cluster profile CSV with any metrics it contains. Only a cluster column is required."""
    report = _read_typed_csv(
        spark, path, _column_types(PROFILE_SCHEMA), "profile report"
    )
    return _with_cluster_id(report, path)
