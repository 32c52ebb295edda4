"""Read reviews from JSON Lines files using the parsing rules shared by all review jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.errors import InvalidInputError
from cohortwise.operators import json_lines
from cohortwise.operators.sizing import repartition_small_table
from cohortwise.sources.files import partition_paths
from cohortwise.sources.lines import read_lines
from cohortwise.storage import is_parquet

# Repair output is partitioned into ``kind=NAME`` subdirectories.
KIND = "kind"
RECORDS = "records"
PROBLEMS = "problems"
NUMBERED = "numbered"


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Parse JSON Lines files, or the records partition of a repair output, into one row per line.

    Numeric fields accept JSON numbers or strings of plain digits, and unused fields are ignored.
    An invalid record keeps its raw text in ``line`` and the error reason in ``problem``.
    """
    (path,) = partition_paths(spark, path, KIND, RECORDS) or [path]
    lines = read_lines(spark, path, "review files")
    lines = repartition_small_table(lines, "line_id") if is_parquet(path) else lines
    return json_lines.parse_reviews_with_errors(lines)


def with_review_ids(reviews: DataFrame) -> DataFrame:
    """Fill null ``review_id`` values in materialized reviews with ids outside the existing range."""
    unassigned_line_id = F.when(F.isnull("review_id"), F.col("line_id"))
    id_bounds = reviews.agg(
        F.min(unassigned_line_id),
        F.max(unassigned_line_id),
        F.min("review_id"),
        F.max("review_id"),
    )
    min_line_id, max_line_id, min_id, max_id = id_bounds.first()
    if min_line_id is None:
        return reviews
    id_span = max_line_id - min_line_id + 1
    start_id = (
        0
        if max_id is None
        else max_id + 1 if max_id + id_span < 2**63 else min_id - id_span
    )
    if start_id < -(2**63):
        raise InvalidInputError(
            "the given review ids leave no room for the reviews without one"
        )
    return reviews.withColumn(
        "review_id",
        F.coalesce("review_id", unassigned_line_id - min_line_id + start_id),
    )
