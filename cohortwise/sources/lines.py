"""Read and write raw text files as ``(line_id, file_name, line)`` rows.

A path ending in ``.parquet`` is treated as an archive that already has this schema.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortwise.errors import InvalidInputError
from cohortwise.sources.files import overwrite_writer
from cohortwise.sources.tables import LINES_SCHEMA
from cohortwise.storage import is_parquet, materialize, require_input


def with_file_name(text_df: DataFrame) -> DataFrame:
    """Select ``file_name`` and ``line`` columns from a batch or streaming text source."""
    # Spark returns a URI-encoded name. Escape plus signs so they are not decoded as spaces.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return text_df.select(file_name.alias("file_name"), F.col("value").alias("line"))


def read_lines(spark: SparkSession, path: str, description: str = "input") -> DataFrame:
    """Read lines for single-pass processing. Ids generated for raw text are unique but unordered."""
    require_input(spark, path, description)
    if is_parquet(path):
        return spark.read.schema(LINES_SCHEMA).parquet(path)
    lines = with_file_name(spark.read.text(path))
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"), "file_name", "line"
    )


def read_ordered_lines(
    spark: SparkSession, path: str, description: str = "input"
) -> DataFrame:
    """Read lines with ids that preserve each file's order, as needed to identify headers.

    Large files are read as parallel splits. To avoid sorting the lines, they are materialized with
    their split offset, and each split's ids are shifted to continue from the preceding splits.
    """
    lines = read_lines(spark, path, description)
    if is_parquet(path):
        return lines
    metadata_cols = {
        "offset": F.col("_metadata.file_block_start"),
        "path": F.col("_metadata.file_path"),
    }
    materialized = materialize(lines.withColumns(metadata_cols), "lines")
    split_keys = ["file_name", "offset"]
    split_stats = materialized.groupBy(*split_keys, "path").agg(
        F.min("line_id").alias("first"), F.count("*").alias("lines")
    )
    lines_before = F.sum("lines").over(Window.orderBy(split_keys)) - F.col("lines")
    id_shifts = materialize(
        split_stats.withColumn("shift", lines_before - F.col("first")), "line-shifts"
    )
    if (
        duplicate := id_shifts.groupBy(split_keys)
        .count()
        .filter(F.col("count") > 1)
        .first()
    ):
        raise InvalidInputError(
            f"{path} holds several files of the same name: {duplicate.file_name}"
        )
    return materialized.join(id_shifts, split_keys).select(
        (F.col("line_id") + F.col("shift")).alias("line_id"), "file_name", "line"
    )


def write_files(lines: DataFrame, output_dir: str) -> None:
    """Overwrite a directory with text files, using one ``file_name=NAME`` partition per file.

    A large file is written as multiple part files. Concatenating them in name order restores the
    original line order.
    """
    sorted_lines = lines.orderBy("file_name", "line_id").select("file_name", "line")
    overwrite_writer(sorted_lines, output_dir).partitionBy("file_name").text(output_dir)
