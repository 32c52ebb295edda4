"""CSV, JSON Lines and Parquet I/O. Writers overwrite their output directory and run in parallel."""

from collections.abc import Sequence

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.types import StringType, StructField, StructType

from cohortwise.errors import InvalidInputError
from cohortwise.session import scoped_settings
from cohortwise.storage import (
    join_path,
    exists,
    input_paths,
    require_no_input_overlap,
    require_input,
    require_replaceable,
)

# Escape quotes by doubling them, as spreadsheets and pandas expect, and preserve whitespace.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With a null sentinel that never occurs in the data (a Unicode noncharacter), an empty field still
# reads as null but "" reads as the empty string.
_UNUSED_NULL_MARKER = chr(0xFFFF)


def overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that fully overwrites ``path``, refusing to delete inputs or unrelated files."""
    require_no_input_overlap(df.sparkSession, path, input_paths(df))
    require_replaceable(df.sparkSession, path)
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def _csv_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return spark.read.options(**_CSV_DIALECT, multiLine=multiline, enforceSchema=False)


def read_csv_header(
    spark: SparkSession, path: str, description: str = "CSV input"
) -> list[str]:
    """Return the column names from the first file's header row."""
    require_input(spark, path, description)
    return _csv_reader(spark, multiline=False).csv(path).columns


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    multiline: bool = False,
    description: str = "CSV input",
) -> DataFrame:
    """Read CSV files with a common header, failing on malformed values or mismatched headers.

    Columns in ``schema`` are matched by name, and others are ignored. Without a schema, all
    columns are read and their types inferred, which costs an extra pass. ``multiline`` allows
    line breaks in quoted fields, but each file is then read by a single task.
    """
    header = read_csv_header(spark, path, description)
    reader = _csv_reader(spark, multiline)
    if schema is None:
        return reader.csv(path, inferSchema=True)
    target_schema = StructType.fromDDL(schema)
    if missing := [name for name in target_schema.names if name not in header]:
        raise InvalidInputError(
            f"{description} lacks the column(s) {', '.join(missing)}: {path}"
        )
    fields = [
        target_schema[n] if n in target_schema.names else StructField(n, StringType())
        for n in header
    ]
    df = reader.csv(
        path, StructType(fields), nullValue=_UNUSED_NULL_MARKER, mode="FAILFAST"
    )
    return df.to(target_schema)


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read ``write_csv`` output. All values round-trip, except that empty strings become null."""
    require_input(spark, path, "CSV export")
    return _csv_reader(spark, multiline=True).csv(
        path, schema, lineSep="\n", mode="FAILFAST"
    )


def write_csv(df: DataFrame, path: str, order: Sequence[Column | str] = ()) -> None:
    """Write CSV part files with headers, globally sorted by ``order`` when read in filename order."""
    ordered = df.orderBy(*order) if order else df
    overwrite_writer(ordered, path).options(**_CSV_DIALECT).csv(path, lineSep="\n")


def write_summary(
    summary: DataFrame, path: str, order: Sequence[Column | str] = ()
) -> None:
    """Write a small report, such as one row per segment, as a single sorted CSV file."""
    single_partition = summary.repartition(1)
    write_csv(
        single_partition.sortWithinPartitions(*order) if order else single_partition,
        path,
    )


def read_json_lines(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    description: str = "JSON input",
) -> DataFrame:
    """Read JSON Lines files, ignoring fields not in ``schema``. Infer the schema if omitted."""
    require_input(spark, path, description)
    return spark.read.json(path, schema)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, including null fields."""
    overwrite_writer(df, path).json(path, ignoreNullFields=False)


def read_parquet(
    spark: SparkSession, path: str, description: str = "Parquet table"
) -> DataFrame:
    """Read a Parquet table using its stored schema."""
    require_input(spark, path, description)
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a Parquet table."""
    overwrite_writer(df, path).parquet(path)


def materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back without triggering a schema inference job."""
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(
    df: DataFrame, path: str, partition_column: str, file_format: str
) -> None:
    """Write rows partitioned by ``partition_column``, which should have low cardinality.

    All partitions are written in one pass; separate writes would recompute or cache the input.
    """
    # Concurrent output writers avoid the sort that otherwise precedes a partitioned write.
    with scoped_settings(
        df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "8"}
    ):
        overwrite_writer(df, path).partitionBy(partition_column).save(path, file_format)


def partition_paths(
    spark: SparkSession, path: str, partition_column: str, value: str
) -> list[str]:
    """Return a list with the ``write_partitioned`` directory for ``value``, or [] if none exists."""
    partition_dir = join_path(path, f"{partition_column}={value}")
    return [partition_dir] if exists(spark, partition_dir) else []
