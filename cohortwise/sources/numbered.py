"""Tables with numbered partitions, such as ``batch=7``, each produced by a single write.

Rewriting a number overwrites its partition, and readers skip uncommitted partitions.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.storage import join_path, finished_at, list_names


def numbered_path(table_path: str, partition_col: str, number: int) -> str:
    """Return the path of a numbered partition."""
    return join_path(table_path, f"{partition_col}={number}")


def list_committed_numbers(
    spark: SparkSession, table_path: str, partition_col: str
) -> list[int]:
    """List the committed partition numbers in order. Only the last write can be in progress."""
    name_parts = (name.partition("=") for name in list_names(spark, table_path))
    numbers = sorted(
        int(number) for name, _, number in name_parts if name == partition_col
    )
    if numbers and not finished_at(
        spark, numbered_path(table_path, partition_col, numbers[-1])
    ):
        numbers.pop()
    return numbers


def read_numbered(
    spark: SparkSession, table_path: str, partition_col: str, schema: str
) -> DataFrame:
    """Read all committed Parquet partitions, with the partition number in ``partition_col``."""
    paths = [
        numbered_path(table_path, partition_col, n)
        for n in list_committed_numbers(spark, table_path, partition_col)
    ]
    return (
        spark.read.schema(f"{schema}, {partition_col} int")
        .option("basePath", table_path)
        .parquet(*paths)
    )
