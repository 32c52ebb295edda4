"""DataFrame helpers for schema handling, creation, collection and caching."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortwise.errors import InvalidInputError


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise ``InvalidInputError`` listing any required columns that are missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InvalidInputError(
            f"{description} lacks the column(s) {', '.join(missing)}"
        )


def select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that do not exist."""
    return df.select([name for name in columns if name in df.columns])


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    columns = [
        (F.col(field.name) if field.name in df.columns else F.lit(None)).cast(
            field.dataType
        )
        for field in StructType.fromDDL(schema)
    ]
    return df.select(columns).toDF(*StructType.fromDDL(schema).names)


def get_observed_counts(observation: Observation) -> Counter:
    """Return a completed action's observed counts, all 0 if Spark skipped the step as empty."""
    return Counter(observation.get if observation._jo.getRow().length() else {})


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise InvalidInputError(f"expected at most {limit} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
