"""Size-based broadcast and partitioning helpers."""

import math

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from cohortwise.storage import materialize, shared_root

# A single task processes a table up to this size quickly, regardless of its keys or text content.
ONE_TASK_BYTES = 2 * 1024 * 1024

# A task can aggregate this many rows in a few hundred MB, even if every grouping key is unique.
ROWS_PER_TASK = 500_000

# Lower bound on the task limit, since an autoscaling cluster reports few cores at startup.
MIN_SKETCH_TASKS = 1_024


def _settings(df: DataFrame) -> JavaObject:
    return df.sparkSession._jsparkSession.sessionState().conf()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark also uses to choose broadcast joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def will_broadcast(df: DataFrame) -> bool:
    """Whether a table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= _settings(df).autoBroadcastJoinThreshold()


def materialize_for_join(summary: DataFrame, label: str) -> DataFrame:
    """Materialize an aggregate of a large table so a join can broadcast it if it is small enough.

    The optimizer estimates an aggregate at roughly its input size, and would shuffle the large
    table before the actual size is known. Shared storage is required regardless of size, so a job
    that works on a small table does not start failing as the table grows.
    """
    shared_root(summary.sparkSession)
    return summary if will_broadcast(summary) else materialize(summary, label)


def repartition_small_table(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work, such as parsing.

    Each Parquet row group is read by one task, so a table with few row groups leaves most cores
    idle. Tables that already have enough input splits are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    max_size_bytes = num_cores * _settings(df).filesMaxPartitionBytes() // 4
    if ONE_TASK_BYTES < estimate_size_bytes(df) < max_size_bytes:
        return df.repartition(num_cores, unique_key)
    return df


def repartition_by_row_count(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` into partitions of about ``ROWS_PER_TASK``, at least one per core.

    Spark sizes tasks by compressed bytes, a poor estimate of memory usage for narrow rows.
    This triggers a count, so pass a materialized table rather than an expensive plan.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(num_cores, math.ceil(df.count() / ROWS_PER_TASK)), key)


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Cap the partition count before a sketch aggregation, without a shuffle.

    A single task merges all partial sketches, so their number must not grow with the table.
    """
    return df.coalesce(
        max(MIN_SKETCH_TASKS, 2 * df.sparkSession.sparkContext.defaultParallelism)
    )
