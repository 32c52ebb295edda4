"""Row numbering for groups too large for a window partition, using only Spark built-ins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.batches import unique_column_name
from cohortwise.storage import materialize


def with_group_row_index(
    rows: DataFrame, group_key: Column, order: Sequence[Column], output_col: str
) -> DataFrame:
    """Add or replace ``output_col`` with each row's zero-based index in its group, by ``order``.

    Rows are range-partitioned and sorted, and indices are offset by the group's row count in
    earlier partitions. Tied rows get consecutive indices in arbitrary order and can span
    partitions. Null keys form their own group. Both sets of generated ids are materialised before
    use, so task retries cannot produce duplicate indices.
    """
    id_col, partition_col, offset_col = (
        unique_column_name(rows, name) for name in ("serial", "piece", "start")
    )
    rows_with_id = materialize(
        rows.withColumn(id_col, F.monotonically_increasing_id()), "unsorted"
    )
    sort_keys = group_key, *order, id_col
    sorted_rows = rows_with_id.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    id_exprs = {
        partition_col: F.spark_partition_id(),
        id_col: F.monotonically_increasing_id(),
    }
    sorted_rows = materialize(sorted_rows.withColumns(id_exprs), "sorted")

    partition_stats = sorted_rows.groupBy(
        group_key.alias("group"), F.col(partition_col).alias("piece")
    ).agg(F.count("*").alias("size"), F.min(id_col).alias("first"))
    n_preceding = F.sum("size").over(
        Window.partitionBy("group").orderBy("piece")
    ) - F.col("size")
    offsets = partition_stats.select(
        "group", "piece", (n_preceding - F.col("first")).alias("shift")
    )
    offsets = materialize(
        offsets.select(F.struct("*").alias(offset_col)), "range-starts"
    )

    offset = F.col(offset_col)
    joined = sorted_rows.join(
        offsets,
        group_key.eqNullSafe(offset["group"])
        & (F.col(partition_col) == offset["piece"]),
    )
    return joined.withColumn(output_col, F.col(id_col) + offset["shift"]).drop(
        id_col, partition_col, offset_col
    )
