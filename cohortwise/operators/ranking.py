"""Top-N ranking without sorting a large table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]


def with_row_number(
    summary_df: DataFrame, order_by: SortOrder, rank_col: str = "place"
) -> DataFrame:
    """Prepend a 1-based row number column to a small DataFrame, such as a per-cluster summary."""
    return summary_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def get_top_n(
    df: DataFrame, order_by: SortOrder, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows with row numbers. Each task emits only its local top ``n``."""
    return with_row_number(df.orderBy(*order_by).limit(n), order_by, rank_col)


def get_top_n_per_group(
    df: DataFrame, group_col: str, order_by: SortOrder, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows per group with row numbers.

    Spark also applies the ``row_number`` filter before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default), so even a heavily
    skewed group shuffles at most ``n`` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    other_cols = [column for column in df.columns if column != group_col]
    return df.select(group_col, row_number.alias(rank_col), *other_cols).filter(
        F.col(rank_col) <= n
    )


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in ascending order with nulls last, numbered in ``row_no``."""
    return get_top_n(df, [F.asc_nulls_last(name) for name in order_by], n, "row_no")
