"""Per-group row indexes from a range-partitioned sort match those from a window function."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortwise.llm import places
from cohortwise.session import scoped_settings
from cohortwise.storage import materialize

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("size", [0, 3_000])
def test_group_row_index_matches_window_row_number(spark, size):
    group_key = F.when(F.col("id") % 3 > 0, F.col("id") % 7)
    sort_key = F.when(F.col("id") % 5 > 0, F.col("id") % 11)
    df = spark.range(size).select(group_key.alias("piece"), sort_key.alias("serial"))
    order_by = [F.asc_nulls_last("serial")]
    with scoped_settings(spark, NO_COALESCE_SETTINGS):
        actual_df = places.with_group_row_index(df, F.col("piece"), order_by, "place")
    row_number = F.row_number().over(Window.partitionBy("piece").orderBy(*order_by))
    expected_df = df.withColumn("place", row_number - 1)
    assert actual_df.columns == expected_df.columns
    assert (
        actual_df.sort("piece", "place").collect()
        == expected_df.sort("piece", "place").collect()
    )


def test_identical_rows_are_split_across_partitions(spark, monkeypatch):
    materialized = {}

    def materialize_spy(df, purpose):
        return materialized.setdefault(purpose, materialize(df, purpose))

    monkeypatch.setattr(places, "materialize", materialize_spy)
    df = spark.range(8_000).select(F.lit("same").alias("text"))
    with scoped_settings(spark, NO_COALESCE_SETTINGS):
        indexed_df = places.with_group_row_index(df, F.col("text"), [], "place")
    assert sorted(row.place for row in indexed_df.collect()) == list(range(8_000))
    assert (
        max(
            size
            for _, size in materialized["sorted"].groupBy("piece").count().collect()
        )
        < 2_000
    )
