"""Attribute impressions to users by joining on ``display_id``.

Neither log has a unique key. Duplicate rows are each counted, and a display with two users is
attributed to both. Use ``audit_logs`` to measure how often this occurs in a batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions import hyperloglog
from cohortwise.functions.numbers import sum_or_zero
from cohortwise.operators.joins import skew_aware_join, split_by_hot_keys
from cohortwise.operators.sizing import repartition_by_row_count


def filter_clicked(clicks: DataFrame) -> DataFrame:
    """Return the clicked impressions. Only ``clicked == 1`` counts as a click."""
    return clicks.filter(F.col("clicked") == 1)


def join_impressions_to_users(displays: DataFrame, clicks: DataFrame) -> DataFrame:
    """Join impressions to users on ``display_id``, dropping those with no matching display."""
    impressions = clicks.select("display_id", "ad_id", "clicked")
    joined = skew_aware_join(
        impressions, displays.select("display_id", "uuid"), "display_id"
    )
    return joined.select("display_id", "uuid", "ad_id", "clicked")


def attribute_clicks(displays: DataFrame, clicks: DataFrame) -> DataFrame:
    """Attribute each click to the user who made it."""
    return join_impressions_to_users(displays, filter_clicked(clicks)).select(
        "display_id", "ad_id", "uuid"
    )


def estimate_reach(displays: DataFrame, clicks: DataFrame) -> DataFrame:
    """Compute exact impressions, approximate reach and frequency per ad, for non-null users.

    Each populated HyperLogLog register is stored as a row, so small audiences need few rows and
    large ones are capped at the register count. Unlike sketch objects, rows are aggregated in
    Spark-managed memory that can spill, and a hot ad's registers are distributed across all tasks.
    """
    viewers = displays.filter(F.col("uuid").isNotNull()).select(
        "display_id", F.xxhash64("uuid").alias("viewer")
    )
    ad_impressions = clicks.filter(F.col("ad_id").isNotNull()).select(
        "display_id", "ad_id"
    )
    viewer_hash = F.col("viewer")
    total_impressions = F.sum("impressions")
    reach = F.least(hyperloglog.estimate(F.col("rank")), total_impressions)
    return (
        skew_aware_join(ad_impressions, viewers, "display_id")
        .groupBy("ad_id", hyperloglog.register(viewer_hash))
        .agg(
            F.count("*").alias("impressions"),
            F.max(hyperloglog.rank(viewer_hash)).alias("rank"),
        )
        .groupBy("ad_id")
        .agg(total_impressions.alias("impressions"), reach.alias("reach"))
        .withColumn("frequency", F.col("impressions") / F.col("reach"))
    )


def _aggregate_display_counts(logs: DataFrame) -> DataFrame:
    """Count rows from both logs by display and user or ad, then roll up to one row per display."""
    is_display = F.col("is_display")
    row_count = F.col("copies")
    counts = logs.groupBy("display_id", "is_display", "uuid", "ad_id").agg(
        F.count("*").alias("copies"), F.count_if("is_bad_flag").alias("bad_flags")
    )
    return counts.groupBy("display_id").agg(
        sum_or_zero(F.when(is_display, row_count)).alias("displays"),
        sum_or_zero(F.when(is_display & F.isnull("uuid"), row_count)).alias(
            "null_users"
        ),
        F.count("uuid").alias("users"),
        sum_or_zero(F.when(~is_display, row_count)).alias("impressions"),
        sum_or_zero(F.when(~is_display & F.isnull("ad_id"), row_count)).alias(
            "null_ads"
        ),
        sum_or_zero("bad_flags").alias("bad_flags"),
        F.count_if(~is_display).alias("ads"),
    )


def _count_log_rows_per_display(displays: DataFrame, clicks: DataFrame) -> DataFrame:
    """Count each log's rows per ``display_id``, including null, without a join.

    The grouping key is nearly unique, so map-side aggregation would only waste memory. Rows are
    first repartitioned into fixed-size partitions. Only hot keys are aggregated before the
    shuffle, which keeps them from overloading a single task.
    """
    is_bad_flag = F.col("clicked").isNull() | ~F.col("clicked").isin(0, 1)
    display_rows = displays.select(
        "display_id", F.lit(True).alias("is_display"), "uuid"
    )
    impression_rows = clicks.select(
        "display_id",
        F.lit(False).alias("is_display"),
        "ad_id",
        is_bad_flag.alias("is_bad_flag"),
    )
    hot_rows, other_rows = split_by_hot_keys(
        display_rows.unionByName(impression_rows, allowMissingColumns=True),
        "display_id",
    )
    return _aggregate_display_counts(
        repartition_by_row_count(other_rows, "display_id")
    ).union(_aggregate_display_counts(hot_rows))


def audit_logs(displays: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return one row counting the nulls, duplicates and orphans that cause join loss or fan-out."""
    has_id = F.col("display_id").isNotNull()
    has_display = has_id & (F.col("displays") > 0)

    def sum_where(condition: Column, count_col: str) -> Column:
        return sum_or_zero(F.when(condition, F.col(count_col)))

    return _count_log_rows_per_display(displays, clicks).agg(
        sum_or_zero("displays").alias("display_rows"),
        sum_where(~has_id, "displays").alias("null_display_ids"),
        sum_or_zero("null_users").alias("null_users"),
        F.count_if(has_id & (F.col("displays") > 1)).alias("repeated_displays"),
        F.count_if(has_id & (F.col("users") > 1)).alias("contested_displays"),
        F.count_if(has_display & (F.col("impressions") == 0)).alias("empty_displays"),
        sum_or_zero("impressions").alias("impression_rows"),
        sum_or_zero("null_ads").alias("null_ads"),
        sum_or_zero("bad_flags").alias("bad_flags"),
        sum_where(~has_display, "impressions").alias("orphan_impressions"),
        sum_or_zero(F.col("impressions") - F.col("ads")).alias("surplus_impressions"),
    )
