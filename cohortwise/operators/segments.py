"""User segment reports. Segments are grouped by ``prediction``; null is its own segment.

``summarize_segments`` aggregates users to one row per segment. The unpartitioned windows in this
module only run on that small result.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions.numbers import flag, sum_or_zero
from cohortwise.operators import ads
from cohortwise.operators.joins import skew_aware_join
from cohortwise.operators.ranking import with_row_number, get_top_n_per_group

# Precision for comparing means. Further digits depend on floating-point summation order.
MEAN_DECIMALS = 12

RADAR_AXES = {
    "avg_ads_seen": "ads_seen_norm",
    "avg_clicks": "clicks_norm",
    "avg_ctr": "ctr_norm",
    "num_users": "users_norm",
}


def attach_segments(features: DataFrame, segments: DataFrame) -> DataFrame:
    """Inner join ``prediction`` onto user features. Both inputs must have one row per user."""
    return features.join(segments.select("uuid", "prediction"), "uuid")


def summarize_segments(segmented_users: DataFrame) -> DataFrame:
    """Compute user count and mean metrics per segment; ``avg_ctr`` is the mean per-user CTR."""
    return segmented_users.groupBy("prediction").agg(
        F.count("*").alias("num_users"),
        F.avg("total_ads_seen").alias("avg_ads_seen"),
        F.avg("total_clicks").alias("avg_clicks"),
        F.avg("click_through_rate").alias("avg_ctr"),
    )


def kpis(summary: DataFrame) -> DataFrame:
    """Aggregate the summary to one row: user count, segment count and clicks per display."""
    total_clicks, total_displays = (
        F.sum(F.col(m) * F.col("num_users")) for m in ("avg_clicks", "avg_ads_seen")
    )
    return summary.agg(
        sum_or_zero("num_users").alias("total_users"),
        F.count("*").alias("num_segments"),
        F.try_divide(total_clicks, total_displays).alias("global_ctr"),
    )


def count_active_users(displays: DataFrame, segments: DataFrame) -> DataFrame:
    """Count users per segment who appear in the display log, as ``(prediction, num_users)``."""
    active_user_ids = displays.select("uuid").distinct()
    active_users = segments.join(active_user_ids, "uuid", "left_semi")
    return active_users.groupBy("prediction").agg(F.count("*").alias("num_users"))


def user_share(summary: DataFrame) -> DataFrame:
    """Compute each segment's share of all users."""
    share = F.col("num_users") / F.sum("num_users").over(Window.partitionBy())
    return summary.select("prediction", "num_users", share.alias("user_share"))


def min_max_scale(
    summary: DataFrame, column_mapping: Mapping[str, str] = RADAR_AXES
) -> DataFrame:
    """Scale each metric to [0, 1] across segments, or to null if all its values are equal."""

    def scale(metric: str) -> Column:
        min_value = F.min(metric).over(Window.partitionBy())
        value_range = F.max(metric).over(Window.partitionBy()) - min_value
        return F.when(
            F.round(value_range, MEAN_DECIMALS) > 0,
            (F.col(metric) - min_value) / value_range,
        )

    return summary.select(
        "prediction",
        *[scale(name).alias(alias) for name, alias in column_mapping.items()]
    )


def unpivot_metrics(summary: DataFrame) -> DataFrame:
    """Unpivot mean displays and mean clicks into ``(prediction, metric, metric_value)`` rows."""
    return summary.unpivot(
        "prediction", ["avg_ads_seen", "avg_clicks"], "metric", "metric_value"
    )


def _ctr_ranking_order() -> list[Column]:
    return [F.round("avg_ctr", MEAN_DECIMALS).desc(), F.asc_nulls_last("prediction")]


def rank_by_ctr(summary: DataFrame) -> DataFrame:
    """Rank segments by descending mean CTR and flag the best and worst."""
    rates = summary.select("prediction", "avg_ctr", "avg_ads_seen")
    return with_row_number(rates, _ctr_ranking_order()).select(
        "*",
        (F.col("place") == 1).alias("is_best"),
        (F.col("place") == F.count("*").over(Window.partitionBy())).alias("is_worst"),
    )


def best_audience(segmented_users: DataFrame) -> DataFrame:
    """Return users in the non-null segment with the highest mean CTR. Scans the input twice."""
    summary = summarize_segments(
        segmented_users.filter(F.col("prediction").isNotNull())
    )
    top_segment = summary.orderBy(*_ctr_ranking_order()).select("prediction").limit(1)
    return segmented_users.filter(F.col("prediction") == top_segment.scalar())


def display_segments(displays: DataFrame, segments: DataFrame) -> DataFrame:
    """Count display rows per display and segment, as ``(display_id, prediction, copies)``."""
    display_users = displays.filter(F.col("display_id").isNotNull()).select(
        "display_id", "uuid"
    )
    labelled_users = segments.filter(F.col("prediction").isNotNull())
    return (
        skew_aware_join(display_users, labelled_users, "uuid")
        .groupBy("display_id", "prediction")
        .agg(F.count("*").alias("copies"))
    )


def aggregate_by_segment(
    counts: DataFrame, segment_weights: DataFrame, *group_cols: str
) -> DataFrame:
    """Roll up views and clicks from ``(display_id, group_cols)`` to ``(group_cols, prediction)``.

    ``segment_weights`` is the output of ``display_segments``.
    """
    weighted_cols = {
        name: F.col(name) * F.col("copies") for name in ("total_views", "total_clicks")
    }
    weighted_counts = skew_aware_join(
        counts, segment_weights, "display_id"
    ).withColumns(weighted_cols)
    return weighted_counts.groupBy(*group_cols, "prediction").agg(
        *ads.rollup_aggregates()
    )


def get_top_ads_per_segment(
    displays: DataFrame,
    clicks: DataFrame,
    segments: DataFrame,
    n: int = 10,
    min_views: int = ads.MIN_VIEWS,
) -> DataFrame:
    """Return each segment's ``n`` most-clicked ads with at least ``min_views`` in that segment."""
    # Ads rarely repeat within a display, so aggregating before the join would only add a shuffle.
    impressions = clicks.filter(F.col("ad_id").isNotNull()).select(
        "display_id",
        "ad_id",
        flag(F.col("clicked").isNotNull()).alias("total_views"),
        F.col("clicked").alias("total_clicks"),
    )
    totals = aggregate_by_segment(
        impressions, display_segments(displays, segments), "ad_id"
    )
    stats = ads.filter_by_min_views(totals, min_views).withColumn("ctr", ads.ctr())
    return get_top_n_per_group(stats, "prediction", ads.ad_ranking_order(), n)


def _join_old_and_new_segments(
    stored: DataFrame, scored: DataFrame, how: str
) -> DataFrame:
    old_segments = stored.select(
        "uuid",
        F.col("prediction").alias("old_prediction"),
        F.lit(True).alias("is_stored"),
    )
    return old_segments.join(
        scored.select("uuid", F.col("prediction").alias("new_prediction")), "uuid", how
    )


def compute_segment_migration(stored: DataFrame, scored: DataFrame) -> DataFrame:
    """Count users per old-to-new segment transition, with their share of the old segment."""
    transitions = (
        _join_old_and_new_segments(stored, scored, "inner")
        .groupBy("old_prediction", "new_prediction")
        .agg(F.count("*").alias("num_users"))
    )
    old_segment_size = F.sum("num_users").over(Window.partitionBy("old_prediction"))
    return transitions.withColumn("share_of_old", F.col("num_users") / old_segment_size)


def merge_segments(stored: DataFrame, scored: DataFrame) -> DataFrame:
    """Return the segment table with scored users upserted by ``uuid``, plus a ``merge_action``.

    Scored rows with a null ``uuid`` have no merge key and are dropped. Stored users who were not
    scored keep their segment.
    """
    old_prediction = F.col("old_prediction")
    new_prediction = F.col("new_prediction")
    merge_action = (
        F.when(F.col("is_stored").isNull(), "inserted")
        .when(new_prediction.isNull(), "kept")
        .when(old_prediction == new_prediction, "unchanged")
        .otherwise("updated")
    )
    return _join_old_and_new_segments(
        stored, scored.filter(F.col("uuid").isNotNull()), "full"
    ).select(
        "uuid",
        F.coalesce(new_prediction, old_prediction).alias("prediction"),
        merge_action.alias("merge_action"),
    )
