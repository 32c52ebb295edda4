"""Per-user engagement features: ads seen, clicks and click-through rate.

Two definitions share the same column names. One counts displays (blocks of ads), the other
impressions (single ads). Both pre-aggregate the impression log to one row per display, so
duplicate rows are reflected in the counts without a many-to-many join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.numbers import sum_or_zero
from cohortwise.operators.attribution import filter_clicked
from cohortwise.operators.joins import skew_aware_join

USER_FEATURES = ("total_ads_seen", "total_clicks", "click_through_rate")
USER_FEATURES_SCHEMA = (
    "uuid string, total_ads_seen bigint, total_clicks bigint, click_through_rate double"
)

# Added to the impression count to avoid division by zero for users whose ad IDs are all null.
RATE_SMOOTHING = 1e-6


def count_clicks_per_display(clicks: DataFrame) -> DataFrame:
    """Return ``(display_id, clicks)`` for displays with at least one click."""
    valid_clicks = filter_clicked(clicks).filter(F.col("display_id").isNotNull())
    return valid_clicks.groupBy("display_id").agg(F.count("*").alias("clicks"))


def with_clicks_per_display(totals: DataFrame) -> DataFrame:
    """Add clicks per display, which can exceed 1 if a user clicks several ads in one display."""
    return totals.withColumn(
        "click_through_rate", F.try_divide("total_clicks", "total_ads_seen")
    )


def features_by_display(displays: DataFrame, clicks: DataFrame) -> DataFrame:
    """Compute displays, clicks and clicks per display for each user in the display log.

    Users with no clicks are kept with a count of 0. Displays without a user are grouped into one
    row with a null ``uuid``, and no clicks are attributed to it.
    """
    display_users = displays.select("display_id", "uuid")
    displays_with_clicks = skew_aware_join(
        display_users, count_clicks_per_display(clicks), "display_id", "left"
    )
    totals = displays_with_clicks.groupBy("uuid").agg(
        F.count("*").alias("total_ads_seen"),
        sum_or_zero(F.when(F.col("uuid").isNotNull(), F.col("clicks"))).alias(
            "total_clicks"
        ),
    )
    return with_clicks_per_display(totals)


def features_by_impression(displays: DataFrame, clicks: DataFrame) -> DataFrame:
    """Compute impressions, clicks and clicks per impression for each user with an impression.

    If all of a user's ``clicked`` flags are null, the click count and rate are null (unknown).
    """
    per_display = clicks.groupBy("display_id").agg(
        F.count("ad_id").alias("ads"), F.sum("clicked").alias("clicks")
    )
    totals = (
        skew_aware_join(
            displays.select("display_id", "uuid"), per_display, "display_id"
        )
        .groupBy("uuid")
        .agg(
            F.sum("ads").alias("total_ads_seen"), F.sum("clicks").alias("total_clicks")
        )
    )
    rate = F.col("total_clicks") / (F.col("total_ads_seen") + RATE_SMOOTHING)
    return totals.withColumn("click_through_rate", rate)


def filter_known_clicks(features: DataFrame) -> DataFrame:
    """Keep users with a non-null click count, which clustering requires."""
    return features.filter(F.col("total_clicks").isNotNull())


def with_feature_vector(features: DataFrame) -> DataFrame:
    """Add a ``features`` column with the ``USER_FEATURES`` values, in order, as a double array."""
    return features.withColumn(
        "features", F.array(*USER_FEATURES).cast("array<double>")
    )
