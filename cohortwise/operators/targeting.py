"""Backtest whether targeting ads by user segment would have produced more clicks.

Ads are scored by historical CTR, with the latest day held out for testing. Each policy selects
one ad per test-day display and is credited with that ad's observed views and clicks there.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.times import since_utc_day, utc_date
from cohortwise.operators import ads
from cohortwise.operators.joins import skew_aware_join
from cohortwise.operators.segments import display_segments, aggregate_by_segment
from cohortwise.operators.sizing import materialize_for_join
from cohortwise.storage import materialize


def _compute_ad_rates(history: DataFrame, min_views: int) -> DataFrame:
    """Compute each ad's ``overall`` CTR and a map of CTR by segment; null below ``min_views``."""
    rate = F.when(F.col("total_views") >= min_views, ads.ctr())
    rates_by_segment = F.map_from_entries(F.collect_list(F.struct("prediction", rate)))
    totals = history.groupBy("ad_id").agg(
        *ads.rollup_aggregates(), rates_by_segment.alias("by_segment")
    )
    return totals.select("ad_id", rate.alias("overall"), "by_segment")


def _best_ad_aggregate(rate: Column) -> Column:
    """Aggregate to the top ad by ``rate`` and its totals. Nulls sort last; ad ID breaks ties."""
    return F.min(F.struct(rate.isNull(), -rate, "ad_id", "total_views", "total_clicks"))


def backtest(
    displays: DataFrame,
    clicks: DataFrame,
    segments: DataFrame,
    min_views: int = ads.MIN_VIEWS,
) -> DataFrame:
    """Compute displays, views, clicks and CTR of the selected ads per segment and ``policy``.

    The ``overall`` policy scores an ad on its full history. The ``segment`` policy uses its history
    in the user's segment, falling back to ``overall`` below ``min_views``. ``baseline_ctr`` is the
    test-day CTR of all ads shown to the segment.
    """
    test_day = clicks.agg(utc_date(F.max("arrived_at"))).first()[0] or date.max
    # Aggregate history per ad and the test day per display and ad in a single pass.
    impressions = clicks.dropna(subset=["ad_id", "clicked"]).select(
        "display_id",
        "ad_id",
        F.when(since_utc_day(F.col("arrived_at"), test_day), F.col("display_id")).alias(
            "tested"
        ),
        F.lit(1).alias("total_views"),
        F.col("clicked").alias("total_clicks"),
    )
    counts = aggregate_by_segment(
        impressions, display_segments(displays, segments), "tested", "ad_id"
    )
    counts = materialize(counts, "backtest")
    ad_rates = materialize_for_join(
        _compute_ad_rates(counts.filter(F.isnull("tested")), min_views), "ad-ratings"
    )
    candidates = skew_aware_join(
        counts.dropna(subset="tested"), ad_rates, "ad_id", "left"
    )

    segment_rate = F.coalesce(F.try_element_at("by_segment", "prediction"), "overall")
    policies = {"overall": F.col("overall"), "segment": segment_rate}
    best_ad_by_policy = F.map_from_arrays(
        F.lit(list(policies)), F.array(*map(_best_ad_aggregate, policies.values()))
    )
    per_display = candidates.groupBy("tested", "prediction").agg(
        best_ad_by_policy.alias("picks"), *ads.rollup_aggregates()
    )
    outcomes = per_display.select("*", F.explode("picks").alias("policy", "pick"))
    totals = outcomes.groupBy("prediction", "policy").agg(
        F.count("*").alias("num_displays"),
        *[
            F.sum(f"pick.{name}").alias(name)
            for name in ("total_views", "total_clicks")
        ],
        (F.sum("total_clicks") / F.sum("total_views")).alias("baseline_ctr"),
    )
    return totals.select(*totals.columns[:-1], ads.ctr().alias("ctr"), "baseline_ctr")
