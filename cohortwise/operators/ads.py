"""Ad performance metrics and reports: views, clicks and click-through rate (CTR) per ad.

``ad_stats`` is the only step that scans the impression log. Partial aggregation before its single
shuffle prevents skew from high-volume ads. The reports operate on one row per ad.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions.numbers import sum_or_zero, integer_divide
from cohortwise.operators.ranking import get_top_n

MIN_VIEWS = 10
TOTALS_SCHEMA = "total_views bigint, total_clicks bigint, ctr double"
AD_STATS_SCHEMA = f"ad_id bigint, {TOTALS_SCHEMA}"

_BUCKETS_PER_CHUNK = 100_000


def impression_aggregates() -> list[Column]:
    """Return view and click aggregates for impressions; a view has a non-null ``clicked``."""
    return [
        F.count("clicked").alias("total_views"),
        sum_or_zero("clicked").alias("total_clicks"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return aggregates that sum pre-aggregated ``total_views`` and ``total_clicks``."""
    return [sum_or_zero(name).alias(name) for name in ("total_views", "total_clicks")]


def ctr(percent: bool = False) -> Column:
    """Return clicks per view as a fraction or percentage, or null if there are no views."""
    rate = F.try_divide("total_clicks", "total_views")
    return rate * 100 if percent else rate


def with_ctr_percent(totals: DataFrame) -> DataFrame:
    """Add ``ctr`` as a percentage, the format used in stored reports."""
    return totals.withColumn("ctr", ctr(percent=True))


def ad_ranking_order() -> list[Column]:
    """Return the ad ranking sort order: clicks descending, then ``ad_id`` ascending."""
    return [F.desc("total_clicks"), F.asc("ad_id")]


def aggregate_ad_totals(impressions: DataFrame) -> DataFrame:
    """Count ``rows``, views and clicks per ``ad_id``, including the null group."""
    return impressions.groupBy("ad_id").agg(
        F.count("*").alias("rows"), *impression_aggregates()
    )


def compute_ad_ctr(totals: DataFrame, percent: bool = False) -> DataFrame:
    """Compute CTR from ``aggregate_ad_totals`` output, dropping rows with a null ``ad_id``."""
    valid_ads = totals.filter(F.col("ad_id").isNotNull())
    return valid_ads.select(
        "ad_id", "total_views", "total_clicks", ctr(percent).alias("ctr")
    )


def ad_stats(impressions: DataFrame, percent: bool = False) -> DataFrame:
    """Compute views, clicks and CTR per ad from an impression table or stream."""
    return compute_ad_ctr(aggregate_ad_totals(impressions), percent)


def filter_by_min_views(stats: DataFrame, min_views: int = MIN_VIEWS) -> DataFrame:
    """Keep ads with at least ``min_views`` views, since CTR is unreliable for small samples."""
    return stats.filter(F.col("total_views") >= min_views)


def _overall_ctr() -> Column:
    return F.coalesce(ctr(percent=True), F.lit(0.0)).alias("avg_ctr")


def _mean_views() -> Column:
    return integer_divide(F.sum("total_views"), F.count("*"))


def kpis(stats: DataFrame) -> DataFrame:
    """Return one row with total views, total clicks and CTR in percent; all 0 for empty input."""
    return stats.agg(*rollup_aggregates()).select("*", _overall_ctr())


def compute_click_split(stats: DataFrame) -> DataFrame:
    """Return two rows with the count and share of ``clicked`` and ``not_clicked`` views."""
    outcomes = stats.agg(*rollup_aggregates()).select(
        "total_views",
        F.col("total_clicks").alias("clicked"),
        (F.col("total_views") - F.col("total_clicks")).alias("not_clicked"),
    )
    return outcomes.unpivot("total_views", None, "outcome", "impressions").select(
        "outcome",
        "impressions",
        F.try_divide("impressions", "total_views").alias("share"),
    )


def compute_filter_coverage(stats: DataFrame, min_views: int = MIN_VIEWS) -> DataFrame:
    """Count the ads that meet ``min_views`` and report mean views as the highest useful threshold."""
    return stats.agg(
        F.count_if(F.col("total_views") >= min_views).alias("kept_ads"),
        F.count("*").alias("all_ads"),
        _mean_views().alias("max_threshold"),
    )


def compute_ctr_histogram(stats: DataFrame, bins: int = 50) -> DataFrame:
    """Count ads per equal-width CTR bin over [0, 1], clamping other rates to the outer bins.

    Binning uses integer division, so a rate exactly on a boundary always falls in the upper bin.
    """
    unclamped_index = integer_divide(F.col("total_clicks") * bins, F.col("total_views"))
    bin_index = F.greatest(F.lit(0), F.least(F.lit(bins - 1), unclamped_index)).cast(
        "int"
    )
    counts = filter_by_min_views(stats, 1).groupBy(bin_index.alias("bin")).count()
    return counts.select(
        "bin",
        (F.col("bin") / bins).alias("ctr_from"),
        ((F.col("bin") + 1) / bins).alias("ctr_to"),
        F.col("count").alias("num_ads"),
    )


def top_ads(stats: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most-clicked ads with their rank."""
    return get_top_n(stats, ad_ranking_order(), n)


def get_highest_ctr_ad(stats: DataFrame) -> DataFrame:
    """Return the ad with the highest CTR, breaking ties by lowest ``ad_id``."""
    return stats.orderBy(F.desc("ctr"), "ad_id").limit(1)


def sweep_view_thresholds(stats: DataFrame, step: int = 10) -> DataFrame:
    """Compute ``kpis`` and retained ad counts for thresholds 0, ``step``, ... up to the mean views.

    Ads are bucketed by the highest threshold they meet, and a descending cumulative sum gives the
    metrics for every threshold. The unpartitioned window stays small: ``b`` distinct buckets
    require on the order of ``b * b * step`` impressions.
    """
    bucket = integer_divide(F.col("total_views"), step)
    buckets = stats.groupBy(bucket.alias("band")).agg(
        F.count("*").alias("kept_ads"), *rollup_aggregates()
    )

    desc_window = Window.orderBy(F.desc("band"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    mean_views = integer_divide(
        F.sum("total_views").over(full_window), F.sum("kept_ads").over(full_window)
    )
    metric_columns = ("kept_ads", "total_views", "total_clicks")
    running_totals = buckets.select(
        (F.lead("band", default=-1).over(desc_window) + 1).alias("first_band"),
        F.least("band", integer_divide(mean_views, step)).alias("last_band"),
        *[F.sum(name).over(desc_window).alias(name) for name in metric_columns],
    )
    # A bucket's totals also apply to the empty buckets directly below it, which may be numerous.
    # The single window task only emits chunks; these are exploded into thresholds in parallel.
    chunks = running_totals.filter(
        F.col("first_band") <= F.col("last_band")
    ).withColumn(
        "first_band",
        F.explode(F.sequence("first_band", "last_band", F.lit(_BUCKETS_PER_CHUNK))),
    )
    chunk_end = F.least("last_band", F.col("first_band") + _BUCKETS_PER_CHUNK - 1)
    num_partitions = stats.sparkSession.sparkContext.defaultParallelism
    buckets = chunks.repartition(num_partitions, "first_band").withColumn(
        "band", F.explode(F.sequence("first_band", chunk_end))
    )
    return buckets.select(
        (F.col("band") * step).alias("min_views"), *metric_columns, _overall_ctr()
    )


def merge_ad_stats(existing_stats: DataFrame, new_impressions: DataFrame) -> DataFrame:
    """Upsert a batch of impressions into existing per-ad totals and recompute CTR in percent.

    ``merge_action`` records whether each ad was ``inserted``, ``updated`` or ``kept`` unchanged.
    """
    columns = ("ad_id", "total_views", "total_clicks")
    existing = existing_stats.select(*columns, F.lit(False).alias("is_new"))
    incoming = ad_stats(new_impressions).select(*columns, F.lit(True).alias("is_new"))
    action = F.when(F.every("is_new"), "inserted").when(F.some("is_new"), "updated")
    merged = (
        existing.unionByName(incoming)
        .groupBy("ad_id")
        .agg(*rollup_aggregates(), action.otherwise("kept").alias("merge_action"))
    )
    return merged.select(*columns, ctr(percent=True).alias("ctr"), "merge_action")
