"""Reports on the stored user segments, computed from the current ad logs."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.jobs import segments as segment_jobs
from cohortwise.jobs.users import FEATURES, SUMMARY
from cohortwise.operators import segments, targeting
from cohortwise.operators.users import features_by_display
from cohortwise.sources.files import read_export, write_csv, write_parquet
from cohortwise.sources.tables import read_ad_logs, read_table, table_path
from cohortwise.storage import join_path, materialize, unique_folder_path


def _read_prior_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prior_segments")


def attach_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segmented user's displays, clicks, click-through rate and segment."""
    features = features_by_display(*read_ad_logs(spark, data_dir))
    return segments.attach_segments(features, _read_prior_segments(spark, data_dir))


def _summarize_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.summarize_segments(attach_segments(spark, data_dir))


def segment_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write current user features, export each segment's size and means, and return the export."""
    output = output or unique_folder_path(spark, "segment-summary")
    features_path = join_path(output, FEATURES)
    summary_path = join_path(output, SUMMARY)
    write_parquet(features_by_display(*read_ad_logs(spark, data_dir)), features_path)
    segments_path = table_path(data_dir, "prior_segments")
    segment_jobs.export_segment_summary(
        spark, features_path, segments_path, summary_path
    )
    return read_export(spark, summary_path, segment_jobs.SUMMARY_SCHEMA)


def segment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count, segment count and overall clicks per display."""
    return segments.kpis(_summarize_segments(spark, data_dir))


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's share of the segmented users with at least one display."""
    displays = read_table(spark, data_dir, "ad_displays")
    return segments.user_share(
        segments.count_active_users(displays, _read_prior_segments(spark, data_dir))
    )


def segment_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each segment's size and means to [0, 1] to compare segment profiles."""
    return segments.min_max_scale(_summarize_segments(spark, data_dir))


def segment_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each segment's mean displays and mean clicks into one row per metric."""
    return segments.unpivot_metrics(_summarize_segments(spark, data_dir))


def segment_ctr_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank segments by mean click-through rate and flag the best and worst."""
    return segments.rank_by_ctr(_summarize_segments(spark, data_dir))


def top_ads_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-clicked ads per segment for campaign targeting."""
    return segments.get_top_ads_per_segment(
        *read_ad_logs(spark, data_dir), _read_prior_segments(spark, data_dir)
    )


def segment_targeting_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether targeting ads by segment would have increased clicks on the latest day."""
    return targeting.backtest(
        *read_ad_logs(spark, data_dir), _read_prior_segments(spark, data_dir)
    )


def best_segment_audience(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the users in the highest-CTR segment as CSV and return them."""
    users = materialize(attach_segments(spark, data_dir), "segmented-users")
    audience = segments.best_audience(users)
    write_csv(audience, output or unique_folder_path(spark, "audience"))
    return audience
