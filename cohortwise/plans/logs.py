"""Attribution and audit queries over the display and impression logs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators import attribution
from cohortwise.operators.ranking import preview
from cohortwise.sources.tables import read_ad_logs, read_table

log = logging.getLogger(__name__)


def preview_displays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the display table's schema and return its first five rows by arrival time."""
    displays = read_table(spark, data_dir, "ad_displays")
    log.info(
        "ad_displays has the columns %s", ", ".join(map(" ".join, displays.dtypes))
    )
    return preview(displays, ["arrived_at", "display_id", "uuid", "event_at"])


def attribute_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each click to the user who made it."""
    return attribution.attribute_clicks(*read_ad_logs(spark, data_dir))


def user_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each impression, clicked or not, to the user who saw it."""
    return attribution.join_impressions_to_users(*read_ad_logs(spark, data_dir))


def ad_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, duplicates and orphans that silently drop or fan out rows in a log join."""
    return attribution.audit_logs(*read_ad_logs(spark, data_dir))


def ad_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ad's reach (distinct users) and frequency (impressions per user)."""
    return attribution.estimate_reach(*read_ad_logs(spark, data_dir))
