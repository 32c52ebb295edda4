"""Streaming jobs for the ad logs: per-ad totals, hourly CTR, deduplication and click attribution.

Rows are classified as on time from their event and arrival timestamps, before any watermark is
applied. Watermarks only evict state, so results do not depend on batch boundaries. Deduplication
and attribution expect files in ``arrived_at`` order, within the configured slack. They fail with a
``LateFileError`` if a file arrives too late for some of its rows to be processed.
"""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.errors import InvalidInputError
from cohortwise.functions.times import follows_within, utc_hour
from cohortwise.operators import ads
from cohortwise.operators.attribution import filter_clicked
from cohortwise.sources.files import materialize_parquet
from cohortwise.sources.numbered import numbered_path, read_numbered
from cohortwise.sources.versioned import VersionedTable
from cohortwise.storage import OwnedFolders, join_path, exists, touch
from cohortwise.streaming.runner import (
    CHECKPOINTS,
    DEFAULT_TRIGGER,
    TriggerConfig,
    StreamJob,
)
from cohortwise.streaming.sinks import BATCH, append_batches_to, upsert_into

ALLOWED_DELAY = timedelta(hours=2)
ATTRIBUTION_WINDOW = timedelta(hours=1)
SLACK_MINUTES = 15
DISPLAY_SALTS = 4

# Spark's initial watermark is the Unix epoch, and rows at or before it are dropped.
_MIN_WATERMARK_TIME = datetime(1970, 1, 1, 1, tzinfo=UTC)
# Tumbling window size. Attribution treats a row as late once the watermark passes its window's end.
_SLOT = timedelta(minutes=1)

AD_STATS = "ad_stats"
HOURLY_CTR = "hourly_ctr"
PROCESSED = "processed"
ATTRIBUTED = "attributed_clicks"
WAITING = "waiting"
NOT_ON_TIME = "not_on_time"

PROCESSED_SCHEMA = "display_id bigint, ad_id bigint, clicked int, event_at timestamp"
ATTRIBUTED_SCHEMA = "display_id bigint, ad_id bigint, uuid string, shown_at timestamp, clicked_at timestamp"


def is_on_time() -> Column:
    """Return a predicate for rows that arrived between their event time and ``ALLOWED_DELAY`` later."""
    return follows_within(F.col("arrived_at"), F.col("event_at"), ALLOWED_DELAY)


def _watermark_time() -> Column:
    return F.greatest("event_at", F.lit(_MIN_WATERMARK_TIME))


def _filter_on_time(
    events: DataFrame, watermark_col: str, slack_minutes: int
) -> DataFrame:
    """Keep on-time rows, watermarked on a copy of ``event_at`` clamped to ``_MIN_WATERMARK_TIME``."""
    delay_seconds = int(
        (ALLOWED_DELAY + timedelta(minutes=slack_minutes)).total_seconds()
    )
    on_time_df = events.filter(is_on_time()).drop("arrived_at")
    clamped_df = on_time_df.withColumn(watermark_col, _watermark_time())
    return clamped_df.withWatermark(watermark_col, f"{delay_seconds + 1} seconds")


def deduplicate_impressions(
    clicks: DataFrame, slack_minutes: int = SLACK_MINUTES
) -> DataFrame:
    """Deduplicate on-time impressions within and across batches. Requires update output mode.

    A redelivered row can differ from the original only in ``arrived_at``. ``dropDuplicates`` would
    shuffle every copy, so a producer resending one row would overload a single task; an aggregation
    combines copies map-side. An impression is new if it has appeared only in the current batch.
    """
    timestamped_df = _filter_on_time(clicks, "mark", slack_minutes).withColumn(
        "batch", F.current_timestamp()
    )
    dedup_keys = "display_id", "ad_id", "clicked", "event_at"
    is_new = F.min("batch") == F.max("batch")
    flagged_df = timestamped_df.groupBy(*dedup_keys, "mark").agg(is_new.alias("is_new"))
    return flagged_df.filter("is_new").select(*dedup_keys)


def hourly_ctr(clicks: DataFrame) -> DataFrame:
    """Aggregate on-time impressions into views, clicks and CTR percentage per UTC event hour.

    The state is one row per hour, so no watermark is needed and files may arrive in any order.
    """
    hour_start = utc_hour(F.col("event_at")).alias("hour_start")
    totals = (
        clicks.filter(is_on_time())
        .groupBy(hour_start)
        .agg(*ads.impression_aggregates())
    )
    return ads.with_ctr_percent(totals)


def attribute_on_time_clicks(
    displays: DataFrame,
    clicks: DataFrame,
    slack_minutes: int = SLACK_MINUTES,
    salts: int = DISPLAY_SALTS,
) -> DataFrame:
    """Attribute on-time clicks to users of on-time displays up to ``ATTRIBUTION_WINDOW`` earlier.

    Hot keys are not known in advance, so the whole join is salted: every display is replicated
    ``salts`` times, and its clicks are distributed across the replicas.
    """
    display_salt = F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    click_salt = F.pmod(
        F.hash("ad_id", "event_at", F.spark_partition_id()), F.lit(salts)
    )
    salted_displays = _filter_on_time(displays, "shown", slack_minutes).withColumn(
        "salt", display_salt
    )
    salted_clicks = _filter_on_time(
        filter_clicked(clicks), "made", slack_minutes
    ).withColumn("salt", click_salt)
    joined = salted_clicks.withColumnRenamed("event_at", "clicked_at").join(
        salted_displays.withColumnRenamed("event_at", "shown_at"),
        ["display_id", "salt"],
    )
    # The second predicate implies the first, but Spark needs the first to evict join state.
    in_watermark_range = F.col("made").between(
        F.col("shown"), F.col("shown") + F.lit(ATTRIBUTION_WINDOW)
    )
    in_attribution_window = follows_within(
        F.col("clicked_at"), F.col("shown_at"), ATTRIBUTION_WINDOW
    )
    attributed = joined.filter(in_watermark_range & in_attribution_window)
    return attributed.select("display_id", "ad_id", "uuid", "shown_at", "clicked_at")


def ad_stats_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table maintained by ``start_ad_stats``."""
    return VersionedTable(
        spark, join_path(output, AD_STATS), ads.AD_STATS_SCHEMA, ["ad_id"]
    )


def start_ad_stats(
    spark: SparkSession, clicks: str, output: str, pace: TriggerConfig = DEFAULT_TRIGGER
) -> StreamJob:
    """Start a stream that upserts views, clicks and CTR per ad, including all late rows."""
    job = StreamJob(spark, output, pace)
    stats = ads.ad_stats(job.follow(clicks, "ad_clicks"), percent=True)
    job.for_each_batch(
        stats, AD_STATS, upsert_into(ad_stats_table(spark, output)), "update"
    )
    return job


def hourly_ctr_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table maintained by ``start_ctr_monitor``."""
    schema = f"hour_start timestamp, {ads.TOTALS_SCHEMA}"
    return VersionedTable(spark, join_path(output, HOURLY_CTR), schema, ["hour_start"])


def start_ctr_monitor(
    spark: SparkSession, clicks: str, output: str, pace: TriggerConfig = DEFAULT_TRIGGER
) -> StreamJob:
    """Start a stream that upserts hourly views, clicks and CTR, quarantining rows not on time."""
    job = StreamJob(spark, output, pace)
    impressions = job.follow(clicks, "ad_clicks")
    table = hourly_ctr_table(spark, output)
    job.for_each_batch(
        hourly_ctr(impressions), HOURLY_CTR, upsert_into(table), "update"
    )
    job.append(impressions.filter(~is_on_time()), NOT_ON_TIME)
    return job


def read_processed(spark: SparkSession, output: str) -> DataFrame:
    """Read the impressions written so far by ``start_deduplication``."""
    return read_numbered(
        spark, join_path(output, PROCESSED), BATCH, PROCESSED_SCHEMA
    ).drop(BATCH)


def start_deduplication(
    spark: SparkSession,
    clicks: str,
    output: str,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    slack_minutes: int = SLACK_MINUTES,
) -> StreamJob:
    """Start a stream that appends deduplicated impressions, quarantining rows not on time."""
    job = StreamJob(spark, output, pace, large_state=True)
    impressions = job.follow(clicks, "ad_clicks")
    sink = append_batches_to(join_path(output, PROCESSED))
    job.for_each_batch(
        deduplicate_impressions(impressions, slack_minutes), PROCESSED, sink, "update"
    )
    job.append(impressions.filter(~is_on_time()), NOT_ON_TIME)
    return job


def _require_same_salts(spark: SparkSession, output: str, salts: int) -> None:
    """Check that the salt count is positive and unchanged since the first run, then record it."""
    marker = join_path(output, CHECKPOINTS, f"salts-{salts}")
    has_started = exists(spark, join_path(output, CHECKPOINTS, ATTRIBUTED))
    if salts < 1 or (has_started and not exists(spark, marker)):
        raise InvalidInputError(
            f"salts must be positive and as at the first start, not {salts}"
        )
    touch(spark, marker)


def read_attributed(spark: SparkSession, output: str) -> DataFrame:
    """Read the clicks attributed so far by ``start_attribution``."""
    table_path = join_path(output, ATTRIBUTED)
    if _is_from_file_sink(spark, table_path):
        return spark.read.schema(ATTRIBUTED_SCHEMA).parquet(table_path)
    return read_numbered(spark, table_path, BATCH, ATTRIBUTED_SCHEMA).drop(BATCH)


def _is_from_file_sink(spark: SparkSession, table_path: str) -> bool:
    """Return whether a table uses the legacy file sink layout, without per-batch partitions."""
    return exists(spark, join_path(table_path, "_spark_metadata"))


def _attribution_events(
    displays: DataFrame, clicks: DataFrame, slack_minutes: int
) -> DataFrame:
    """Union on-time displays and clicks into an update-mode stream; only clicks have ``clicked``.

    The stream also includes a count per ``_SLOT`` window, as rows with a null ``display_id``. This
    aggregation makes Spark track the slower log's watermark and report rows that arrive behind it.
    """
    is_valid = is_on_time() & F.col("display_id").isNotNull()
    valid_displays = displays.filter(is_valid)
    valid_clicks = filter_clicked(clicks).filter(is_valid)
    watermarked = [
        _filter_on_time(df, "mark", slack_minutes).select("mark")
        for df in (valid_displays, valid_clicks)
    ]
    window_counts = (
        watermarked[0]
        .union(watermarked[1])
        .groupBy(F.window("mark", f"{_SLOT.seconds} seconds"))
        .count()
    )
    events = valid_displays.unionByName(valid_clicks, allowMissingColumns=True)
    return events.unionByName(window_counts, allowMissingColumns=True)


def _attribute_clicks(
    events: DataFrame, is_display: Column, is_click: Column, salts: int
) -> DataFrame:
    """Attribute selected clicks to selected displays, shuffling only their overlapping time range."""
    event_time = F.col("event_at")
    window = F.lit(ATTRIBUTION_WINDOW)
    display_time = F.when(is_display, event_time)
    click_time = F.when(is_click, event_time)
    start = F.greatest(F.min(display_time), F.min(click_time) - window)
    end = F.least(F.max(display_time) + window, F.max(click_time))
    bounds = events.agg(F.unix_micros(start), F.unix_micros(end)).first()
    candidates = events.filter(
        event_time.between(
            *[F.timestamp_micros(F.lit(micros).cast("long")) for micros in bounds]
        )
    )
    displays = candidates.filter(is_display).drop("ad_id", "clicked")
    return attribute_on_time_clicks(
        displays, candidates.filter(is_click).drop("uuid"), salts=salts
    )


def _new_attributions(
    new_events: DataFrame, prior_events: DataFrame, salts: int
) -> DataFrame:
    """Return the attributions that involve a new click, a new display, or both."""
    events = _flag_new(new_events, prior_events)
    is_new = F.col("is_new")
    is_click = F.col("clicked").isNotNull()
    new_click_matches = _attribute_clicks(events, ~is_click, is_click & is_new, salts)
    return new_click_matches.union(
        _attribute_clicks(events, ~is_click & is_new, is_click & ~is_new, salts)
    )


def _flag_new(new_events: DataFrame, prior_events: DataFrame) -> DataFrame:
    flagged_df = new_events.withColumn("is_new", F.lit(True))
    return flagged_df.unionByName(prior_events.withColumn("is_new", F.lit(False)))


def start_attribution(
    spark: SparkSession,
    displays: str,
    clicks: str,
    output: str,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    slack_minutes: int = SLACK_MINUTES,
    salts: int = DISPLAY_SALTS,
) -> StreamJob:
    """Start a stream that attributes each click to a user once the click and its display arrive.

    Each micro-batch is batch-joined with buffered events, which are stored as Parquet until the
    watermark passes them. A stream-stream join would put, get and delete every display replica
    individually in the state store, which is many times more expensive.

    Salting spreads a display's clicks over up to ``salts`` tasks, at the cost of replicating each
    display that many times in the join.
    """
    job = StreamJob(spark, output, pace, large_state=True)
    streams = job.follow(displays, "ad_displays"), job.follow(clicks, "ad_clicks")
    table_path = join_path(output, ATTRIBUTED)
    state_dir = join_path(output, CHECKPOINTS, WAITING)
    if _is_from_file_sink(spark, table_path):
        raise InvalidInputError(
            f"an earlier version started {output}; run into a new output"
        )
    _require_same_salts(spark, output, salts)
    append_batch = append_batches_to(table_path)
    owned_folders = OwnedFolders(spark)

    def attribute_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_path, current_path = (
            numbered_path(state_dir, BATCH, number)
            for number in (batch_id - 1, batch_id)
        )
        new_events = batch_df.dropna(subset="display_id").drop("window", "count")
        prior_events = batch_df.sparkSession.read.schema(new_events.schema).parquet(
            *([previous_path] if batch_id else [])
        )
        watermark = F.timestamp_millis(
            F.lit(job.watermark_millis(ATTRIBUTED, batch_id))
        )
        retained_events = prior_events.filter(
            _watermark_time() >= watermark - F.lit(ATTRIBUTION_WINDOW + _SLOT)
        )
        state_df = materialize_parquet(
            _flag_new(new_events, retained_events), current_path
        )
        append_batch(
            _new_attributions(state_df.filter("is_new"), prior_events, salts), batch_id
        )
        owned_folders.add(current_path)
        owned_folders.remove_all_but([previous_path, current_path])

    job.for_each_batch(
        _attribution_events(*streams, slack_minutes),
        ATTRIBUTED,
        attribute_batch,
        "update",
    )
    return job
