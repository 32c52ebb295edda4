"""Streaming user segmentation: scoring, model refresh and daily click-through rate per segment.

The cost of a micro-batch scales with its size rather than with the length of the history. Scoring
uses two chained queries. The first joins clicks to displays and emits per-user increments. The
second sums those increments in keyed state, so it only processes users whose counts changed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.errors import InvalidInputError, MissingInputError
from cohortwise.functions.times import utc_date
from cohortwise.operators import ads, kmeans
from cohortwise.operators.frames import cached
from cohortwise.operators.kmeans import KMeansFit, TrainingSet
from cohortwise.operators.model import ClusterModel, FeatureSpace
from cohortwise.operators.segments import display_segments, aggregate_by_segment
from cohortwise.operators.users import (
    USER_FEATURES,
    USER_FEATURES_SCHEMA,
    with_clicks_per_display,
)
from cohortwise.sources.files import read_parquet, write_parquet
from cohortwise.sources.models import (
    USER_CENTRE_COLUMNS,
    USER_CENTRES_SCHEMA,
    load_model,
    user_centres_table,
)
from cohortwise.sources.numbered import (
    list_committed_numbers,
    numbered_path,
    read_numbered,
)
from cohortwise.sources.sorted import key_ranges, read_key_ranges, write_sorted
from cohortwise.sources.versioned import VersionedTable
from cohortwise.storage import (
    join_path,
    finished_at,
    make_folder,
    create_scratch_folder,
)
from cohortwise.streaming import activity
from cohortwise.streaming.runner import (
    CHECKPOINTS,
    DEFAULT_TRIGGER,
    TriggerConfig,
    StreamJob,
)
from cohortwise.streaming.sinks import BATCH, add_to_totals, computed, publish_batch

USERS = "users"
LEDGER = "ledger"
INCREMENTS = "increments"
POINTS = "points"
MODELS = "models"
VERSION = "version"
SEGMENT_CTR = "segment_ctr"

# A low iteration count limits centre drift between versions, keeping segment assignments stable.
ITERATIONS_PER_BATCH = 2

_COUNTS = ("total_ads_seen", "total_clicks")


def users_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of users' display-based features and segments as of their last activity."""
    schema = f"{USER_FEATURES_SCHEMA}, prediction bigint"
    return VersionedTable(spark, join_path(output, USERS), schema, ["uuid"])


def _load_display_model(spark: SparkSession, path: str) -> ClusterModel:
    model = load_model(spark, path)
    if model.space != FeatureSpace.unscaled(USER_FEATURES):
        raise InvalidInputError(
            f"live scoring needs an unscaled display-based model: {path}"
        )
    return model


def _start_increments_job(
    spark: SparkSession,
    log_dirs: tuple[str, str],
    output: str,
    pace: TriggerConfig,
    consumer: Callable[[StreamJob, DataFrame], None],
) -> StreamJob:
    """Start streaming per-user increments from the display and click logs to ``consumer``."""
    job = StreamJob(spark, output, pace, large_state=True)
    events = activity.activity_events(
        *map(job.follow, log_dirs, ("ad_displays", "ad_clicks"))
    )
    ledger = activity.Ledger(spark, join_path(output, LEDGER))
    increments_dir = join_path(output, INCREMENTS)
    make_folder(spark, increments_dir)

    def publish_increments(batch_events: DataFrame, batch_id: int) -> None:
        ledger.record(batch_events, batch_id)
        batch_increments = ledger.user_increments(batch_id)
        if pace.files_per_batch:
            batch_increments = batch_increments.repartition(
                pace.files_per_batch, "uuid"
            )
        publish_batch(
            batch_increments,
            numbered_path(join_path(output, CHECKPOINTS, INCREMENTS), BATCH, batch_id),
            increments_dir,
        )

    job.for_each_batch(events, LEDGER, publish_increments)
    increments = (
        pace.reader(spark).schema(activity.INCREMENTS_SCHEMA).parquet(increments_dir)
    )
    job.then(lambda: consumer(job, increments))
    return job


def _sum_counts_by_user(counts: DataFrame) -> DataFrame:
    return counts.groupBy("uuid").agg(*[F.sum(name).alias(name) for name in _COUNTS])


def start_scoring(
    spark: SparkSession,
    displays: str,
    clicks: str,
    model: str,
    output: str,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> StreamJob:
    """Start updating user features and segments with a saved model. Late rows are included."""
    cluster_model = _load_display_model(spark, model)
    users = users_table(spark, output)

    def score_batch(totals: DataFrame, batch_id: int) -> None:
        with computed(totals):
            users.upsert(
                cluster_model.assign(with_clicks_per_display(totals)), batch_id
            )

    def start_scoring_query(job: StreamJob, increments: DataFrame) -> None:
        job.for_each_batch(
            _sum_counts_by_user(increments), USERS, score_batch, "update"
        )

    return _start_increments_job(
        spark, (displays, clicks), output, pace, start_scoring_query
    )


def model_path(output: str, version: int) -> str:
    """Return the path of a version saved by ``start_model_refresh``; 0 is the initial model."""
    return numbered_path(join_path(output, MODELS), VERSION, version)


def saved_versions(spark: SparkSession, output: str) -> list[int]:
    """Return the committed model version numbers in ascending order."""
    return list_committed_numbers(spark, join_path(output, MODELS), VERSION)


def latest_model(spark: SparkSession, output: str) -> ClusterModel:
    """Load the latest model version, so other jobs can score while the refresh is running."""
    versions = saved_versions(spark, output)
    if not versions:
        raise MissingInputError(f"no model version has been saved in {output}")
    return load_model(spark, model_path(output, versions[-1]))


def model_history(spark: SparkSession, output: str) -> DataFrame:
    """Return every version's centres, with the user count and cost from fitting each centre."""
    history = read_numbered(
        spark, join_path(output, MODELS), VERSION, USER_CENTRES_SCHEMA
    )
    return history.select(
        VERSION, "prediction", *USER_CENTRE_COLUMNS, "num_users", "cost"
    )


def _update_point_counts(
    points: DataFrame, totals: DataFrame, increments: DataFrame
) -> DataFrame:
    """Update user counts per (ads seen, clicks) point, moving changed users to their new totals."""
    negated = increments.withColumns({name: -F.col(name) for name in _COUNTS})
    previous_totals = _sum_counts_by_user(totals.unionByName(negated)).filter(
        F.col("total_ads_seen") > 0
    )
    deltas = totals.select(*_COUNTS, F.lit(1)).union(
        previous_totals.select(*_COUNTS, F.lit(-1))
    )
    weights = (
        points.union(deltas).groupBy(*_COUNTS).agg(F.sum("weight").alias("weight"))
    )
    return weights.filter(F.col("weight") > 0)


def start_model_refresh(
    spark: SparkSession,
    displays: str,
    clicks: str,
    model: str,
    output: str,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> StreamJob:
    """Start scoring users and incrementally updating the model, saving one version per batch.

    Each batch is scored with the latest version. The centres are then refined with a few k-means
    iterations over all users' current features, weighting users equally and preserving cluster IDs.
    Training uses a table of user counts per (ads seen, clicks) point, which every batch updates.
    """
    users = users_table(spark, output)
    points_schema = "total_ads_seen bigint, total_clicks bigint, weight bigint"
    points = VersionedTable(spark, join_path(output, POINTS), points_schema, _COUNTS)
    if not saved_versions(spark, output):
        initial_fit = KMeansFit(_load_display_model(spark, model), {})
        write_parquet(user_centres_table(spark, initial_fit), model_path(output, 0))

    def refresh_model(changes: DataFrame, batch_id: int) -> None:
        with computed(changes):
            if finished_at(spark, model_path(output, batch_id + 1)):
                return
            current_model = load_model(spark, model_path(output, batch_id))
            totals = changes.filter("is_total")
            increments = changes.filter("NOT is_total")
            users.upsert(
                current_model.assign(with_clicks_per_display(totals)), batch_id
            )
            points.replace(
                _update_point_counts(points.read(before=batch_id), totals, increments),
                batch_id,
            )
        weighted_points = with_clicks_per_display(points.read())
        training_set = TrainingSet(
            weighted_points, current_model.space, weighted_points.count()
        )
        fit = kmeans.refine_centres(training_set, current_model, ITERATIONS_PER_BATCH)
        write_parquet(user_centres_table(spark, fit), model_path(output, batch_id + 1))

    def start_refresh_query(job: StreamJob, increments: DataFrame) -> None:
        totals = _sum_counts_by_user(increments).withColumn("is_total", F.lit(True))
        changes = totals.unionByName(increments.withColumn("is_total", F.lit(False)))
        job.for_each_batch(changes, MODELS, refresh_model, "update")

    return _start_increments_job(
        spark, (displays, clicks), output, pace, start_refresh_query
    )


def segment_ctr_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the daily segment CTR table maintained by ``start_segment_ctr``."""
    schema = f"event_date date, prediction bigint, {ads.TOTALS_SCHEMA}"
    return VersionedTable(
        spark, join_path(output, SEGMENT_CTR), schema, ["event_date", "prediction"]
    )


def start_segment_ctr(
    spark: SparkSession,
    displays: str,
    clicks: str,
    segments: str,
    output: str,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> StreamJob:
    """Start aggregating streaming impressions into a CTR percentage per segment and UTC day.

    ``displays`` and ``segments`` are static Parquet tables. They are joined once at startup and
    stored by display ID range, so each batch reads only the ranges it needs.
    """
    job = StreamJob(spark, output, pace)
    displays_df = read_parquet(spark, displays, "display log")
    segments_df = read_parquet(spark, segments, "segment table")
    segment_lookup = display_segments(displays_df, segments_df)
    lookup_path = join_path(create_scratch_folder(spark, "display-segments"), "table")
    write_sorted(segment_lookup, "display_id", lookup_path)
    table = segment_ctr_table(spark, output)

    def update_ctr(impressions: DataFrame, batch_id: int) -> None:
        per_display = impressions.groupBy("display_id", "event_date").agg(
            *ads.impression_aggregates()
        )
        with cached(per_display) as counts:
            ranges = key_ranges(counts, "display_id")
            pruned_lookup = read_key_ranges(
                spark,
                [lookup_path],
                segment_lookup.schema.toDDL(),
                "display_id",
                ranges,
            )
            increments = aggregate_by_segment(counts, pruned_lookup, "event_date")
            add_to_totals(table, increments, batch_id, ads.with_ctr_percent)

    event_date = utc_date(F.col("event_at")).alias("event_date")
    impression_stream = job.follow(clicks, "ad_clicks").select(
        "display_id", "clicked", event_date
    )
    job.for_each_batch(
        impression_stream.dropna(subset=["display_id", "event_date"]),
        SEGMENT_CTR,
        update_ctr,
    )
    return job
