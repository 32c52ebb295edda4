"""Streaming results match batch results across micro-batch boundaries, restarts and replays."""

import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pytest

from cohortwise.errors import InvalidInputError, LateFileError, MissingInputError
from cohortwise.plans import ads_sql, review_lines_sql, user_model_sql
from cohortwise.session import scoped_settings
from cohortwise.sources import versioned
from cohortwise.sources.tables import table_path
from cohortwise.streaming import activity, ads, reviews, runner, segments
from cohortwise.streaming.runner import CHECKPOINTS, TriggerConfig
from tests.support.duck import assert_matches_sql, run_sql
from tests.support.files import text_lines, write_text_files
from tests.support.warehouses import EDGE_CASE_TABLES, JSON_FILES, at, write_rows

ON_TIME = "coalesce(arrived_at BETWEEN event_at AND event_at + INTERVAL 2 HOUR, false)"
TOTALS = (
    "count(clicked) AS total_views, coalesce(sum(clicked), 0)::BIGINT AS total_clicks"
)
LIVE_USERS = f"""
SELECT * EXCLUDE (squared_distance) FROM ({user_model_sql.SCORED_FEATURES}) WHERE uuid IS NOT NULL
"""

# These boundaries separate duplicates from their originals, and clicks from a later display.
DELIVERIES = [(at(-60), at(34)), (at(34), at(200)), (at(200), at(9_000))]


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class Folders:
    """Input and output directories for a streaming job."""

    def __init__(self, root: Path):
        self.displays = str(root / "ad_displays")
        self.clicks = str(root / "ad_clicks")
        self.output = str(root / "output")
        self._root = root

    def land(self, delivery_index):
        """Write the display and click rows that arrive within the given delivery window."""
        start, end = DELIVERIES[delivery_index]
        for table in ("ad_displays", "ad_clicks"):
            rows = [row for row in EDGE_CASE_TABLES[table] if start <= row[-1] < end]
            file = self._root / table / f"{delivery_index}.parquet"
            write_rows(file, table, rows)
            os.utime(file, (start.timestamp(), start.timestamp()))

    def land_click(self, file_index, event_time):
        """Write one on-time display and its on-time click, each to its own file."""
        row_by_table = {
            "ad_displays": (file_index, "ab"),
            "ad_clicks": (file_index, 1, 1),
        }
        for table, row in row_by_table.items():
            file = self._root / table / f"{file_index}.parquet"
            write_rows(file, table, [(*row, event_time, event_time)])
            os.utime(file, (at(file_index).timestamp(),) * 2)

    def forget_commit(self, batch_id):
        """Delete a batch's commit files to simulate a crash between writing and committing it."""
        for commit_dir in Path(self.output, CHECKPOINTS).glob("*/commits"):
            for file in [
                *commit_dir.glob(f"{batch_id}*"),
                *commit_dir.glob(f".{batch_id}.*"),
            ]:
                file.unlink()

    def run_with_restarts(self, start_job):
        """Start the job once per delivery and force a replay of the middle batch."""
        for delivery_index in range(len(DELIVERIES)):
            self.land(delivery_index)
            job = start_job()
            job.wait()
            if delivery_index == 1:
                self.forget_commit(1)
        assert [progress.batchId for progress in job.queries[0].recentProgress] == [
            1,
            2,
        ]


@pytest.fixture
def folders(tmp_path):
    return Folders(tmp_path)


def with_ctr(totals_sql):
    return f"SELECT *, {ads_sql.CTR_PERCENT} AS ctr FROM ({totals_sql})"


def assert_not_on_time_rows_quarantined(spark, warehouse, folders):
    quarantined_df = spark.read.parquet(f"{folders.output}/{ads.NOT_ON_TIME}")
    assert_matches_sql(quarantined_df, warehouse, f"FROM ad_clicks WHERE NOT {ON_TIME}")


def test_ad_stats(spark, awkward, folders):
    folders.run_with_restarts(
        lambda: ads.start_ad_stats(spark, folders.clicks, folders.output)
    )
    table = ads.ad_stats_table(spark, folders.output)
    assert_matches_sql(table.read(), awkward, with_ctr(ads_sql.AD_TOTALS))


def test_ctr_monitor(spark, awkward, folders):
    folders.run_with_restarts(
        lambda: ads.start_ctr_monitor(spark, folders.clicks, folders.output)
    )
    hourly_sql = f"""
    SELECT date_trunc('hour', event_at) AS hour_start, {TOTALS}
    FROM ad_clicks WHERE {ON_TIME} GROUP BY ALL
    """
    assert_matches_sql(
        ads.hourly_ctr_table(spark, folders.output).read(),
        awkward,
        with_ctr(hourly_sql),
    )
    assert_not_on_time_rows_quarantined(spark, awkward, folders)


def test_deduplication(spark, awkward, folders):
    paths = folders.clicks, folders.output
    folders.run_with_restarts(lambda: ads.start_deduplication(spark, *paths))
    expected_sql = (
        f"SELECT DISTINCT * EXCLUDE (arrived_at) FROM ad_clicks WHERE {ON_TIME}"
    )
    assert_matches_sql(ads.read_processed(spark, folders.output), awkward, expected_sql)
    assert_not_on_time_rows_quarantined(spark, awkward, folders)


@pytest.mark.parametrize("salts", [1, ads.DISPLAY_SALTS])
def test_attribution(spark, awkward, folders, salts):
    paths = folders.displays, folders.clicks, folders.output
    folders.run_with_restarts(lambda: ads.start_attribution(spark, *paths, salts=salts))
    expected_sql = f"""
    SELECT display_id, ad_id, uuid, shown.event_at AS shown_at, click.event_at AS clicked_at
    FROM (FROM ad_clicks WHERE clicked = 1 AND {ON_TIME}) AS click
    JOIN (FROM ad_displays WHERE {ON_TIME}) AS shown USING (display_id)
    WHERE clicked_at BETWEEN shown_at AND shown_at + INTERVAL 1 HOUR
    """
    assert_matches_sql(
        ads.read_attributed(spark, folders.output), awkward, expected_sql
    )
    with pytest.raises(InvalidInputError, match="first start"):
        ads.start_attribution(spark, *paths, salts=salts + 1)


def on_time_job_starters(spark, folders, trigger):
    """Return a start function for each of the three jobs that process on-time rows."""
    clicks_dir, (ctr_dir, dedup_dir, attribution_dir) = folders.clicks, (
        f"{folders.output}/{n}" for n in range(3)
    )
    return [
        lambda: ads.start_ctr_monitor(spark, clicks_dir, ctr_dir, trigger),
        lambda: ads.start_deduplication(spark, clicks_dir, dedup_dir, trigger),
        lambda: ads.start_attribution(
            spark, folders.displays, clicks_dir, attribution_dir, trigger
        ),
    ]


def test_processes_pre_epoch_rows_and_splits_backlog_into_batches(
    spark, folders, monkeypatch
):
    monkeypatch.setattr(runner, "BATCH_BYTES_PER_CORE", 1)
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    for file_index, minutes in enumerate([-(10**6), 0, 10**6]):
        folders.land_click(file_index, epoch + timedelta(minutes=minutes))
    for job in [
        start() for start in on_time_job_starters(spark, folders, TriggerConfig())
    ]:
        job.wait()
        assert len(job.queries[0].recentProgress) == 3
    assert ads.hourly_ctr_table(spark, f"{folders.output}/0").read().count() == 3
    assert ads.read_processed(spark, f"{folders.output}/1").count() == 3
    assert ads.read_attributed(spark, f"{folders.output}/2").count() == 3
    assert (
        "rocksdbPutCount" in job.queries[0].lastProgress.stateOperators[0].customMetrics
    )


def test_late_file_is_counted_by_ctr_monitor_but_fails_stateful_jobs(spark, folders):
    for file_index, minutes in enumerate([9_000, 9_001, 0]):
        folders.land_click(file_index, at(minutes))
    monitor, *stateful_jobs = (
        start()
        for start in on_time_job_starters(
            spark, folders, TriggerConfig(files_per_batch=1)
        )
    )
    monitor.wait()
    hourly_rows = ads.hourly_ctr_table(spark, f"{folders.output}/0").read().collect()
    assert sum(row.total_views for row in hourly_rows) == 3
    for job in stateful_jobs:
        with pytest.raises(LateFileError, match="batch 2"):
            job.wait()


def test_attribution_distributes_skewed_display_without_hot_key_detection(spark):
    time_exprs = (
        "timestamp_seconds(1e9) AS event_at",
        "timestamp_seconds(1e9) AS arrived_at",
    )
    display_df = spark.range(1).selectExpr(
        "7 AS display_id", "'ab' AS uuid", *time_exprs
    )
    clicks_df = spark.range(0, 6_400, 1, 64).selectExpr(
        "7 display_id", "1 ad_id", "1 clicked", *time_exprs
    )
    streaming_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with scoped_settings(spark, streaming_settings):
        partition_ids = (
            ads.attribute_on_time_clicks(display_df, clicks_df)
            .selectExpr("spark_partition_id()")
            .collect()
        )
    assert len(partition_ids) == 6_400
    assert len(set(partition_ids)) > 2


def test_state_is_evicted_as_watermark_advances(spark, folders):
    for delivery_index in range(len(DELIVERIES)):
        folders.land(delivery_index)
    trigger = TriggerConfig(files_per_batch=1)
    for job in (
        ads.start_deduplication(spark, folders.clicks, folders.output, trigger),
        ads.start_attribution(
            spark, folders.displays, folders.clicks, folders.output, trigger
        ),
    ):
        job.wait()
        assert job.queries[0].lastProgress.stateOperators[0].numRowsRemoved > 0


@pytest.mark.parametrize("minutes_per_file", [(120, 120), (120, 330), (330, 120)])
def test_attribution_emits_all_matches_with_bounded_state(
    spark, folders, minutes_per_file
):
    delays = [0, 120, 45]
    click_lags = [0, 60, 61, -1, 30]
    displays = [(n // 2, f"u{n}", n // 4, n // 4 + delays[n % 3]) for n in range(2_000)]
    click_times = [n // 2 + click_lags[n % 5] for n in range(1_000)]
    clicks = [
        (n, 7, 1, minute, minute + delays[n // 3 % 3])
        for n, minute in enumerate(click_times)
    ] * 2
    logs = {folders.displays: displays, folders.clicks: clicks}
    for (input_dir, rows), interval in zip(logs.items(), minutes_per_file, strict=True):
        for file_index in {row[-1] // interval for row in rows}:
            file = Path(input_dir, f"{file_index}.parquet")
            file_rows = [
                (*row[:-2], *map(at, row[-2:]))
                for row in rows
                if row[-1] // interval == file_index
            ]
            write_rows(file, file.parent.name, file_rows)
            os.utime(file, (at(file_index).timestamp(),) * 2)

    job = ads.start_attribution(
        spark, *logs, folders.output, TriggerConfig(files_per_batch=1), 0
    )
    job.wait()
    actual = (
        ads.read_attributed(spark, folders.output)
        .select("display_id", "uuid")
        .collect()
    )
    assert sorted(actual) == sorted(
        [row[:2] for row in displays if 0 <= click_lags[row[0] % 5] <= 60] * 2
    )
    state_metrics = [
        progress.stateOperators[0] for progress in job.queries[0].recentProgress
    ]
    assert sum(metrics.numRowsUpdated for metrics in state_metrics) < len(displays)
    _, latest_snapshot = sorted(
        Path(folders.output, CHECKPOINTS, ads.WAITING).iterdir()
    )
    pending_df = spark.read.parquet(str(latest_snapshot))
    assert pending_df.filter(pending_df.event_at < at(240)).isEmpty()


def test_legacy_attribution_output_is_readable_but_not_resumable(spark, folders):
    folders.land_click(0, at(0))
    job = runner.StreamJob(spark, folders.output, TriggerConfig())
    job.append(job.follow(folders.clicks, "ad_clicks"), ads.ATTRIBUTED)
    job.wait()
    assert ads.read_attributed(spark, folders.output).count() == 1
    with pytest.raises(InvalidInputError, match="new output"):
        ads.start_attribution(spark, folders.displays, folders.clicks, folders.output)


@pytest.mark.parametrize("batch", [0, 1, 15, 16, 17, 256, 4_095, 70_000])
def test_compacted_spans_cover_each_earlier_batch_once(batch):
    spans = list(activity.compacted_spans_before(batch))
    assert sorted(batch_id for span in spans for batch_id in span) == list(range(batch))
    assert len(spans) < 50


def test_scoring(spark, awkward, folders, monkeypatch):
    monkeypatch.setattr(activity, "FOLD", 2)
    monkeypatch.setattr(versioned, "MAX_PENDING_CHANGES", 0)
    paths = (
        folders.displays,
        folders.clicks,
        table_path(awkward, "prior_centres"),
        folders.output,
    )
    folders.run_with_restarts(lambda: segments.start_scoring(spark, *paths))
    assert_matches_sql(
        segments.users_table(spark, folders.output).read(), awkward, LIVE_USERS
    )


def test_long_running_job_deletes_old_table_versions(
    spark, awkward, folders, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_PENDING_CHANGES", 0)
    for delivery_index in range(len(DELIVERIES)):
        folders.land(delivery_index)
    paths = (
        folders.displays,
        folders.clicks,
        table_path(awkward, "prior_centres"),
        folders.output,
    )
    segments.start_scoring(spark, *paths, TriggerConfig(files_per_batch=1)).wait()
    table = segments.users_table(spark, folders.output)
    assert table.versions() == [1, 2]
    assert_matches_sql(table.read(), awkward, LIVE_USERS)


def test_ledger_deletes_parts_superseded_by_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(activity, "FOLD", 2)
    ledger = activity.Ledger(spark, str(tmp_path))
    for batch_id, uuid_expr in enumerate(["'ab'", *["string(NULL)"] * 5]):
        ledger.record(
            spark.range(1).selectExpr("id AS display_id", f"{uuid_expr} AS uuid"),
            batch_id,
        )
    assert ledger.user_increments(5).collect() == [("ab", 0, 1)]
    spans = sorted(
        folder.name.removeprefix("batches-") for folder in tmp_path.iterdir()
    )
    assert spans == ["0-to-3", "4-to-4", "4-to-5", "5-to-5"]


def test_live_scoring_runs_both_queries_concurrently(spark, awkward, folders):
    for delivery_index in range(len(DELIVERIES)):
        folders.land(delivery_index)
    paths = (
        folders.displays,
        folders.clicks,
        table_path(awkward, "prior_centres"),
        folders.output,
    )
    job = segments.start_scoring(spark, *paths, TriggerConfig(interval="1 second"))
    try:
        for query in job.queries:
            query.processAllAvailable()
    finally:
        job.stop()
    assert_matches_sql(
        segments.users_table(spark, folders.output).read(), awkward, LIVE_USERS
    )


def test_segment_ctr(spark, awkward, folders):
    displays_path = table_path(awkward, "ad_displays")
    segments_path = table_path(awkward, "prior_segments")
    paths = displays_path, folders.clicks, segments_path, folders.output
    folders.run_with_restarts(lambda: segments.start_segment_ctr(spark, *paths))
    daily_sql = f"""
    SELECT ad_clicks.event_at::DATE AS event_date, prediction, {TOTALS}
    FROM ad_clicks JOIN ad_displays USING (display_id) JOIN prior_segments USING (uuid)
    WHERE prediction IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL
    """
    table = segments.segment_ctr_table(spark, folders.output)
    assert_matches_sql(table.read(), awkward, with_ctr(daily_sql))


def test_price_repair_of_raw_files(spark, awkward, folders, tmp_path):
    for batch_id, (name, lines) in enumerate(JSON_FILES.items()):
        landing_dir = write_text_files(tmp_path / "landing", {name: lines})
        reviews.start_price_repair(spark, landing_dir, folders.output).wait()
        folders.forget_commit(batch_id)
    expected_sql = f"""
    SELECT file_name, {review_lines_sql.REPAIR_COUNTS}
    FROM review_lines LEFT JOIN ({review_lines_sql.PRICE_OUTCOMES}) USING (line_id) GROUP BY ALL
    """
    assert_matches_sql(
        reviews.repair_counts_table(spark, folders.output).read(), awkward, expected_sql
    )
    batch_dirs = Path(folders.output, reviews.REPAIRED).glob("batch=*/kind=records")
    records = [
        json.loads(line) for batch_dir in batch_dirs for line in text_lines(batch_dir)
    ]
    assert len(records) == len(run_sql(awkward, review_lines_sql.PRICE_OUTCOMES))


def test_interval_trigger_processes_new_files(spark, awkward, folders):
    folders.land(0)
    job = ads.start_ad_stats(
        spark, folders.clicks, folders.output, TriggerConfig(1, "1 second")
    )
    try:
        job.queries[0].processAllAvailable()
        new_rows = [
            row for row in EDGE_CASE_TABLES["ad_clicks"] if row[-1] >= DELIVERIES[0][1]
        ]
        write_rows(Path(folders.clicks, "_incoming"), "ad_clicks", new_rows)
        Path(folders.clicks, "_incoming").rename(Path(folders.clicks, "1.parquet"))
        job.queries[0].processAllAvailable()
    finally:
        job.stop()
    table = ads.ad_stats_table(spark, folders.output)
    assert_matches_sql(table.read(), awkward, with_ctr(ads_sql.AD_TOTALS))


def test_missing_input_directory_raises_at_startup(spark, folders):
    with pytest.raises(MissingInputError, match="ad_clicks"):
        ads.start_ad_stats(spark, folders.clicks, folders.output)
