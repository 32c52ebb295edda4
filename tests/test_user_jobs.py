"""Tests for user segmentation, from CSV logs to the persisted segment table."""

from pathlib import Path

import pyarrow.csv
import pytest

from cohortwise.errors import MissingInputError
from cohortwise.jobs import overviews, users
from cohortwise.plans.segments_sql import FEATURES_BY_DISPLAY, FEATURES_BY_IMPRESSION
from tests.support.duck import assert_matches_sql, run_sql
from tests.support.files import csv_records


@pytest.fixture(scope="module")
def logs(generated, tmp_path_factory):
    """Write the display and click logs to CSV, including columns the jobs do not use."""
    log_dir = tmp_path_factory.mktemp("logs")
    for name in ("ad_displays", "ad_clicks"):
        pyarrow.csv.write_csv(
            run_sql(generated, f"FROM {name}"), log_dir / f"{name}.csv"
        )
    return str(log_dir / "ad_displays.csv"), str(log_dir / "ad_clicks.csv")


@pytest.fixture(scope="module", params=[False, True], ids=["raw", "scaled"])
def scaled(request):
    return request.param


@pytest.fixture(scope="module")
def run(spark, logs, scaled, tmp_path_factory) -> Path:
    """Run the full segmentation pipeline and return its output directory."""
    output_dir = tmp_path_factory.mktemp("run")
    users.segment_users(spark, *logs, str(output_dir), scaled=scaled)
    return output_dir


def stored_segments(spark, output_dir):
    return dict(spark.read.parquet(str(output_dir / users.SEGMENTS)).collect())


def test_stored_features_match_reference_sql(spark, generated, run, scaled):
    features_df = users.read_features(spark, str(run / users.FEATURES))
    vector_expr = (
        "[total_ads_seen, total_clicks, click_through_rate]::DOUBLE[] AS features"
    )
    display_sql = f"SELECT *, {vector_expr} FROM ({FEATURES_BY_DISPLAY})"
    assert_matches_sql(
        features_df, generated, FEATURES_BY_IMPRESSION if scaled else display_sql
    )


def test_reloaded_model_reproduces_stored_segments_and_summary(spark, run):
    scored_df = users.read_scored_users(
        spark, str(run / users.FEATURES), str(run / users.MODEL)
    )
    segments = stored_segments(spark, run)
    assert {row.uuid: row.prediction for row in scored_df.collect()} == segments
    records = csv_records(run / users.SUMMARY)
    summary = [
        (int(record["prediction"]), int(record["num_users"])) for record in records
    ]
    assert summary == [
        (label, list(segments.values()).count(label)) for label in range(4)
    ]


def test_resumed_run_reproduces_segments_without_input_logs(spark, run, scaled):
    original_segments = stored_segments(spark, run)
    (run / users.MODEL / "_SUCCESS").unlink()
    stages = users.segment_users(
        spark, "gone", "gone", str(run), scaled=scaled, resume=True
    )
    assert stages == ["train", "assign", "report"]
    assert stored_segments(spark, run) == original_segments


def test_segment_overview_matches_scored_user_totals(spark, run):
    users_df = users.read_scored_users(
        spark, str(run / users.FEATURES), str(run / users.MODEL)
    )
    totals = users_df.selectExpr(
        "count(*)", "4", "sum(total_clicks) / sum(total_ads_seen)"
    ).first()
    overview = overviews.describe_segments(spark, str(run / users.SUMMARY))
    assert tuple(overview.kpis.first()) == pytest.approx(tuple(totals))
    assert [df.count() for df in overview] == [1, 4, 8, 4, 4]


def test_training_error_identifies_missing_input(spark, tmp_path):
    with pytest.raises(MissingInputError, match="user feature table"):
        users.train_user_model(spark, str(tmp_path / "gone"), str(tmp_path / "model"))
