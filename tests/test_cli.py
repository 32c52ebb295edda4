"""Tests for the command-line interface."""

import pytest

from cohortwise.cli import main
from tests.support.files import csv_records, write_text_files
from tests.support.warehouses import EDGE_CASE_TABLES, write_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_job_parses_typed_options(tmp_path):
    clicks_dir = write_text_files(
        tmp_path / "in", {"a.csv": ["display_id,ad_id,clicked", "1,2,1"]}
    )
    options = [
        "--clicks",
        clicks_dir,
        "--totals",
        str(tmp_path / "totals"),
        "--day",
        "2024-04-08",
    ]
    assert main(["job", "merge-delivery", *options]) == 0
    assert [path.name for path in (tmp_path / "totals").iterdir()] == [
        "0020240408-snapshot"
    ]


def test_query_result_is_printed_or_saved(awkward, tmp_path, capsys):
    command = ["query", "top_ads", "--data-dir", awkward, "--min-views", "50"]
    assert main(command) == 0
    assert "total_clicks" in capsys.readouterr().out
    assert main([*command, "--save", str(tmp_path), "--format", "csv"]) == 0
    assert [record["ad_id"] for record in csv_records(tmp_path)] == ["1"]


def test_stream_processes_available_input_and_stops(tmp_path):
    for name in ("a.parquet", "b.parquet"):
        write_rows(tmp_path / "in" / name, "ad_clicks", EDGE_CASE_TABLES["ad_clicks"])
    options = ["--clicks", str(tmp_path / "in"), "--output", str(tmp_path / "out")]
    assert main(["stream", "ad-stats", *options, "--files-per-batch", "1"]) == 0
    assert len(list((tmp_path / "out" / "ad_stats").iterdir())) == 2


def test_missing_input_prints_one_line_error_and_exits_nonzero(tmp_path, capsys):
    assert main(["job", "check-landing", "--landing", str(tmp_path / "gone")]) == 1
    assert (
        capsys.readouterr().err
        == f"cohortwise: landing folder not found: {tmp_path}/gone\n"
    )


def test_password_env_var_must_be_set(monkeypatch, capsys):
    monkeypatch.delenv("SEGMENTS_PASSWORD", raising=False)
    options = [
        "--csv",
        "segments",
        "--url",
        "jdbc:none",
        "--password-env",
        "SEGMENTS_PASSWORD",
    ]
    assert main(["job", "load-database", *options]) == 1
    assert "SEGMENTS_PASSWORD" in capsys.readouterr().err
