"""Integration tests for the ad report and landing directory jobs, using files on disk."""

import logging
from datetime import date

import pytest

from cohortwise.errors import InvalidInputError, MissingInputError
from cohortwise.jobs import ads, landing, overviews
from cohortwise.operators.ads import AD_STATS_SCHEMA
from cohortwise.plans import landing_sql
from cohortwise.plans.ads import merge_daily_ad_stats
from cohortwise.plans.ads_sql import MERGE_DAILY_AD_STATS
from cohortwise.plans.logs import preview_displays
from cohortwise.sources.files import read_export
from tests.support.duck import assert_matches_sql
from tests.support.files import csv_records, text_lines, write_text_files
from tests.support.warehouses import EDGE_CASE_TABLES, CSV_FILES, at, write_warehouse


def write_click_log(directory, *lines):
    return write_text_files(
        directory, {"clicks.csv": ["display_id,ad_id,clicked", *lines]}
    )


@pytest.fixture
def landed(tmp_path):
    return write_text_files(tmp_path / "landing", CSV_FILES)


def test_ad_report_is_sorted_and_overwritten(spark, tmp_path):
    report_dir = str(tmp_path / "report")
    ads.write_ad_report(spark, write_click_log(tmp_path / "old", "1,99,1"), report_dir)
    clicks_dir = write_click_log(
        tmp_path / "new", "1,5,0", "1,6,1", "2,6,1", "2,5,1", "3,,1", "3,7,"
    )
    assert ads.write_ad_report(spark, clicks_dir, report_dir) == (6, 3)
    assert [list(record.values()) for record in csv_records(report_dir)] == [
        ["6", "2", "2", "100.0"],
        ["5", "2", "1", "50.0"],
        ["7", "0", "0", ""],
    ]


def test_ad_overview(spark, tmp_path):
    clicks_dir = write_click_log(
        tmp_path, "1,5,1", "2,5,0", "1,6,1", "2,6,1", *["3,6,0"] * 6, "4,7,1"
    )
    overview = overviews.describe_ads(spark, clicks_dir, min_views=2)
    assert [df.collect() for df in overview] == [
        [(2, 3, 3)],
        [(10, 3, 30.0)],
        [("clicked", 3, 0.3), ("not_clicked", 7, 0.7)],
        [(12, 0.24, 0.26, 1), (25, 0.5, 0.52, 1)],
        [(5, 2, 1, 0.5)],
        [(1, 6, 8, 2, 0.25), (2, 5, 2, 1, 0.5)],
    ]


@pytest.mark.parametrize("job", [ads.write_ad_report, landing.write_daily_ad_report])
def test_missing_input_fails_job_before_writing(spark, tmp_path, job):
    with pytest.raises(MissingInputError, match="not found"):
        job(spark, str(tmp_path / "gone"), str(tmp_path / "output"))
    assert not list(tmp_path.iterdir())


def test_merge_delivery_is_idempotent_and_rejects_out_of_order_days(spark, tmp_path):
    totals_dir = str(tmp_path / "totals")
    monday_dir = write_click_log(tmp_path / "monday", "1,5,1", "1,6,0")
    friday_dir = write_click_log(tmp_path / "friday", "2,6,1", "2,7,")
    assert ads.merge_delivery(spark, monday_dir, totals_dir, date(2024, 4, 8))
    assert ads.merge_delivery(spark, friday_dir, totals_dir, date(2024, 4, 12))
    assert not ads.merge_delivery(
        spark, friday_dir, totals_dir, date(2024, 4, 12), str(tmp_path / "csv")
    )
    assert [record["total_views"] for record in csv_records(tmp_path / "csv")] == [
        "1",
        "2",
        "0",
    ]
    with pytest.raises(InvalidInputError):
        ads.merge_delivery(spark, monday_dir, totals_dir, date(2024, 4, 9))
    assert sorted(map(tuple, ads.ad_totals(spark, totals_dir).read().collect())) == [
        (5, 1, 1, 100.0, "kept"),
        (6, 2, 1, 50.0, "updated"),
        (7, 0, 0, None, "inserted"),
    ]


def test_stored_totals_merge_new_days_incrementally(spark, awkward, tmp_path):
    new_clicks = [(1, 1, 1, at(0), at(day * 24 * 60)) for day in (2, 3, 5)]
    updated_warehouse = write_warehouse(
        tmp_path / "grown", {"ad_clicks": EDGE_CASE_TABLES["ad_clicks"] + new_clicks}
    )
    for warehouse in (awkward, updated_warehouse, updated_warehouse):
        totals_df = merge_daily_ad_stats(spark, warehouse, str(tmp_path / "totals"))
        assert_matches_sql(totals_df, warehouse, MERGE_DAILY_AD_STATS)


def test_stored_totals_include_new_rows_for_open_and_closed_days(
    spark, tmp_path, caplog
):
    rows, totals_dir = [], str(tmp_path / "totals")
    for step, arrival_minutes in enumerate([[0, 130], [140], [150, 2_000], [10]]):
        rows += [(1, minute % 20, 1, at(0), at(minute)) for minute in arrival_minutes]
        warehouse = write_warehouse(tmp_path / str(step), {"ad_clicks": rows})
        merge_daily_ad_stats(spark, warehouse, totals_dir)
        assert_matches_sql(
            ads.ad_totals(spark, totals_dir).read(), warehouse, MERGE_DAILY_AD_STATS
        )
        assert ("counting those days again" in caplog.text) == (step == 3)


def test_preview_logs_schema(spark, awkward, caplog):
    with caplog.at_level(logging.INFO, "cohortwise"):
        preview_displays(spark, awkward)
    assert (
        "display_id bigint, uuid string, event_at timestamp, arrived_at timestamp"
        in caplog.text
    )


def test_landing_check_on_raw_files(spark, awkward, landed, caplog):
    files_df = landing.check_landing(spark, landed)
    assert_matches_sql(files_df, awkward, landing_sql.LANDING_FILE_CHECK)
    assert "No usable" not in caplog.text


def test_landing_check_warns_about_missing_log(spark, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        landing.check_landing(spark, write_click_log(tmp_path, "1,2,0"))
    assert "No usable events file" in caplog.text
    assert "No usable clicks file" not in caplog.text


def test_load_clicks_quarantines_invalid_lines(spark, awkward, landed, tmp_path):
    loaded_df = landing.load_clicks(spark, landed, str(tmp_path / "table"))
    expected_sql = f"SELECT * EXCLUDE (line_id) FROM ({landing_sql.CSV_SCAN_CLICKS})"
    assert_matches_sql(loaded_df.drop("line_id", "line"), awkward, expected_sql)
    field_count_errors = spark.read.parquet(
        str(tmp_path / "table" / "status=field_count")
    ).collect()
    assert sorted(row.line for row in field_count_errors) == [
        "",
        "1,,7",
        "4,7",
        "4,7,1,",
        "4;7;1",
    ]


def test_daily_report_accounts_for_every_file_and_is_idempotent(
    spark, awkward, landed, tmp_path
):
    output_dir = tmp_path / "output"
    for _ in range(2):
        landing.write_daily_ad_report(spark, landed, str(output_dir))
        report_df = read_export(
            spark, str(output_dir / landing.REPORT), AD_STATS_SCHEMA
        )
        assert_matches_sql(report_df, awkward, landing_sql.DAILY_AD_STATS)

    quarantine_dirs = (output_dir / landing.UNUSABLE_FILES).glob("file_name=*")
    assert {
        path.name.removeprefix("file_name="): text_lines(path)
        for path in quarantine_dirs
    } == {
        name: CSV_FILES[name]
        for name in ("clicks-no-flag.csv", "clicks-blank-header.csv")
    }
    invalid_rows = spark.read.parquet(str(output_dir / landing.BAD_LINES)).collect()
    assert len(invalid_rows) == 14
    assert ("clicks-a.csv", "bad_value", "5,7,yes") in [row[1:] for row in invalid_rows]
