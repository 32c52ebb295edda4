"""Tests for atomic, idempotent updates to a keyed, versioned table."""

import pytest

from cohortwise.errors import InvalidInputError
from cohortwise.jobs.overviews import list_expired
from cohortwise.operators.frames import create_small_dataframe
from cohortwise.session import scoped_settings
from cohortwise.sources import versioned
from cohortwise.sources.versioned import VersionedTable
from cohortwise.storage import RETENTION_SETTING

SCHEMA = "key string, value bigint"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])


def rows(spark, **values):
    return create_small_dataframe(spark, values.items(), SCHEMA)


def test_upsert_overwrites_by_key_and_keeps_earlier_versions_readable(spark, table):
    assert table.read().collect() == []
    table.upsert(rows(spark, a=1, b=2), 0)
    table.upsert(rows(spark, b=None, c=4), 1)
    assert dict(table.read().collect()) == {"a": 1, "b": None, "c": 4}
    assert dict(table.read(before=1, keys=rows(spark, b=0)).collect()) == {"b": 2}
    table.replace(rows(spark, z=9), 5)
    assert dict(table.read().collect()) == {"z": 9}


def test_upsert_skips_duplicate_versions_and_rejects_out_of_order_versions(
    spark, table
):
    assert table.upsert(rows(spark, a=1), 3)
    assert not table.upsert(rows(spark, a=2), 3)
    with pytest.raises(InvalidInputError, match="later update"):
        table.upsert(rows(spark, a=3), 2)
    assert dict(table.read().collect()) == {"a": 1}


def test_failed_replace_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.replace(rows(spark, a=1), 0)
    fail_on_last_row_expr = "if(id < 8, id, raise_error('stop')) AS value"
    failing_df = spark.range(9).selectExpr("string(id) AS key", fail_on_last_row_expr)
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df, 1)
    assert dict(table.read().collect()) == {"a": 1}
    assert table.replace(rows(spark, a=2), 1)
    assert dict(table.read().collect()) == {"a": 2}


def test_compaction_preserves_rows_and_deletes_only_versions_from_same_writer(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_PENDING_CHANGES", 2)
    VersionedTable(spark, str(tmp_path), SCHEMA, ["key"]).upsert(rows(spark, k0=0), 0)
    for version in range(1, 8):
        table.upsert(rows(spark, last=version, **{f"k{version}": version}), version)
    assert dict(table.read().collect()) == {"last": 7, **{f"k{n}": n for n in range(8)}}
    # Versions 3 and 6 are snapshots. Version 3 is retained because readers may still be using it.
    assert table.versions() == [0, 3, 4, 5, 6, 7]


def test_retention_is_configurable_and_expired_versions_are_listed(
    spark, table, tmp_path
):
    VersionedTable(spark, str(tmp_path), SCHEMA, ["key"]).replace(rows(spark, a=0), 0)
    with scoped_settings(spark, {RETENTION_SETTING: "2"}):
        for version in range(1, 6):
            table.replace(rows(spark, a=version), version)
        assert table.versions() == [0, 3, 4, 5]
        assert list_expired(spark, str(tmp_path)) == [
            str(tmp_path / "0000000000-snapshot")
        ]


def test_compaction_writes_full_snapshot_regardless_of_size(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_PENDING_CHANGES", 2)
    table.replace(spark.range(5_000).selectExpr("string(id) AS key", "id AS value"), 0)
    for version in range(1, 7):
        table.upsert(rows(spark, last=version, **{str(version): -1}), version)
    expected = {str(n): -1 if 1 <= n < 7 else n for n in range(5_000)}
    assert dict(table.read().collect()) == {"last": 6, **expected}
    version_types = [path.name.partition("-")[2] for path in sorted(tmp_path.iterdir())]
    assert version_types == ["snapshot", "changes", "changes", "snapshot"]
    assert table.versions() == [3, 4, 5, 6]


def test_reads_merged_changes_in_existing_table(spark, table, tmp_path):
    table.replace(rows(spark, a=0, b=0, c=0), 0)
    table.upsert(rows(spark, b=1), 1)
    merged_df = rows(spark, b=3, c=2).selectExpr("*", "3L AS _version")
    merged_df.write.parquet(str(tmp_path / "0000000003-changes-since-1"))
    assert not table.upsert(rows(spark, a=3), 3)
    table.upsert(rows(spark, c=4), 4)
    assert dict(table.read().collect()) == {"a": 0, "b": 3, "c": 4}
