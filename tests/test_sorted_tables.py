"""Key-range reads return all of a batch's keys without scanning more as a sorted table grows."""

import pytest

from cohortwise.operators.frames import create_small_dataframe
from cohortwise.session import scoped_settings
from cohortwise.sources.sorted import (
    MAX_RANGES,
    PAGE_ROWS,
    key_ranges,
    read_key_ranges,
    write_sorted,
)


def get_scan_metric(df, metric):
    """Return a Parquet scan metric from a DataFrame that has already been collected."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply(metric).value()


@pytest.mark.parametrize("history", [100_000, 1_000_000])
def test_late_keys_do_not_trigger_full_scan(spark, tmp_path, history):
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_sorted(spark.range(history).repartition(3), "id", str(tmp_path))
    late_keys = [3, 5_000, history // 2]
    keys = [*range(history - 1_000, history), *late_keys]
    ranges = key_ranges(
        create_small_dataframe(spark, zip([*keys, None]), "id bigint"), "id"
    )
    result_df = read_key_ranges(spark, [str(tmp_path)], "id bigint", "id", ranges)
    assert {row.id for row in result_df.collect()} == set(keys)
    assert get_scan_metric(result_df, "numOutputRows") <= len(keys) + 2 * PAGE_ROWS * (
        len(late_keys) + 1
    )
    assert (
        get_scan_metric(result_df, "numFiles")
        == get_scan_metric(result_df, "numPartitions")
        == 3
    )
    assert len(result_df.inputFiles()) > 3


def test_reads_partitioned_and_unpartitioned_tables_together(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("dense", "sparse", "plain")]
    dense_df = spark.range(-20_000, 20_000)
    write_sorted(dense_df, "id", paths[0])
    write_sorted(dense_df.selectExpr("shiftleft(id, 48) + 1 AS id"), "id", paths[1])
    write_sorted(dense_df, "id", paths[2], banded=False)
    result_df = read_key_ranges(
        spark, paths, "id bigint", "id", [(-1, 1), (2**62, 2**62 + 1)]
    )
    assert sorted(key for (key,) in result_df.collect()) == [
        -1,
        -1,
        0,
        0,
        1,
        1,
        1,
        2**62 + 1,
    ]
    partition_dirs = [
        entry.name for entry in (tmp_path / "sparse").iterdir() if entry.is_dir()
    ]
    assert [name.partition("=")[0] for name in partition_dirs] == ["band_first"] * 2


@pytest.mark.parametrize(
    "keys", [[], [0], [-(2**63), 0, 2**63 - 1], [n**3 for n in range(500)]]
)
def test_key_ranges_cover_all_keys_within_max_ranges(spark, tmp_path, keys):
    batch_df = create_small_dataframe(spark, zip(keys), "id bigint")
    write_sorted(batch_df, "id", str(tmp_path))
    ranges = key_ranges(batch_df, "id")
    assert len(ranges) <= MAX_RANGES
    assert read_key_ranges(
        spark, [str(tmp_path)], "id bigint", "id", ranges
    ).count() == len(keys)
