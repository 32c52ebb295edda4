"""Tests for file format round trips and reading raw lines."""

import json
import math
import random
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from cohortwise import storage
from cohortwise.errors import ConfigurationError, InvalidInputError, MissingInputError
from cohortwise.operators.frames import cached, create_small_dataframe
from cohortwise.session import scoped_settings
from cohortwise.sources import files
from cohortwise.sources.labelled import read_labelled_reviews
from cohortwise.sources.lines import read_ordered_lines, write_files
from tests.support.files import csv_records, text_lines, write_text_files

# Synthetic test data: every short combination of characters that need special handling in CSV.
TRICKY_TEXTS = [
    "".join(chars) for n in (1, 2, 3) for chars in product('a ,"\\\n\r#\t\0é', repeat=n)
]
TEXT_SCHEMA = "first string, id int, last string"


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    texts = [*TRICKY_TEXTS, "null", "N/A", "x" * 100_000, None]
    rows = [(text, row_id, text) for row_id, text in enumerate(texts)]
    files.write_csv(
        create_small_dataframe(spark, rows, TEXT_SCHEMA), str(tmp_path), ["id"]
    )
    actual = (
        files.read_export(spark, str(tmp_path), TEXT_SCHEMA).orderBy("id").collect()
    )
    assert list(map(tuple, actual)) == rows
    assert [record["last"] for record in csv_records(tmp_path)] == [
        text or "" for text in texts
    ]


def test_csv_round_trip_preserves_doubles(spark, tmp_path):
    values = [0.1 + 0.2, 1e-300, 1e22, math.inf, -math.inf, math.nan, None]
    schema = "id int, value double"
    files.write_summary(
        create_small_dataframe(spark, enumerate(values), schema), str(tmp_path), ["id"]
    )
    actual = files.read_export(spark, str(tmp_path), schema).collect()
    assert [repr(row.value) for row in actual] == list(map(repr, values))


def test_read_csv_resolves_columns_by_name_and_distinguishes_empty_from_null(
    spark, tmp_path
):
    input_dir = write_text_files(
        tmp_path, {"a.csv": ["page,uuid,id", 'x,"",1', "y,,2", "z, a ,3"]}
    )
    actual = files.read_csv(spark, input_dir, "id bigint, uuid string").collect()
    assert list(map(tuple, actual)) == [(1, ""), (2, None), (3, " a ")]
    assert dict(files.read_csv(spark, input_dir).dtypes)["id"] == "int"


def test_read_csv_raises_on_missing_or_invalid_input(spark, tmp_path):
    input_dir = write_text_files(tmp_path / "in", {"a.csv": ["id", "seven"]})
    with pytest.raises(MissingInputError, match="click log not found"):
        files.read_csv(spark, str(tmp_path / "gone"), description="click log")
    with pytest.raises(InvalidInputError, match="uuid"):
        files.read_csv(spark, input_dir, "id bigint, uuid string")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        files.read_csv(spark, input_dir, "id bigint").collect()


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_unrelated_files_are_not_overwritten(spark, tmp_path, target):
    write_text_files(tmp_path, {"notes.txt": ["keep me"]})
    with pytest.raises(InvalidInputError, match="notes.txt"):
        files.write_parquet(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("place", ["", "id=0"])
def test_committed_output_with_unrelated_file_is_not_overwritten(
    spark, tmp_path, place
):
    df = spark.range(1).selectExpr("id", "id AS copy")
    files.write_partitioned(df, str(tmp_path), "id", "parquet")
    write_text_files(tmp_path / place, {"notes.txt": ["keep me"]})
    with pytest.raises(InvalidInputError, match="notes.txt"):
        files.write_parquet(df, str(tmp_path))


def test_input_is_not_overwritten_even_when_cached(spark, tmp_path):
    materialized_df = files.materialize_parquet(spark.range(3), str(tmp_path))
    with cached(materialized_df.distinct()) as cached_df, pytest.raises(
        InvalidInputError, match="is an input"
    ):
        files.write_csv(cached_df, f"file:{tmp_path}/")
    assert materialized_df.count() == 3


def test_json_lines_preserve_null_fields(spark, tmp_path):
    rows = [("a\nb", 1, None)]
    files.write_json_lines(
        create_small_dataframe(spark, rows, TEXT_SCHEMA), str(tmp_path)
    )
    assert list(map(json.loads, text_lines(tmp_path))) == [
        {"first": "a\nb", "id": 1, "last": None}
    ]
    assert (
        list(map(tuple, files.read_json_lines(spark, str(tmp_path)).collect())) == rows
    )


def test_round_trip_preserves_line_order_across_input_splits(spark, tmp_path):
    rng = random.Random(1)
    content = {
        name: ["x" * rng.randrange(9) for _ in range(num_lines)]
        for name, num_lines in [
            ("large.csv", 3_000),
            ("small.csv", 4),
            ("medium.csv", 500),
        ]
    }
    input_dir = write_text_files(tmp_path / "in", content)
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, small_partition_conf):
        lines_df = read_ordered_lines(spark, input_dir)
        assert sorted(row.line_id for row in lines_df.collect()) == list(range(3_504))
        write_files(lines_df, str(tmp_path / "out"))
    assert {
        name: text_lines(tmp_path / "out" / f"file_name={name}") for name in content
    } == content


def test_duplicate_file_names_are_rejected(spark, tmp_path):
    for day in ("monday", "tuesday"):
        write_text_files(tmp_path / day, {"clicks.csv": ["ad_id"]})
    with pytest.raises(InvalidInputError, match="same name"):
        read_ordered_lines(spark, str(tmp_path / "*"))


def test_labelled_files_require_cluster_column(spark, tmp_path):
    labelled_dir = write_text_files(
        tmp_path / "a", {"a.csv": ['cluster,user_id,text\n3,007,"a\nb"']}
    )
    (row,) = read_labelled_reviews(spark, labelled_dir).collect()
    assert (row.cluster_id, row.user_id, row.text) == (3, "007", "a\nb")
    with pytest.raises(InvalidInputError, match="cluster_id"):
        read_labelled_reviews(
            spark, write_text_files(tmp_path / "b", {"b.csv": ["text", "a"]})
        )


def test_materialize_writes_to_shared_storage(spark):
    materialized_df = storage.materialize(spark.range(3), "numbers")
    root = Path(storage.shared_root(spark).removeprefix("file:"))
    assert all(str(root) in file for file in materialized_df.inputFiles())
    assert materialized_df.count() == 3


def test_cluster_without_shared_storage_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        storage.shared_root(SimpleNamespace(conf={}, sparkContext=context))
