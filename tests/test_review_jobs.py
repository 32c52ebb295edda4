"""File-based integration tests for the price repair, review segmentation and explorer jobs."""

import json
import math
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortwise.errors import InvalidInputError, MissingInputError
from cohortwise.jobs import explorer, price_repair, reviews
from cohortwise.plans.clusters import explore_reviews, explorer_filter_options
from cohortwise.plans.review_lines import repair_jsonl
from cohortwise.plans.review_lines_sql import PRICE_OUTCOMES, PRICE_REPAIR_AUDIT
from cohortwise.plans.reviews_sql import REVIEW_POINTS
from cohortwise.sources.tables import table_path
from tests.support.duck import assert_matches_sql, run_sql
from tests.support.files import csv_records, text_lines, write_text_files
from tests.support.warehouses import JSON_FILES, write_warehouse


@pytest.fixture(scope="module")
def records(awkward):
    return run_sql(awkward, "FROM reviews_raw").to_pylist()


@pytest.fixture(scope="module")
def review_files(records, tmp_path_factory):
    lines = [json.dumps({**record, "images": [{"width": 1}]}) for record in records]
    # JSON has no NaN, so it is written as a string, as Spark does.
    lines = [line.replace('"rating": NaN', '"rating": "NaN"') for line in lines]
    return write_text_files(
        tmp_path_factory.mktemp("reviews"), {"reviews.jsonl": lines}
    )


@pytest.fixture(scope="module")
def run(spark, review_files, tmp_path_factory) -> Path:
    """Run the full segmentation pipeline and return its output directory."""
    output_dir = tmp_path_factory.mktemp("run")
    reviews.segment_reviews(spark, review_files, str(output_dir))
    return output_dir


def test_repair_modifies_only_price(spark, warehouse, tmp_path):
    repaired_df = repair_jsonl(spark, warehouse, str(tmp_path))
    assert_matches_sql(repaired_df.drop("record"), warehouse, PRICE_OUTCOMES)
    lines = {
        r["line_id"]: r["line"]
        for r in run_sql(warehouse, "FROM review_lines").to_pylist()
    }
    rows = repaired_df.collect()
    for row in rows:
        price_update = {} if row.price is None else {"price": row.price}
        assert json.loads(row.record) == json.loads(lines[row.line_id]) | price_update
        assert not isinstance(json.loads(row.record).get("price"), bool)
    assert Counter(text_lines(tmp_path / "kind=records")) == Counter(
        row.record for row in rows
    )


def test_repair_counts_and_writes_error_records(spark, awkward, tmp_path):
    input_dir = write_text_files(tmp_path / "in", JSON_FILES)
    counts = price_repair.repair_reviews(spark, input_dir, str(tmp_path / "out"))
    assert [counts._asdict()] == run_sql(awkward, PRICE_REPAIR_AUDIT).to_pylist()
    errors = list(map(json.loads, text_lines(tmp_path / "out" / "kind=problems")))
    assert len(errors) == counts.error_count
    error_details = {
        (error["file_name"], error["outcome"], error["line"]) for error in errors
    }
    assert ("reviews-b.jsonl", "dropped", '{"a": 1}{"price": 2}') in error_details


def test_repair_supports_custom_field(spark, tmp_path):
    input_dir = write_text_files(
        tmp_path / "in", {"a.jsonl": ['{"net.cost": "$5", "price": "$6"}']}
    )
    price_repair.repair_reviews(
        spark, input_dir, str(tmp_path / "out"), field="net.cost"
    )
    (record,) = text_lines(tmp_path / "out" / "kind=records")
    assert json.loads(record) == {"net.cost": 5, "price": "$6"}


def test_features_from_json_lines(spark, awkward, review_files, tmp_path):
    reviews.build_review_features(spark, review_files, str(tmp_path))
    assert_matches_sql(spark.read.parquet(str(tmp_path)), awkward, REVIEW_POINTS)


def test_exports_are_consistent_and_preserve_review_text(spark, run, records):
    text_by_id = {str(record["review_id"]): record["text"] for record in records}
    exported = csv_records(run / reviews.CLUSTERED)
    assert all(record["text"] == text_by_id[record["review_id"]] for record in exported)

    sizes = sorted(Counter(record["cluster_id"] for record in exported).items())
    for report in (reviews.PROFILES, reviews.PERSONAS):
        assert [
            (r["cluster_id"], int(r["size"])) for r in csv_records(run / report)
        ] == sizes
    assert len(csv_records(run / reviews.SAMPLES)) == sum(
        min(3, size) for _, size in sizes
    )

    (scores,) = csv_records(run / reviews.SCORES)
    _, clustered_df = reviews.read_clustered(spark, str(run))
    distances = [row.squared_distance for row in clustered_df.collect()]
    assert int(scores["num_reviews"]) == len(exported)
    assert float(scores["training_cost"]) == pytest.approx(sum(distances))
    assert 0 < float(scores["silhouette"]) <= 1


def test_model_comparison_matches_exported_scores_for_same_k(spark, run):
    row = reviews.compare_review_models(spark, str(run)).filter("k = 4").first()
    (scores,) = csv_records(run / reviews.SCORES)
    assert [row.size, row.cost, row.silhouette] == pytest.approx(
        list(map(float, scores.values()))
    )


def test_reloaded_model_reproduces_training_assignments(spark, run, records, tmp_path):
    # Use anonymous reviews, because re-ingesting a review increases its author's review count.
    training_rows = (
        reviews.read_clustered(spark, str(run))[1].filter("user_id IS NULL").collect()
    )
    expected = {
        row.review_id: (row.cluster_id, row.squared_distance) for row in training_rows
    }
    replayed = [
        (r["review_id"], "new", json.dumps(r))
        for r in records
        if r["review_id"] in expected
    ]
    input_path = table_path(
        write_warehouse(tmp_path / "in", {"review_lines": replayed}), "review_lines"
    )

    reviews.label_new_reviews(spark, input_path, str(run), str(tmp_path / "labels"))
    labelled = spark.read.parquet(str(tmp_path / "labels")).collect()
    assert len(expected) > 3
    assert {
        row.line_id: (row.cluster_id, row.squared_distance) for row in labelled
    } == expected


def test_pipeline_resumes_after_completed_repair_stage(spark, tmp_path):
    input_dir = write_text_files(tmp_path / "in", JSON_FILES)
    output_dir = str(tmp_path / "out")
    assert reviews.segment_review_lines(
        spark, input_dir, output_dir, stage="repair"
    ) == ["repair"]
    resumed_stages = reviews.segment_review_lines(
        spark, "gone", output_dir, resume=True
    )
    assert resumed_stages == ["features", "train", "export"]
    assert len(csv_records(Path(output_dir, reviews.CLUSTERED))) == 20


def review(number, **changes):
    """Build a complete synthetic review as a JSON line, omitting fields set to ``None``."""
    fields = {
        "review_id": number,
        "text": "word " * number,
        "title": "t",
        "rating": 1 + number % 5,
    }
    product = {
        "price": "9.5",
        "rating_number": "3",
        "average_rating": 4,
        "main_category": "A & B",
    }
    record = {**fields, **product, "verified_purchase": True, **changes}
    return json.dumps(
        {name: value for name, value in record.items() if value is not None}
    )


def test_all_jobs_parse_reviews_consistently(spark, tmp_path):
    malformed_lines = [review(5, rating=math.nan), "{broken"]
    valid_lines = [
        review(1, rating_number=12.0),
        review(2, price=1e7),
        review(3, price="12345678", review_id=None),
        review(4, review_id=None, line_id=777),
    ]
    input_dir = write_text_files(
        tmp_path / "in", {"a.jsonl": malformed_lines + valid_lines}
    )
    direct_dir, repaired_dir, chained_dir, pipeline_dir = (
        str(tmp_path / name) for name in "abcd"
    )
    reviews.build_review_features(spark, input_dir, direct_dir)
    price_repair.repair_reviews(spark, input_dir, repaired_dir)
    reviews.build_review_features(spark, repaired_dir, chained_dir)
    for stage in ("repair", "features"):
        reviews.segment_review_lines(spark, input_dir, pipeline_dir, stage=stage)

    for features_dir in (direct_dir, chained_dir, f"{pipeline_dir}/{reviews.FEATURES}"):
        rows = spark.read.parquet(features_dir).collect()
        assert sorted(row.review_length for row in rows) == [5, 10, 15, 20]
        assert len({row.review_id for row in rows}) == 4
    quarantined = (
        pq.read_table(Path(direct_dir, reviews.BAD_LINES))
        .sort_by("line_id")
        .to_pydict()
    )
    assert (quarantined["problem"], quarantined["line"]) == (
        ["dropped"] * 2,
        malformed_lines,
    )
    records = map(
        json.loads, text_lines(Path(pipeline_dir, reviews.REPAIRED, "kind=records"))
    )
    assert [record["line_id"] for record in records if "line_id" in record] == [777]


def test_stored_features_include_category_names(spark, tmp_path):
    input_dir = write_text_files(tmp_path / "in", {"a.jsonl": [review(1)]})
    output_dir = tmp_path / "out"
    reviews.build_review_features(spark, input_dir, str(output_dir), named=True)
    assert spark.read.parquet(str(output_dir)).first().cat_A_and_B == 1
    last_entry = (
        pq.read_table(output_dir / reviews.CATALOG).sort_by("position").to_pylist()[-1]
    )
    assert list(last_entry.values()) == [16, "cat_A_and_B", "A & B", 1, 1.0, None]
    reviews.build_review_features(spark, input_dir, str(output_dir))
    assert spark.read.parquet(str(output_dir)).schema["cat_1"].metadata == {
        "main_category": "A & B"
    }


def test_quarantines_overflow_rows_and_rejects_incomplete_retraining(
    spark, tmp_path, caplog
):
    overflow_lines = [review(7, price="9" * 400), review(8, average_rating=1e200)]
    input_dir = write_text_files(
        tmp_path / "in", {"a.jsonl": [*map(review, range(1, 7)), *overflow_lines]}
    )
    output_dir = tmp_path / "out"
    labels_dir = str(tmp_path / "labels")
    reviews.segment_reviews(spark, input_dir, str(output_dir))
    assert len(csv_records(output_dir / reviews.CLUSTERED)) == 6
    quarantined = pq.read_table(output_dir / reviews.FEATURES / reviews.OVERFLOW_ROWS)
    assert sorted(quarantined["review_id"].to_pylist()) == [7, 8]
    assert "2 overflowing" in caplog.text
    reviews.label_new_reviews(spark, input_dir, str(output_dir), labels_dir)
    assert Counter(pq.read_table(labels_dir)["status"].to_pylist()) == {
        "complete": 6,
        "overflow": 2,
    }

    reviews.segment_reviews(spark, input_dir, str(output_dir), stage="features")
    with pytest.raises(InvalidInputError, match="one finished run"):
        reviews.label_new_reviews(spark, input_dir, str(output_dir), labels_dir)


def test_uploads_are_parsed_with_per_file_headers(spark, tmp_path, caplog):
    uploads = {
        "gaps.csv": ["review_id,text,cluster", '1,"",9007199254740993.0', "2,N/A,"],
        "unlabelled.csv": ["review_id,rating", "3,4.0"],
    }
    paths = [str(Path(write_text_files(tmp_path, uploads), name)) for name in uploads]
    assert list(explorer.load_uploads(spark, paths, str(tmp_path / "table"))) == [
        "unlabelled"
    ]
    assert "Rejected the upload unlabelled" in caplog.text
    assert sorted(spark.read.parquet(str(tmp_path / "table")).collect()) == [
        ("gaps", 1, None, None, None, 9007199254740993, None),
        ("gaps", 2, None, None, None, None, "N/A"),
    ]
    profiles = explorer.describe_clusters(spark, paths[0]).profiles.collect()
    assert profiles == [(9007199254740993, 1, None)]
    assert "no rating column" in caplog.text
    assert (
        explorer.search_reviews(spark, paths[0], min_rating=3).first_page.count() == 2
    )


def test_profile_report_loads_without_source_reviews(spark, run, tmp_path):
    profiles = (
        explorer.open_profile_report(spark, str(run / reviews.PROFILES))
        .sort("place")
        .collect()
    )
    sizes = [int(record["size"]) for record in csv_records(run / reviews.PROFILES)]
    assert [row.size for row in profiles] == sorted(sizes, reverse=True)
    partial_dir = write_text_files(
        tmp_path / "in", {"a.csv": ["avg_price,cluster", "2.5,7.0"]}
    )
    assert explorer.open_profile_report(spark, partial_dir).collect() == [
        (7, *[None] * 6, 2.5, None)
    ]
    with pytest.raises(MissingInputError, match="profile report"):
        explorer.open_profile_report(spark, str(tmp_path / "gone"))


def test_explorer_reads_segmentation_export(spark, run, tmp_path):
    export_path = str(run / reviews.CLUSTERED)
    cluster_records = [
        record for record in csv_records(export_path) if record["cluster_id"] == "0"
    ]
    assert explorer.export_cluster(spark, export_path, 0, str(tmp_path)) == len(
        cluster_records
    )
    exported = csv_records(tmp_path / "cluster_0_reviews")
    assert sorted(exported, key=str) == sorted(cluster_records, key=str)

    high_rated = [r for r in csv_records(export_path) if float(r["rating"]) >= 3]
    matches = [record for record in high_rated if "drill" in record["text"].lower()]
    result = explorer.search_reviews(
        spark, export_path, min_rating=3, keyword="DRILL", rows=2
    )
    assert [row.total_matches for row in result.first_page.collect()] == [
        len(matches)
    ] * 2
    assert dict(result.ratings.collect()) == Counter(
        float(record["rating"]) for record in matches
    )
    assert result.top_words.first().word == "drill"
    assert explorer.describe_clusters(spark, export_path).profiles.count() == 4


@pytest.mark.parametrize("query", [explore_reviews, explorer_filter_options])
def test_explorer_rejects_table_without_cluster_column(spark, tmp_path, query):
    spark.range(1).toDF("review_id").write.parquet(
        table_path(str(tmp_path), "uploaded_reviews")
    )
    with pytest.raises(InvalidInputError, match="cluster_id"):
        query(spark, str(tmp_path))
