"""Check model-fitting queries against brute-force results on features computed in SQL."""

import numpy as np
import pytest

from cohortwise.jobs import reviews as review_jobs
from cohortwise.operators.review_features import REVIEW_FEATURES
from cohortwise.operators.users import USER_FEATURES
from cohortwise.plans import review_model
from cohortwise.plans.clusters_sql import CLUSTER_PERSONAS, CLUSTER_PROFILES
from cohortwise.plans.review_lines_sql import JSONL_SCAN_REVIEWS, PRICE_OUTCOMES
from cohortwise.plans.reviews_sql import REVIEW_POINTS, TYPED_REVIEWS
from cohortwise.plans.segments_sql import FEATURES_BY_DISPLAY, FEATURES_BY_IMPRESSION
from cohortwise.sources.tables import read_table
from tests.support import brute_force
from tests.support.brute_force import to_matrix, standardize
from tests.support.duck import assert_matches_sql, run_sql

# Convert the repaired lines to the reviews_raw schema so the feature SQL can be reused.
POINTS_OF_REPAIRED_LINES = f"""
WITH reviews_raw AS MATERIALIZED (
    SELECT typed.* REPLACE (repaired.price::VARCHAR AS price,
                            rating_number::VARCHAR AS rating_number,
                            average_rating::VARCHAR AS average_rating), line_id AS review_id
    FROM ({JSONL_SCAN_REVIEWS}) AS typed JOIN ({PRICE_OUTCOMES}) AS repaired USING (line_id)
)
SELECT * FROM ({REVIEW_POINTS}) ORDER BY review_id
"""


def display_points(warehouse):
    return to_matrix(run_sql(warehouse, FEATURES_BY_DISPLAY), USER_FEATURES)


def impression_points(warehouse):
    non_null_sql = f"FROM ({FEATURES_BY_IMPRESSION}) WHERE total_clicks IS NOT NULL"
    return to_matrix(run_sql(warehouse, non_null_sql), USER_FEATURES)


def assert_sweep(rows, points):
    assert [row.k for row in rows] == list(
        range(2, min(10, len(np.unique(points, axis=0))) + 1)
    )
    for row in rows:
        cost = brute_force.assert_valid_kmeans_fit(
            points, row.centres, row.k, row.rounds
        )
        assert (row[1], row.cost) == (len(points), pytest.approx(cost))


def test_review_k_selection(spark, warehouse):
    points = standardize(to_matrix(run_sql(warehouse, REVIEW_POINTS), REVIEW_FEATURES))
    rows = review_model.review_k_selection(spark, warehouse).collect()
    assert_sweep(rows, points)
    for row in rows:
        labels = brute_force.squared_distances(points, row.centres).argmin(axis=1)
        assert row.silhouette == pytest.approx(
            brute_force.silhouette_scores(points, labels).mean()
        )


def test_review_cluster_report_matches_saved_model(spark, awkward, tmp_path):
    review_jobs.store_features(read_table(spark, awkward, "reviews_raw"), str(tmp_path))
    model = review_jobs.train_review_model(spark, str(tmp_path)).model
    features = run_sql(awkward, REVIEW_POINTS)
    points = standardize(to_matrix(features, REVIEW_FEATURES))
    brute_force.assert_valid_kmeans_fit(points, model.points, 4, model.iterations)

    labels = brute_force.squared_distances(points, model.points).argmin(axis=1).tolist()
    expected_sql = f"""
    WITH uploaded_reviews AS (
        FROM ({TYPED_REVIEWS})
        JOIN (SELECT unnest({features["review_id"].to_pylist()}) AS review_id,
                     unnest({labels})::BIGINT AS cluster_id) USING (review_id)
    )
    SELECT profiles.*, cluster_name
    FROM ({CLUSTER_PROFILES}) AS profiles JOIN ({CLUSTER_PERSONAS}) USING (cluster_id)
    """
    assert_matches_sql(
        review_model.review_cluster_report(spark, awkward), awkward, expected_sql
    )


def test_segment_review_lines(spark, warehouse):
    expected = run_sql(warehouse, POINTS_OF_REPAIRED_LINES)
    actual = (
        review_model.segment_review_lines(spark, warehouse).toArrow().sort_by("line_id")
    )
    assert actual["line_id"].to_pylist() == expected["review_id"].to_pylist()
    points = standardize(to_matrix(expected, REVIEW_FEATURES))
    brute_force.assert_clustered(actual, "cluster_id", points)


def test_scoring_keeps_all_records_and_labels_only_complete_ones(spark, warehouse):
    complete_ids = run_sql(warehouse, POINTS_OF_REPAIRED_LINES)["review_id"].to_pylist()
    scored_rows = review_model.score_new_reviews(spark, warehouse).collect()
    assert len(scored_rows) == len(run_sql(warehouse, PRICE_OUTCOMES))
    assert (
        sorted(row.line_id for row in scored_rows if row.cluster_id in range(4))
        == complete_ids
    )
    assert (
        sorted(row.line_id for row in scored_rows if row.status == "complete")
        == complete_ids
    )
