"""Exact quality signal counts and held-out classifier accuracy. Low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from cohortwise.llm import quality, queries, queries_sql
from cohortwise.llm.quality_signals import BUCKETS, QualitySignals
from cohortwise.operators.frames import create_small_dataframe
from tests.llm.corpus import ODD_TEXTS, assert_columns_match_sql, documents, prose

LABELS_SCHEMA = "doc_id long, quality int"


def test_query_matches_sql(spark, corpus):
    actual = queries.quality_verdicts(spark, corpus).toArrow()
    assert_columns_match_sql(actual, corpus, queries_sql.QUALITY_COUNTS)
    for row in actual.to_pylist():
        assert row["kept"] == (
            not row["base_failed"] and row["probability"] >= quality.THRESHOLD
        )


def test_held_out_accuracy_and_calibration_with_noisy_labels(spark):
    transforms = [
        str,
        str,
        lambda text: text.upper(),
        lambda text: text.replace(" ", " | "),
    ]
    docs_df = documents(spark, [transforms[i % 4](prose(i)) for i in range(1_200)])
    # One label in eleven is flipped, so a calibrated model has about 91% confidence.
    labels = [(i, int((i % 4 < 2) != (i % 11 == 0))) for i in range(1_000)]
    model = quality.train_quality_model(
        docs_df, create_small_dataframe(spark, labels, LABELS_SCHEMA), max_rows=800
    )
    held_out = quality.score_quality(docs_df.filter("doc_id >= 1000"), model).collect()
    assert np.mean([row.kept == (row.doc_id % 4 < 2) for row in held_out]) > 0.97
    assert (
        0.8
        < np.mean([max(row.probability, 1 - row.probability) for row in held_out])
        < 0.97
    )


def test_batch_scores_match_per_document_dot_products():
    texts = [text or "" for text in ODD_TEXTS]
    weights = np.random.default_rng(7).normal(size=BUCKETS)
    expected = [
        next(QualitySignals(pa.array([text])).features()) @ weights for text in texts
    ]
    assert QualitySignals(pa.array(texts)).dot(weights) == pytest.approx(expected)


def test_base_rules_at_boundary_values():
    distinct = [f"w{i}" for i in range(100)]
    texts = [
        distinct[:49],
        distinct[:50],
        ["a"] * 50 + distinct[:50],
        ["a"] * 51 + distinct[:49],
    ]
    counts = QualitySignals(pa.array(map(" ".join, texts))).counts()
    assert counts["base_failed"].tolist() == [True, False, False, True]


def test_platt_scaling_recovers_slope_and_intercept():
    rng = np.random.default_rng(8)
    margins = rng.normal(size=20_000)
    labels = rng.random(len(margins)) < 1 / (1 + np.exp(-(2 * margins - 1)))
    assert quality.fit_platt_scaling(margins, labels) == pytest.approx((2, -1), abs=0.1)


@pytest.mark.parametrize("labels", [[], [(1, 1), (1, 1), (None, 0), (2, None), (4, 7)]])
def test_falls_back_to_base_rules_without_both_classes(spark, unruly, labels):
    model = quality.train_quality_model(
        unruly, create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )
    actual = (
        quality.score_quality(unruly, model)
        .select("n_words", "kept", "label")
        .collect()
    )
    assert sorted(actual) == [(0, False, "my label")] * 2 + [(80, True, "my label")] * 6
