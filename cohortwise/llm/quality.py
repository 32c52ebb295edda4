"""Quality filtering with two heuristic rules and a calibrated classifier on hashed n-grams.

The classifier is an MLlib logistic regression trained on a bounded sample of labelled documents.
Part of the sample is held out to calibrate its margins into probabilities (Platt, "Probabilistic
outputs for support vector machines", 1999). Scoring is one pass over the texts with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cohortwise.llm.batches import (
    slice_by_bytes,
    map_text_chunks,
    sanitize_utf8,
    expand_struct,
)
from cohortwise.llm.quality_signals import BUCKETS, QualitySignals
from cohortwise.operators.frames import cached

THRESHOLD = 0.5
MAX_TRAINING_ROWS = 4_000
# The labelled sample is split into this many folds, and one is held out for calibration.
CALIBRATION_FOLDS = 4

_REGULARISATION = 0.01
_L1_RATIO = 0.5
_MAX_ITERATIONS = 25
_ROWS_PER_TASK = 700


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class QualityModel:
    """A linear model over hashed n-gram features, with its Platt scaling parameters."""

    weights: np.ndarray
    intercept: float
    slope: float = 1.0
    shift: float = 0.0

    def assess(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the counts, raw margin and probability of good quality for each text."""
        signals = QualitySignals(texts)
        margins = signals.dot(self.weights) + self.intercept
        probabilities = _sigmoid(self.slope * margins + self.shift)
        return {**signals.counts(), "margin": margins, "probability": probabilities}

    def assessment(self) -> Column:
        """Return a struct column that applies ``assess`` to the ``text`` column."""
        schema = (
            "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, margin double, probability double"
        )
        return map_text_chunks(lambda chunks: map(self.assess, chunks), schema)


def fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and shift using a damped Newton method.

    The targets are smoothed away from 0 and 1 so that a separable sample gives a finite slope.
    """
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(params: np.ndarray) -> float:
        return (np.logaddexp(0, design @ params) - targets * (design @ params)).sum()

    params = np.array([0.0, np.log((n_positive + 1) / (n_negative + 1))])
    for _ in range(50):
        probabilities = _sigmoid(design @ params)
        hessian = design.T * (probabilities * (1 - probabilities)) @ design
        step = np.linalg.lstsq(hessian, design.T @ (probabilities - targets))[0]
        params = min(
            (params - step / 2**halvings for halvings in range(8)), key=log_loss
        )
    return float(params[0]), float(params[1])


def _to_sparse_vector(features: np.ndarray) -> dict:
    """Convert a dense array to the SQL representation of an MLlib sparse vector."""
    indices = np.flatnonzero(features).astype(np.int32)
    return {
        "type": 0,
        "size": len(features),
        "indices": indices,
        "values": features[indices],
    }


def _build_feature_vectors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield labels and feature vectors for the texts that pass the base rules."""
    vector_type = to_arrow_type(VectorUDT.sqlType())
    for batch in batches:
        for rows in slice_by_bytes(batch["text"]):
            signals = QualitySignals(sanitize_utf8(batch["text"][rows]))
            vectors = pa.array(map(_to_sparse_vector, signals.features()), vector_type)
            labelled = pa.record_batch(
                {"label": batch["label"][rows], "features": vectors}
            )
            yield labelled.filter(~signals.counts()["base_failed"])


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample labelled documents by lowest id hash, deduplicated and in a deterministic order."""
    doc_labels = labels.filter(F.col("quality").isin(0, 1)).join(
        docs, "doc_id", "left_semi"
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(
        F.min("quality").cast("double").alias("label")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    sample = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return sample.repartition(max_rows // _ROWS_PER_TASK + 1).sortWithinPartitions(
        "doc_id"
    )


def _fit(train_df: DataFrame) -> QualityModel:
    schema = StructType().add("label", "double").add("features", VectorUDT())
    with cached(
        train_df.select("label", "text").mapInArrow(_build_feature_vectors, schema)
    ) as vectors:
        class_counts = dict(vectors.groupBy("label").count().collect())
        if len(class_counts) < 2:
            odds = (class_counts.get(1.0, 0) + 1) / (class_counts.get(0.0, 0) + 1)
            return QualityModel(np.zeros(BUCKETS), float(np.log(odds)))
        estimator = LogisticRegression(
            regParam=_REGULARISATION, elasticNetParam=_L1_RATIO, maxIter=_MAX_ITERATIONS
        )
        model = estimator.fit(vectors)
        return QualityModel(model.coefficients.toArray(), model.intercept)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Train on at most ``max_rows`` full texts whose ``quality`` in ``labels`` is 0 or 1.

    Texts that fail the base rules are excluded, since they are rejected regardless of their score.
    Conflicting labels resolve to the lower value. With fewer than two classes in the training set,
    every text gets the same probability (0.5 if there are no labels). With fewer than two classes
    in the calibration set, margins are left unscaled.
    """
    is_held_out = F.pmod(F.hash("doc_id"), F.lit(CALIBRATION_FOLDS)) == 0
    with cached(_sample_labelled_docs(docs, labels, max_rows)) as sample:
        model = _fit(sample.filter(~is_held_out))
        scored = expand_struct(sample.filter(is_held_out), model.assessment())
        calibration_set = (
            scored.filter(~F.col("base_failed")).select("margin", "label").toArrow()
        )
    is_positive = calibration_set["label"].to_numpy() == 1
    if is_positive.all() or not is_positive.any():
        return model
    slope, shift = fit_platt_scaling(calibration_set["margin"].to_numpy(), is_positive)
    return replace(model, slope=slope, shift=shift)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add each full text's counts, the classifier's ``margin`` and ``probability``, and ``kept``.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in a repeated word trigram). ``base_failed`` means fewer than 50 words or over half of them
    repeated. ``kept`` means the base rules pass and ``probability`` is at least ``threshold``.

    A null or empty text has no words and fails. All rows are preserved, including duplicates.
    Existing columns pass through unless a new column has the same name.
    """
    passes_filter = ~F.col("base_failed") & (F.col("probability") >= threshold)
    return expand_struct(docs, model.assessment()).withColumn("kept", passes_filter)
