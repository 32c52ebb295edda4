"""Language identification with support for multilingual documents.

Training counts hashed character n-grams per language over all labelled documents. Prediction splits
each text into short spans, scores them under every language, and infers the mixture. Only the
counts are shuffled, and the model size depends only on the number of languages.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.batches import (
    sizes_to_offsets,
    map_text_chunks,
    iter_text_chunks,
    text_or_empty,
    expand_struct,
)
from cohortwise.llm.mixture import Spans, select_mixture
from cohortwise.llm.ngrams import code_points, ngram_buckets, sum_rows
from cohortwise.operators.frames import collect_bounded

UNDETERMINED = "und"
ORDERS = (1, 3, 4)
BUCKET_BITS = 17
MAX_LANGUAGES = 256
SPAN_CHARS = 32
PENALTY = 5.0
MIN_SCORE = 0.3

_NUM_BUCKETS = 1 << BUCKET_BITS
# Fraction of each language's probability mass distributed uniformly to cover unseen n-grams.
_SMOOTHING = 0.01
_SPACE, _PADDING = ord(" "), 0
_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


def _split_letter_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised code points and the number of spans per text.

    Texts are reduced to lowercase letters with a single space around each word, then padded to
    whole spans so that no n-gram crosses into the next text. A text without letters has no spans.
    """
    points, sizes = code_points(texts)
    alphabet = np.arange(points.max(initial=0) + 1, dtype=np.uint32).view("U1")
    is_letter = np.strings.isalpha(alphabet)
    char_map = np.full(len(alphabet), _SPACE, np.uint32)
    is_upper = np.strings.isupper(alphabet) & is_letter
    char_map[is_letter] = alphabet[is_letter].view(np.uint32)
    char_map[is_upper] = (
        np.strings.lower(alphabet[is_upper]).astype("U1").view(np.uint32)
    )

    segments = [np.empty(0, np.uint32)]
    span_counts = np.zeros(len(texts), np.int64)
    for row, text in enumerate(
        np.split(char_map.take(points), sizes_to_offsets(sizes)[1:-1])
    ):
        text = np.concatenate([char_map[:1], text, char_map[:1]])
        keep_mask = text != _SPACE
        if keep_mask.any():
            keep_mask[1:] |= keep_mask[:-1]
            keep_mask[0] = True
            text = text[keep_mask]
            span_counts[row] = -(-(len(text) + max(ORDERS)) // SPAN_CHARS)
            segments += [
                text,
                np.full(span_counts[row] * SPAN_CHARS - len(text), _PADDING, np.uint32),
            ]
    return np.concatenate(segments), span_counts


def _hash_span_ngrams(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Yield buckets of shape (span, position) per n-gram order. Padding maps to an extra bucket."""
    for order, buckets in ngram_buckets(symbols, ORDERS, BUCKET_BITS):
        is_padding = symbols == _PADDING
        buckets[is_padding | np.roll(is_padding, 1 - order)] = _NUM_BUCKETS
        yield buckets.reshape(-1, SPAN_CHARS)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS + 1, np.int64))
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            for texts in iter_text_chunks(
                [batch["text"].filter(pc.equal(batch["language"], language))]
            ):
                for buckets in _hash_span_ngrams(_split_letter_spans(texts)[0]):
                    counts[language] += np.bincount(
                        buckets.ravel(), minlength=_NUM_BUCKETS + 1
                    )
    for language, bucket_counts in counts.items():
        observed = np.flatnonzero(bucket_counts[:_NUM_BUCKETS])
        yield pa.record_batch(
            {
                "cell": language * _NUM_BUCKETS + observed,
                "count": bucket_counts[observed],
            }
        )


@dataclass(frozen=True)
class LanguageModel:
    """The trained ``languages`` and their n-gram log-probabilities, of shape (bucket, language)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def from_counts(
        cls, languages: tuple[str, ...], counts: np.ndarray
    ) -> "LanguageModel":
        """Build a model from (language, bucket) counts, excluding languages with no n-grams.

        Probabilities are stored as log ratios to a uniform distribution, so random text scores
        below zero for every language.
        """
        observed = np.flatnonzero(counts.any(axis=1))
        frequencies = counts[observed] / counts[observed].sum(axis=1, keepdims=True)
        log_probs = np.zeros((_NUM_BUCKETS + 1, len(observed)), np.float32)
        log_probs[:_NUM_BUCKETS] = np.log(
            (1 - _SMOOTHING) * _NUM_BUCKETS * frequencies + _SMOOTHING
        ).T
        return cls(tuple(languages[index] for index in observed), log_probs)

    def predict(self, texts: pa.Array, penalty: float = PENALTY) -> dict[str, pa.Array]:
        """Compute the output columns of ``identify_languages`` for a chunk of texts."""
        symbols, span_counts = _split_letter_spans(texts)
        shares = np.zeros((len(texts), len(self.languages)))
        scores = np.zeros(len(texts))
        if self.languages and span_counts.any():
            span_scores = sum(
                sum_rows(self.log_probabilities, buckets)
                for buckets in _hash_span_ngrams(symbols)
            )
            lengths = np.count_nonzero(symbols.reshape(-1, SPAN_CHARS), axis=1)
            spans = Spans(
                span_scores.T.astype(float, order="C"),
                lengths,
                span_counts[span_counts > 0],
            )
            proportions = select_mixture(spans, penalty)
            shares[span_counts > 0] = proportions.T
            scores[span_counts > 0] = proportions.max(axis=0) * _compute_confidence(
                spans, proportions
            )

        rows, lang_ids = np.nonzero(shares)
        lang_ids = lang_ids[np.lexsort((-shares[rows, lang_ids], rows))]
        names = pa.array(self.languages, pa.string()).take(lang_ids)
        mixture = pa.StructArray.from_arrays(
            [names, shares[rows, lang_ids]], ["lang", "share"]
        )
        offsets = sizes_to_offsets(np.count_nonzero(shares, axis=1))
        primary_langs = names.take(pa.array(offsets[:-1], mask=~shares.any(axis=1)))
        return {
            "lang_pred": primary_langs.fill_null(UNDETERMINED),
            "score": scores.clip(0, 1),
            "languages": pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), mixture
            ),
        }


def _compute_confidence(spans: Spans, proportions: np.ndarray) -> np.ndarray:
    """Return the primary language's posterior on its spans, against other or unknown languages."""
    is_primary = np.arange(len(proportions))[:, None] == proportions.argmax(axis=0)
    responsibilities, _ = spans.responsibilities(proportions)
    primary_weights = (responsibilities * spans.spread(is_primary)).sum(axis=0)
    # Each character appears in sum(ORDERS) n-grams, so divide to count its evidence only once.
    evidence = spans.total(spans.log_likelihoods * primary_weights) / sum(ORDERS)
    log_normalizer = np.logaddexp(np.logaddexp.reduce(evidence, axis=0), 0)
    return np.exp((evidence * is_primary).sum(axis=0) - log_normalizer)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train on the full ``text`` of every row with a ``lang`` label, including duplicate rows.

    Raises an error if there are more than ``MAX_LANGUAGES`` distinct labels. Returns an empty model
    if there are none.
    """
    docs = docs.select("lang", text_or_empty().alias("text")).dropna()
    labels = collect_bounded(docs.select("lang").distinct(), MAX_LANGUAGES, "languages")
    languages = tuple(sorted(row.lang for row in labels))
    counts = np.zeros(len(languages) * _NUM_BUCKETS, np.float32)
    if languages:
        lang_id = F.array_position(F.lit(list(languages)), F.col("lang")) - 1
        labelled = docs.select(lang_id.alias("language"), "text")
        partial_counts = labelled.mapInArrow(_count_ngrams, "cell long, count long")
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return LanguageModel.from_counts(languages, counts.reshape(-1, _NUM_BUCKETS))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages``, predicted only from the full ``text``.

    ``languages`` lists the detected languages and their shares, by descending share and then name.
    ``lang_pred`` is the first of them, and ``score`` is its share times its confidence: about
    0.5 for a text that is half in another language, and near 0 for an unknown script.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is
    empty. All rows are preserved, including duplicates. Existing columns are preserved unless an
    output column has the same name.
    """
    return expand_struct(docs, _predict_language(model, penalty))


def _predict_language(model: LanguageModel, penalty: float) -> Column:
    return map_text_chunks(
        lambda chunks: (model.predict(texts, penalty) for texts in chunks), _SCHEMA
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows whose primary language is in ``languages`` and scores at least ``min_score``.

    Rows are returned unchanged, and ``languages`` defaults to all of the model's languages. An
    empty model cannot classify, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    prediction = _predict_language(model, PENALTY)
    is_allowed = prediction["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    return docs.filter(is_allowed & (prediction["score"] >= min_score))
