"""Text features for the quality filter: exact counts, and hashed word and character n-grams."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cohortwise.llm.batches import as_bytes, sizes_to_offsets
from cohortwise.llm.ngrams import code_points, ngram_buckets, split_words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

WORD_ORDERS = (1, 2)
CHAR_ORDERS = (2, 3, 4)
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


class QualitySignals:
    """Quality signals for a chunk of texts. Words are case-sensitive, split on ASCII whitespace."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts
        words, self._rows = split_words(texts)
        self._words = words.dictionary_encode()
        self._ids = self._words.indices.to_numpy()
        self._n_words = self._per_text(None)

    def _per_text(self, word_weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(self._rows, word_weights, len(self.texts)).astype(np.int64)

    def _in_repeated_window(self) -> np.ndarray:
        """Flag words in a window that repeats within its text. Matching is exact, not by hash."""
        last_offset = REPEAT_WINDOW - 1
        starts = np.flatnonzero(self._rows[last_offset:] == self._rows[:-last_offset])
        window_ids = self._rows[starts]
        for shift in range(REPEAT_WINDOW):
            window_ids = _dictionary_encode(
                window_ids * len(self._ids) + self._ids[starts + shift]
            )
        repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
        is_repeated = np.zeros(len(self._ids), bool)
        is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
        return is_repeated

    def counts(self) -> dict[str, np.ndarray]:
        """Return the exact counts for each text and whether it fails the base rules."""
        raw = as_bytes(self.texts)
        word_lengths = pc.utf8_length(self._words.dictionary).to_numpy()
        n_repeat_words = self._per_text(self._in_repeated_window())
        is_repetitive = 100 * n_repeat_words > MAX_REPEAT_PERCENT * self._n_words
        return {
            "n_words": self._n_words,
            "word_chars": self._per_text(word_lengths[self._ids]),
            "n_symbols": np.array(
                [len(text) - len(text.translate(None, SYMBOLS)) for text in raw]
            ),
            "n_dup_lines": np.array([_count_repeated_lines(text) for text in raw]),
            "n_repeat_words": n_repeat_words,
            "base_failed": (self._n_words < MIN_WORDS) | is_repetitive,
        }

    def _ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the hash buckets and per-text start and stop offsets for each n-gram type."""
        hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, as_bytes(self._words.dictionary)), "u4"
        )
        words = (hashes[self._ids], self._n_words)
        characters = code_points(self.texts)
        for (tokens, sizes), orders in (words, WORD_ORDERS), (characters, CHAR_ORDERS):
            starts = sizes_to_offsets(sizes)[:-1]
            for order, buckets in ngram_buckets(tokens, orders, BUCKET_BITS):
                yield buckets, starts, starts + np.maximum(sizes - order + 1, 0)

    def features(self) -> Iterator[np.ndarray]:
        """Yield each text's n-gram frequencies, normalised per n-gram type and summed by bucket."""
        ngrams = list(self._ngrams())
        for row in range(len(self.texts)):
            by_type = [
                buckets[starts[row] : stops[row]] for buckets, starts, stops in ngrams
            ]
            sizes = np.array([len(buckets) for buckets in by_type])
            yield np.bincount(
                np.concatenate(by_type), np.repeat(1 / sizes.clip(1), sizes), BUCKETS
            )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Compute each text's dot product with ``weights`` without building its feature vector."""
        products = np.zeros(len(self.texts))
        for buckets, starts, stops in self._ngrams():
            bounds = np.column_stack([starts, stops]).ravel()
            sums = np.add.reduceat(np.append(weights.take(buckets), 0), bounds)[::2]
            products += np.where(
                stops > starts, sums / np.maximum(stops - starts, 1), 0
            )
        return products
