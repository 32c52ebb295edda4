"""Exact word n-gram matching: look up candidates by hash, then verify them by comparing terms."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cohortwise.llm.batches import concat_ranges, slice_by_size
from cohortwise.llm.ngrams import ngram_buckets
from cohortwise.llm.terms import Sequences

_HASH_BITS = 32
_FILTER_SLOTS_PER_NGRAM = 16
_HIT_BATCH_SIZE = 1 << 15


class _NgramIndex(NamedTuple):
    """N-grams of one length, sorted by hash. ``marks`` is a bitmap prefilter on hash prefixes."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    marks: np.ndarray
    shift: int


def _build_ngram_index(items: Sequences, rows: np.ndarray, length: int) -> _NgramIndex:
    counts = np.diff(items.offsets)[rows] - length + 1
    rows = np.repeat(rows, counts)
    starts = concat_ranges(np.zeros_like(counts), counts)
    # Deduplicate n-grams within each item, or hits would grow quadratically with the repeats.
    ngrams = np.column_stack([rows, items.windows(rows, starts, length)])
    _, unique_indices = np.unique(ngrams, axis=0, return_index=True)
    _, all_hashes = next(ngram_buckets(items.terms, [length], _HASH_BITS))
    hashes = all_hashes[items.offsets[rows] + starts]
    order = unique_indices[np.argsort(hashes[unique_indices], kind="stable")]
    shift = max(0, _HASH_BITS - (_FILTER_SLOTS_PER_NGRAM * len(order)).bit_length())
    prefix_bitmap = np.zeros(1 << (_HASH_BITS - shift), bool)
    prefix_bitmap[hashes >> shift] = True
    return _NgramIndex(hashes[order], rows[order], starts[order], prefix_bitmap, shift)


@dataclass(frozen=True)
class QuoteIndex:
    """An index of the word n-grams in a set of items. Items shorter than n are indexed whole."""

    items: Sequences
    runs: dict[int, _NgramIndex]

    @classmethod
    def of(cls, items: Sequences, ngram_size: int) -> "QuoteIndex":
        """Index ``items``. All words must be in the lexicon, and at least one item non-empty."""
        lengths = np.minimum(np.diff(items.offsets), ngram_size)
        orders = np.unique(lengths[lengths > 0]).tolist()
        return cls(
            items,
            {
                n: _build_ngram_index(items, np.flatnonzero(lengths == n), n)
                for n in orders
            },
        )

    def find(self, docs: Sequences) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield paired arrays of match start offsets in ``docs.terms`` and ``items.terms``."""
        for length, hashes in ngram_buckets(docs.terms, list(self.runs), _HASH_BITS):
            index = self.runs[length]
            candidates = np.flatnonzero(index.marks.take(hashes >> index.shift))
            first_hits = np.searchsorted(index.hashes, hashes[candidates])
            counts = (
                np.searchsorted(index.hashes, hashes[candidates], side="right")
                - first_hits
            )
            for batch in slice_by_size(counts, _HIT_BATCH_SIZE):
                hits = concat_ranges(first_hits[batch], counts[batch])
                positions = np.repeat(candidates[batch], counts[batch])
                doc_rows = np.searchsorted(docs.offsets, positions, side="right") - 1
                doc_ngrams = docs.windows(
                    doc_rows, positions - docs.offsets[doc_rows], length
                )
                item_rows = index.rows[hits]
                starts = index.starts[hits]
                is_match = (
                    doc_ngrams == self.items.windows(item_rows, starts, length)
                ).all(axis=1)
                if is_match.any():
                    yield positions[is_match], (self.items.offsets[item_rows] + starts)[
                        is_match
                    ]
