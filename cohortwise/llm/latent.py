"""Latent semantic analysis using a randomised SVD of a distributed TF-IDF matrix.

The matrix A has one row per corpus or query passage and one column per query term; other terms
cannot increase a passage's similarity to a query. Each task multiplies its own rows, Spark sums the
partial products, and only matrices of shape (term, rank) are collected to the driver (Halko,
Martinsson and Tropp, "Finding structure with randomness", 2011).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwise.llm.batches import slice_by_bytes
from cohortwise.llm.ngrams import sum_rows
from cohortwise.llm.terms import UNKNOWN_TERM, Lexicon, Sequences
from cohortwise.operators.sizing import coalesce_for_sketching

_OVERSAMPLING = 8
_CHUNK_BYTES = 1 << 21
_CELLS_PER_BLOCK = 1 << 12


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise the rows in place and return them. Zero vectors are unchanged."""
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(1e-12)[:, None]
    return vectors


def gram_product(
    passages: np.ndarray, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where each row of A is a passage's L2-normalised IDF weights."""
    squared_norms = np.square(idf).take(passages).sum(axis=1, keepdims=True)
    projected = sum_rows(basis * idf[:, None], passages)
    projected /= squared_norms.clip(1e-12)
    rows, positions = np.nonzero(passages)
    terms = passages[rows, positions]
    postings = rows[
        np.argsort(terms.astype(np.min_scalar_type(len(idf))), kind="stable")
    ]
    term_counts = np.bincount(terms)
    end_offsets = np.cumsum(term_counts)
    product = np.zeros_like(basis)
    for term in np.flatnonzero(term_counts):
        term_rows = postings[end_offsets[term] - term_counts[term] : end_offsets[term]]
        product[term] = projected.take(term_rows, axis=0).sum(axis=0)
    return product * idf[:, None]


def _count_document_frequencies(passages: np.ndarray, n_terms: int) -> np.ndarray:
    return np.append(np.bincount(passages.ravel(), minlength=n_terms), len(passages))


def _sum_blocks(parts: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(cells) for cells in parts["cells"].to_pylist())
    return pa.table({"block": parts["block"][:1], "cells": [total.tobytes()]})


@dataclass(frozen=True)
class PassageMatrix:
    """Non-overlapping passages from the packed ``terms`` column of a materialised table."""

    table: DataFrame
    lexicon: Lexicon
    width: int

    def total(
        self, func: Callable[[np.ndarray], np.ndarray], shape: tuple
    ) -> np.ndarray:
        """Sum ``func(passages)`` over all passages, aggregating partial sums by block in Spark."""
        dtype, width = self.lexicon.kind, self.width

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                for rows in slice_by_bytes(batch["terms"], _CHUNK_BYTES):
                    sequences = Sequences.unpack(batch["terms"][rows], dtype)
                    total += func(sequences.passages(width, width).terms)
            blocks = np.split(
                total.ravel(), range(_CELLS_PER_BLOCK, total.size, _CELLS_PER_BLOCK)
            )
            cells = [block.tobytes() for block in blocks]
            yield pa.record_batch({"block": np.arange(len(blocks)), "cells": cells})

        schema = "block long, cells binary"
        sums = coalesce_for_sketching(self.table.select("terms")).mapInArrow(
            sum_partition, schema
        )
        blocks = (
            sums.groupBy("block")
            .applyInArrow(_sum_blocks, schema)
            .toArrow()
            .sort_by("block")
        )
        cells = np.frombuffer(b"".join(blocks["cells"].to_pylist()))
        return cells.reshape(shape) if len(cells) else np.zeros(shape)

    @cached_property
    def frequencies(self) -> np.ndarray:
        """The number of passages containing each term, followed by the total passage count."""
        n_terms = self.lexicon.size
        return self.total(
            lambda passages: _count_document_frequencies(passages, n_terms),
            (n_terms + 1,),
        )

    def idf(self, queries: np.ndarray) -> np.ndarray:
        """Compute each term's IDF over these passages and the ``queries`` passages."""
        counts = self.frequencies + _count_document_frequencies(
            queries, self.lexicon.size
        )
        idf = np.log1p(counts[-1] / counts[:-1].clip(1)).astype(np.float32)
        idf[UNKNOWN_TERM] = 0
        return idf


@dataclass(frozen=True)
class LatentSpace:
    """A latent space whose term vectors are A's top right singular vectors, weighted by ``idf``.

    ``columns`` maps each lexicon term to its column, or to ``UNKNOWN_TERM`` if it is in no query.
    """

    columns: np.ndarray
    idf: np.ndarray
    term_vectors: np.ndarray
    singular_values: np.ndarray

    def embed(self, passages: np.ndarray) -> np.ndarray:
        """Embed passages as unit vectors, so that dot products are cosine similarities."""
        return normalize_rows(sum_rows(self.term_vectors, self.columns.take(passages)))


def fit_latent_space(
    corpus: PassageMatrix, queries: np.ndarray, rank: int
) -> LatentSpace:
    """Fit on all passages of the corpus, in one pass for frequencies and two for the SVD.

    The ``queries`` passages are upweighted to match the total weight of the corpus. Otherwise a
    large corpus's common words would dominate the terms that distinguish the queries.
    """
    terms = np.union1d(queries, [UNKNOWN_TERM])
    columns = np.full(corpus.lexicon.size, UNKNOWN_TERM, np.int32)
    columns[terms] = np.arange(len(terms))
    idf = corpus.idf(queries)[terms]
    query_weight = max(1.0, corpus.frequencies[-1] / len(queries))

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        basis = basis.astype(np.float32, order="C")

        def compute_product(passages: np.ndarray) -> np.ndarray:
            return gram_product(columns.take(passages), idf, basis)

        return corpus.total(
            compute_product, basis.shape
        ) + query_weight * compute_product(queries)

    random_matrix = np.random.default_rng(0).standard_normal(
        (len(terms), rank + _OVERSAMPLING)
    )
    subspace, _ = np.linalg.qr(multiply_by_gram(random_matrix))
    # The second product both refines the subspace and gives the squared singular values.
    basis, eigenvalues, _ = np.linalg.svd(
        multiply_by_gram(subspace), full_matrices=False
    )
    top_components = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues[0])[:rank]
    term_vectors = (basis[:, top_components] * idf[:, None]).astype(
        np.float32, order="C"
    )
    return LatentSpace(columns, idf, term_vectors, np.sqrt(eigenvalues[top_components]))
