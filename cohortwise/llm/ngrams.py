"""Extract words, code points and hashed n-grams from a chunk of texts as flat arrays."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortwise.llm.batches import get_string_buffers

# 2^32 divided by the golden ratio, the usual multiplier for multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)


class Words(NamedTuple):
    """The flattened words of several texts, in order, with the source row index of each."""

    values: pa.Array
    rows: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    values = tokens.flatten()
    non_empty = pc.not_equal(pc.binary_length(values), 0)
    return Words(
        values.filter(non_empty),
        pc.list_parent_indices(tokens).filter(non_empty).to_numpy(),
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the length of each text."""
    data, _ = get_string_buffers(texts)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return points, pc.utf8_length(texts).to_numpy()


def ngram_buckets(
    symbols: np.ndarray, orders: Sequence[int], bits: int
) -> Iterator[tuple[int, np.ndarray]]:
    """For each order n, hash the n-gram starting at each symbol into one of ``2 ** bits`` buckets.

    Symbols are 32-bit. Callers must exclude n-grams that cross text boundaries.
    """
    state = np.ones(len(symbols), np.uint32)
    for order in range(1, max(orders) + 1):
        next_symbols = symbols[order - 1 :]
        state ^= state >> 15
        state[: len(next_symbols)] += next_symbols
        state *= _MULTIPLIER
        if order in orders:
            yield order, state >> (32 - bits)


def sum_rows(table: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Compute ``table[index].sum(axis=1)`` without allocating the intermediate 3D array."""
    sums = np.zeros((len(index), table.shape[1]), table.dtype)
    block_size = max(1, (1 << 16) // table.shape[1])
    for start in range(0, len(index), block_size):
        block = sums[start : start + block_size]
        for column in index[start : start + block_size].T:
            block += table.take(column, axis=0)
    return sums
