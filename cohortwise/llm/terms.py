"""Encode texts as sequences of term ids and split them into passages."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortwise.llm.batches import get_string_buffers, sizes_to_offsets, concat_ranges
from cohortwise.llm.ngrams import Words, split_words

UNKNOWN_TERM = 0

# Translation table that maps non-alphanumeric ASCII to spaces and leaves all other bytes unchanged.
_ASCII_SEPARATORS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
# In scripts written without spaces, each character is a word. Non-ASCII symbols are separators.
_UNSPACED_CHAR_OR_SYMBOL_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7f\pL\pN\pM]"
)


def tokenize_normalized(texts: pa.Array) -> Words:
    """Split texts into alphanumeric tokens, ignoring case, punctuation and spacing."""
    folded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    data, offsets = get_string_buffers(
        pc.replace_substring_regex(folded, _UNSPACED_CHAR_OR_SYMBOL_PATTERN, r" \1 ")
    )
    buffers = pa.py_buffer(offsets), pa.py_buffer(
        data.tobytes().translate(_ASCII_SEPARATORS)
    )
    return split_words(pa.StringArray.from_buffers(len(texts), *buffers))


class Passages(NamedTuple):
    """Each passage's distinct terms (padded with ``UNKNOWN_TERM``), text row and word offset."""

    terms: np.ndarray
    rows: np.ndarray
    starts: np.ndarray


@dataclass(frozen=True)
class Sequences:
    """The concatenated term ids of several texts, with offsets marking the text boundaries."""

    terms: np.ndarray
    offsets: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.Array, dtype: np.dtype) -> "Sequences":
        """Deserialize the output of ``pack``."""
        data, offsets = get_string_buffers(packed)
        return cls(data.view(dtype), offsets.astype(np.int64) // dtype.itemsize)

    def pack(self) -> pa.Array:
        """Serialize to an Arrow array with one binary value per text."""
        offsets = (self.offsets * self.terms.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.terms)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.terms[self.offsets[row] : self.offsets[row + 1]]

    def passages(self, width: int, stride: int) -> Passages:
        """Extract a passage of ``width`` words every ``stride`` words.

        The last passage of each text is aligned to the end of that text.
        """
        sizes = np.diff(self.offsets)
        last_start = np.maximum(sizes - width, 0)
        counts = np.where(sizes > 0, -(-last_start // stride) + 1, 0)
        rows = np.repeat(np.arange(len(sizes)), counts)
        starts = np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * stride, last_start[rows]
        )
        return Passages(distinct_terms(self.windows(rows, starts, width)), rows, starts)

    def windows(self, rows: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
        """Return ``width`` terms per start, padded with ``UNKNOWN_TERM`` past the text's end."""
        padded = np.append(self.terms, np.full(width, UNKNOWN_TERM, self.terms.dtype))
        window_offsets = self.offsets[rows] + starts
        terms = np.lib.stride_tricks.sliding_window_view(padded, width)[window_offsets]
        remaining = self.offsets[rows + 1] - window_offsets
        partial = np.flatnonzero(remaining < width)
        terms[partial] = np.where(
            np.arange(width) < remaining[partial, None], terms[partial], UNKNOWN_TERM
        )
        return terms


def distinct_terms(windows: np.ndarray) -> np.ndarray:
    """Sort each row's terms in ascending order, then replace duplicates with ``UNKNOWN_TERM``."""
    terms = np.sort(windows.astype(np.int32), axis=1)
    terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
    return terms


@dataclass(frozen=True)
class Lexicon:
    """A fixed vocabulary with ids from 1. Out-of-vocabulary words map to ``UNKNOWN_TERM``."""

    words: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Lexicon":
        """Build a lexicon from the distinct words in ``texts``."""
        return cls(pc.unique(tokenize_normalized(texts).values).sort())

    @property
    def size(self) -> int:
        """The number of terms, including ``UNKNOWN_TERM``."""
        return len(self.words) + 1

    @property
    def kind(self) -> np.dtype:
        """The smallest dtype that can hold a term id."""
        return np.min_scalar_type(self.size)

    def encode(self, texts: pa.Array) -> Sequences:
        """Encode each text as a sequence of term ids."""
        words = tokenize_normalized(texts)
        term_ids = pc.index_in(words.values, self.words).fill_null(-1).to_numpy() + 1
        sizes = np.bincount(words.rows, minlength=len(texts))
        return Sequences(term_ids.astype(self.kind), sizes_to_offsets(sizes))
