"""A compact index of the document frequency of each line.

Lines are identified by the 128-bit hash of their key. The first half of the hash selects a shard.
Within it, a minimal perfect hash function indexes three arrays: the fingerprint (the second half of
the hash), the document count, and the largest document id. Line text is not stored.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.batches import (
    as_bytes,
    slice_by_bytes,
    text_or_empty,
    sanitize_utf8,
)
from cohortwise.llm.perfect_hash import PerfectHash
from cohortwise.storage import materialize

KEYS_PER_SHARD = 1 << 18
CHUNK_BYTES = 1 << 22
BYTES_PER_KEY = 21

# Names and dtypes of the arrays in a serialised shard.
_ARRAY_DTYPES = {
    "level_sizes": "<i8",
    "words": "<u8",
    "fingerprints": "<u8",
    "counts": "<u4",
    "owners": "<i8",
}
_SHARD_SCHEMA = "shard long, " + ", ".join(f"{name} binary" for name in _ARRAY_DTYPES)


def owner_id() -> Column:
    """Return ``doc_id`` as a long, replacing null with the minimum long value."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))


class HashedLines(NamedTuple):
    """Row index, line number and hash of each line in a chunk that meets the minimum length."""

    rows: np.ndarray
    numbers: np.ndarray
    hashes: np.ndarray


def hash_lines(texts: list[bytes], min_chars: int) -> HashedLines:
    """Hash each line key that has at least ``min_chars`` code points.

    The key is the line with surrounding ASCII whitespace stripped and A-Z lowercased.
    """
    rows, line_numbers, hashes = [], [], []
    for row, text in enumerate(texts):
        for line_number, line in enumerate(text.lower().split(b"\n")):
            key = line.strip()
            if len(key) >= 4 * min_chars or len(key.decode()) >= min_chars:
                rows.append(row)
                line_numbers.append(line_number)
                hashes.append(xxhash.xxh3_128_digest(key))
    hash_pairs = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2)
    return HashedLines(
        np.array(rows, np.int64), np.array(line_numbers, np.int64), hash_pairs
    )


def extract_hashes(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Stack the ``high`` and ``low`` hash columns into an array of shape (n, 2)."""
    return np.column_stack([table["high"].to_numpy(), table["low"].to_numpy()])


class Shard:
    """A zero-copy view of a serialised shard, used for lookups."""

    def __init__(self, buffers: Mapping[str, bytes]) -> None:
        arrays = [
            np.frombuffer(buffers[name], dtype) for name, dtype in _ARRAY_DTYPES.items()
        ]
        level_sizes, words, self.fingerprints, self.counts, self.owners = arrays
        self.function = PerfectHash(level_sizes, words)

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up each line's document count (0 if not indexed) and largest document id."""
        keys = hashes.view(np.uint64)
        slots = self.function.slots(keys)
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == keys[:, 1])
        return np.where(is_indexed, self.counts[slots], 0), self.owners[slots]


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = extract_hashes(lines).view(np.uint64)
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    arrays = {
        "level_sizes": perfect_hash.level_sizes,
        "words": perfect_hash.words,
        "fingerprints": keys[slot_order, 1],
        "counts": np.minimum(lines["n_docs"].to_numpy()[slot_order], 2**32 - 1),
        "owners": lines["owner"].to_numpy()[slot_order],
    }
    buffers = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _ARRAY_DTYPES.items()
    }
    return pa.table({"shard": lines["shard"][:1], **buffers})


def _hash_distinct_lines(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.columns
        for rows in slice_by_bytes(texts, CHUNK_BYTES):
            lines = hash_lines(as_bytes(sanitize_utf8(texts[rows])), min_chars)
            row, high, low = np.unique(
                np.column_stack([lines.rows, lines.hashes]), axis=0
            ).T
            yield pa.record_batch(
                {"high": high, "low": low, "owner": ids[rows].take(row)}
            )


@dataclass(frozen=True)
class LineIndex:
    """A materialised ``shards`` table with one row per shard, and its build metadata."""

    shards: DataFrame
    n_shards: int
    n_keys: int
    min_chars: int

    @property
    def size(self) -> int:
        """Estimated total size of the shards in bytes."""
        return self.n_keys * BYTES_PER_KEY


def build_line_index(
    docs: DataFrame,
    min_chars: int,
    min_count: int = 2,
    keys_per_shard: int = KEYS_PER_SHARD,
) -> LineIndex:
    """Build a sharded index of document counts for line keys of at least ``min_chars`` code points.

    Lines in fewer than ``min_count`` documents are not indexed. The default is lossless, since any
    such line of ``docs`` whose fingerprint is not found occurs in exactly one document.
    """
    hashes = docs.select(
        owner_id().alias("owner"), text_or_empty().alias("text")
    ).mapInArrow(
        partial(_hash_distinct_lines, min_chars), "high long, low long, owner long"
    )
    counts = hashes.groupBy("high", "low").agg(
        F.count("*").alias("n_docs"), F.max("owner").alias("owner")
    )
    counts = materialize(counts.filter(F.col("n_docs") >= min_count), "line-counts")
    n_keys = counts.count()
    n_shards = max(1, math.ceil(n_keys / keys_per_shard))
    by_shard = counts.withColumn("shard", F.pmod("high", F.lit(n_shards))).groupBy(
        "shard"
    )
    shards = materialize(
        by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA), "line-index"
    )
    return LineIndex(shards, n_shards, n_keys, min_chars)
