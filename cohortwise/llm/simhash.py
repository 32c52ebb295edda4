"""Near-duplicate detection using SimHash fingerprints.

Texts are read once to compute fingerprints. Fingerprints are deduplicated before any pairs are
compared, so a million copies of a page cost the same in the trie join as a single copy.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.errors import InvalidInputError
from cohortwise.llm.batches import (
    as_bytes,
    unique_column_name,
    map_text_chunks,
    text_or_empty,
)
from cohortwise.llm.components import connected_components
from cohortwise.llm.hamming_trie import BITS, MAX_LEAVES, link_close_fingerprints
from cohortwise.storage import materialize

_HASH_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class SimHash:
    """Fingerprinting settings and the maximum Hamming distance between near duplicates.

    ``max_leaves`` limits how many fingerprints a task joins at once; it never changes the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    max_leaves: int = MAX_LEAVES

    def __post_init__(self) -> None:
        if self.shingle_words < 1:
            raise InvalidInputError("shingle_words must be at least 1")

    def of_text(self, text: bytes) -> int:
        """Compute a text's fingerprint as the bitwise majority of its shingles' XXH64 hashes.

        Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than
        ``shingle_words`` is a single shingle, and a text with no words has fingerprint zero.
        """
        words = text.lower().split()
        shifted = [
            islice(words, skip, None)
            for skip in range(min(self.shingle_words, len(words)))
        ]
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = map(xxhash.xxh64_digest, shingles, repeat(self.seed))
        bit_counts = np.zeros(BITS, np.int64)
        n_shingles = 0
        while batch := b"".join(islice(hashes, _HASH_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, BITS)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            n_shingles += len(bits)
        return int.from_bytes(
            np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
        )

    def fingerprint(self) -> Column:
        """Return the 64-bit fingerprint of the ``text`` column as a long."""

        def hash_chunks(chunks: Iterator[pa.Array]) -> Iterator[dict]:
            for texts in chunks:
                yield {"bits": pa.array(map(self.of_text, as_bytes(texts)), pa.int64())}

        return map_text_chunks(hash_chunks, "bits long")["bits"].alias("fingerprint")


DEFAULT_SIMHASH = SimHash()


def _with_group(df: DataFrame, simhash: SimHash) -> DataFrame:
    """Add ``group``, the connected component's smallest fingerprint, to a materialized ``df``."""
    fingerprints = df.select("fingerprint").distinct()
    edges = link_close_fingerprints(
        fingerprints, simhash.max_distance, simhash.max_leaves
    )
    components = connected_components(edges).toDF("fingerprint", "group")
    grouped = df.join(components, "fingerprint", "left")
    return grouped.withColumn("group", F.coalesce("group", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame, simhash: SimHash = DEFAULT_SIMHASH
) -> DataFrame:
    """Return ``fingerprint``, ``component_id`` and ``group_size`` for each ``(doc_id, text)`` row.

    A group is a connected component of near-duplicate fingerprints, and ``component_id`` is its
    smallest ``doc_id``. Null and empty texts have fingerprint zero and are matched like any other;
    long texts are not truncated. Duplicate rows are preserved. Rows with a null id are grouped but
    do not determine ``component_id``. Other columns are ignored. Empty input gives empty output.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash.fingerprint()), "fingerprints"
    )
    grouped = materialize(_with_group(fingerprints, simhash), "grouped-fingerprints")
    group_stats = grouped.groupBy("group").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("group_size")
    )
    # Materialize both sides so Spark can split a skewed join when one group holds most rows.
    joined = grouped.join(materialize(group_stats, "groups"), "group")
    return joined.select("doc_id", "fingerprint", "component_id", "group_size")


def drop_near_duplicates(
    docs: DataFrame, simhash: SimHash = DEFAULT_SIMHASH
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, with all columns unchanged.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. If several rows in the
    group share that id, only one is kept.
    """
    digest = F.xxhash64(text_or_empty())
    fingerprints = docs.select("doc_id", digest.alias("digest"), simhash.fingerprint())
    grouped = _with_group(materialize(fingerprints, "fingerprints"), simhash)
    counts = grouped.groupBy("group", "doc_id", "digest").count()
    first = F.min(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest", "count")
    )
    temp_col = unique_column_name(docs, "keeper")
    canonical_keys = materialize(
        counts.groupBy("group").agg(first.alias(temp_col)).select(temp_col), "keepers"
    )

    key = F.col(temp_col)
    is_canonical = F.col("doc_id").eqNullSafe(key["doc_id"]) & (digest == key["digest"])
    unique_docs = docs.join(
        canonical_keys.filter(key["count"] == 1), is_canonical, "left_semi"
    )
    duplicate_keys = canonical_keys.filter(key["count"] > 1)
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicates = docs.join(duplicate_keys, is_canonical, "left_semi").withColumn(
        temp_col, digest
    )
    return unique_docs.union(
        duplicates.dropDuplicates(["doc_id", temp_col]).drop(temp_col)
    )
