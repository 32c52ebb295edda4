"""Line-level deduplication across documents, using a ``LineIndex``.

An index within ``max_broadcast_bytes`` is broadcast, so documents are cleaned without a shuffle.
For a larger index, the 16-byte line hashes are shuffled to its shards. Both give the same result.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.batches import (
    as_bytes,
    slice_by_bytes,
    unique_column_name,
    text_or_empty,
    sanitize_utf8,
    expand_struct,
)
from cohortwise.llm.line_index import (
    CHUNK_BYTES,
    LineIndex,
    Shard,
    build_line_index,
    hash_lines,
    extract_hashes,
    owner_id,
)
from cohortwise.storage import materialize

MIN_CHARS = 40
MIN_DOCS = 5
MAX_BROADCAST_BYTES = 32 << 20
PROBES_PER_TASK = 1 << 20

_CLEANED_SCHEMA = "text string, n_lines long, n_dropped long"
_PROBE_SCHEMA = "owner long, digest long, number long, high long, low long"
_Pairs = Iterator[tuple[pa.Array, pa.Array]]


def _is_duplicate(
    shard: Shard, hashes: np.ndarray, doc_ids: np.ndarray, min_docs: int
) -> np.ndarray:
    counts, owners = shard.probe(hashes)
    return (counts >= max(min_docs, 1)) & (owners != doc_ids)


def _remove_lines(
    texts: list[bytes], lines_to_drop: Iterable[list[int] | None]
) -> pa.StructArray:
    """Return each text without the given line numbers, with its total and dropped line counts."""
    cleaned_texts, n_lines, n_dropped = [], [], []
    for text, line_numbers in zip(texts, lines_to_drop, strict=True):
        dropped = set(line_numbers or ())
        n_lines.append(text.count(b"\n") + 1)
        n_dropped.append(len(dropped))
        if dropped:
            lines = enumerate(text.split(b"\n"))
            text = b"\n".join(
                line for line_number, line in lines if line_number not in dropped
            )
        cleaned_texts.append(text)
    arrays = (
        pa.array(cleaned_texts, pa.string()),
        pa.array(n_lines),
        pa.array(n_dropped),
    )
    return pa.StructArray.from_arrays(arrays, ["text", "n_lines", "n_dropped"])


def _probe_with_broadcast(
    docs: DataFrame, index: LineIndex, min_docs: int
) -> DataFrame:
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(
        index.shards.toArrow().to_pylist()
    )
    n_shards = index.n_shards
    min_chars = index.min_chars

    def clean(batches: _Pairs) -> Iterator[pa.Array]:
        shards = {row["shard"]: Shard(row) for row in broadcast_shards.value}
        for ids, batch in batches:
            for rows in slice_by_bytes(batch, CHUNK_BYTES):
                texts = as_bytes(sanitize_utf8(batch[rows]))
                lines = hash_lines(texts, min_chars)
                doc_ids = ids[rows].to_numpy()[lines.rows]
                shard_ids = lines.hashes[:, 0] % n_shards
                lines_to_drop = [[] for _ in texts]
                for shard_id, shard in shards.items():
                    indices = np.flatnonzero(shard_ids == shard_id)
                    drop_mask = _is_duplicate(
                        shard, lines.hashes[indices], doc_ids[indices], min_docs
                    )
                    for line_index in indices[drop_mask]:
                        lines_to_drop[lines.rows[line_index]].append(
                            lines.numbers[line_index]
                        )
                yield _remove_lines(texts, lines_to_drop)

    return expand_struct(
        docs, F.arrow_udf(clean, _CLEANED_SCHEMA)(owner_id(), text_or_empty())
    )


def _build_line_probes(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], CHUNK_BYTES):
            lines = hash_lines(as_bytes(sanitize_utf8(batch["text"][rows])), min_chars)
            keys = {
                name: batch[name][rows].take(lines.rows) for name in ("owner", "digest")
            }
            high, low = lines.hashes.T
            yield pa.record_batch(
                {**keys, "number": lines.numbers, "high": high, "low": low}
            )


def _find_duplicate_lines(
    keyed_docs: DataFrame, index: LineIndex, min_docs: int, probes_per_task: int
) -> DataFrame:
    """Cogroup line hashes with their shards, salting and replicating hot shards to handle skew."""
    probes = keyed_docs.mapInArrow(
        partial(_build_line_probes, index.min_chars), _PROBE_SCHEMA
    )
    shard_id = F.pmod("high", F.lit(index.n_shards))
    probes = materialize(probes.withColumn("shard", shard_id), "probes")
    replica_counts = probes.groupBy("shard").agg(
        F.ceil(F.count("*") / probes_per_task).alias("copies")
    )
    replica_counts = materialize(replica_counts, "shard-load")
    salt = F.pmod(F.xxhash64("owner", "digest", "number"), F.col("copies"))
    salted_probes = (
        probes.join(replica_counts, "shard").withColumn("copy", salt).drop("copies")
    )
    replica_id = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    replicas = (
        index.shards.join(replica_counts, "shard")
        .withColumn("copy", replica_id)
        .drop("copies")
    )

    def probe(lines: pa.Table, shard_table: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(lines), bool)
        for row in shard_table.to_pylist():
            drop_mask = _is_duplicate(
                Shard(row), extract_hashes(lines), lines["owner"].to_numpy(), min_docs
            )
        return lines.select(["owner", "digest", "number"]).filter(drop_mask)

    cogrouped = salted_probes.groupBy("shard", "copy").cogroup(
        replicas.groupBy("shard", "copy")
    )
    return cogrouped.applyInArrow(probe, "owner long, digest long, number long")


def _probe_with_shuffle(
    docs: DataFrame, index: LineIndex, min_docs: int, probes_per_task: int
) -> DataFrame:
    text = text_or_empty()
    digest = F.xxhash64(text)
    keyed_docs = docs.select(
        owner_id().alias("owner"), digest.alias("digest"), text.alias("text")
    )
    lines = _find_duplicate_lines(keyed_docs, index, min_docs, probes_per_task)
    lines_by_doc = lines.groupBy("owner", "digest").agg(
        F.collect_set("number").alias("numbers")
    )
    temp_col = unique_column_name(docs, "surplus")
    lines_by_doc = materialize(
        lines_by_doc.select(F.struct("*").alias(temp_col)), "surplus-lines"
    )

    def clean(batches: _Pairs) -> Iterator[pa.Array]:
        for texts, line_numbers in batches:
            for rows in slice_by_bytes(texts, CHUNK_BYTES):
                yield _remove_lines(
                    as_bytes(sanitize_utf8(texts[rows])), line_numbers[rows].to_pylist()
                )

    duplicates = F.col(temp_col)
    join_condition = (owner_id() == duplicates["owner"]) & (
        digest == duplicates["digest"]
    )
    cleaned = F.arrow_udf(clean, _CLEANED_SCHEMA)(text, duplicates["numbers"])
    return expand_struct(docs.join(lines_by_doc, join_condition, "left"), cleaned).drop(
        temp_col
    )


def drop_indexed_lines(
    docs: DataFrame,
    index: LineIndex,
    min_docs: int = MIN_DOCS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    probes_per_task: int = PROBES_PER_TASK,
) -> DataFrame:
    """Drop lines like ``drop_common_lines``, reusing a prebuilt index with any ``min_docs``."""
    if index.size <= max_broadcast_bytes:
        return _probe_with_broadcast(docs, index, min_docs)
    return _probe_with_shuffle(docs, index, min_docs, probes_per_task)


def drop_common_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Remove common lines from ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

    A line is common if its key has at least ``min_chars`` code points and occurs in at least
    ``min_docs`` rows. Only the one with the largest ``doc_id`` keeps it, including any repeats.

    Null or empty text counts as one empty line and is returned empty; long texts are not truncated.
    Every row counts as a document and is preserved, so rows tied on the largest id all keep the
    line. Null ids sort first. Other columns are kept unless an output column has the same name.
    """
    return drop_indexed_lines(docs, build_line_index(docs, min_chars), min_docs)
