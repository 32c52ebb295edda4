"""Byte-level BPE encoding and decoding using DuckDB queries inside each Spark task.

Texts are pre-tokenized into words with a regex. Each task encodes a distinct word once, using a
recursive query, and caches the result. No shuffle is needed. Token ids match tiktoken's, except
around new Unicode characters that only one of tiktoken and regex classifies as letters or digits.
"""

import base64
import heapq
import os
from collections.abc import Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.errors import ConfigurationError, InvalidInputError, MissingInputError
from cohortwise.llm import bpe_sql
from cohortwise.llm.batches import (
    get_string_buffers,
    sizes_to_offsets,
    map_text_chunks,
    concat_ranges,
    slice_by_size,
    expand_struct,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
# The pre-tokenization pattern that the public 50k rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The query runs one iteration per merge, so its cost is quadratic in word length.
MAX_SQL_WORD_LENGTH = 512
_REMEMBERED_WORDS = 600_000
_CHUNK_BYTES = 1 << 21
_DECODE_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's ``tokens`` and ``merges`` tables and its pre-tokenization pattern."""

    tokens: pa.Table
    merges: pa.Table
    byte_ids: np.ndarray
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Build a vocabulary from ranks. Two tokens merge if their concatenation is a token."""
        byte_ids = [ranks.get(bytes([value])) for value in range(256)]
        if None in byte_ids:
            raise InvalidInputError(
                "a byte-level vocabulary needs a token for each of 256 bytes"
            )
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        ids = pa.array(ranks.values(), pa.int32())
        return cls(
            pa.table(
                {
                    "id": ids,
                    "bytes": list(ranks),
                    "hex": [token.hex() for token in ranks],
                }
            ),
            pa.table({"left_id": left, "right_id": right, "merged": merged}),
            np.array(byte_ids, np.int32),
            pattern,
        )


def load_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a local ``.tiktoken`` rank file (default: the multilingual one in ``TOKENIZER_DIR``)."""
    if path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ConfigurationError(
                f"name a rank file, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], MULTILINGUAL_RANKS)
    if not os.path.isfile(path):
        raise MissingInputError(f"rank file not found: {path}")
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return Vocabulary.from_ranks(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def _merge_long_word(
    tokens: list[int | None], merges: Mapping[tuple[int, int], int]
) -> list[int]:
    """Apply BPE merges using a min-heap, in the same order as the SQL query."""
    n_tokens = len(tokens)
    tokens = [*tokens, None]
    prev_pos = list(range(-1, n_tokens))
    next_pos = list(range(1, n_tokens + 2))

    def get_pair_rank(pos: int) -> int | None:
        return (
            None
            if tokens[pos] is None
            else merges.get((tokens[pos], tokens[next_pos[pos]]))
        )

    heap = [
        (rank, pos)
        for pos in range(n_tokens)
        if (rank := get_pair_rank(pos)) is not None
    ]
    heapq.heapify(heap)
    while heap:
        rank, pos = heapq.heappop(heap)
        if get_pair_rank(pos) != rank:
            continue
        tokens[pos], tokens[next_pos[pos]] = rank, None
        next_pos[pos] = next_pos[next_pos[pos]]
        prev_pos[next_pos[pos]] = pos
        for affected_pos in (prev_pos[pos], pos):
            if (rank := get_pair_rank(affected_pos)) is not None:
                heapq.heappush(heap, (rank, affected_pos))
    return [token for token in tokens if token is not None]


class Codec:
    """Per-task BPE codec backed by single-threaded, in-memory DuckDB with no disk spill."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._split = regex.compile(vocabulary.pattern).findall
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._db.from_arrow(vocabulary.tokens).create("tokens")
        self._db.from_arrow(vocabulary.merges).create("merges")
        self._db.execute(bpe_sql.CREATE_DECODE_TABLE)
        self._forget_words()

    def close(self) -> None:
        """Close the database connection."""
        self._db.close()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        word_lists = pa.array(
            map(self._split, texts.to_pylist()), pa.list_(pa.string())
        )
        words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or null if the list is null or has a null or unknown id."""
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
        chunks = [
            self._decode(ids[rows]) for rows in slice_by_size(sizes, _DECODE_BATCH_SIZE)
        ]
        return pa.concat_arrays(chunks)

    def _decode(self, ids: pa.ListArray) -> pa.Array:
        width = bpe_sql.IDS_PER_ROW
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
        doc_indices = np.arange(len(ids))
        n_rows = -(-sizes // width)
        padded = np.full(n_rows.sum() * width, bpe_sql.PADDING_ID)
        flat_ids = ids.flatten().fill_null(-1).to_numpy().clip(-1)
        padded[concat_ranges(sizes_to_offsets(n_rows)[:-1] * width, sizes)] = flat_ids
        columns = {f"id{i}": padded[i::width] for i in range(width)}
        encoded = {
            "doc": np.repeat(doc_indices, n_rows),
            "pos": np.arange(n_rows.sum()),
            **columns,
        }
        decoded = self._query(bpe_sql.DECODE, encoded=pa.table(encoded))
        decoded = decoded.take(
            pc.index_in(doc_indices, decoded["doc"].combine_chunks())
        )
        is_complete = pc.and_(
            pc.equal(decoded["n_rows"].fill_null(0), n_rows), ids.is_valid()
        )
        return pc.if_else(
            is_complete, decoded["bytes"].fill_null(b""), None
        ).combine_chunks()

    def _query(self, sql: str, **inputs: pa.Table) -> pa.Table:
        for name, table in inputs.items():
            self._db.register(name, table)
        return self._db.sql(sql).to_arrow_table()

    def _forget_words(self) -> None:
        self._db.execute(bpe_sql.CREATE_WORD_CACHE)
        self._remembered = 0

    def _word_ids(self, distinct_words: pa.Array) -> pa.ListArray:
        if self._remembered > _REMEMBERED_WORDS:
            self._forget_words()
        words = pa.table(
            {"word": np.arange(len(distinct_words)), "bytes": distinct_words}
        )
        uncached = self._query(bpe_sql.UNKNOWN_WORDS, words=words)[
            "bytes"
        ].combine_chunks()
        is_long = pc.binary_length(uncached).to_numpy() > MAX_SQL_WORD_LENGTH
        for mask, merge_fn in ((~is_long, self._merge), (is_long, self._merge_long)):
            if mask.any():
                new_words = uncached.filter(mask)
                cache_entries = pa.table(
                    {"bytes": new_words, "ids": merge_fn(new_words)}
                )
                self._db.from_arrow(cache_entries).insert_into("known")
        self._remembered += len(uncached)
        return (
            self._query(bpe_sql.WORD_IDS, words=words)
            .sort_by("word")["ids"]
            .combine_chunks()
        )

    def _merge(self, words: pa.Array) -> pa.ListArray:
        data, offsets = get_string_buffers(words)
        sizes = np.diff(offsets)
        tokens = self._vocabulary.byte_ids[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        symbols = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), sizes),
            "pos": concat_ranges(np.zeros_like(sizes), sizes).astype(np.int32),
            "token": tokens,
            "following": next_tokens,
        }
        merged = self._query(bpe_sql.MERGE_TO_FIXPOINT, symbols=pa.table(symbols))
        counts = np.bincount(merged["word"].to_numpy(), minlength=len(words))
        offsets = pa.array(sizes_to_offsets(counts), pa.int32())
        return pa.ListArray.from_arrays(offsets, merged["token"].combine_chunks())

    def _merge_long(self, words: pa.Array) -> pa.ListArray:
        left, right, merged = (
            column.to_numpy().tolist() for column in self._vocabulary.merges
        )
        merges = dict(zip(zip(left, right, strict=True), merged, strict=True))
        initial_ids = (
            self._vocabulary.byte_ids[list(word)].tolist() for word in words.to_pylist()
        )
        return pa.array(
            [_merge_long_word(ids, merges) for ids in initial_ids], pa.list_(pa.int32())
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Tokenize the full ``text`` column, adding ``token_ids`` and the token count ``n_tokens``.

    ``with_decoded`` also decodes the ids in the same task, into the binary column ``decoded``.
    Special tokens are encoded as ordinary text. Null or empty text yields no tokens. All rows are
    preserved, including duplicates. Existing columns are kept unless a new one has the same name.
    """

    def encode_chunks(chunks: Iterator[pa.Array]) -> Iterator[dict]:
        with closing(Codec(vocabulary)) as codec:
            for texts in chunks:
                ids = codec.encode(texts)
                fields = {
                    "token_ids": ids,
                    "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
                }
                yield (
                    {**fields, "decoded": codec.decode(ids)} if with_decoded else fields
                )

    schema = "token_ids array<int>, n_tokens long" + (
        ", decoded binary" if with_decoded else ""
    )
    return expand_struct(
        docs, map_text_chunks(encode_chunks, schema, max_bytes=_CHUNK_BYTES)
    )


def decode(
    rows: DataFrame, vocabulary: Vocabulary, column: str = "token_ids"
) -> DataFrame:
    """Decode a column of token ids, adding or replacing the binary column ``decoded``.

    The result is empty for an empty array, and null for a null array or any null or unknown id.
    """

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Codec(vocabulary)) as codec:
            yield from map(codec.decode, batches)

    return rows.withColumn("decoded", decode_batches(column))
