"""Detect documents that contain a benchmark item, verbatim or paraphrased.

Texts are read once and stored as term IDs. Their overlapping passages are embedded in a latent
semantic space and compared with benchmark passages by cosine similarity. Each candidate is then
verified lexically, using the longest common subsequence (LCS) and the item's answer. Verbatim
quotes are found by exact lookup in the same pass, and match regardless of cosine similarity.

The benchmark is the query set and is sent to every task in blocks of bounded size. Each block uses
as many latent spaces as needed: with too many passages in one space, the words surrounding an item
would mask the match.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.batches import (
    slice_by_bytes,
    unique_column_name,
    map_text_chunks,
    text_or_empty,
    sanitize_utf8,
)
from cohortwise.llm.latent import LatentSpace, PassageMatrix, fit_latent_space
from cohortwise.llm.quotes import QuoteIndex
from cohortwise.llm.terms import UNKNOWN_TERM, Lexicon, Passages, Sequences
from cohortwise.operators.frames import create_small_dataframe
from cohortwise.session import run_concurrently
from cohortwise.storage import materialize

FALLBACK_ANSWER_WORDS = 5

_ANSWER_PATTERN = re.compile(r"(?s).*\banswer\s*:(.*)", re.IGNORECASE)
_CHUNK_BYTES = 1 << 18
_COSINE_BATCH_SIZE = 1 << 20
_CANDIDATE_BATCH_SIZE = 1 << 11
_EVIDENCE_SCHEMA = "cosine double, lcs_share double, answer_found boolean"


@dataclass(frozen=True)
class MatchConfig:
    """Match settings. Shares are IDF-weighted fractions of a benchmark passage's words.

    ``verbatim_words`` consecutive words of an item, or all words of a shorter item, always match.
    Otherwise, a passage that reaches ``min_cosine`` is a candidate. It is a copy if the LCS covers
    ``copy_share``, and a paraphrase if the LCS covers ``paraphrase_share`` and the item's answer
    appears nearby. ``block_bytes`` is the amount of benchmark text searched for per pass, and
    ``passages_per_space`` is the maximum number of benchmark passages per latent space.
    """

    passage_words: int = 32
    rank: int = 128
    min_cosine: float = 0.5
    copy_share: float = 0.6
    paraphrase_share: float = 0.4
    verbatim_words: int = 13
    block_bytes: int = 1 << 20
    passages_per_space: int = 512


DEFAULT_MATCH_CONFIG = MatchConfig()


def common_subsequence_weight(
    query_terms: np.ndarray, doc_terms: np.ndarray, weights: np.ndarray
) -> float:
    """Return the maximum total weight of a subsequence common to both term sequences."""
    scores = np.zeros(len(doc_terms) + 1)
    for match_weights in (query_terms[:, None] == doc_terms) * weights[
        query_terms, None
    ]:
        scores[1:] = np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + match_weights)
        )
    return float(scores[-1])


def _contains_subarray(terms: np.ndarray, pattern: np.ndarray) -> bool:
    if not 0 < len(pattern) <= len(terms):
        return False
    windows = np.lib.stride_tricks.sliding_window_view(terms, len(pattern))
    return bool((windows[windows[:, 0] == pattern[0]] == pattern).all(axis=1).any())


def _find_run_starts(flags: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions in each row that start ``length`` consecutive true flags."""
    padded = np.pad(flags, ((0, 0), (0, length - 1)))
    return np.lib.stride_tricks.sliding_window_view(padded, length, axis=1).all(axis=2)


def _find_passage_indices(
    texts: Sequences, passages: Passages, positions: np.ndarray
) -> np.ndarray:
    """Map each position in ``texts.terms`` to the last passage that starts at or before it."""
    return (
        np.searchsorted(
            texts.offsets[passages.rows] + passages.starts, positions, side="right"
        )
        - 1
    )


def _extract_answer(text: str, given: str) -> str:
    """Return ``given``, or else the text after the last "Answer:", or else the final words."""
    match = _ANSWER_PATTERN.match(text)
    return given or (
        match[1] if match else " ".join(text.split()[-FALLBACK_ANSWER_WORDS:])
    )


@dataclass(frozen=True)
class Searcher:
    """Search index for one block of benchmark items.

    ``homes`` maps each passage to the index in ``spaces`` of the latent space that embeds it.
    """

    items: Sequences
    answers: Sequences
    passages: Passages
    vectors: list[np.ndarray]
    homes: np.ndarray
    spaces: list[LatentSpace]
    quotes: QuoteIndex
    idf: np.ndarray
    matching: MatchConfig

    @classmethod
    def fit(
        cls,
        corpus: PassageMatrix,
        items: Sequences,
        answers: Sequences,
        matching: MatchConfig,
    ) -> "Searcher":
        """Build the quote index and fit latent spaces to evenly sized groups of item passages."""
        passages = items.passages(
            matching.passage_words, max(1, matching.passage_words // 2)
        )
        quotes = QuoteIndex.of(items, matching.verbatim_words)
        idf = corpus.idf(passages.terms)
        n_spaces = math.ceil(len(passages.rows) / matching.passages_per_space)
        groups = np.array_split(passages.terms, n_spaces)
        fit_tasks = [
            partial(fit_latent_space, corpus, group, matching.rank) for group in groups
        ]
        spaces = run_concurrently(corpus.table.sparkSession, fit_tasks)
        space_ids = np.repeat(np.arange(n_spaces), [len(group) for group in groups])
        vectors = [
            space.embed(group) for space, group in zip(spaces, groups, strict=True)
        ]
        return cls(
            items, answers, passages, vectors, space_ids, spaces, quotes, idf, matching
        )

    def candidates(self, passages: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of passage pairs whose similarity is at least ``min_cosine``.

        Each batch holds document passage indices, benchmark passage indices and cosines.
        """
        for space_id, (space, queries) in enumerate(
            zip(self.spaces, self.vectors, strict=True)
        ):
            vectors = space.embed(passages)
            query_indices = np.flatnonzero(self.homes == space_id)
            step = max(1, _COSINE_BATCH_SIZE // len(queries))
            for start in range(0, len(vectors), step):
                cosines = (vectors[start : start + step] @ queries.T).ravel()
                hits = np.flatnonzero(cosines >= self.matching.min_cosine)
                for offset in range(0, len(hits), _CANDIDATE_BATCH_SIZE):
                    batch = hits[offset : offset + _CANDIDATE_BATCH_SIZE]
                    yield start + batch // len(queries), query_indices[
                        batch % len(queries)
                    ], cosines[batch]

    def quoted(
        self, docs: Sequences, passages: Passages
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield pairs that share a quote, regardless of similarity, in the ``candidates`` format."""
        for doc_positions, item_positions in self.quotes.find(docs):
            containing_passages = _find_passage_indices(docs, passages, doc_positions)
            pairs = np.unique(
                [
                    containing_passages,
                    _find_passage_indices(self.items, self.passages, item_positions),
                ],
                axis=1,
            )
            for offset in range(0, pairs.shape[1], _CANDIDATE_BATCH_SIZE):
                passage_indices, query_indices = pairs[
                    :, offset : offset + _CANDIDATE_BATCH_SIZE
                ]
                yield passage_indices, query_indices, self._cosines(
                    passages.terms[passage_indices], query_indices
                )

    def matches(self, docs: Sequences) -> Iterator[tuple[int, int, float, float, bool]]:
        """Yield ``(row, item, cosine, lcs_share, answer_found)`` for each verified candidate."""
        width = self.matching.passage_words
        run_length = self.matching.verbatim_words
        idf = self.idf
        min_share = min(self.matching.copy_share, self.matching.paraphrase_share)
        passages = docs.passages(width, max(1, width // 2))
        similar = ((False, *pairs) for pairs in self.candidates(passages.terms))
        exact = ((True, *pairs) for pairs in self.quoted(docs, passages))
        for is_quote, passage_indices, query_indices, cosines in chain(similar, exact):
            rows = passages.rows[passage_indices]
            items = self.passages.rows[query_indices]
            starts = np.maximum(passages.starts[passage_indices] - width // 2, 0)
            doc_terms = docs.windows(rows, starts, 2 * width)
            query_terms = self.items.windows(
                items, self.passages.starts[query_indices], width
            )
            # Unordered term overlap is an upper bound on the LCS and is much cheaper to compute.
            overlap = (query_terms[:, :, None] == doc_terms[:, None, :]).any(axis=2) & (
                query_terms != UNKNOWN_TERM
            )
            total_weights, run_starts = idf[query_terms].sum(axis=1), _find_run_starts(
                overlap, run_length
            )
            has_min_overlap = (idf[query_terms] * overlap).sum(
                axis=1
            ) >= min_share * total_weights
            for i in np.flatnonzero(
                has_min_overlap | run_starts.any(axis=1) | is_quote
            ):
                lcs_share = min(
                    1.0,
                    common_subsequence_weight(query_terms[i], doc_terms[i], idf)
                    / total_weights[i],
                )
                answer_found = self._answer_is_near(docs[rows[i]], starts[i], items[i])
                quotes = (
                    query_terms[i, offset : offset + run_length]
                    for offset in np.flatnonzero(run_starts[i])
                )
                meets_threshold = lcs_share >= (
                    min_share if answer_found else self.matching.copy_share
                )
                if (
                    is_quote
                    or meets_threshold
                    or any(_contains_subarray(doc_terms[i], quote) for quote in quotes)
                ):
                    yield rows[i], items[i], min(1.0, float(cosines[i])), float(
                        lcs_share
                    ), answer_found

    def _cosines(self, passages: np.ndarray, query_indices: np.ndarray) -> np.ndarray:
        cosines = np.zeros(len(query_indices), np.float32)
        space_ids = self.homes[query_indices]
        for space_id in np.unique(space_ids):
            in_space = space_ids == space_id
            query_vectors = self.vectors[space_id][
                query_indices[in_space] - np.searchsorted(self.homes, space_id)
            ]
            cosines[in_space] = np.einsum(
                "ij,ij->i",
                self.spaces[space_id].embed(passages[in_space]),
                query_vectors,
            )
        return cosines

    def _answer_is_near(self, doc: np.ndarray, start: int, item: int) -> bool:
        answer = self.answers[item]
        margin = len(self.items[item]) + len(answer) + self.matching.passage_words
        stop = start + 2 * self.matching.passage_words + margin
        return _contains_subarray(doc[max(0, start - margin) : stop], answer)


def _search_block(
    docs: DataFrame, block: pa.Table, matching: MatchConfig, schema: str
) -> DataFrame:
    item_ids = block["item_id"].combine_chunks()
    texts, given = (
        sanitize_utf8(block[name].combine_chunks()) for name in ("text", "answer")
    )
    answers = pa.array(
        map(_extract_answer, texts.to_pylist(), given.to_pylist()), pa.string()
    )
    lexicon = Lexicon.of(pa.concat_arrays([texts, answers]))
    items = lexicon.encode(texts)
    if not len(items.terms):
        return create_small_dataframe(docs.sparkSession, [], schema)

    packed = map_text_chunks(
        lambda chunks: ({"terms": lexicon.encode(chunk).pack()} for chunk in chunks),
        "terms binary",
    )
    digest = F.xxhash64(text_or_empty()).alias("digest")
    corpus_df = materialize(
        docs.select("doc_id", digest, packed["terms"].alias("terms")), "terms"
    )
    matrix = PassageMatrix(corpus_df, lexicon, matching.passage_words)
    searcher = Searcher.fit(matrix, items, lexicon.encode(answers), matching)
    term_dtype = lexicon.kind

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["terms"], _CHUNK_BYTES):
                chunk = batch[row_slice]
                if matches := list(
                    searcher.matches(Sequences.unpack(chunk["terms"], term_dtype))
                ):
                    row_indices, item_indices, *evidence = map(
                        pa.array, zip(*matches, strict=True)
                    )
                    keys = (
                        chunk["doc_id"].take(row_indices),
                        chunk["digest"].take(row_indices),
                        item_ids.take(item_indices),
                    )
                    column_names = [field.split()[0] for field in schema.split(", ")]
                    yield pa.record_batch([*keys, *evidence], column_names)

    return corpus_df.mapInArrow(search_partition, schema)


def _find_passage_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    given = text_or_empty("answer") if "answer" in benchmark.columns else F.lit("")
    items_df = benchmark.select(
        "item_id", text_or_empty().alias("text"), given.alias("answer")
    )
    # Deduplicate first: copies of an item hash to the same block, making its size unbounded.
    items_df = items_df.distinct()
    total_bytes = (
        items_df.agg(F.sum(F.octet_length(F.concat("text", "answer")))).first()[0] or 0
    )
    n_blocks = max(1, math.ceil(total_bytes / matching.block_bytes))
    block_id = F.pmod(F.xxhash64(*items_df.columns), F.lit(n_blocks))
    doc_id_type = docs.select("doc_id").dtypes[0][1]
    item_id_type = items_df.dtypes[0][1]
    schema = (
        f"doc_id {doc_id_type}, digest long, item_id {item_id_type}, {_EVIDENCE_SCHEMA}"
    )
    blocks = (
        items_df.filter(block_id == i).toArrow().sort_by("text")
        for i in range(n_blocks)
    )
    return reduce(
        DataFrame.union,
        (_search_block(docs, block, matching, schema) for block in blocks),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Return one row per ``(doc_id, item_id)`` where the document contains the benchmark item.

    ``cosine`` and ``lcs_share`` are the maximums over the pair's matching passages, and
    ``answer_found`` is true if the item's answer appears near any of them. ``benchmark`` has
    ``item_id``, ``text`` and an optional ``answer``, which defaults to the text after "Answer:", or
    else the last five words. Verbatim quotes always match, so their ``cosine`` may be below
    ``min_cosine``.

    Texts and items are searched in full, regardless of length. Those that are null or have no words
    never match. Rows with the same ID, including null, are aggregated, and duplicate items count
    once. Other columns are ignored. The result is empty if either input is empty.
    """
    matches_df = _find_passage_matches(docs, benchmark, matching)
    aggregations = (
        F.max(name).alias(name) for name in ("cosine", "lcs_share", "answer_found")
    )
    return matches_df.groupBy("doc_id", "item_id").agg(*aggregations)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Drop rows whose text is flagged by ``find_contamination``, leaving the rest unchanged.

    IDs need not be unique: each row is evaluated on its own text.
    """
    key_column = unique_column_name(docs, "leak")
    contaminated_df = (
        _find_passage_matches(docs, benchmark, matching)
        .select("doc_id", "digest")
        .distinct()
    )
    contaminated_df = materialize(
        contaminated_df.select(F.struct("*").alias(key_column)), "contaminated"
    )
    same_id = F.col("doc_id").eqNullSafe(F.col(key_column)["doc_id"])
    same_text = F.xxhash64(text_or_empty()) == F.col(key_column)["digest"]
    return docs.join(contaminated_df, same_id & same_text, "left_anti")
