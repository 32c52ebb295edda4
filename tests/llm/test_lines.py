"""Line deduplication with the perfect-hash index matches a count-based reference."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from cohortwise.llm import lines, queries, queries_sql
from cohortwise.llm.line_index import build_line_index
from cohortwise.llm.perfect_hash import PerfectHash
from tests.llm.corpus import assert_columns_match_sql, documents, prose

WITH_AND_WITHOUT_BROADCAST = pytest.mark.parametrize(
    "broadcast_bytes", [0, lines.MAX_BROADCAST_BYTES]
)


def test_query_matches_sql(spark, corpus):
    actual = queries.deduplicated_lines(spark, corpus).toArrow()
    assert_columns_match_sql(actual, corpus, queries_sql.DEDUPLICATED_LINES)


@pytest.mark.parametrize("size", [0, 1, 2, 63, 64, 50_000])
def test_hash_function_is_minimal_and_perfect(size):
    keys = np.random.default_rng(size).integers(2**64, size=(size, 2), dtype=np.uint64)
    keys[: size // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 8 * perfect_hash.words.nbytes <= 4 * size + 512
    assert perfect_hash.slots(keys + np.uint64(1)).max(initial=-1) < size


@WITH_AND_WITHOUT_BROADCAST
def test_sharded_index_handles_line_shared_by_all_documents(spark, broadcast_bytes):
    rng = Random(4)
    pool = [prose(i, 15) for i in range(150)]
    docs = [[pool[0], *rng.choices(pool, k=6), prose(-i, 15)] for i in range(1, 90)]
    ids_by_line = defaultdict(set)
    for doc_id, doc_lines in enumerate(docs):
        for line in doc_lines:
            ids_by_line[line].add(doc_id)
    docs_df = documents(spark, ["\n".join(doc_lines) for doc_lines in docs])
    index = build_line_index(docs_df, lines.MIN_CHARS, keys_per_shard=20)
    assert index.n_shards > 4
    actual = lines.drop_indexed_lines(
        docs_df, index, 5, broadcast_bytes, probes_per_task=30
    ).collect()
    assert len(actual) == len(docs)
    for row in actual:
        doc_lines = docs[row.doc_id]
        expected = [
            line
            for line in doc_lines
            if len(ids_by_line[line]) < 5 or max(ids_by_line[line]) == row.doc_id
        ]
        assert (row.text, row.n_lines, row.n_dropped) == (
            "\n".join(expected),
            8,
            8 - len(expected),
        )


def test_thresholds_count_code_points_and_documents(spark):
    short, long, rare = "é" * 39, "é" * 40, "x" * 40
    texts = [f"{short}\n{long}\n{rare}\n{rare}"] * 4 + [
        f"{short}\n {long}\r\n{long}",
        "É" * 40,
    ]
    actual = lines.drop_common_lines(documents(spark, texts)).sort("doc_id").collect()
    assert [row.text for row in actual] == [f"{short}\n{rare}\n{rare}"] * 4 + texts[4:]


@WITH_AND_WITHOUT_BROADCAST
def test_handles_null_and_duplicate_ids(unruly, broadcast_bytes):
    docs_df = unruly.replace(prose("no id"), prose("twice"), "text")
    index = build_line_index(docs_df, lines.MIN_CHARS)
    cleaned_df = lines.drop_indexed_lines(docs_df, index, 3, broadcast_bytes)
    assert cleaned_df.columns == [*unruly.columns, "n_lines"]
    actual = cleaned_df.sort("doc_id", "n_dropped").collect()
    assert [row.n_dropped for row in actual] == [0, 1, 0, 0, 0, 0, 0, 0]
    assert {(row.owner, row.surplus) for row in actual} == {("my owner", "my surplus")}


def test_small_index_avoids_shuffle(spark, generated, capsys):
    queries.deduplicated_lines(spark, generated).explain()
    assert "Exchange" not in capsys.readouterr().out
