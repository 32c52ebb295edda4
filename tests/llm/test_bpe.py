"""Tests that BPE token IDs match tiktoken and decode to the original text."""

import sys
import unicodedata
from contextlib import closing
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
import tiktoken

from cohortwise.errors import InvalidInputError, MissingInputError
from cohortwise.llm import bpe, queries
from cohortwise.operators.frames import create_small_dataframe
from tests.llm.corpus import prose, read_rows


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


def build_tiktoken_encoding(vocabulary):
    ranks = {token["bytes"]: token["id"] for token in vocabulary.tokens.to_pylist()}
    pattern = vocabulary.pattern
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def assert_matches_tiktoken(vocabulary, *batches):
    reference = build_tiktoken_encoding(vocabulary)
    with closing(bpe.Codec(vocabulary)) as codec:
        for texts in batches:
            ids = codec.encode(pa.array(texts))
            assert ids.to_pylist() == [
                reference.encode_ordinary(text) for text in texts
            ]
            assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_round_trip_query_matches_tiktoken(spark, corpus, vocabulary):
    encoding = build_tiktoken_encoding(vocabulary)
    expected = []
    for doc in read_rows(corpus, "documents"):
        text = doc["text"] or ""
        ids = encoding.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert sorted(queries.token_round_trip(spark, corpus).collect()) == sorted(expected)


def test_random_texts_match_tiktoken_across_cache_evictions(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_WORDS", 1_000)
    fragments = [
        *"aaeé1٣ß漢😀  \n\t\r\x00\x1c\x85\xa0\u3000'.!",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
    ]
    rng = Random(9)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(1_500)
    ]
    assert_matches_tiktoken(
        vocabulary, [""], texts[:100], texts[100:900], texts[900:], texts[:50]
    )


def test_all_assigned_unicode_characters_match_tiktoken(vocabulary):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    ]
    assert_matches_tiktoken(vocabulary, [f"a{character} " for character in assigned])


def test_words_at_and_above_sql_length_limit_match_tiktoken(vocabulary):
    limit, rng = bpe.MAX_SQL_WORD_LENGTH, Random(10)
    sizes = limit, limit + 1, 20_000
    words = ["".join(rng.choices("aeinrst", k=size)) for size in sizes]
    assert_matches_tiktoken(
        vocabulary, words + [c * size for c in "a =" for size in sizes]
    )


def test_merges_leftmost_lowest_rank_pair_with_shuffled_vocabulary():
    rng = Random(11)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(40)}
    )
    rng.shuffle(tokens)
    token_bytes = [bytes([value]) for value in range(256)] + [
        token.encode() for token in tokens
    ]
    shuffled_vocabulary = bpe.Vocabulary.from_ranks(
        {token: rank for rank, token in enumerate(token_bytes)}
    )
    words = ["".join(rng.choices("ab", k=size)) for size in [*range(30), 700] * 5]
    assert_matches_tiktoken(shuffled_vocabulary, words)


def test_decode_handles_nulls_invalid_ids_and_partial_utf8(spark, vocabulary):
    lead_byte_id = int(vocabulary.byte_ids[0xC3])
    ids = [None, [], [lead_byte_id], [0, 10**6], [0, None], [-1]]
    df = create_small_dataframe(spark, zip(ids), "token_ids array<int>")
    actual = [row.decoded for row in bpe.decode(df, vocabulary).collect()]
    assert actual == [None, b"", b"\xc3", None, None, None]


def test_round_trip_preserves_rows_and_extra_columns(unruly, vocabulary):
    actual = (
        bpe.decode(bpe.encode(unruly, vocabulary), vocabulary).drop("text").collect()
    )
    assert [row.fields for row in actual] == ["my fields"] * 8
    assert (actual[0].n_tokens, actual[0].decoded) == (0, b"")
    assert actual[-1].decoded.decode() == prose("broken") + "\ufffd"


def test_missing_or_incomplete_vocabulary_raises(tmp_path):
    with pytest.raises(MissingInputError):
        bpe.load_vocabulary(str(tmp_path / "absent.tiktoken"))
    with pytest.raises(InvalidInputError):
        bpe.Vocabulary.from_ranks({b"a": 0})
