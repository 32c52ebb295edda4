"""Decontamination detects injected benchmark items and keeps clean documents (synthetic data)."""

import itertools
import re
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cohortwise.llm import decontamination, queries
from cohortwise.llm.decontamination import (
    DEFAULT_MATCH_CONFIG,
    drop_contaminated,
    find_contamination,
)
from cohortwise.llm.latent import PassageMatrix, fit_latent_space
from cohortwise.llm.terms import Lexicon, tokenize_normalized
from cohortwise.operators.frames import create_small_dataframe
from tests.llm.corpus import documents, prose, read_rows


def benchmark(spark, items):
    return create_small_dataframe(spark, enumerate(items), "item_id long, text string")


def replace_every_nth_word(text, interval):
    return " ".join(
        word if n % interval else "other" for n, word in enumerate(text.split(), 1)
    )


def collect_match_pairs(matches_df):
    return {(row.doc_id, row.item_id) for row in matches_df.collect()}


def test_query_matches_brute_force_search(spark, corpus):
    def normalize(rows, id_col):
        tokenized = (
            (row[id_col], re.findall(r"\w+", (row["text"] or "").lower()))
            for row in rows
        )
        return [
            (row_id, f" {' '.join(words)} ") for row_id, words in tokenized if words
        ]

    docs = normalize(read_rows(corpus, "documents"), "doc_id")
    items = normalize(read_rows(corpus, "benchmark"), "item_id")
    expected = {
        (doc, item)
        for doc, text in docs
        for item, item_text in items
        if item_text in text
    }
    assert collect_match_pairs(queries.benchmark_leaks(spark, corpus)) == expected


def test_detects_edited_and_paraphrased_items(spark):
    question = prose("question", 30)
    long_item = prose("long item", 400)
    chinese = "".join(map(chr, range(0x4E00, 0x4E20)))
    answer = "seventeen blue"
    variants = {
        "shouted": question.upper().replace(" ", ",\n"),
        "lightly edited": replace_every_nth_word(question, 5),
        "paraphrased and answered": f"{replace_every_nth_word(question, 2)} so {answer}",
        "paraphrased": replace_every_nth_word(question, 2),
        "answer alone": answer,
        "same words backwards": " ".join(reversed(question.split())),
        "a few words": " ".join(question.split()[:6]),
        "quoted": " ".join(question.split()[4:17]),
        "part of a long item": " ".join(long_item.split()[203:250]),
        "without spaces": f"前言{chinese}。",
    }
    texts = [
        f"{prose(name, 77)} {text} {prose(text)}" for name, text in variants.items()
    ]
    items = [(0, question, answer), (1, long_item, None), (2, chinese, None)]
    items_df = create_small_dataframe(
        spark, items, "item_id int, text string, answer string"
    )
    matches_df = find_contamination(
        documents(spark, texts + [prose(n) for n in range(300)]), items_df
    )
    assert {
        (list(variants)[doc], item) for doc, item in collect_match_pairs(matches_df)
    } == {
        ("shouted", 0),
        ("lightly edited", 0),
        ("paraphrased and answered", 0),
        ("quoted", 0),
        ("part of a long item", 1),
        ("without spaces", 2),
    }


def test_recall_across_blocks_with_far_more_items_than_dimensions(spark):
    rng = Random(2)
    items = [prose(f"item {i}", rng.randint(12, 60)) for i in range(900)]
    texts = [
        f"{prose(i, rng.randint(0, 50))} {replace_every_nth_word(items[i], 7)} {prose(-i, 40)}"
        for i in range(300)
    ]
    docs_df = documents(spark, texts + [prose(f"clean {i}", 200) for i in range(300)])
    config = replace(DEFAULT_MATCH_CONFIG, block_bytes=sum(map(len, items)) // 2 + 1)
    actual = collect_match_pairs(
        find_contamination(docs_df, benchmark(spark, items), config)
    )
    expected = {(i, i) for i in range(len(texts))}
    assert actual <= expected
    assert len(actual) >= 0.95 * len(expected)


def test_detects_all_quotes_and_short_items_in_large_benchmark(spark):
    rng = Random(4)
    items = [
        prose(f"item {n}", rng.randint(5, 12) if n % 2 else 40) for n in range(2_000)
    ]
    texts = []
    for i, item in enumerate(items[:400]):
        start = rng.randint(0, max(0, len(item.split()) - 13))
        quote = " ".join(item.split()[start : start + 13])
        texts.append(f"{prose(i, rng.randint(20, 50))} {quote} {prose(-i, 40)}")
    actual = collect_match_pairs(
        find_contamination(documents(spark, texts), benchmark(spark, items))
    )
    assert actual >= {(i, i) for i in range(len(texts))}


def test_quote_detection_ignores_cosine_threshold_and_matches_ngram_search(spark):
    long_item = prose("long item", 100).split()
    short_item = prose("short item", 6).split()
    items = [
        long_item,
        long_item[40:60],
        short_item,
        ["solitary"],
        ["ta", "ti"] * 200,
        [],
    ]
    texts = [
        *(long_item[start : start + 13] for start in range(0, 88, 3)),
        long_item[:12],
        short_item[:3],
        short_item[3:],
        [],
        [*prose("before").split(), *short_item, "solitary"],
        [*short_item[:3], "unknown", *short_item[3:]],
        ["ti", "ta"] * 500,
    ]

    def ngrams(words, n):
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    expected = {
        (doc, item)
        for (doc, text), (item, words) in itertools.product(
            enumerate(texts), enumerate(items)
        )
        if words
        and ngrams(text, min(13, len(words))) & ngrams(words, min(13, len(words)))
    }
    docs_df = documents(spark, [" ".join(text) for text in texts])
    items_df = benchmark(spark, [" ".join(item) for item in items])
    exact_only_config = replace(DEFAULT_MATCH_CONFIG, min_cosine=2.0)
    assert (
        collect_match_pairs(find_contamination(docs_df, items_df, exact_only_config))
        == expected
    )
    clean_ids = {
        row.doc_id
        for row in drop_contaminated(docs_df, items_df, exact_only_config).collect()
    }
    assert clean_ids == set(range(len(texts))) - {doc for doc, _ in expected}


def test_long_item_is_split_across_latent_spaces(spark, monkeypatch):
    passage_counts = []

    def fit_spy(corpus, passages, rank):
        passage_counts.append(len(passages))
        return fit_latent_space(corpus, passages, rank)

    monkeypatch.setattr(decontamination, "fit_latent_space", fit_spy)
    # Fit sequentially so that passage counts are recorded in latent space order.
    monkeypatch.setattr("cohortwise.session.MAX_CONCURRENT_ACTIONS", 1)
    words = prose("book", 20_000).split()
    texts = [
        replace_every_nth_word(" ".join(words[i : i + 50]), 7)
        for i in range(0, len(words), 500)
    ]
    matches_df = find_contamination(
        documents(spark, texts), benchmark(spark, [" ".join(words)])
    )
    assert collect_match_pairs(matches_df) == {
        (doc_id, 0) for doc_id in range(len(texts))
    }
    assert passage_counts == [417, 416, 416]


def test_distributed_svd_approximates_exact_svd(spark):
    texts = pa.array(
        [prose(n, 8, language) for n in range(60) for language in ("ka", "ka", "su")]
    )
    lexicon = Lexicon.of(texts[:6])
    encoded = lexicon.encode(texts)
    passages = encoded.passages(8, 8).terms
    terms_df = spark.createDataFrame(pa.table({"terms": encoded.pack()})).repartition(3)
    space = fit_latent_space(PassageMatrix(terms_df, lexicon, 8), passages[:6], rank=4)

    matrix = np.zeros((len(passages), lexicon.size))
    np.put_along_axis(matrix, passages, space.idf[passages], axis=1)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True).clip(1e-9)
    _, values, vectors = np.linalg.svd(
        np.vstack([matrix, np.sqrt(len(matrix) / 6) * matrix[:6]])
    )
    assert space.singular_values == pytest.approx(values[:4], rel=0.05)
    basis = space.term_vectors[1:] / space.idf[1:, None]
    assert np.linalg.norm(vectors[:4, 1:] @ basis, axis=1).min() > 0.98


def test_common_subsequence_weight_matches_brute_force():
    rng = np.random.default_rng(3)
    weights = rng.random(4)

    def is_subsequence(candidate, sequence):
        remaining = iter(sequence)
        return all(term in remaining for term in candidate)

    for item_terms, doc_terms in rng.integers(4, size=(50, 2, 7)):
        subsequences = (
            seq for size in range(8) for seq in itertools.combinations(item_terms, size)
        )
        expected = max(
            weights[list(seq)].sum()
            for seq in subsequences
            if is_subsequence(seq, doc_terms)
        )
        actual = decontamination.common_subsequence_weight(
            item_terms, doc_terms, weights
        )
        assert actual == pytest.approx(expected)


def test_passages_cover_all_words_without_crossing_text_boundaries():
    texts = pa.array(["a b c d e f g", "", "h i"])
    lexicon = Lexicon.of(texts)
    passages = lexicon.encode(texts).passages(4, 2)
    assert passages.terms.tolist() == [
        [1, 2, 3, 4],
        [3, 4, 5, 6],
        [4, 5, 6, 7],
        [0, 0, 8, 9],
    ]
    assert passages.rows.tolist() == [0, 0, 0, 2]


def test_tokenization_ignores_case_and_punctuation():
    words = tokenize_normalized(
        pa.array(["“Straße”—É_1,5\u00a0漢字"])
    ).values.to_pylist()
    assert words == ["strasse", "é", "1", "5", "漢", "字"]


def test_drops_rows_by_text_regardless_of_id(spark, unruly):
    items_df = benchmark(spark, [prose("no id", 30), prose("another", 30)])
    clean_df = drop_contaminated(unruly, items_df)
    assert clean_df.columns == unruly.columns
    actual = clean_df.select("doc_id", "source").sort("doc_id").collect()
    assert actual == [(None, None), (1, "a"), (1, "a"), (2, None), (3, "b"), (4, "b")]


def test_deduplicates_items_before_search(spark, monkeypatch):
    block_sizes = []
    original_search = decontamination._search_block

    def search_spy(docs, block, *args):
        block_sizes.append(len(block))
        return original_search(docs, block, *args)

    monkeypatch.setattr(decontamination, "_search_block", search_spy)
    item = prose("item", 40)
    docs_df = create_small_dataframe(
        spark, [(1, item), (2, prose("clean"))], "doc_id long, text string"
    )
    items_df = create_small_dataframe(
        spark, [(7, item)] * 10_000, "item_id long, text string"
    )
    assert find_contamination(docs_df, items_df).select(
        "doc_id", "item_id"
    ).collect() == [(1, 7)]
    assert block_sizes == [1]
