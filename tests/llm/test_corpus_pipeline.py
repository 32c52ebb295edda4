"""Tests that each corpus pipeline stage removes only the data it targets."""

import pytest

import corpus_pipeline
from cohortwise.errors import ConfigurationError
from cohortwise.llm.bpe import TOKENIZER_DIR_ENV_VAR
from cohortwise.llm.tables import read_table
from cohortwise.storage import materialize
from tests.llm.corpus import ITEM, SHARED_LINE, prose, write_corpus


def test_each_stage_produces_expected_output(spark, tmp_path):
    original = prose("original", 3_000)
    texts = {
        **{doc_id: f"{prose(doc_id)}\n{SHARED_LINE}" for doc_id in range(5)},
        10: "1234 5678",
        11: None,
        20: original,
        21: f"{original} ka",
        30: f"{prose('before')} {ITEM}",
        40: prose("clean"),
    }
    rows = [
        (doc_id, text, "ka", "crawl", len(text or "")) for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(tmp_path, {"documents": rows, "benchmark": [(0, ITEM)]})
    docs = read_table(spark, data_dir, "documents")
    remaining_ids = set(texts)
    removed_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, data_dir), name)
        assert result.dtypes == docs.dtypes
        docs, rows_by_id = result, {row.doc_id: row for row in result.collect()}
        removed_ids.append(remaining_ids - rows_by_id.keys())
        remaining_ids = set(rows_by_id)
    assert removed_ids == [{10, 11}, set(), {21}, {30}]
    assert [rows_by_id[doc_id].text for doc_id in range(5)] == [
        *map(prose, range(4)),
        texts[4],
    ]
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())

    tokens = corpus_pipeline.run(spark, data_dir).collect()
    assert {row.doc_id for row in tokens} == remaining_ids
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0 for row in tokens
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_nulls_duplicates_and_extra_columns(
    spark, odd_corpus, unruly, name, stage
):
    result = materialize(stage(spark, unruly, odd_corpus), name)
    if stage is not corpus_pipeline.tokenize:
        assert result.dtypes == unruly.dtypes
    assert result.count() == {"language_id": 6, "simhash_near_dedup": 6}.get(name, 8)


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    rows = [
        (1, prose("clean"), "ka", "crawl", 1),
        (2, f"{prose(2)} {ITEM}", "ka", "crawl", 1),
    ]
    data_dir = write_corpus(tmp_path, {"documents": rows, "benchmark": [(0, ITEM)]})
    output = str(tmp_path / "output")
    with monkeypatch.context() as patch, pytest.raises(ConfigurationError):
        patch.delenv(TOKENIZER_DIR_ENV_VAR)
        corpus_pipeline.write_stages(spark, data_dir, output)
    assert corpus_pipeline.write_stages(spark, data_dir, output, resume=True) == [
        "bpe_encoding"
    ]
    assert corpus_pipeline.write_stages(spark, data_dir, output, resume=True) == []
    tokens = spark.read.parquet(f"{output}/bpe_encoding").select("doc_id", "round_trip")
    assert tokens.collect() == [(1, True)]


def test_pipeline_handles_edge_case_and_empty_corpora(spark, odd_corpus, empty_corpus):
    tokens = corpus_pipeline.run(spark, odd_corpus).collect()
    assert all(row.round_trip for row in tokens)
    assert max(row.n_tokens for row in tokens) > 40_000
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
