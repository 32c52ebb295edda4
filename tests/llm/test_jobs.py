"""Every job runs from the command line and writes its operator's result."""

import pytest

from cohortwise.cli import run_job
from cohortwise.llm.jobs import JOBS
from cohortwise.sources.tables import table_path
from tests.llm.corpus import ODD_TABLES

N_DOCS = len(ODD_TABLES["documents"])
N_PAGES = len(ODD_TABLES["pages"])

# Job name -> (CLI options, an output column, expected row count). "@name" stands for a table path.
CASES = {
    "format-chats": ("--turns @conversations --chatml", "loss_spans", 6),
    "filter-urls": ("--pages @pages --rules @rules", "verdict", N_PAGES - 4),
    "train-extractor": ("--pages @pages", "npy", 2),
    "train-language-model": ("--examples @documents", "npy", 2),
    "train-quality-model": ("--documents @documents --labels @labels", "npy", 4),
    "extract-text": ("--pages @pages", "text", N_PAGES),
    "identify-languages": (
        "--documents @documents --examples @documents",
        "languages",
        N_DOCS,
    ),
    "filter-quality": (
        "--documents @documents --labels @labels --threshold 0",
        "kept",
        10,
    ),
    "drop-common-lines": ("--documents @documents --min-docs 2", "n_dropped", N_DOCS),
    "drop-near-duplicates": (
        "--documents @documents --max-distance 0",
        "text",
        N_DOCS - 5,
    ),
    "decontaminate": (
        "--documents @documents --benchmark @benchmark",
        "text",
        N_DOCS - 1,
    ),
    "tokenize": ("--documents @documents", "token_ids", N_DOCS),
    "shard": ("--documents @documents --shards 3", "shard", N_DOCS),
}


@pytest.mark.parametrize("job", JOBS)
def test_job_writes_expected_output(spark, odd_corpus, tmp_path, job):
    options, column, expected_count = CASES[job]
    (tmp_path / "rules.csv").write_text("action,pattern\nblock,net/\n")
    paths = {f"@{name}": table_path(odd_corpus, name) for name in ODD_TABLES}
    paths["@rules"], output_path = str(tmp_path / "rules.csv"), str(tmp_path / "output")
    arguments = [paths.get(arg, arg) for arg in options.split()]
    assert run_job("test", JOBS, [job, *arguments, "--output", output_path]) == 0
    assert spark.read.parquet(output_path).select(column).count() == expected_count


def test_job_refuses_to_overwrite_input(spark, odd_corpus, capsys):
    path = table_path(odd_corpus, "documents")
    assert (
        run_job("test", JOBS, ["tokenize", "--documents", path, "--output", path]) == 1
    )
    assert "is an input" in capsys.readouterr().err
