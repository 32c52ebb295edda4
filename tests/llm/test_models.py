"""Saved models load unchanged and produce the same output as freshly trained models."""

from dataclasses import astuple

import numpy as np
import pytest

from cohortwise.cli import run_job
from cohortwise.errors import InvalidInputError
from cohortwise.llm import jobs
from cohortwise.llm.language import LanguageModel
from cohortwise.llm.models import load_model, save_model
from cohortwise.llm.quality import QualityModel
from cohortwise.llm.webpages.tree_model import TreeModel
from cohortwise.sources.tables import table_path
from tests.llm.corpus import ODD_TABLES

MODELS = [
    LanguageModel(("de", "漢"), np.arange(6, dtype=np.float32).reshape(3, 2) / 7),
    LanguageModel((), np.zeros((3, 0), np.float32)),
    QualityModel(np.array([0.1, -1e-300]), 0.3, 2.5, -1 / 3),
    TreeModel(np.array([1 / 3, 2.0]), np.eye(2)),
]

# (training command, inference command, options that make the inference job train the same model
# inline). "@name" stands for a table path.
TRAINING_CASES = [
    ("train-extractor --pages @pages", "extract-text --pages @pages", ""),
    (
        "train-language-model --examples @documents",
        "identify-languages --documents @documents",
        "--examples @documents",
    ),
    (
        "train-quality-model --documents @documents --labels @labels",
        "filter-quality --documents @documents --threshold 0",
        "--labels @labels",
    ),
]


@pytest.mark.parametrize("model", MODELS)
def test_round_trip(spark, tmp_path, model):
    save_model(spark, model, str(tmp_path / "model"))
    loaded = load_model(spark, type(model), str(tmp_path / "model"))
    for actual, expected in zip(astuple(loaded), astuple(model), strict=True):
        assert type(actual) is type(expected)
        np.testing.assert_array_equal(actual, expected, strict=True)


def test_load_rejects_wrong_model_type_and_non_model_table(spark, odd_corpus, tmp_path):
    save_model(spark, MODELS[-1], str(tmp_path / "model"))
    for path in str(tmp_path / "model"), table_path(odd_corpus, "labels"):
        with pytest.raises(InvalidInputError):
            load_model(spark, LanguageModel, path)


@pytest.mark.parametrize(("training", "job", "teacher"), TRAINING_CASES)
def test_saved_model_matches_inline_training(
    spark, odd_corpus, tmp_path, training, job, teacher
):
    paths = {f"@{name}": table_path(odd_corpus, name) for name in ODD_TABLES}
    paths["@model"] = str(tmp_path / "model")

    def run(command, output_name):
        arguments = [paths.get(arg, arg) for arg in command.split()]
        assert (
            run_job(
                "test", jobs.JOBS, [*arguments, "--output", str(tmp_path / output_name)]
            )
            == 0
        )
        output_df = spark.read.parquet(str(tmp_path / output_name))
        return (
            output_df.sort(output_df.columns[0]).drop("margin", "probability").collect()
        )

    run(training, "model")
    assert (
        run(f"{job} --model @model", "later")
        == run(f"{job} {teacher}", "at-once")
        != []
    )


@pytest.mark.parametrize("options", [{}, {"examples": "a", "model": "b"}])
def test_job_requires_exactly_one_of_examples_or_model(spark, options):
    with pytest.raises(InvalidInputError, match="either"):
        jobs.identify_languages(spark, "documents", "output", **options)
