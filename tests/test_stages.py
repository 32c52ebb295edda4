"""Tests for running all stages, running a single stage and resuming an interrupted run."""

import pytest

from cohortwise.errors import InvalidInputError
from cohortwise.jobs.stages import Stage, run_stages
from cohortwise.sources.files import write_parquet


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs stages a, b and c, failing at the start of stage ``stop_at``."""

    def run_pipeline(stop_at=None, **options):
        def make_stage(name):
            def run_stage():
                if name == stop_at:
                    raise InterruptedError
                write_parquet(spark.range(1).coalesce(1), str(tmp_path / name))

            return Stage(name, str(tmp_path / name), run_stage)

        return run_stages(
            spark, str(tmp_path), [make_stage(name) for name in "abc"], **options
        )

    return run_pipeline


def test_runs_single_stage_and_rejects_unknown_stage(run):
    assert run(only="b") == ["b"]
    with pytest.raises(InvalidInputError, match="a, b, c"):
        run(only="d")


@pytest.mark.parametrize(("stop_at", "left"), [("a", "abc"), ("b", "bc"), ("c", "c")])
def test_resume_runs_incomplete_stages_after_interruption(run, stop_at, left):
    assert run(resume=True) == ["a", "b", "c"]
    with pytest.raises(InterruptedError):
        run(stop_at)
    assert run(resume=True) == list(left)
    assert run(resume=True) == []


def test_rerunning_stage_invalidates_downstream_stages(run):
    run()
    run(only="b")
    assert run(resume=True) == ["c"]
