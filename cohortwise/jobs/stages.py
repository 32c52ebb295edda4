"""Run a job's stages in order, with support for single-stage runs and resuming."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from cohortwise.errors import InvalidInputError
from cohortwise.storage import join_path, finished_at, modified_at, touch

log = logging.getLogger(__name__)

START_MARKER = "_STARTED"


class Stage(NamedTuple):
    """A pipeline step that reads upstream outputs; ``output`` is the last folder it writes."""

    name: str
    output: str
    run: Callable[[], object]


def run_stages(
    spark: SparkSession,
    output_dir: str,
    stages: Sequence[Stage],
    only: str | None = None,
    resume: bool = False,
) -> list[str]:
    """Run a job that writes under ``output_dir`` and return the names of the executed stages."""
    names = [stage.name for stage in stages]
    if only is not None and only not in names:
        raise InvalidInputError(
            f"unknown stage {only!r}; choose from {', '.join(names)}"
        )
    n_completed = _count_completed_stages(spark, output_dir, stages) if resume else 0
    pending = [stage for stage in stages[n_completed:] if only in (None, stage.name)]
    if stages[0] in pending:
        touch(spark, join_path(output_dir, START_MARKER))
    for stage in pending:
        log.info("Stage %s", stage.name)
        stage.run()
    return [stage.name for stage in pending]


def _count_completed_stages(
    spark: SparkSession, output_dir: str, stages: Sequence[Stage]
) -> int:
    """Count the leading stages the latest run completed, ignoring stale output from older runs."""
    previous_time = modified_at(spark, join_path(output_dir, START_MARKER))
    for n_completed, stage in enumerate(stages):
        finish_time = finished_at(spark, stage.output)
        if previous_time is None or finish_time is None or finish_time < previous_time:
            return n_completed
        previous_time = finish_time
    return len(stages)
