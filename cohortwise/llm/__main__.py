"""``python -m cohortwise.llm JOB``: run one corpus operator on Parquet tables."""

import sys

from cohortwise.cli import run_job
from cohortwise.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(run_job("cohortwise.llm", JOBS))
