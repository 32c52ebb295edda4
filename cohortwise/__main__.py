"""Entry point for ``python -m cohortwise`` and ``spark-submit``."""

import sys

from cohortwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
