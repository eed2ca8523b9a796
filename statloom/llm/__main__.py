"""CLI entry point for the corpus jobs: ``python -m statloom.llm list``."""

from __future__ import annotations

import sys

from statloom.cli import main
from statloom.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(available={job.__name__: job for job in JOBS}))
