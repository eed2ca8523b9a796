"""Entry point for ``python -m statloom``. This file can also be passed to ``spark-submit``."""

import sys

from statloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
