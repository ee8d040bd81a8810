"""CLI entry point for ``python -m lapstrata`` and ``spark-submit``."""

import sys

from lapstrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
