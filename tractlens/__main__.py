"""CLI entry point for ``python -m tractlens`` and ``spark-submit``."""

import sys

from tractlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
