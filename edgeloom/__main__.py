"""CLI entry point for ``python -m edgeloom`` and ``spark-submit``."""

import sys

from edgeloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
