"""CLI entry point for ``python -m trisketch`` and ``spark-submit``."""

import sys

from trisketch.cli import main

if __name__ == "__main__":
    sys.exit(main())
