"""CLI entry point for ``python -m swipesieve`` and ``spark-submit``."""

import sys

from swipesieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
