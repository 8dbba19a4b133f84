"""CLI entry point for `python -m nightrate` and spark-submit."""

import sys

from nightrate.cli import main

if __name__ == "__main__":
    sys.exit(main())
