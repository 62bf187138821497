"""CLI entry point for `python -m hearthline` and spark-submit."""

import sys

from hearthline.cli import main

if __name__ == "__main__":
    sys.exit(main())
