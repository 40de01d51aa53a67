"""Entry point for ``python -m termwise`` and ``spark-submit``."""

import sys

from termwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
