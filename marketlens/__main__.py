"""CLI entry point: run ``python -m marketlens`` or pass this file to ``spark-submit``."""

import sys

from marketlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
