"""CLI entry point for `python -m kilowatch` and `spark-submit kilowatch/__main__.py`."""

import sys

from kilowatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
