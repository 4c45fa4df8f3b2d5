"""CLI entry point for ``python -m tablewright``, also usable as the ``spark-submit`` application file."""

import sys

from tablewright.cli import main

if __name__ == "__main__":
    sys.exit(main())
