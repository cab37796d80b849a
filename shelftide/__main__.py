"""Entry point for `python -m shelftide` and spark-submit."""

import sys

from shelftide.cli import main

if __name__ == "__main__":
    sys.exit(main())
