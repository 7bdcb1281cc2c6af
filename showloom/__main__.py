"""Entry point for `python -m showloom` and spark-submit."""

import sys

from showloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
