"""Entry point for ``python -m decoylens`` and ``spark-submit``."""

import sys

from decoylens.cli import main

if __name__ == "__main__":
    sys.exit(main())
