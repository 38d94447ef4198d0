"""Run a corpus job with ``python -m decoylens.llm``."""

import sys

from decoylens.cli import main
from decoylens.llm import commands

if __name__ == "__main__":
    sys.exit(main(jobs=commands))
