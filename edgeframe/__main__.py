"""Entry point for ``python -m edgeframe`` and for ``spark-submit``."""

import sys

from edgeframe.plans.cli import main

if __name__ == "__main__":
    sys.exit(main())
