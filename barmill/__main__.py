"""Entry point for ``python -m barmill`` and ``spark-submit``."""

import sys

from barmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
