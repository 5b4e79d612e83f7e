"""Entry point for ``python -m feedrecon`` and for ``spark-submit``."""

import sys

from feedrecon.cli import main

if __name__ == "__main__":
    sys.exit(main())
