"""Entry point for ``python -m hotfire`` and ``spark-submit``."""

import sys

from hotfire.cli import main

if __name__ == "__main__":
    sys.exit(main())
