"""Entry point for ``python -m drivelake`` and spark-submit."""

import sys

from drivelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
