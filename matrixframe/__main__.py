"""Entry point for ``python -m matrixframe`` and for ``spark-submit``."""

import sys

from matrixframe.cli import main

if __name__ == "__main__":
    sys.exit(main())
