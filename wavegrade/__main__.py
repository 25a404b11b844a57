"""Entry point for ``python -m wavegrade`` and the application file for ``spark-submit``."""

import sys

from wavegrade.cli import main

if __name__ == "__main__":
    sys.exit(main())
