"""CLI entry point for ``python -m orderhouse`` and ``spark-submit``."""

import sys

from orderhouse.cli import main

sys.exit(main())
