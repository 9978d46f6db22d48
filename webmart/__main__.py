"""CLI entry point for ``python -m webmart`` and ``spark-submit``."""

import sys

from webmart.cli import main

sys.exit(main())
