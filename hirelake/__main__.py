"""CLI entry point for ``python -m hirelake`` and ``spark-submit``."""

import sys

from hirelake.cli import main

sys.exit(main())
