"""CLI entry point for ``python -m sitecorpus`` and ``spark-submit``."""

import sys

from sitecorpus.cli import main

sys.exit(main())
