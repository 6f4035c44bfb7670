"""CLI entry point. Run `python -m curbside`, or pass this file to spark-submit."""

import sys

from curbside.cli import main

sys.exit(main())
