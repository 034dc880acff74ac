"""CLI entry point for ``python -m ticketlake`` and ``spark-submit``."""

import sys

from ticketlake.cli import main

sys.exit(main())
