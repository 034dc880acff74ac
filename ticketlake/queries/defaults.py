"""Default reporting date and run IDs for the predefined queries."""

from datetime import UTC, datetime

AS_OF = datetime(2026, 3, 1, tzinfo=UTC)

RUN_ID = "run-001"
NEXT_RUN_ID = "run-002"
