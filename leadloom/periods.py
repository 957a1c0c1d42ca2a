"""Default reporting period for queries."""

from datetime import UTC, date, datetime

AS_OF = date(2025, 6, 30)
MESSAGE_LOG_START = date(2025, 1, 1)


def today() -> date:
    return datetime.now(UTC).date()
