"""Example dates used as defaults by the built-in queries. The CLI always requires explicit dates."""

from datetime import datetime, timezone

HISTORY_START = datetime(2025, 3, 1, tzinfo=timezone.utc)
RETENTION_CUTOFF = datetime(2025, 3, 15, tzinfo=timezone.utc)
LAST_WEEK_START = datetime(2025, 3, 22, tzinfo=timezone.utc)
SNAPSHOT = datetime(2025, 3, 29, tzinfo=timezone.utc)
FORECAST_START = datetime(2025, 3, 30, 12, tzinfo=timezone.utc)
FORECAST_END = datetime(2025, 4, 1, 12, tzinfo=timezone.utc)
ROLLBACK_PINS = {
    "4.2.1": datetime(2025, 3, 26, tzinfo=timezone.utc),
    "5.0.0": datetime(2025, 3, 27, tzinfo=timezone.utc),
    "4.9.0": datetime(2025, 3, 28, tzinfo=timezone.utc),
}
