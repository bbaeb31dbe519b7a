"""Models trained on historical data before a cutoff time and evaluated on data from the cutoff onward."""

from datetime import datetime, timezone

DEFAULT_CUTOFF = datetime(2026, 3, 9, tzinfo=timezone.utc)
