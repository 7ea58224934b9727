"""Default dates for date-dependent jobs. Each of these jobs accepts its date as an argument.

The defaults are fixed rather than read from the system clock so that runs are reproducible.
"""

from datetime import date, datetime

RUN_TIME = datetime(2025, 4, 1)
CANCELLATION_CUTOFF = date(2024, 6, 1)
RECOMMENDATION_CUTOFF = date(2025, 1, 1)
FORECAST_CUTOFF = date(2025, 3, 3)
ARCHIVE_CUTOFF = datetime(2024, 1, 1)
