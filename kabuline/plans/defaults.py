"""Parameters of the current ingest cycle, used when a job is given none."""

import datetime as _dt

# The latest provider run, the monthly listing it serves and its as-of date.
RUN_ID = 2025123001
MONTH = "2025-12"
AS_OF = _dt.date(2025, 12, 30)

# As-of date of the analytics that read the stored table, which was last
# appended on this date, and the as-of date of the landed-bar lookback view.
STORE_AS_OF = _dt.date(2025, 4, 1)
LOOKBACK_AS_OF = _dt.date(2025, 10, 1)

# Batch history window: codes of the first monthly list, one year of bars.
HISTORIES_MONTH = "2025-07"
HISTORIES_FROM = _dt.date(2024, 4, 1)
HISTORIES_TO = _dt.date(2025, 4, 1)
