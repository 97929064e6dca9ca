"""Default run parameters of the named jobs.

Jobs take an explicit ``as_of`` instead of reading the wall clock, so a run
can be repeated with the same result; production runs pass the run time.
"""

import datetime as dt

# Point in time the trailing measures and price validity are computed at.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1)
# Start of the change-log window scanned by default.
DEFAULT_LOG_SINCE = dt.datetime(2024, 10, 1)
# Order-time window scanned by default (closed start, open end).
DEFAULT_ORDERS_FROM = dt.datetime(2024, 12, 1)
DEFAULT_ORDERS_UNTIL = dt.datetime(2024, 12, 31)
# Split point between an already published status and a new batch of changes.
DEFAULT_MERGE_SPLIT = dt.datetime(2024, 7, 1)
# Year of the price timeline, and the quarter searched for indirect document changes.
DEFAULT_YEAR = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
DEFAULT_QUARTER = dt.datetime(2024, 4, 1), dt.datetime(2024, 7, 1)
# Month in which changed places are looked for.
DEFAULT_DECEMBER = dt.datetime(2024, 12, 1), dt.datetime(2025, 1, 1)
