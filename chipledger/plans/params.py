"""Parameters of the standard report run.

The reports are deterministic functions of the ledger and an explicit
reporting instant; nothing reads the wall clock. These are the values of the
standard (nightly) run; every plan also accepts its own overrides.
"""

from __future__ import annotations

import datetime as dt

# Reporting instant, naive wall-clock time in the ledger's zone: 03:00 on a
# Saturday night, so the current session is the Friday evening.
AS_OF = dt.datetime(2025, 6, 28, 3, 0)

# The player whose profile and bookings the single-account reports show.
FEATURED_ACCOUNT = "Kröso"

# The player whose name is erased from the stored ledger.
FORGOTTEN_PLAYER = "Kröso"

# The calendar date of the single-day report.
AUDIT_DAY = dt.date(2025, 6, 20)

# Number of places on the overview leaderboard and entries in the live feed.
LEADERBOARD_PLACES = 3
FEED_LENGTH = 5
