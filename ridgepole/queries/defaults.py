"""Default date parameters for the queries."""

from datetime import date, datetime

from ridgepole.functions.dates import DateRange
from ridgepole.operators.windows import WeeklySchedule, rolling_windows
from ridgepole.plans.ingest import HISTORY_START

# The last stored day, and the last day with deliveries in the feed.
AS_OF = date(2026, 3, 30)
FEED_END = date(2026, 4, 6)

STORED_DAYS = DateRange(HISTORY_START, AS_OF)
DELIVERED_DAYS = DateRange(HISTORY_START, FEED_END)

# Timestamp of an earlier load. Replays run a job on the raw table as of this time, then on its current state.
EARLIER_LOAD = datetime(2026, 3, 1)

NIGHTLY_RUN = datetime(2026, 3, 30, 0, 15)
WEEKLY_RUN = datetime(2026, 3, 30, 2, 0)
RELEASE_RUN = datetime(2026, 3, 30, 9, 0)
WINDOWS = rolling_windows(WEEKLY_RUN)
MONDAYS = WeeklySchedule(date(2025, 7, 7), AS_OF)
HOLDOUT_START = date(2026, 1, 1)

OUTAGE = DateRange(date(2026, 3, 4), date(2026, 3, 29))
RESCORE_PERIODS = (
    DateRange(HISTORY_START, date(2026, 1, 31)),
    DateRange(date(2026, 4, 1), date(2026, 4, 30)),
)
