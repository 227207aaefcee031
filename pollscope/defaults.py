"""Default dates for the jobs' single-call entry points."""

from datetime import date, datetime, timezone

from pollscope.functions.times import get_run_day

TRIGGER_TIME = datetime(2024, 4, 29, 16, 30, tzinfo=timezone.utc)
RUN_DAY = get_run_day(TRIGGER_TIME)

# The app's launch traffic peaked on this day.
REPORT_DAY = date(2023, 5, 1)

# Run days of the incremental jobs, in order. A repeated date represents a retry.
MERGE_RUN_DAYS = (date(2023, 5, 1), date(2023, 5, 2), date(2023, 5, 2), RUN_DAY)
SIGNUP_RUN_DAYS = (
    date(2023, 4, 30),
    date(2023, 5, 1),
    date(2023, 5, 1),
    date(2024, 5, 31),
)

# The launch week, and the run day on which its metrics were first published.
BACKFILL_FIRST_DAY = date(2023, 5, 1)
BACKFILL_LAST_DAY = date(2023, 5, 7)
BACKFILL_BASE_RUN_DAY = date(2023, 5, 10)
