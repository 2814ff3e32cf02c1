"""Default dates for standalone queries.

The dates are fixed rather than read from the system clock, so queries over an export are
reproducible. Scheduled jobs do not use them; they receive the run date as an argument.
"""

from __future__ import annotations

from datetime import date, timedelta

from tiffin.functions.tariff import PAY_DAY_OF_MONTH

# The last day of the latest closed month.
CLOSING_DAY = date(2024, 3, 31)

MONTH_START = CLOSING_DAY.replace(day=1)
YEAR_START = MONTH_START.replace(month=1)
PAY_DAY = CLOSING_DAY.replace(day=PAY_DAY_OF_MONTH)

# A pay day, the day after it, and the next pay day.
RUN_DAYS = (
    PAY_DAY,
    PAY_DAY + timedelta(days=1),
    CLOSING_DAY + timedelta(days=PAY_DAY_OF_MONTH),
)
