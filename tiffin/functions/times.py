"""Column expressions for timezone-naive (``timestamp_ntz``) timestamps.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert their input to the session time zone,
which shifts times that fall in a daylight-saving gap. These helpers do not depend on that zone.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

# HTTP date header format, such as "Sun, 30 Jul 2023 16:00:02 GMT".
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_HTTP_DATE_PATTERN = (
    r"\A[A-Za-z]{3}, \d\d [A-Za-z]{3} (?!0000)\d{4} \d\d:\d\d:[0-5]\d GMT\z"
)


def timestamp_literal(value: str | date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(str(value)).cast("timestamp_ntz")


def truncate_to_interval(column: str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its fixed-width interval of ``seconds`` seconds."""
    origin = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
    elapsed = f"CAST({column} - {origin} AS bigint)"
    return expr(
        f"{origin} + CAST({elapsed} DIV {seconds} * {seconds} AS INTERVAL SECOND)"
    )


def truncate_to_second(column: str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return truncate_to_interval(column, 1)


def truncate_to_quarter_hour(column: str) -> Column:
    """Truncate a timestamp to the start of its 15-minute interval."""
    return truncate_to_interval(column, 15 * 60)


def month_start(column: str) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return expr(f"trunc(CAST({column} AS date), 'month')")


def format_year_month(column: str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return expr(f"substring_index(CAST({column} AS string), '-', 2)")


def format_time_of_day(column: str) -> Column:
    """Format a timestamp as ``HH:mm:ss``."""
    return expr(f"left(substring_index(CAST({column} AS string), ' ', -1), 8)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("bigint")


def parse_http_date(column: str) -> Column:
    """Parse an HTTP date header as a GMT timestamp, or null if invalid. The weekday is ignored."""
    return expr(f"""
        CASE WHEN {column} RLIKE r'{_HTTP_DATE_PATTERN}' THEN try_make_timestamp_ntz(
            int(substr({column}, 13, 4)),
            find_in_set(substr({column}, 9, 3), '{",".join(_MONTHS)}'),
            int(substr({column}, 6, 2)),
            int(substr({column}, 18, 2)),
            int(substr({column}, 21, 2)),
            int(substr({column}, 24, 2))
        ) END
        """)
