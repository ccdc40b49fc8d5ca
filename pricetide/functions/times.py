"""Scrape-time parsing and calendar keys.

Times are zoneless (``timestamp_ntz``) end to end, so no session time zone
can shift a scrape time or move it across a month boundary.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted scrape-time shape: a date, optionally followed by a space or 'T'
# and a time with an optional fraction. The cast below rejects impossible
# dates; the shape guard rejects what Spark's cast would otherwise accept,
# such as a bare year.
SCRAPE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"


def parse_scrape_time(raw: Column) -> Column:
    """Parse a raw scrape time (trimmed of spaces) to ``timestamp_ntz``;
    NULL when the text is not a valid date with an optional time."""
    t = F.trim(raw)
    return F.when(t.rlike(SCRAPE_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def micros(ts: Column) -> Column:
    """Microseconds since 1970 of a zoneless time. A difference of zoneless
    times is exact in any session zone; a cast to a zoned one isn't."""
    since = (ts - F.lit("1970-01-01").cast("timestamp_ntz")).cast("interval second")
    return (since.cast("decimal(18,6)") * 1_000_000).cast("long")


def month_start(ts: Column) -> Column:
    """Midnight of the first day of the calendar month, zoneless."""
    return F.trunc(ts.cast("date"), "month").cast("timestamp_ntz")


def date_key(d: Column) -> Column:
    """Integer yyyymmdd key of a date or timestamp."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
