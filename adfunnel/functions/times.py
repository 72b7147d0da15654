"""Event-time reads and writes.

Two readers exist on purpose.  The loader's reader is strict: the whole text
must be ``yyyy-MM-dd HH:mm:ss`` with an optional 1-3 digit fraction, no outer
spaces, and a real calendar date.  The publisher's reader takes ISO-8601 as
it comes from trackers: outer spaces, ``T`` or space, up to 6 fraction digits,
``Z`` or an offset (converted to UTC), and a bare date as midnight.  Both are
built-in column expressions, so they stay inside whole-stage codegen.  All
times are read in UTC; call :func:`adfunnel.session.ensure_utc` first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The time the loader uses when the fact store is empty.
DEFAULT_MARK = "1998-01-01 00:00:00"

# Loader form: date, space, time, optional millisecond fraction of 1 to 3 digits.
STRICT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,3})?\z"

# ISO-8601 as trackers send it: a date, optionally followed by a time with
# optional seconds and fraction, and an optional Z or numeric offset.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?\z"

# The one pattern the loader reads with a fraction, and the pattern messages are written in.
LOADER_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(ts) -> Column:
    """Strict loader read of a time text; null unless the whole text matches and is a real time."""
    ts = _col(ts)
    return F.when(ts.rlike(STRICT_TIME_PATTERN), ts.try_cast("timestamp"))


def iso_time(ts) -> Column:
    """ISO-8601 read of a time text in UTC; null when it cannot be read."""
    text = F.trim(_col(ts))
    return F.when(text.rlike(ISO_TIME_PATTERN), text.try_cast("timestamp"))


def format_event_time(t, pattern: str = LOADER_PATTERN) -> Column:
    """A time as text; the default pattern cuts the fraction to milliseconds, which the strict reader accepts."""
    return F.date_format(_col(t), pattern)


def date_text(t) -> Column:
    """Calendar date of a time as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(t), "yyyy-MM-dd")


def time_literal(value) -> Column:
    """A timestamp literal from a ``datetime`` or a ``yyyy-MM-dd HH:mm:ss[.f]`` text."""
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp")
    return F.lit(str(value)).cast("timestamp")
