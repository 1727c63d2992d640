"""Dates typed by hand at the collection sites."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats tried in this order; the first that parses the whole text wins.
DRAW_DATE_FORMATS = (
    "MM-dd-yyyy",
    "dd-MM-yyyy",
    "MM/dd/yyyy",
    "yyyy-MM-dd",
    "M/d/yyyy",
    "M/dd/yyyy",
    "MM/dd/yy",
    "MM.dd.yyyy",
    "dd.MM.yyyy",
    "yyyy-dd-MM",
)


def parse_date_any(c: Column | str, formats=DRAW_DATE_FORMATS) -> Column:
    """The date given by the first matching format, else NULL.

    `try_to_date` enforces the full pattern and real calendar dates, and two
    digit years map to 2000-2099, so junk and impossible dates give NULL
    without failing the task under ANSI mode.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])


def ntz_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-free timestamp (no time-zone shift)."""
    c = F.col(c) if isinstance(c, str) else c
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, c.cast("timestamp_ntz"))


def epoch_millis(instant) -> int:
    """Epoch milliseconds of a datetime (naive values are taken as UTC)."""
    import datetime as _dt

    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=_dt.timezone.utc)
    return int(instant.timestamp() * 1000)
