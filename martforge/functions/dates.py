"""Date and time expressions.

Parsing uses the ``try_`` forms so that bad text becomes NULL instead of
failing the job under ANSI mode. Timestamps are read as wall-clock times in the
session time zone, which the plans set to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martforge.model import DATE_FORMAT, TIMESTAMP_FORMAT

# Shapes accepted before parsing: four-digit year, two-digit month and day,
# and for timestamps exactly one fractional digit.
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date(col: Column | str, fmt: str = DATE_FORMAT) -> Column:
    """Parse ``yyyy-MM-dd`` text to a date; anything else, including impossible
    dates such as 2025-02-30, gives NULL."""
    c = _c(col)
    parsed = F.try_to_date(c, fmt)
    if fmt == DATE_FORMAT:
        return F.when(c.rlike(_DATE_SHAPE), parsed)
    return parsed


def parse_timestamp(col: Column | str, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss.S`` text (exactly one fractional digit) to a
    timestamp; other shapes and impossible values give NULL."""
    c = _c(col)
    parsed = F.try_to_timestamp(c, F.lit(fmt))
    if fmt == TIMESTAMP_FORMAT:
        return F.when(c.rlike(_TIMESTAMP_SHAPE), parsed)
    return parsed


def utc_date(col: Column | str) -> Column:
    """Calendar date of a timestamp in the session zone (UTC in the plans)."""
    return F.to_date(_c(col))


def calendar_parts(col: Column | str) -> list[Column]:
    """year, month and day of month of a timestamp, as ints."""
    c = _c(col)
    return [F.year(c).alias("year"), F.month(c).alias("month"), F.dayofmonth(c).alias("day")]
