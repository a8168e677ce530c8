"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces; tabs and other white space stay."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def lower_trim(col: Column | str) -> Column:
    """Strip leading and trailing spaces, then lower-case."""
    return F.lower(trim_spaces(col))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; a NULL part is skipped with its
    space, and two NULL parts give the empty string."""
    return F.concat_ws(" ", first, last)
