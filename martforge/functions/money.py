"""Exact money arithmetic.

Money stays ``DECIMAL`` through every sum and is converted to double only when
published, so totals do not drift and half-cent ties round the same way on any
cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def line_total(quantity: Column | str, unit_price: Column | str) -> Column:
    """quantity x unit_price, exact to the cent: int x decimal(10,2) gives
    decimal(21,2)."""
    return _c(quantity) * _c(unit_price)


def sum_exact(col: Column | str) -> Column:
    """Exact decimal sum; widened to decimal(38,2) so that very large tables
    cannot overflow it."""
    return F.sum(_c(col).cast(T.DecimalType(38, 2)))


def round_half_up_div(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator rounded to two places, halves away from zero,
    computed exactly in integer cents.

    ``round(a / n, 2)`` on decimals first rounds the quotient to the scale the
    division picks, which can move a value across a half-cent when ``n`` is in
    the tens of millions; integer division in cents cannot. NULL when the
    denominator is NULL or 0.
    """
    num = _c(numerator)
    den = _c(denominator).cast(T.DecimalType(38, 0))
    cents = (num * 100).cast(T.DecimalType(38, 0))
    two_n = den * 2
    mag = (F.abs(cents) * 2 + den).cast(T.DecimalType(38, 0))
    # mag - (mag mod 2n) is a multiple of 2n, so this division is exact.
    q = ((mag - F.pmod(mag, two_n)) / two_n).cast(T.DecimalType(38, 0))
    signed = F.when(cents < 0, -q).otherwise(q)
    result = (signed / 100).cast(T.DecimalType(38, 2))
    return F.when((den.isNull()) | (den == 0), F.lit(None).cast(T.DecimalType(38, 2))).otherwise(result)


def to_double(col: Column | str) -> Column:
    """Publish an exact decimal as double."""
    return _c(col).cast(T.DoubleType())
