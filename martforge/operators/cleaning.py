"""Generic, rule-driven table cleaning.

A cleaner is a declaration (:class:`Rules`) interpreted by :func:`clean`, so the
same operators clean any table. The order is fixed: rows with a NULL key go,
one row per key is taken, and only then is the taken row checked, trimmed,
parsed and defaulted. A key whose taken row fails a check is therefore absent
even if another of its rows would have passed.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import lower_trim, parse_date, parse_timestamp, trim_spaces


@dataclass(frozen=True)
class Rules:
    """What cleaning does to one table."""

    key: str
    required: tuple[str, ...] = ()
    trim: tuple[str, ...] = ()
    trim_lower: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    timestamps: tuple[str, ...] = ()
    drop_if_null: tuple[str, ...] = ()
    not_future: tuple[str, ...] = ()
    positive: tuple[str, ...] = ()
    clamp_non_negative: tuple[str, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)


def dedup_by_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a NULL key and keep one row per key.

    Identical repeats collapse. Among differing rows the first by all other
    columns (ascending, NULLs last) is kept, so the choice does not depend on
    file layout or partitioning. The rank filter lets Spark cut each group to
    one row before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    order = [F.col(c).asc_nulls_last() for c in others] or [F.lit(1)]
    w = Window.partitionBy(key).orderBy(*order)
    return (
        df.where(F.col(key).isNotNull())
        .withColumn("_take", F.row_number().over(w))
        .where(F.col("_take") == 1)
        .drop("_take")
    )


def require_not_null(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Drop rows with a NULL in any listed column."""
    if not columns:
        return df
    cond: Column | None = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def require_positive(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Keep rows whose listed values are non-NULL and strictly above 0."""
    for c in columns:
        df = df.where(F.col(c).isNotNull() & (F.col(c) > 0))
    return df


def as_of_literal(as_of: str | datetime) -> Column:
    """The run's clock as a timestamp literal."""
    text = as_of.strftime("%Y-%m-%d %H:%M:%S") if isinstance(as_of, datetime) else str(as_of)
    return F.to_timestamp(F.lit(text))


def require_not_future(df: DataFrame, column: str, as_of: str | datetime) -> DataFrame:
    """Keep rows whose date or timestamp is non-NULL and not after the clock.
    A date is compared with the date of the clock."""
    clock = as_of_literal(as_of)
    dtype = dict(df.dtypes)[column]
    bound = F.to_date(clock) if dtype == "date" else clock
    return df.where(F.col(column).isNotNull() & (F.col(column) <= bound))


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULL (only NULL; an empty string stays) with a per-column value."""
    if not defaults:
        return df
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def clamp_non_negative(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Negative values become 0; NULL stays for the defaults."""
    if not columns:
        return df
    return df.withColumns({c: F.when(F.col(c) < 0, F.lit(0)).otherwise(F.col(c)) for c in columns})


def clean(df: DataFrame, rules: Rules, as_of: str | datetime) -> DataFrame:
    """Apply one table's rules; the output keeps the input's column order."""
    cols = df.columns
    out = dedup_by_key(df, rules.key)
    out = require_not_null(out, rules.required)
    changes: dict[str, Column] = {}
    for c in rules.trim:
        changes[c] = trim_spaces(c)
    for c in rules.trim_lower:
        changes[c] = lower_trim(c)
    for c in rules.dates:
        changes[c] = parse_date(c)
    for c in rules.timestamps:
        changes[c] = parse_timestamp(c)
    if changes:
        out = out.withColumns(changes)
    out = require_not_null(out, rules.drop_if_null)
    for c in rules.not_future:
        out = require_not_future(out, c, as_of)
    out = require_positive(out, rules.positive)
    out = clamp_non_negative(out, rules.clamp_non_negative)
    out = fill_defaults(out, rules.defaults)
    return out.select(*cols)
