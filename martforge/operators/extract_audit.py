"""What is wrong with a new extract: a profile of its columns, and the rows that
cleaning will drop with the reason for each."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions import parse_date, parse_timestamp
from martforge.model import RAW_SCHEMAS, REPORT_NAMES
from martforge.operators.cleaning import Rules, as_of_literal


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, NULLs, distinct values, smallest and largest
    value as text, and untidy texts (empty, or with a space or tab at an end).

    Each column is read and counted by itself, so a task holds the different
    values of one column of its rows, however many columns the table has.
    """
    return reduce(DataFrame.unionByName, [_profile(df, f, table_name) for f in df.schema.fields])


def _profile(df: DataFrame, field: T.StructField, table_name: str) -> DataFrame:
    """Count per value first: a value shared by most rows, NULL included, is combined before the shuffle."""
    values = df.select(F.col(field.name).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    zero = F.lit(0).cast("long")
    untidy = F.lit(None).cast("long")
    if isinstance(field.dataType, T.StringType):
        found = (F.col("value") == "") | F.col("value").rlike("^[ \t]|[ \t]\\z")
        untidy = F.coalesce(F.sum(F.when(found, F.col("n"))), zero)
    return values.agg(
        F.coalesce(F.sum("n"), zero).alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), zero).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min("value").cast("string").alias("min_value"),
        F.max("value").cast("string").alias("max_value"),
        untidy.alias("untidy_count"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"), "*")


def _any(conditions: list[Column]) -> Column:
    out = F.lit(False)
    for c in conditions:
        out = out | c
    return out


def rejected_rows(df: DataFrame, rules: Rules, as_of: str | datetime, table_name: str) -> DataFrame:
    """The rows that cleaning with ``rules`` drops, repeats one by one, each with
    the first reason that applies and all its raw values as JSON."""
    key, others = rules.key, [c for c in df.columns if c != rules.key]
    # Rows without a key are told apart by their values, so they don't meet in one task.
    same_key = Window.partitionBy(key, F.when(F.col(key).isNull(), F.xxhash64(*others))).orderBy(
        *[F.col(c).asc_nulls_last() for c in others]
    )
    parsed = {c: parse_date(c) for c in rules.dates} | {c: parse_timestamp(c) for c in rules.timestamps}
    clock = {c: F.to_date(as_of_literal(as_of)) if c in rules.dates else as_of_literal(as_of) for c in rules.not_future}
    reason = (
        F.when(F.col(key).isNull(), "null_key")
        .when(F.col("_n") > 1, "repeated_key")
        .when(_any([F.col(c).isNull() for c in rules.required]), "null_reference")
        .when(_any([parsed[c].isNull() for c in rules.drop_if_null]), "bad_date")
        .when(_any([parsed[c] > clock[c] for c in rules.not_future]), "future_date")
    )
    for c in rules.positive:
        reason = reason.when(F.col(c).isNull() | (F.col(c) <= 0), "bad_quantity" if c == "quantity" else "bad_price")
    return (
        df.withColumn("_n", F.row_number().over(same_key))
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(key).alias("record_key"),
            reason.alias("reason"),
            F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record"),
        )
        .where(F.col("reason").isNotNull())
    )


def _profile_sql(table: str, field: T.StructField) -> str:
    name, text = field.name, isinstance(field.dataType, T.StringType)
    untidy = f"count(*) FILTER (WHERE regexp_matches({name}, '^$|^[ \\t]|[ \\t]$'))" if text else "NULL"
    return (
        f"SELECT '{REPORT_NAMES[table]}' AS table_name, '{name}' AS column_name, count(*) AS row_count, "
        f"count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count, "
        f"CAST(min({name}) AS VARCHAR) AS min_value, CAST(max({name}) AS VARCHAR) AS max_value, "
        f"CAST({untidy} AS BIGINT) AS untidy_count FROM {table}"
    )


# DuckDB statement of the profile of all five raw tables.
RAW_COLUMN_PROFILE_SQL = "\nUNION ALL ".join(_profile_sql(t, f) for t, schema in RAW_SCHEMAS.items() for f in schema.fields)
