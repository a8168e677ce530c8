"""Reading text tables the way the operators expect them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def free_name(table: DataFrame, name: str) -> str:
    """`name`, or, if the table has such a column, the name with as many underscores before it as make it new."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def one_row_per_value(rows: DataFrame, column: str) -> DataFrame:
    """Of rows with the same value in `column`, the one with the least hash of all its columns, so that reruns agree."""
    rank = free_name(rows, "_rank")
    order = F.row_number().over(Window.partitionBy(column).orderBy(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])))
    return rows.withColumn(rank, order).where(F.col(rank) == 1).drop(rank)


def document_id(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """The row's id; a row without one is told apart by a negative hash of its text."""
    return F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text_col).bitwiseOR(F.lit(-(1 << 63))))


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Two columns `id` and `text`, whatever else the table holds; a null text is empty."""
    return docs.select(document_id(id_col, text_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
