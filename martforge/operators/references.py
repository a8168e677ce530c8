"""Find undeclared keys of an extract, and the columns that refer to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.session import checkpoint_root


def find_references(tables: dict[str, DataFrame], key_share: float = 0.96, min_coverage: float = 0.95) -> DataFrame:
    """Pairs of a column and a key-like column of another table that holds its values.

    Rows equal in all columns count once. A column is key-like if its different
    values are at least ``key_share`` of its entries; NULLs are no entries.
    ``coverage`` is the share of the child's entries found in the parent, ``parent_used`` the
    share of the parent's different values found in the child. Only columns of the same type are compared.

    All pairs are counted in one pass: every different value lists the columns
    that hold it, at most as many as the tables have columns. Pairs of a column with itself give the column's own size.
    """
    entries = reduce(DataFrame.unionByName, [_entries(name, df) for name, df in tables.items()])
    counted = entries.groupBy("type", "value", "table", "column").agg(F.count("*").alias("n"))
    holders = counted.groupBy("type", "value").agg(F.collect_list(F.struct("table", "column", "n")).alias("holders"))
    pairs = holders.select("holders", F.explode("holders").alias("child")).select("child", F.explode("holders").alias("parent"))
    checkpoint_root(pairs.sparkSession)
    shared = pairs.groupBy(
        F.col("child.table").alias("child_table"), F.col("child.column").alias("child_column"),
        F.col("parent.table").alias("parent_table"), F.col("parent.column").alias("parent_column"),
    ).agg(F.sum("child.n").alias("covered"), F.count("*").alias("shared")).checkpoint()

    itself = shared.where("child_table = parent_table AND child_column = parent_column")
    children = itself.select("child_table", "child_column", F.col("covered").alias("entries"))
    keys = itself.where(F.col("shared") >= key_share * F.col("covered")).select(
        "parent_table", "parent_column", F.col("shared").alias("values")
    )
    return (
        shared.where("child_table != parent_table")
        .join(children, ["child_table", "child_column"])
        .join(keys, ["parent_table", "parent_column"])
        .select(
            "child_table", "child_column", "parent_table", "parent_column",
            (F.col("covered") / F.col("entries")).alias("coverage"),
            (F.col("shared") / F.col("values")).alias("parent_used"),
        )
        .where(F.col("coverage") >= min_coverage)
    )


def _entries(name: str, df: DataFrame) -> DataFrame:
    """One row per value of a table: (table, column, type, value)."""
    values = [
        F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"), F.col(f.name).cast("string").alias("value"))
        for f in df.schema
    ]
    return df.distinct().select(F.lit(name).alias("table"), F.inline(F.array(*values))).where("value IS NOT NULL")
