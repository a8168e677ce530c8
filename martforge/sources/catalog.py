"""External catalog tables over published Parquet folders.

Tables are registered with ``CREATE TABLE ... USING parquet LOCATION``, which
works with Spark's built-in catalog as well as a Hive metastore. Dropping such
a table leaves its files; registering never moves data.
"""

from __future__ import annotations

import re
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")


def database_properties(spark: SparkSession, database: str) -> dict[str, str]:
    """What :func:`set_database_properties` has stored."""
    described = {r[0]: r[1] for r in spark.sql(f"DESCRIBE DATABASE EXTENDED {_quote(database)}").collect()}
    return {k: unquote(v) for k, v in re.findall(r"\(([^(),]+),([^(),]*)\)", described.get("Properties", ""))}


def set_database_properties(spark: SparkSession, database: str, **values: str) -> None:
    """Set several properties in one step."""
    pairs = ", ".join(f"'{k}' = '{quote(v, safe='/:')}'" for k, v in values.items())
    spark.sql(f"ALTER DATABASE {_quote(database)} SET DBPROPERTIES ({pairs})")


def create_table(spark: SparkSession, database: str, name: str, path: str, schema: T.StructType, partitioned_by: tuple[str, ...] = ()) -> None:
    """Register ``database.name`` over the files at ``path``, unless it exists.

    Partition columns are text and listed last, as they are stored. The table sees no
    partition until :func:`recover_partitions` registers them.
    """
    fields = [f for f in schema.fields if f.name not in partitioned_by] + [T.StructField(c, T.StringType()) for c in partitioned_by]
    cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in fields)
    partitioned = f" PARTITIONED BY ({', '.join(map(_quote, partitioned_by))})" if partitioned_by else ""
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(database)}.{_quote(name)} ({cols}) USING parquet{partitioned} LOCATION '{location}'")


def register_table(
    spark: SparkSession,
    database: str,
    name: str,
    path: str,
    schema: T.StructType,
    partition_column: str | None = None,
) -> None:
    """Drop and recreate ``database.name`` over the files at ``path``."""
    drop_tables(spark, database, (name,))
    create_table(spark, database, name, path, schema, (partition_column,) if partition_column else ())


def drop_tables(spark: SparkSession, database: str, names: tuple[str, ...]) -> None:
    """Drop the tables that exist; their files stay."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(database)}.{_quote(name)}")


def recover_partitions(spark: SparkSession, database: str, name: str) -> None:
    """Register every partition folder found under the table's location."""
    spark.catalog.recoverPartitions(f"{database}.{name}")


def table_columns(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """Catalog description of the given tables: one row per column with its
    1-based position, type and partition flag."""
    rows = []
    for name in names:
        for i, c in enumerate(spark.catalog.listColumns(f"{database}.{name}"), start=1):
            rows.append((name, c.name, i, c.dataType, bool(c.isPartition)))
    schema = "table_name string, column_name string, position int, data_type string, is_partition boolean"
    return spark.createDataFrame(rows, schema)


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of the database's tables, temporary views excluded."""
    return sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)


def table_row_counts(spark: SparkSession, database: str, names: list[str] | None = None) -> DataFrame:
    """Row count of each table, read through the catalog by name."""
    names = names if names is not None else list_tables(spark, database)
    parts = [
        spark.table(f"{database}.{n}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partition_row_counts(spark: SparkSession, database: str, name: str, column: str) -> DataFrame:
    """Rows per partition value of a registered table."""
    return spark.table(f"{database}.{name}").groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
