"""Parquet sinks that replace their folder wholly, and read back what they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Replace the folder's contents with ``df`` and return the folder read back.

    Overwrite deletes every earlier file of the folder before the new ones are
    committed, so writing twice never leaves two copies.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def overwrite_partitioned(df: DataFrame, path: str, column: str) -> DataFrame:
    """Replace the whole folder with one sub-folder per value of ``column``.

    Static overwrite removes partitions the new data lacks. Rows are first
    rebalanced on the partition column, so each value is written by a few
    tasks instead of every task writing a small file for every value; AQE
    splits a value that is too large for one task. The column comes back last,
    and an empty string reads back as NULL.
    """
    spark = df.sparkSession
    (
        df.hint("rebalance", column).write.mode("overwrite")
        .option("partitionOverwriteMode", "static").partitionBy(column).parquet(path)
    )
    schema = T.StructType([f for f in df.schema.fields if f.name != column] + [T.StructField(column, T.StringType())])
    return read_partitioned(spark, path, schema)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned folder with a given schema, so partition values keep
    their declared type (a value like ``007`` stays text)."""
    return spark.read.schema(schema).parquet(path)
