"""Merging a newer extract into a clean table (an upsert without a table format).

The clean orders table is stored partitioned by blocks of consecutive order
ids. A key's block never changes and a merge never deletes a row, so a merge
rewrites exactly the blocks of its incoming keys: the current rows of those
blocks whose key is not incoming, plus the incoming rows. That content is
first staged in a hidden folder of the table, then written back with dynamic
partition overwrite, so the work follows the incoming keys (order ids rise
with time, so they cluster in recent blocks), not the table. Merging the same
extract again rewrites the same blocks with the same rows: a no-op.

A stop while blocks are written back may leave some of them missing. Their rows
are still staged, and whoever reads or merges next writes them back first.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.cleaners import clean_orders
from martforge.session import folder_names, path_exists, remove_own_folder, write_marker

BLOCK = "order_block"
BLOCK_SIZE = 1 << 24
STAGED = "_merge-"  # Spark skips folders of such names when it reads the table
DONE = "_written_back"


def _with_block(df: DataFrame, block_size: int) -> DataFrame:
    return df.withColumn(BLOCK, F.floor(F.col("order_id") / F.lit(block_size)).cast("long"))


def write_orders_table(df: DataFrame, path: str, block_size: int = BLOCK_SIZE) -> None:
    """(Re)create the clean orders table at ``path``, partitioned by id block."""
    _with_block(df, block_size).write.mode("overwrite").partitionBy(BLOCK).parquet(path)


def read_orders_table(spark: SparkSession, path: str) -> DataFrame:
    finish_merges(spark, path)
    return spark.read.parquet(path).drop(BLOCK)


def _write_back(spark: SparkSession, staged: str, path: str) -> None:
    """Replace the staged blocks of the table, and note in the staged folder that it is done."""
    blocks = spark.read.parquet(staged)
    blocks.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BLOCK).parquet(path)
    write_marker(spark, f"{staged}/{DONE}")


def finish_merges(spark: SparkSession, path: str) -> None:
    """Write back what a merge had staged completely when it was stopped."""
    for name in folder_names(spark, path):
        staged = f"{path}/{name}"
        if name.startswith(STAGED) and path_exists(spark, f"{staged}/_SUCCESS") and not path_exists(spark, f"{staged}/{DONE}"):
            _write_back(spark, staged, path)


def _same_blocks(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Current rows in the blocks of incoming ones.

    The semi join on the partition column lets Spark prune the table to those
    blocks before it is read. Blocks are few; a shuffle by block would bring all rows
    of one together in a task.
    """
    return current.join(F.broadcast(incoming.select(BLOCK).distinct()), BLOCK, "left_semi")


def merge_orders(
    spark: SparkSession, path: str, raw_extract: DataFrame, as_of: str | datetime, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Clean ``raw_extract`` and merge it into the orders table at ``path``:
    an incoming clean row replaces the row with its key or is added; keys whose
    incoming row fails cleaning keep their current row; nothing is deleted."""
    columns = raw_extract.columns
    incoming = _with_block(clean_orders(raw_extract, as_of), block_size)
    if not path_exists(spark, path):
        incoming.write.mode("overwrite").partitionBy(BLOCK).parquet(path)
        return read_orders_table(spark, path)
    finish_merges(spark, path)
    current = spark.read.parquet(path)
    touched = _same_blocks(current, incoming)
    kept = touched.join(incoming.select("order_id"), "order_id", "left_anti")
    staged = f"{path}/{STAGED}{uuid.uuid4().hex[:12]}"
    kept.select(*columns, BLOCK).unionByName(incoming.select(*columns, BLOCK)).write.partitionBy(BLOCK).parquet(staged)
    _write_back(spark, staged, path)
    remove_own_folder(spark, staged)
    return read_orders_table(spark, path)
