"""The five raw shop tables, read with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.model import RAW_SCHEMAS


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` with the table's fixed schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_all_raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, source_dir, name) for name in RAW_SCHEMAS}
