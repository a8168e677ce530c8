"""Distinct buyers of any period, estimated from one stored summary per sales day.

A day's summary is a theta sketch of its customers: exact up to 2^13
customers, beyond that a uniform sample of them with a standard error of about 1.1 %.
Sketches of several days merge into that of the whole period, in which a customer counts once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions import utc_date

LOG_SIZE = 13
STORED = "buyers binary, day date"


def store_day_summaries(sales: DataFrame, path: str) -> None:
    """Store the summary of each day that ``sales`` holds, which must be all sales of those days.

    A day that is already stored is replaced; all other days stay as they are.
    """
    days = sales.groupBy(utc_date("order_date").alias("day")).agg(F.theta_sketch_agg("customer_id", LOG_SIZE).alias("buyers"))
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def buyers_between(spark: SparkSession, path: str, first: str | date, last: str | date) -> DataFrame:
    """One row, estimated_buyers: how many customers bought from day ``first`` to day ``last``."""
    days = spark.read.schema(STORED).parquet(path).where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.agg(F.coalesce(_estimate(F.theta_union_agg("buyers", LOG_SIZE)), F.lit(0.0)).alias("estimated_buyers"))


def buyers_by_month_pair(spark: SparkSession, path: str) -> DataFrame:
    """For each two months with sales, buyers of the whole period from the first
    to the last, and buyers of both months.

    The summaries of a first month's periods grow month by month, so each period costs one merge.
    """
    stored = spark.read.schema(STORED).parquet(path)
    months = stored.groupBy(F.trunc("day", "month").alias("month")).agg(F.theta_union_agg("buyers", LOG_SIZE).alias("buyers"))
    first = months.select(F.col("month").alias("first_month"), F.col("buyers").alias("_first"))
    last = months.select(F.col("month").alias("last_month"), F.col("buyers").alias("_last"))
    so_far = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return first.join(last, F.col("first_month") <= F.col("last_month")).select(
        "first_month",
        "last_month",
        _estimate(F.theta_union_agg("_last", LOG_SIZE).over(so_far)).alias("estimated_buyers"),
        _estimate(F.theta_intersection("_first", "_last")).alias("estimated_both"),
    )


def _estimate(sketch):
    return F.theta_sketch_estimate(sketch).cast("double")
