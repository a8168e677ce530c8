"""Histories of customers and products, and sales under the values of their time.

Each extract of a table says how its entries look from its date on. The history
keeps a row for every version of an entry with the period it held: valid_from is
the date of the first extract that shows it, valid_to that of the next version,
or NULL for the version that still holds.

An extract is compared with the newest versions in one join and gives a complete new
copy of the history in a folder of its own. The newest complete folder counts, so
a run that is stopped leaves the history as it was.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import sum_exact
from martforge.operators.joins import DEFAULT_LIMITS, JoinLimits, lookup_join
from martforge.session import checkpoint_root, folder_names, path_exists

PERIOD = ("valid_from", "valid_to")


def read_history(spark: SparkSession, path: str) -> DataFrame | None:
    """The history as of the last extract taken in; None before the first."""
    complete = [name for name in folder_names(spark, path) if path_exists(spark, f"{path}/{name}/_SUCCESS")] if path_exists(spark, path) else []
    return spark.read.parquet(f"{path}/{complete[-1]}") if complete else None


def take_in_extract(spark: SparkSession, path: str, extract: DataFrame, key: str, date: str) -> DataFrame:
    """Add an extract dated `date` (yyyy-MM-dd, not before the last one) and return the history.

    ``extract`` has one row for each key. Entries that look as before get no
    new version; if that holds for all, nothing is written. An entry missing from the extract keeps its last version,
    as sales may still refer to it. A second extract of the same date replaces what the first one said.
    """
    checkpoint_root(spark)
    starts, none = F.to_timestamp(F.lit(date)), F.lit(None).cast("timestamp")
    columns = extract.columns
    history = read_history(spark, path)
    if history is None:
        after, number = extract.select(*columns, starts.alias("valid_from"), none.alias("valid_to")), 0
    else:
        last = history.agg(F.max("valid_from")).first()[0]
        if last is not None and spark.range(1).select(starts < F.lit(last)).first()[0]:
            raise ValueError(f"an extract of {date} comes too late: the history goes to {last}")
        same = reduce(Column.__and__, [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in columns])
        newest = history.where("valid_to IS NULL")
        changed = extract.alias("new").join(newest.alias("old"), same, "left_anti").checkpoint()
        if changed.isEmpty():
            return history
        closing = changed.select(key, F.lit(True).alias("_replaced"))
        ends = F.when(F.col("valid_to").isNull() & F.col("_replaced"), starts).otherwise(F.col("valid_to"))
        kept = history.join(closing, key, "left").withColumn("valid_to", ends).where("valid_to IS NULL OR valid_to > valid_from")
        after = kept.select(*columns, *PERIOD).unionByName(changed.select(*columns, starts.alias("valid_from"), none.alias("valid_to")))
        number = 1 + max(int(name.split("-")[0]) for name in folder_names(spark, path))
    after.write.parquet(f"{path}/{number:08d}-{uuid.uuid4().hex[:8]}")
    return read_history(spark, path)


def value_at(rows: DataFrame, history: DataFrame, key: str, column: str, time: str, limits: JoinLimits = DEFAULT_LIMITS) -> DataFrame:
    """The rows with the value of ``column`` that held at ``time``; earlier rows get the first one.

    All versions of a key travel as one list, so the join stays one row to one, however
    often an entry changed. Rows whose key has no history are left out.
    """
    versions = history.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("valid_from", column))).alias("_versions"))
    begun = F.filter("_versions", lambda version: version.valid_from <= F.col(time))
    value = F.coalesce(F.get(begun, F.size(begun) - 1), F.get("_versions", F.lit(0)))[column]
    return lookup_join(rows.drop(column), versions, key, "inner", limits, bound=history).withColumn(column, value).drop("_versions")


def sales_at_order_time(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Units and exact sales per month, by the customer's country and the product's category when the order was placed."""
    rows = sales.select("customer_id", "product_id", "order_date", "quantity", "total_amount")
    rows = value_at(value_at(rows, products, "product_id", "category", "order_date"), customers, "customer_id", "country", "order_date")
    return rows.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"), "country", "category").agg(
        F.sum("quantity").cast("long").alias("total_quantity"), sum_exact("total_amount").cast("decimal(38,2)").alias("total_sales")
    )
