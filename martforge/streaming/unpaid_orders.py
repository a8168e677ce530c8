"""Report orders that no payment has settled in time, from arriving orders and payments.

Rows may arrive in any order and repeatedly. Every batch stores its rows, finds the orders they
bear on, and weighs those orders again with all their payments so far. An order's latest state counts, so a timely
payment that arrives late withdraws a reported order. Whether a deadline has passed is decided on reading,
so an order becomes overdue without any row arriving.

Stored rows are partitioned by blocks of consecutive ids and by batch: a batch reads
only the blocks its ids lie in, and a batch repeated after a stop replaces its own rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.model import RAW_SCHEMAS
from martforge.operators.cleaners import clean_orders, clean_payments
from martforge.session import path_exists, remove_own_folder, staging_dir

BLOCK_SIZE = 1 << 20
NO_CLOCK = "9999-12-31 00:00:00"
STATE = "order_id long, customer_id long, order_date timestamp, status string, deadline timestamp"


def _store(rows: DataFrame, path: str, key: str, batch_id: int) -> None:
    block = F.floor(F.col(key) / BLOCK_SIZE).cast("long")
    placed = rows.where(F.col(key).isNotNull()).withColumns({"key_block": block, "batch_id": F.lit(batch_id).cast("long")})
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("key_block", "batch_id").parquet(path)


def _stored(spark: SparkSession, path: str, columns: str) -> DataFrame:
    schema = f"{columns}, key_block long, batch_id long"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _rows_of(stored: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The stored rows with one of ``keys``, read from the blocks that these lie in."""
    block = F.floor(F.col(key) / BLOCK_SIZE).cast("long")
    lowest, highest = keys.agg(F.min(block), F.max(block)).first()
    near = stored.where(F.col("key_block").between(lowest, highest)) if lowest is not None else stored.limit(0)
    return near.join(keys, key, "left_semi").drop("key_block", "batch_id")


def process_batch(batch: DataFrame, batch_id: int, root: str, hours: int) -> None:
    """Take in a batch of raw orders and payments and weigh again the orders they bear on."""
    spark = batch.sparkSession
    columns = {name: RAW_SCHEMAS[name].fieldNames() for name in ("customer_orders", "payments")}
    new = {name: batch.where(F.col("arrived") == name).select(*names) for name, names in columns.items()}
    _store(new["customer_orders"], f"{root}/orders", "order_id", batch_id)
    _store(new["payments"], f"{root}/payments", "payment_id", batch_id)
    # Finds the payments of an order, as these are stored by their own id.
    named = new["payments"].where("payment_id IS NOT NULL").select("order_id", "payment_id").distinct()
    _store(named, f"{root}/payments_of_orders", "order_id", batch_id)

    orders = _stored(spark, f"{root}/orders", _ddl("customer_orders"))
    payments = _stored(spark, f"{root}/payments", _ddl("payments"))
    links = _stored(spark, f"{root}/payments_of_orders", "order_id long, payment_id long")
    staged = staging_dir(spark, f"unpaid-{batch_id}")
    try:
        # A repeated payment may name another order than before; then both are weighed.
        arrived = new["payments"].select("payment_id").where("payment_id IS NOT NULL").distinct()
        touched = new["customer_orders"].select("order_id").union(_rows_of(payments, arrived, "payment_id").select("order_id"))
        touched.where("order_id IS NOT NULL").distinct().write.parquet(f"{staged}/orders")
        touched = spark.read.schema("order_id long").parquet(f"{staged}/orders")
        _rows_of(links, touched, "order_id").select("payment_id").distinct().write.parquet(f"{staged}/payments")
        weighed = spark.read.schema("payment_id long").parquet(f"{staged}/payments")

        settled = clean_payments(_rows_of(payments, weighed, "payment_id")).where("payment_status IN ('paid', 'refunded')")
        due = clean_orders(_rows_of(orders, touched, "order_id"), NO_CLOCK).select(
            "order_id", "customer_id", "order_date", "status", (F.col("order_date") + F.make_interval(hours=F.lit(hours))).alias("deadline")
        )
        timely = (due["order_id"] == settled["order_id"]) & (settled["payment_date"] <= due["deadline"])
        unpaid = due.join(settled, timely, "left_anti")
        # Settled orders get a state without a deadline, which replaces an earlier report.
        _store(touched.join(unpaid, "order_id", "left"), f"{root}/states", "order_id", batch_id)
    finally:
        remove_own_folder(spark, staged)


def _ddl(name: str) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMAS[name])


def follow_payments(
    spark: SparkSession,
    orders_dir: str,
    payments_dir: str,
    root: str,
    checkpoint_location: str,
    as_of: str | datetime,
    hours: int = 24,
    files_per_batch: int = 1,
) -> DataFrame:
    """Take in every order and payment file that has arrived (raw rows as Parquet) and return the overdue orders."""

    def arriving(name: str, folder: str) -> DataFrame:
        files = spark.readStream.schema(RAW_SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
        return files.withColumn("arrived", F.lit(name))

    both = arriving("customer_orders", orders_dir).unionByName(arriving("payments", payments_dir), allowMissingColumns=True)
    query = (
        both.writeStream.foreachBatch(lambda df, i: process_batch(df, i, root, hours))
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_unpaid_orders(spark, root, as_of)


def read_unpaid_orders(spark: SparkSession, root: str, as_of: str | datetime) -> DataFrame:
    """Orders whose deadline had passed at ``as_of`` without a timely payment, by all rows taken in so far."""
    state = F.struct("customer_id", "order_date", "status", "deadline")
    latest = _stored(spark, f"{root}/states", STATE).groupBy("order_id").agg(F.max_by(state, "batch_id").alias("state"))
    return latest.select("order_id", "state.*").where(F.col("deadline") <= F.lit(as_of).cast("timestamp"))
