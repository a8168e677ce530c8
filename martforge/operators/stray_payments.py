"""Find the orders that payments without a valid order reference were meant for."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import sum_exact
from martforge.operators.cleaners import CLEAN_PAYMENTS_SQL, PAYMENT_RULES
from martforge.operators.cleaning import clean
from martforge.operators.sales import SALES_CTES

DAY = 86_400_000_000


def match_stray_payments(payments: DataFrame, orders: DataFrame, sales: DataFrame, days: int = 7) -> DataFrame:
    """One row per stray payment: (payment_id, amount, candidates, matched_order_id).

    ``payments`` and ``orders`` are raw. A payment is stray if it names no order, or one that doesn't exist. Its candidates are the
    orders that no payment names, worth exactly its amount and placed at most ``days`` days before it. The order is
    matched if payment and order are each other's only candidate.

    Candidates are counted, not listed: many orders of one value, as a common price gives, cost no more than others.
    """
    paid = clean(payments, replace(PAYMENT_RULES, required=()), "9999-12-31 00:00:00")
    stray = paid.join(orders, "order_id", "left_anti").select("payment_id", "amount", F.unix_micros("payment_date").alias("at"))
    unnamed = sales.join(payments, "order_id", "left_anti")
    waiting = unnamed.groupBy("order_id", F.unix_micros("order_date").alias("at")).agg(sum_exact("total_amount").alias("amount"))

    span = days * DAY
    payment, order = _dated(stray, "payment_id"), _dated(waiting, "order_id")
    orders_of = _within(payment.withColumn("low", F.col("at") - span), order, span)
    payments_of = _within(order.withColumn("low", F.col("at")), payment, span)
    single = payments_of.where("n = 1").select(F.col("id").alias("matched_order_id"))
    matched = orders_of.where("n = 1").join(single, F.col("only") == F.col("matched_order_id")).select("id", "matched_order_id")
    return (
        stray.join(orders_of.select(F.col("id").alias("payment_id"), "n"), "payment_id", "left")
        .join(matched.withColumnRenamed("id", "payment_id"), "payment_id", "left")
        .select("payment_id", "amount", F.coalesce("n", F.lit(0)).alias("candidates"), "matched_order_id")
    )


def _dated(rows: DataFrame, key: str) -> DataFrame:
    return rows.where("at IS NOT NULL AND amount IS NOT NULL").select(F.col(key).alias("id"), F.col("amount").cast("decimal(38,2)").alias("amount"), "at")


def _within(ranges: DataFrame, items: DataFrame, span: int) -> DataFrame:
    """For each range of ``span`` from ``low``, how many items of its amount lie in it (n), and which, if it is one (only).

    Time is cut into blocks as long as a range, so a range covers the end of one block and the beginning of the next.
    Running counts within blocks give both parts, and the exclusive or of the counted ids is the id itself where one is counted.
    """
    none = F.lit(None).cast("long")
    events = (
        items.select("amount", "at", F.col("id").alias("item"), none.alias("id"), F.lit(False).alias("begins"))
        .union(ranges.select("amount", F.col("low"), none, "id", F.lit(True)))
        .union(ranges.select("amount", F.col("low") + span, none, "id", F.lit(False)))
    )
    block = Window.partitionBy("amount", F.col("at") - F.pmod("at", F.lit(span)))
    until = block.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    since = block.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    parts = events.select(
        "id",
        F.when(F.col("begins"), F.count("item").over(since)).otherwise(F.count("item").over(until)).alias("n"),
        F.when(F.col("begins"), F.bit_xor("item").over(since)).otherwise(F.bit_xor("item").over(until)).alias("items"),
    ).where("id IS NOT NULL")
    return parts.groupBy("id").agg(F.sum("n").alias("n"), F.bit_xor("items").alias("only"))


MATCH_STRAY_PAYMENTS_SQL = SALES_CTES + ", paid AS (" + CLEAN_PAYMENTS_SQL.replace(" AND order_id IS NOT NULL", "") + """),
stray AS (SELECT * FROM paid p WHERE NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.order_id = p.order_id)),
waiting AS (
  SELECT order_id, order_date, sum(total_amount) AS value FROM sales s
  WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = s.order_id) GROUP BY ALL),
pairs AS (
  SELECT payment_id, w.order_id, count(*) OVER (PARTITION BY w.order_id) AS rivals
  FROM stray JOIN waiting w ON value = amount AND payment_date BETWEEN order_date AND order_date + INTERVAL 7 DAY)
SELECT payment_id, amount, count(pairs.order_id) AS candidates,
       CASE WHEN count(pairs.order_id) = 1 AND max(rivals) = 1 THEN max(pairs.order_id) END AS matched_order_id
FROM stray LEFT JOIN pairs USING (payment_id) GROUP BY payment_id, amount
"""
