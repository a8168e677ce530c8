"""Refunds and stock, for the buyers of each product category."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.operators.cleaners import CLEAN_TABLES_CTES
from martforge.operators.cleaning import as_of_literal, dedup_by_key
from martforge.operators.sales import SALES_CTES

_DEC = T.DecimalType(38, 2)


def refund_rate_by_category(sales: DataFrame, payments: DataFrame, refund_lines: DataFrame) -> DataFrame:
    """Sold and later refunded amounts per category and month of sale.

    A refund line counts if its payment is refunded. Refunds are summed per
    order line before they meet the sales rows, so a line refunded in several
    parts is still sold once.
    """
    refunded = payments.where(F.col("payment_status") == "refunded").select("payment_id")
    per_line = (
        dedup_by_key(refund_lines, "refund_line_id")
        .join(refunded, "payment_id", "left_semi")
        .groupBy("order_item_id")
        .agg(F.sum(F.col("amount").cast(_DEC)).alias("refunded"))
    )
    months = sales.select(
        "order_item_id", "category", F.year("order_date").alias("year"), F.month("order_date").alias("month"),
        F.col("total_amount").cast(_DEC).alias("sold"),
    )
    return (
        months.join(per_line, "order_item_id", "left")
        .groupBy("category", "year", "month")
        .agg(F.sum("sold").alias("sold_amount"), F.coalesce(F.sum("refunded"), F.lit(0).cast(_DEC)).alias("refunded_amount"))
        .withColumn("refund_rate", F.col("refunded_amount").cast("double") / F.col("sold_amount").cast("double"))
    )


def stock_cover_days(products: DataFrame, sales: DataFrame, as_of: str | datetime, days: int = 30) -> DataFrame:
    """Days each product's stock lasts at its sales rate of the last ``days``;
    NULL for a product that sold nothing in that time."""
    since = as_of_literal(as_of) - F.make_interval(days=F.lit(days))
    sold = sales.where(F.col("order_date") > since).groupBy("product_id").agg(F.sum("quantity").alias("sold"))
    units = F.coalesce("sold", F.lit(0)).cast("long")
    return products.join(sold, "product_id", "left").select(
        "product_id",
        "stock_quantity",
        units.alias("units_sold"),
        F.when(units > 0, F.col("stock_quantity") / (units / F.lit(days))).alias("cover_days"),
    )


# DuckDB statements of both, over the raw views (clock 2026-01-01 00:00:00, 30 days).
REFUND_RATE_BY_CATEGORY_SQL = SALES_CTES + """, refunds AS (
  SELECT order_item_id, sum(amount) AS amount FROM (
    SELECT *, row_number() OVER (PARTITION BY refund_line_id ORDER BY payment_id ASC NULLS LAST,
             order_item_id ASC NULLS LAST, amount ASC NULLS LAST) AS rn
    FROM refund_lines WHERE refund_line_id IS NOT NULL
  ) r
  WHERE rn = 1 AND payment_id IN (SELECT payment_id FROM clean_payments WHERE payment_status = 'refunded')
  GROUP BY order_item_id
)
SELECT category, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS sold_amount,
       CAST(coalesce(sum(r.amount), 0) AS DECIMAL(38,2)) AS refunded_amount,
       CAST(coalesce(sum(r.amount), 0) AS DOUBLE) / CAST(sum(total_amount) AS DOUBLE) AS refund_rate
FROM sales s LEFT JOIN refunds r ON s.order_item_id = r.order_item_id
GROUP BY 1, 2, 3
"""

STOCK_COVER_DAYS_SQL = SALES_CTES + """, recent AS (
  SELECT product_id, sum(quantity) AS units FROM sales
  WHERE order_date > TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 30 DAY GROUP BY product_id
)
SELECT p.product_id, p.stock_quantity, CAST(coalesce(units, 0) AS BIGINT) AS units_sold,
       CASE WHEN units > 0 THEN p.stock_quantity / (CAST(units AS DOUBLE) / 30) END AS cover_days
FROM clean_products p LEFT JOIN recent r ON p.product_id = r.product_id
"""
