"""Aggregate marts over the sales rows.

Measures are summed exactly in decimal and published as double. Order counts
come from one row per order: an order has one date, one customer and one
status, so counting order rows replaces ``count(distinct order_id)`` and its
extra shuffle, and the monthly and yearly marts add up the daily exact sums
instead of rescanning the sales rows. Hot keys (a reseller customer, a product
on a tenth of all lines) are handled by partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions import full_name, round_half_up_div, sum_exact, to_double, utc_date
from martforge.operators.sales import SALES_CTES


def order_grain(sales: DataFrame) -> DataFrame:
    """One row per order: its attributes, units and exact sales.

    The attributes depend on order_id alone, so grouping by them too gives the
    same groups while keeping a hash aggregate (a string carried by
    ``any_value`` would force a sort-based one); the rows' partitioning by
    order_id still satisfies the grouping, so no shuffle is added.
    """
    return sales.groupBy("order_id", "customer_id", "order_date", "status", "country").agg(
        F.sum("quantity").alias("quantity"),
        sum_exact("total_amount").alias("sales"),
    )


def daily_exact(orders: DataFrame) -> DataFrame:
    """Per calendar day: orders, units and the exact decimal sales."""
    return (
        orders.select(
            F.year("order_date").alias("year"),
            F.month("order_date").alias("month"),
            F.dayofmonth("order_date").alias("day"),
            "quantity",
            "sales",
        )
        .groupBy("year", "month", "day")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("sales").alias("sales"),
        )
    )


def daily_from_exact(daily: DataFrame) -> DataFrame:
    return daily.select(
        "year", "month", "day", "total_orders", "total_quantity",
        to_double("sales").alias("total_sales"),
        to_double(round_half_up_div("sales", "total_orders")).alias("average_order_value"),
    ).orderBy("year", "month", "day")


def daily_sales(sales: DataFrame) -> DataFrame:
    """Orders, units, sales and average order value per day with sales."""
    return daily_from_exact(daily_exact(order_grain(sales)))


def monthly_exact(daily: DataFrame) -> DataFrame:
    return daily.groupBy("year", "month").agg(
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("sales").alias("sales"),
    )


def monthly_from_exact(monthly: DataFrame) -> DataFrame:
    return monthly.select(
        "year", "month", "total_orders", "total_quantity", to_double("sales").alias("total_sales")
    ).orderBy("year", "month")


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Orders, units and sales per calendar month; the sums of its days."""
    return monthly_from_exact(monthly_exact(daily_exact(order_grain(sales))))


def yearly_exact(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("year").agg(
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("sales").alias("sales"),
    )


def yearly_from_exact(yearly: DataFrame) -> DataFrame:
    return yearly.select(
        "year", "total_orders", "total_quantity", to_double("sales").alias("total_sales")
    ).orderBy("year")


def yearly_sales(sales: DataFrame) -> DataFrame:
    """Orders, units and sales per calendar year; the sums of its months."""
    return yearly_from_exact(yearly_exact(monthly_exact(daily_exact(order_grain(sales)))))


def customer_exact(sales: DataFrame) -> DataFrame:
    """Per buying customer: name, country, orders, units and exact spending.

    Lines are first summed per order (the sales rows arrive partitioned by
    order), so the reseller's many lines reach the customer step as one row
    per order, and partial aggregation shrinks them again before the shuffle.
    """
    per_order = sales.groupBy(
        "order_id", "customer_id", full_name("first_name", "last_name").alias("customer_name"), "country"
    ).agg(
        F.sum("quantity").alias("quantity"),
        sum_exact("total_amount").alias("sales"),
    )
    # Name and country depend on customer_id alone (see order_grain).
    return per_order.groupBy("customer_id", "customer_name", "country").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("sales").alias("spending"),
    )


def customer_from_exact(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id", "customer_name", "country", "total_orders", "total_quantity",
        to_double("spending").alias("total_spending"),
    ).orderBy(F.desc("total_spending"), "customer_id")


def customer_sales(sales: DataFrame) -> DataFrame:
    """Orders, units and spending per buying customer, biggest spenders first."""
    return customer_from_exact(customer_exact(sales))


def product_exact(sales: DataFrame) -> DataFrame:
    """Per sold product: name, category, units and exact sales (name and
    category depend on product_id alone, see order_grain)."""
    return sales.groupBy("product_id", "product_name", "category").agg(
        F.sum("quantity").alias("total_quantity"),
        sum_exact("total_amount").alias("sales"),
    )


def product_from_exact(products: DataFrame) -> DataFrame:
    return products.select(
        "product_id", "product_name", "category", "total_quantity", to_double("sales").alias("total_sales")
    ).orderBy(F.desc("total_sales"), "product_id")


def product_sales(sales: DataFrame) -> DataFrame:
    """Units and sales per sold product, best sellers first."""
    return product_from_exact(product_exact(sales))


def by_dimension_exact(sales: DataFrame, dimension: str) -> DataFrame:
    return sales.groupBy(dimension).agg(
        sum_exact("total_amount").alias("sales"), F.sum("quantity").alias("total_quantity")
    )


def by_dimension_from_exact(agg: DataFrame, dimension: str) -> DataFrame:
    return agg.select(dimension, to_double("sales").alias("total_sales"), "total_quantity").orderBy(
        F.desc("total_sales"), F.col(dimension).asc_nulls_last()
    )


def sales_by_country(sales: DataFrame) -> DataFrame:
    """Sales and units per customer country, largest first."""
    return by_dimension_from_exact(by_dimension_exact(sales, "country"), "country")


def sales_by_category(sales: DataFrame) -> DataFrame:
    """Sales and units per product category, largest first."""
    return by_dimension_from_exact(by_dimension_exact(sales, "category"), "category")


def top_rows(mart: DataFrame, measure: str, n: int = 20, tie_break: str | None = None) -> DataFrame:
    """The ``n`` rows with the largest measure, largest first (a distributed
    top-k: each task keeps its best ``n`` before the final merge)."""
    order = [F.desc(measure)] + ([F.col(tie_break).asc_nulls_last()] if tie_break else [])
    return mart.orderBy(*order).limit(n)


def sales_summary(sales: DataFrame) -> DataFrame:
    """One row of global totals; NULL sums and zero counts when there are no sales."""
    orders = order_grain(sales)
    agg = orders.agg(
        F.sum("sales").alias("sales"),
        F.sum("quantity").alias("total_quantity_sold"),
        F.count(F.lit(1)).alias("number_of_orders"),
        F.count_distinct("customer_id").alias("number_of_customers"),
    )
    return agg.select(
        to_double("sales").alias("total_sales"),
        F.col("total_quantity_sold").cast("long").alias("total_quantity_sold"),
        "number_of_orders",
        "number_of_customers",
        to_double(round_half_up_div("sales", "number_of_orders")).alias("average_order_value"),
    )


def sales_dates(sales: DataFrame) -> DataFrame:
    """UTC date of each sales row, for the day-level analytics."""
    return sales.withColumn("sales_date", utc_date("order_date"))


# DuckDB statements of the marts over the sales rows. Average order value is
# computed in integer cents, halves away from zero.
_AOV = "((2 * CAST(round(sum({s}) * 100) AS HUGEINT) + count(*)) // (2 * count(*)))::DOUBLE / 100"

DAILY_SALES_SQL = SALES_CTES + """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(day(order_date) AS INTEGER) AS day, count(*) AS total_orders,
       CAST(sum(q) AS BIGINT) AS total_quantity, CAST(sum(s) AS DOUBLE) AS total_sales,
       """ + _AOV.format(s="s") + """ AS average_order_value
FROM (SELECT order_id, any_value(order_date) AS order_date, sum(quantity) AS q, sum(total_amount) AS s
      FROM sales GROUP BY order_id) o
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

MONTHLY_SALES_SQL = SALES_CTES + """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(DISTINCT order_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(total_amount) AS DOUBLE) AS total_sales
FROM sales GROUP BY 1, 2 ORDER BY 1, 2
"""

YEARLY_SALES_SQL = SALES_CTES + """
SELECT CAST(year(order_date) AS INTEGER) AS year, count(DISTINCT order_id) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(total_amount) AS DOUBLE) AS total_sales
FROM sales GROUP BY 1 ORDER BY 1
"""

CUSTOMER_SALES_SQL = SALES_CTES + """
SELECT customer_id, any_value(concat_ws(' ', first_name, last_name)) AS customer_name,
       any_value(country) AS country, count(DISTINCT order_id) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(total_amount) AS DOUBLE) AS total_spending
FROM sales GROUP BY customer_id ORDER BY total_spending DESC, customer_id
"""

PRODUCT_SALES_SQL = SALES_CTES + """
SELECT product_id, any_value(product_name) AS product_name, any_value(category) AS category,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(total_amount) AS DOUBLE) AS total_sales
FROM sales GROUP BY product_id ORDER BY total_sales DESC, product_id
"""

SALES_BY_COUNTRY_SQL = SALES_CTES + """
SELECT country, CAST(sum(total_amount) AS DOUBLE) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM sales GROUP BY country ORDER BY total_sales DESC, country
"""

SALES_BY_CATEGORY_SQL = SALES_CTES + """
SELECT category, CAST(sum(total_amount) AS DOUBLE) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM sales GROUP BY category ORDER BY total_sales DESC, category
"""

TOP20_COUNTRY_SALES_SQL = SALES_BY_COUNTRY_SQL.rstrip() + " LIMIT 20\n"
TOP20_CATEGORY_SALES_SQL = SALES_BY_CATEGORY_SQL.rstrip() + " LIMIT 20\n"

SALES_SUMMARY_SQL = SALES_CTES + """
SELECT CAST(sum(s) AS DOUBLE) AS total_sales, CAST(sum(q) AS BIGINT) AS total_quantity_sold,
       count(*) AS number_of_orders, count(DISTINCT customer_id) AS number_of_customers,
       CASE WHEN count(*) > 0 THEN """ + _AOV.format(s="s") + """ END AS average_order_value
FROM (SELECT order_id, any_value(customer_id) AS customer_id, sum(quantity) AS q, sum(total_amount) AS s
      FROM sales GROUP BY order_id) o
"""
