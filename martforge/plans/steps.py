"""Single cleaning and reporting steps as queries of their own.

Each applies one operator of the pipeline to the raw tables, so a step can be
inspected (and checked) in isolation over the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import calendar_parts, full_name as name_of, line_total as line_total_of
from martforge.functions import parse_date as parse_date_of, parse_timestamp as parse_timestamp_of
from martforge.functions import lower_trim, round_half_up_div, to_double, trim_spaces
from martforge.model import RAW_TABLES, REPORT_NAMES
from martforge.operators import cleaning, marts, quality
from martforge.operators.sales import SALES_CTES
from martforge.plans import queries as Q


def dedup_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines, one per non-NULL order_item_id."""
    return cleaning.dedup_by_key(Q.raw(spark, source_dir, "order_items"), "order_item_id")


def require_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines whose three ids are all present."""
    return cleaning.require_not_null(Q.raw(spark, source_dir, "order_items"), ("order_item_id", "order_id", "product_id"))


def require_positive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines with quantity and unit price above 0."""
    return cleaning.require_positive(Q.raw(spark, source_dir, "order_items"), ("quantity", "unit_price"))


def require_not_future(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders with a parsed order time not after the clock."""
    orders = Q.raw(spark, source_dir, "customer_orders").withColumn("order_date", parse_timestamp_of("order_date"))
    return cleaning.require_not_future(orders, "order_date", Q.AS_OF)


def fill_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customers with NULL country and city set to 'Unknown'."""
    return cleaning.fill_defaults(Q.raw(spark, source_dir, "customers"), {"country": "Unknown", "city": "Unknown"})


def clamp_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw products with negative stock set to 0."""
    return cleaning.clamp_non_negative(Q.raw(spark, source_dir, "products"), ("stock_quantity",))


def line_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines with their exact line total."""
    items = Q.raw(spark, source_dir, "order_items")
    return items.withColumn("total_amount", line_total_of("quantity", "unit_price"))


def trim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customers' names, country and city without leading and trailing spaces."""
    c = Q.raw(spark, source_dir, "customers")
    return c.select("customer_id", *[trim_spaces(x).alias(x) for x in ("first_name", "last_name", "country", "city")])


def lower(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customers' emails trimmed and lower-cased."""
    c = Q.raw(spark, source_dir, "customers")
    return c.select("customer_id", lower_trim("email").alias("email"))


def full_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw customer's name joined with one space, NULL parts skipped."""
    c = Q.raw(spark, source_dir, "customers")
    return c.select("customer_id", name_of("first_name", "last_name").alias("customer_name"))


def parse_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw customer's signup text and the date it parses to (NULL if bad)."""
    c = Q.raw(spark, source_dir, "customers")
    return c.select("customer_id", "signup_date", parse_date_of("signup_date").alias("parsed"))


def parse_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw order's date text and the timestamp it parses to (NULL if bad)."""
    o = Q.raw(spark, source_dir, "customer_orders")
    return o.select("order_id", "order_date", parse_timestamp_of("order_date").alias("parsed"))


def date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year, month and day of each sales row's order time."""
    return Q.sales_rows(spark, source_dir).select("order_item_id", *calendar_parts("order_date"))


def round_money(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: exact sales, and the average line value rounded half up to cents."""
    per_order = Q.sales_rows(spark, source_dir).groupBy("order_id").agg(
        F.sum(F.col("total_amount").cast("decimal(38,2)")).alias("sales"), F.count(F.lit(1)).alias("lines")
    )
    return per_order.select(
        "order_id", to_double("sales").alias("sales"), to_double(round_half_up_div("sales", "lines")).alias("average_line_value")
    )


def scalar_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales rows' total beside the daily mart's, as two scalar subqueries."""
    s = Q.sales_rows(spark, source_dir).select(F.col("total_amount").cast("double").alias("total_amount"))
    return quality.reconcile(s, marts.daily_sales(Q.sales_rows(spark, source_dir)), "total_sales", "daily_sales_total")


def sort_by_measure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer mart, biggest spenders first, ties by customer_id."""
    return marts.customer_sales(Q.sales_rows(spark, source_dir))


def sort_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mart in calendar order."""
    return marts.monthly_sales(Q.sales_rows(spark, source_dir))


def limit_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best-selling products."""
    return marts.top_rows(marts.product_sales(Q.sales_rows(spark, source_dir)), "total_sales", 20, "product_id")


def union_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw and clean row counts of all five tables stacked, repeats kept."""
    raw = quality.labelled_counts({f"raw.{REPORT_NAMES[n]}": Q.raw(spark, source_dir, n) for n in RAW_TABLES})
    clean = quality.labelled_counts({f"clean.{REPORT_NAMES[n]}": Q.cleaned(spark, source_dir, n) for n in RAW_TABLES})
    return raw.unionByName(clean)


# DuckDB statements of the steps over the raw views (clock 2026-01-01 00:00:00).
DEDUP_BY_KEY_SQL = """
SELECT order_item_id, order_id, product_id, quantity, unit_price FROM (
  SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY order_id ASC NULLS LAST,
           product_id ASC NULLS LAST, quantity ASC NULLS LAST, unit_price ASC NULLS LAST) AS rn
  FROM order_items WHERE order_item_id IS NOT NULL) t WHERE rn = 1
"""

REQUIRE_NOT_NULL_SQL = """
SELECT * FROM order_items WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
"""

REQUIRE_POSITIVE_SQL = "SELECT * FROM order_items WHERE quantity > 0 AND unit_price > 0"

_PARSED_ORDER_DATE = """CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]')
  THEN try_strptime(substr(order_date, 1, 19), '%Y-%m-%d %H:%M:%S')
       + to_milliseconds(100 * CAST(substr(order_date, 21, 1) AS INTEGER)) END"""

REQUIRE_NOT_FUTURE_SQL = """
SELECT order_id, customer_id, CAST(d AS TIMESTAMP) AS order_date, status, shipping_country FROM (
  SELECT *, """ + _PARSED_ORDER_DATE + """ AS d FROM customer_orders) t
WHERE d IS NOT NULL AND d <= TIMESTAMP '2026-01-01 00:00:00'
"""

FILL_DEFAULTS_SQL = """
SELECT customer_id, first_name, last_name, email, coalesce(country, 'Unknown') AS country,
       coalesce(city, 'Unknown') AS city, signup_date FROM customers
"""

CLAMP_NON_NEGATIVE_SQL = """
SELECT product_id, product_name, category, price,
       CASE WHEN stock_quantity < 0 THEN 0 ELSE stock_quantity END AS stock_quantity FROM products
"""

LINE_TOTAL_SQL = "SELECT *, CAST(quantity * unit_price AS DECIMAL(21,2)) AS total_amount FROM order_items"

TRIM_SQL = """
SELECT customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
       trim(country, ' ') AS country, trim(city, ' ') AS city FROM customers
"""

LOWER_SQL = "SELECT customer_id, lower(trim(email, ' ')) AS email FROM customers"

FULL_NAME_SQL = "SELECT customer_id, concat_ws(' ', first_name, last_name) AS customer_name FROM customers"

PARSE_DATE_SQL = """
SELECT customer_id, signup_date,
       CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END AS parsed
FROM customers
"""

PARSE_TIMESTAMP_SQL = "SELECT order_id, order_date, CAST(" + _PARSED_ORDER_DATE + " AS TIMESTAMP) AS parsed FROM customer_orders"

DATE_PARTS_SQL = SALES_CTES + """
SELECT order_item_id, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(day(order_date) AS INTEGER) AS day FROM sales
"""

ROUND_MONEY_SQL = SALES_CTES + """
SELECT order_id, CAST(sum(total_amount) AS DOUBLE) AS sales,
       ((2 * CAST(round(sum(total_amount) * 100) AS HUGEINT) + count(*)) // (2 * count(*)))::DOUBLE / 100
         AS average_line_value
FROM sales GROUP BY order_id
"""

SCALAR_TOTALS_SQL = SALES_CTES + """
SELECT CAST(sum(total_amount) AS DOUBLE) AS fact_sales_total, CAST(sum(total_amount) AS DOUBLE) AS daily_sales_total
FROM sales
"""

UNION_ALL_SQL = SALES_CTES + """
SELECT 'raw.customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'raw.products', count(*) FROM products
UNION ALL SELECT 'raw.orders', count(*) FROM customer_orders
UNION ALL SELECT 'raw.order_items', count(*) FROM order_items
UNION ALL SELECT 'raw.payments', count(*) FROM payments
UNION ALL SELECT 'clean.customers', count(*) FROM clean_customers
UNION ALL SELECT 'clean.products', count(*) FROM clean_products
UNION ALL SELECT 'clean.orders', count(*) FROM clean_orders
UNION ALL SELECT 'clean.order_items', count(*) FROM clean_order_items
UNION ALL SELECT 'clean.payments', count(*) FROM clean_payments
"""
