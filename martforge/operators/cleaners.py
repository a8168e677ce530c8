"""The shop's cleaning rules, one declaration per raw table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from martforge.operators.cleaning import Rules, clean

CUSTOMER_RULES = Rules(
    key="customer_id",
    trim=("first_name", "last_name", "country", "city"),
    trim_lower=("email",),
    dates=("signup_date",),
    drop_if_null=("signup_date",),
    not_future=("signup_date",),
    defaults={"country": "Unknown", "city": "Unknown"},
)

PRODUCT_RULES = Rules(
    key="product_id",
    trim=("product_name", "category"),
    positive=("price",),
    clamp_non_negative=("stock_quantity",),
    defaults={"category": "Uncategorized", "stock_quantity": 0},
)

# shipping_country is deliberately not trimmed: it is carried as extracted.
ORDER_RULES = Rules(
    key="order_id",
    required=("customer_id",),
    trim_lower=("status",),
    timestamps=("order_date",),
    drop_if_null=("order_date",),
    not_future=("order_date",),
    defaults={"status": "unknown", "shipping_country": "Unknown"},
)

ORDER_ITEM_RULES = Rules(
    key="order_item_id",
    required=("order_id", "product_id"),
    positive=("quantity", "unit_price"),
)

# Payment dates are parsed but a NULL or future date keeps the row; method and
# amount are kept exactly as extracted.
PAYMENT_RULES = Rules(
    key="payment_id",
    required=("order_id",),
    trim_lower=("payment_status",),
    timestamps=("payment_date",),
    defaults={"payment_status": "unknown"},
)

RULES = {
    "customers": CUSTOMER_RULES,
    "products": PRODUCT_RULES,
    "customer_orders": ORDER_RULES,
    "order_items": ORDER_ITEM_RULES,
    "payments": PAYMENT_RULES,
}


def clean_customers(df: DataFrame, as_of: str | datetime) -> DataFrame:
    return clean(df, CUSTOMER_RULES, as_of)


def clean_products(df: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    return clean(df, PRODUCT_RULES, as_of or "9999-12-31 00:00:00")


def clean_orders(df: DataFrame, as_of: str | datetime) -> DataFrame:
    return clean(df, ORDER_RULES, as_of)


def clean_order_items(df: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    return clean(df, ORDER_ITEM_RULES, as_of or "9999-12-31 00:00:00")


def clean_payments(df: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    return clean(df, PAYMENT_RULES, as_of or "9999-12-31 00:00:00")


CLEANERS = {
    "customers": clean_customers,
    "products": clean_products,
    "customer_orders": clean_orders,
    "order_items": clean_order_items,
    "payments": clean_payments,
}


# DuckDB statements stating what each cleaner returns over the raw views
# customers, products, customer_orders, order_items and payments, with the
# clock at 2026-01-01 00:00:00. Tests compare the Spark cleaners with them.
CLEAN_CUSTOMERS_SQL = """
SELECT customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
       lower(trim(email, ' ')) AS email, coalesce(trim(country, ' '), 'Unknown') AS country,
       coalesce(trim(city, ' '), 'Unknown') AS city, CAST(sd AS DATE) AS signup_date
FROM (
  SELECT *, CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(signup_date, '%Y-%m-%d') END AS sd,
         row_number() OVER (PARTITION BY customer_id ORDER BY first_name ASC NULLS LAST,
           last_name ASC NULLS LAST, email ASC NULLS LAST, country ASC NULLS LAST,
           city ASC NULLS LAST, signup_date ASC NULLS LAST) AS rn
  FROM customers WHERE customer_id IS NOT NULL
) t
WHERE rn = 1 AND sd IS NOT NULL AND CAST(sd AS DATE) <= DATE '2026-01-01'
"""

CLEAN_PRODUCTS_SQL = """
SELECT product_id, trim(product_name, ' ') AS product_name,
       coalesce(trim(category, ' '), 'Uncategorized') AS category, price,
       CAST(coalesce(CASE WHEN stock_quantity < 0 THEN 0 ELSE stock_quantity END, 0) AS INTEGER) AS stock_quantity
FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name ASC NULLS LAST,
           category ASC NULLS LAST, price ASC NULLS LAST, stock_quantity ASC NULLS LAST) AS rn
  FROM products WHERE product_id IS NOT NULL
) t
WHERE rn = 1 AND price IS NOT NULL AND price > 0
"""

CLEAN_ORDERS_SQL = """
SELECT order_id, customer_id, CAST(od AS TIMESTAMP) AS order_date,
       coalesce(lower(trim(status, ' ')), 'unknown') AS status,
       coalesce(shipping_country, 'Unknown') AS shipping_country
FROM (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]')
                 THEN try_strptime(substr(order_date, 1, 19), '%Y-%m-%d %H:%M:%S')
                      + to_milliseconds(100 * CAST(substr(order_date, 21, 1) AS INTEGER)) END AS od,
         row_number() OVER (PARTITION BY order_id ORDER BY customer_id ASC NULLS LAST,
           order_date ASC NULLS LAST, status ASC NULLS LAST, shipping_country ASC NULLS LAST) AS rn
  FROM customer_orders WHERE order_id IS NOT NULL
) t
WHERE rn = 1 AND customer_id IS NOT NULL AND od IS NOT NULL AND od <= TIMESTAMP '2026-01-01 00:00:00'
"""

CLEAN_ORDER_ITEMS_SQL = """
SELECT order_item_id, order_id, product_id, quantity, unit_price
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY order_id ASC NULLS LAST,
           product_id ASC NULLS LAST, quantity ASC NULLS LAST, unit_price ASC NULLS LAST) AS rn
  FROM order_items WHERE order_item_id IS NOT NULL
) t
WHERE rn = 1 AND order_id IS NOT NULL AND product_id IS NOT NULL
  AND quantity IS NOT NULL AND quantity > 0 AND unit_price IS NOT NULL AND unit_price > 0
"""

CLEAN_PAYMENTS_SQL = """
SELECT payment_id, order_id, payment_method,
       coalesce(lower(trim(payment_status, ' ')), 'unknown') AS payment_status,
       CAST(pd AS TIMESTAMP) AS payment_date, amount
FROM (
  SELECT *, CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]')
                 THEN try_strptime(substr(payment_date, 1, 19), '%Y-%m-%d %H:%M:%S')
                      + to_milliseconds(100 * CAST(substr(payment_date, 21, 1) AS INTEGER)) END AS pd,
         row_number() OVER (PARTITION BY payment_id ORDER BY order_id ASC NULLS LAST,
           payment_method ASC NULLS LAST, payment_status ASC NULLS LAST,
           payment_date ASC NULLS LAST, amount ASC NULLS LAST) AS rn
  FROM payments WHERE payment_id IS NOT NULL
) t
WHERE rn = 1 AND order_id IS NOT NULL
"""

# The five cleaned tables as common table expressions, for statements over them.
CLEAN_TABLES_CTES = (
    "clean_customers AS (" + CLEAN_CUSTOMERS_SQL + "),\n"
    "clean_products AS (" + CLEAN_PRODUCTS_SQL + "),\n"
    "clean_orders AS (" + CLEAN_ORDERS_SQL + "),\n"
    "clean_order_items AS (" + CLEAN_ORDER_ITEMS_SQL + "),\n"
    "clean_payments AS (" + CLEAN_PAYMENTS_SQL + ")"
)

# Clean customers as a country-partitioned folder reads them back: country
# last, and the empty string as NULL.
PARTITIONED_CLEAN_CUSTOMERS_SQL = (
    "SELECT customer_id, first_name, last_name, email, city, signup_date, nullif(country, '') AS country FROM ("
    + CLEAN_CUSTOMERS_SQL
    + ") c"
)
