"""Schemas, keys and names of the shop tables.

The raw tables are a full extract of the order database before any cleaning:
every column may be NULL, dates are still text and money is ``decimal(10,2)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("signup_date", T.StringType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("stock_quantity", T.IntegerType()),
    ]),
    "customer_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("shipping_country", T.StringType()),
    ]),
    "order_items": T.StructType([
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
    ]),
    "payments": T.StructType([
        T.StructField("payment_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("payment_date", T.StringType()),
        T.StructField("amount", MONEY),
    ]),
}

# Money given back, by order line; not part of the warehouse refresh.
REFUND_LINES_SCHEMA = T.StructType([
    T.StructField("refund_line_id", T.LongType()),
    T.StructField("payment_id", T.LongType()),
    T.StructField("order_item_id", T.LongType()),
    T.StructField("amount", MONEY),
])

# Primary key of each raw table.
KEYS: dict[str, str] = {
    "customers": "customer_id",
    "products": "product_id",
    "customer_orders": "order_id",
    "order_items": "order_item_id",
    "payments": "payment_id",
}

# Label under which each raw table is reported; the orders extract is stored
# as ``customer_orders`` but reported as ``orders``.
REPORT_NAMES: dict[str, str] = {
    "customers": "customers",
    "products": "products",
    "customer_orders": "orders",
    "order_items": "order_items",
    "payments": "payments",
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Text formats of the raw date columns.
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.S"

# Published marts, in the order the warehouse lists them.
MART_NAMES = (
    "daily_sales",
    "monthly_sales",
    "yearly_sales",
    "customer_sales",
    "product_sales",
    "sales_by_country",
    "sales_by_category",
)
CLEAN_NAMES = (
    "clean_customers",
    "clean_products",
    "clean_orders",
    "clean_order_items",
    "clean_payments",
)
