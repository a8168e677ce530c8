"""The sales rows every mart is built from, and the published fact.

Join order is chosen for scale: lines meet the product catalogue and orders
meet customers first (both dimension lookups, broadcast when measured small,
salted when a key is hot), and only then are the two sides joined on
``order_id``, a key without heavy hitters. The result is hash-partitioned by
``order_id``, so aggregating to one row per order needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions import line_total, to_double
from martforge.operators.cleaners import CLEAN_TABLES_CTES
from martforge.operators.joins import DEFAULT_LIMITS, JoinLimits, fits_broadcast_all, lookup_join

SALES_COLUMNS = (
    "order_item_id", "order_id", "product_id", "customer_id", "quantity", "unit_price",
    "total_amount", "order_date", "status", "shipping_country", "product_name", "category",
    "price", "stock_quantity", "first_name", "last_name", "email", "country", "city",
    "signup_date",
)

FACT_COLUMNS = (
    "order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price",
    "total_amount", "category", "status", "country",
)


def sales_join(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    limits: JoinLimits = DEFAULT_LIMITS,
    bounds: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """One row per clean line whose order, product and order's customer are all
    clean, with ``total_amount = quantity * unit_price`` exact to the cent.

    No status filter: cancelled and pending orders are sales. ``country`` is the
    customer's; repeated (order_id, product_id) pairs stay. ``bounds`` may hold
    the raw tables the inputs were cleaned from (``products``, ``customers``,
    ``order_items``, ``orders``): the raw dimensions size the broadcast and the
    raw facts are sampled for hot keys, so the cleaning does not run twice.
    """
    bounds = bounds or {}
    # Both dimensions are measured in one job.
    products_fit, customers_fit = fits_broadcast_all(
        [
            (bounds["products"], 2.0) if "products" in bounds else (products, 1.0),
            (bounds["customers"], 2.0) if "customers" in bounds else (customers, 1.0),
        ],
        limits,
    )
    lines = lookup_join(items, products, "product_id", "inner", limits, sample_from=bounds.get("order_items"),
                        fits=products_fit)
    buyers = lookup_join(orders, customers, "customer_id", "inner", limits, sample_from=bounds.get("orders"),
                         fits=customers_fit)
    joined = lines.join(buyers, "order_id", "inner")
    return joined.select(
        *[
            line_total("quantity", "unit_price").alias("total_amount") if c == "total_amount" else F.col(c)
            for c in SALES_COLUMNS
        ]
    )


def fact_rows(sales: DataFrame) -> DataFrame:
    """The ten fact columns; money published as double."""
    return sales.select(
        *[to_double(c).alias(c) if c in ("unit_price", "total_amount") else F.col(c) for c in FACT_COLUMNS]
    )


# DuckDB statement of the sales rows over the cleaned tables (see the cleaners'
# statements); total_amount is exact to the cent.
SALES_ROWS_SQL = """
SELECT i.order_item_id, i.order_id, i.product_id, o.customer_id, i.quantity, i.unit_price,
       CAST(i.quantity * i.unit_price AS DECIMAL(21,2)) AS total_amount, o.order_date, o.status,
       o.shipping_country, p.product_name, p.category, p.price, p.stock_quantity,
       c.first_name, c.last_name, c.email, c.country, c.city, c.signup_date
FROM clean_order_items i
JOIN clean_orders o ON i.order_id = o.order_id
JOIN clean_products p ON i.product_id = p.product_id
JOIN clean_customers c ON o.customer_id = c.customer_id
"""

# Prefix that makes the cleaned tables and the sales rows available to a
# DuckDB statement.
SALES_CTES = "WITH " + CLEAN_TABLES_CTES + ",\nsales AS (" + SALES_ROWS_SQL + ")\n"
