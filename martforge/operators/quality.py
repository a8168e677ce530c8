"""Data-quality, referential-integrity and reconciliation checks.

Every check reports a true count on any input, so it fires on a corrupted fact
as well as passing on a correct one. Checks over one table run as a single
aggregate pass (``count_if`` per condition); totals are compared exactly, by
summing the published doubles back as two-place decimals.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.operators.cleaning import as_of_literal
from martforge.operators.sales import SALES_CTES

_MONEY_SUM = T.DecimalType(38, 2)


def labelled_counts(tables: dict[str, DataFrame], label: str = "table_name", count: str = "row_count") -> DataFrame:
    """Row count of each table as one labelled table (a ``UNION ALL`` of counts)."""
    parts = [df.agg(F.count(F.lit(1)).alias(count)).select(F.lit(name).alias(label), count) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Number of order rows whose customer_id is NULL or names no customer.

    Orders are first counted per customer_id, so a customer holding a large
    share of all orders reaches the anti join as one row.
    """
    per_customer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    known = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    missing = per_customer.join(known, "customer_id", "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_orders"))


def cleaning_audit(raw: dict[str, DataFrame], clean: dict[str, DataFrame], sales: DataFrame) -> DataFrame:
    """Raw, clean and dropped row counts per table, plus the sales row count."""
    rows = []
    for name, df in raw.items():
        r = df.agg(F.count(F.lit(1)).alias("raw_rows"))
        c = clean[name].agg(F.count(F.lit(1)).alias("clean_rows"))
        rows.append(
            r.select(
                F.lit(name).alias("table_name"),
                F.col("raw_rows"),
                c.scalar().alias("clean_rows"),
            ).withColumn("dropped_rows", F.col("raw_rows") - F.col("clean_rows"))
        )
    rows.append(
        sales.agg(F.count(F.lit(1)).alias("clean_rows")).select(
            F.lit("sales").alias("table_name"),
            F.lit(None).cast("long").alias("raw_rows"),
            F.col("clean_rows"),
            F.lit(None).cast("long").alias("dropped_rows"),
        )
    )
    out = rows[0]
    for p in rows[1:]:
        out = out.unionByName(p)
    return out


def null_key_checks(fact: DataFrame) -> DataFrame:
    """NULL counts of the fact's order, customer, product and date columns."""
    return fact.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in ("order_id", "customer_id", "product_id", "order_date")]
    )


def non_positive_checks(fact: DataFrame) -> DataFrame:
    """Rows whose quantity, unit price or line total is at or below 0 (NULLs not counted)."""
    return fact.agg(
        F.count_if(F.col("quantity") <= 0).alias("bad_quantity"),
        F.count_if(F.col("unit_price") <= 0).alias("bad_unit_price"),
        F.count_if(F.col("total_amount") <= 0).alias("bad_total"),
    )


def _exact(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(T.DecimalType(38, 10))


def line_total_check(fact: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Rows whose line total is more than a cent from quantity x unit price,
    compared exactly in decimal; rows with a NULL among the three are skipped."""
    diff = F.abs(_exact("total_amount") - _exact("quantity") * _exact("unit_price"))
    return fact.agg(F.count_if(diff > F.lit(tolerance).cast(T.DecimalType(38, 10))).alias("mismatched_totals"))


def future_date_check(fact: DataFrame, as_of: str | datetime) -> DataFrame:
    """Rows dated after the run's clock (NULL dates not counted)."""
    return fact.agg(F.count_if(F.col("order_date") > as_of_literal(as_of)).alias("future_dates"))


def money_total(df: DataFrame, column: str) -> Column:
    """Exact total of a published money column, as double (NULL when empty).

    Published values are doubles of two-place decimals, so casting each back
    to two places recovers it exactly before summing.
    """
    return F.sum(F.round(F.col(column).cast(_MONEY_SUM), 2)).cast("double")


def reconcile(fact: DataFrame, mart: DataFrame, mart_column: str, mart_label: str) -> DataFrame:
    """One row: the fact's sales total beside the mart's, both to two places."""
    fact_total = fact.agg(money_total(fact, "total_amount").alias("fact_sales_total"))
    return fact_total.select(
        "fact_sales_total",
        mart.agg(money_total(mart, mart_column)).scalar().alias(mart_label),
    )


def duplicate_pairs(fact: DataFrame) -> DataFrame:
    """Every (order_id, product_id) on more than one fact row, NULLs equal."""
    return (
        fact.groupBy("order_id", "product_id")
        .agg(F.count(F.lit(1)).alias("dup_count"))
        .where(F.col("dup_count") > 1)
    )


def duplicate_keys(fact: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` repeated (order_id, product_id) pairs with their counts.
    Informational: an order may list a product on several lines."""
    return duplicate_pairs(fact).limit(n)


MART_MEASURES = {
    "daily_sales": ("total_sales", "total_quantity"),
    "monthly_sales": ("total_sales", "total_quantity"),
    "yearly_sales": ("total_sales", "total_quantity"),
    "customer_sales": ("total_spending", "total_quantity"),
    "product_sales": ("total_sales", "total_quantity"),
    "sales_by_country": ("total_sales", "total_quantity"),
    "sales_by_category": ("total_sales", "total_quantity"),
}


def reconcile_all_marts(fact: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Each mart's sales and unit totals beside the fact's, with a pass flag."""
    fact_totals = fact.agg(
        money_total(fact, "total_amount").alias("fact_sales_total"),
        F.sum("quantity").cast("long").alias("fact_quantity"),
    )
    parts = []
    for name, mart in marts.items():
        sales_col, qty_col = MART_MEASURES[name]
        parts.append(
            mart.agg(
                money_total(mart, sales_col).alias("mart_sales_total"),
                F.sum(qty_col).cast("long").alias("mart_quantity"),
            ).select(F.lit(name).alias("mart"), "mart_sales_total", "mart_quantity")
        )
    per_mart = parts[0]
    for p in parts[1:]:
        per_mart = per_mart.unionByName(p)
    # The fact's two totals enter each mart row as scalar subqueries.
    return per_mart.select(
        "mart",
        fact_totals.select("fact_sales_total").scalar().alias("fact_sales_total"),
        "mart_sales_total",
        fact_totals.select("fact_quantity").scalar().alias("fact_quantity"),
        "mart_quantity",
    ).withColumn(
        "passed",
        F.col("fact_sales_total").eqNullSafe(F.col("mart_sales_total"))
        & F.col("fact_quantity").eqNullSafe(F.col("mart_quantity")),
    )


def check_rows(layer: str, checks: DataFrame, expected: dict[str, float | None]) -> DataFrame:
    """Turn a one-row table of named checks into (layer, check, observed,
    expected, passed) rows."""
    names = checks.columns
    stacked = checks.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("double").alias("observed")) for n in names])
        ).alias("c")
    ).select("c.*")
    exp = F.lit(None).cast("double")
    for n in names:
        if expected.get(n) is not None:
            exp = F.when(F.col("check") == n, F.lit(float(expected[n]))).otherwise(exp)
    return stacked.select(
        F.lit(layer).alias("layer"),
        "check",
        "observed",
        exp.alias("expected"),
    ).withColumn("passed", F.when(F.col("expected").isNotNull(), F.col("observed") == F.col("expected")))


RECONCILED_MARTS = {
    "reconcile_daily": ("daily_sales", "total_sales"),
    "reconcile_customer": ("customer_sales", "total_spending"),
    "reconcile_product": ("product_sales", "total_sales"),
}


def validation_report(
    raw: dict[str, DataFrame],
    orders_raw: DataFrame,
    customers_raw: DataFrame,
    fact: DataFrame,
    marts: dict[str, DataFrame],
    as_of: str | datetime,
) -> DataFrame:
    """All source and warehouse checks in one table.

    ``raw`` maps report names ('customers', 'orders', ...) to raw tables and
    ``marts`` holds at least the daily, customer and product marts. Zero is
    expected of the orphan, NULL, range, line-total and future checks, the
    fact total of each reconciliation; counts have no expectation.
    """
    source_counts = labelled_counts(raw)
    source = source_counts.select(
        F.lit("source").alias("layer"),
        F.concat(F.lit("row_count."), F.col("table_name")).alias("check"),
        F.col("row_count").cast("double").alias("observed"),
        F.lit(None).cast("double").alias("expected"),
        F.lit(None).cast("boolean").alias("passed"),
    )
    orphans = check_rows("source", orphan_orders(orders_raw, customers_raw), {"orphan_orders": 0})
    wh_counts = labelled_counts(
        {"fact_sales": fact, **{m: marts[m] for m in ("daily_sales", "customer_sales", "product_sales")}}
    ).select(
        F.lit("warehouse").alias("layer"),
        F.concat(F.lit("row_count."), F.col("table_name")).alias("check"),
        F.col("row_count").cast("double").alias("observed"),
        F.lit(None).cast("double").alias("expected"),
        F.lit(None).cast("boolean").alias("passed"),
    )
    # The fact checks share one scan of the fact.
    one_pass = fact.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in ("order_id", "customer_id", "product_id", "order_date")],
        F.count_if(F.col("quantity") <= 0).alias("bad_quantity"),
        F.count_if(F.col("unit_price") <= 0).alias("bad_unit_price"),
        F.count_if(F.col("total_amount") <= 0).alias("bad_total"),
        F.count_if(
            F.abs(_exact("total_amount") - _exact("quantity") * _exact("unit_price"))
            > F.lit("0.01").cast(T.DecimalType(38, 10))
        ).alias("mismatched_totals"),
        F.count_if(F.col("order_date") > as_of_literal(as_of)).alias("future_dates"),
        money_total(fact, "total_amount").alias("_fact_total"),
    )
    zero = {c: 0 for c in one_pass.columns if c != "_fact_total"}
    fact_checks = check_rows("warehouse", one_pass.drop("_fact_total"), zero)
    fact_total = one_pass.select("_fact_total").scalar()
    recon_parts = []
    for check, (mart_name, column) in RECONCILED_MARTS.items():
        mart = marts[mart_name]
        recon_parts.append(
            mart.agg(money_total(mart, column).alias("observed")).select(
                F.lit("warehouse").alias("layer"),
                F.lit(check).alias("check"),
                "observed",
                fact_total.alias("expected"),
            )
        )
    recon = recon_parts[0]
    for p in recon_parts[1:]:
        recon = recon.unionByName(p)
    recon = recon.withColumn(
        "passed", F.when(F.col("expected").isNotNull(), F.col("observed").eqNullSafe(F.col("expected")))
    )
    dups = duplicate_pairs(fact).agg(F.count(F.lit(1)).cast("double").alias("observed")).select(
        F.lit("warehouse").alias("layer"),
        F.lit("duplicate_keys").alias("check"),
        "observed",
        F.lit(None).cast("double").alias("expected"),
        F.lit(None).cast("boolean").alias("passed"),
    )
    out = source
    for p in (orphans, wh_counts, fact_checks, recon, dups):
        out = out.unionByName(p)
    return out


# DuckDB statements of what the checks return over the raw views when the
# warehouse was built correctly from them (clock 2026-01-01 00:00:00).
SOURCE_ROW_COUNTS_SQL = """
SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'orders', count(*) FROM customer_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'payments', count(*) FROM payments
"""

ORPHAN_ORDERS_SQL = """
SELECT count(*) AS orphan_orders FROM customer_orders o
WHERE o.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
"""

CLEANING_AUDIT_SQL = SALES_CTES + """
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS raw_rows,
       (SELECT count(*) FROM clean_customers) AS clean_rows,
       (SELECT count(*) FROM customers) - (SELECT count(*) FROM clean_customers) AS dropped_rows
UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM clean_products),
       (SELECT count(*) FROM products) - (SELECT count(*) FROM clean_products)
UNION ALL SELECT 'orders', (SELECT count(*) FROM customer_orders), (SELECT count(*) FROM clean_orders),
       (SELECT count(*) FROM customer_orders) - (SELECT count(*) FROM clean_orders)
UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM clean_order_items),
       (SELECT count(*) FROM order_items) - (SELECT count(*) FROM clean_order_items)
UNION ALL SELECT 'payments', (SELECT count(*) FROM payments), (SELECT count(*) FROM clean_payments),
       (SELECT count(*) FROM payments) - (SELECT count(*) FROM clean_payments)
UNION ALL SELECT 'sales', NULL, (SELECT count(*) FROM sales), NULL
"""

WAREHOUSE_ROW_COUNTS_SQL = SALES_CTES + """
SELECT 'fact_sales' AS tbl, count(*) AS cnt FROM sales
UNION ALL SELECT 'daily_sales', count(DISTINCT CAST(order_date AS DATE)) FROM sales
UNION ALL SELECT 'customer_sales', count(DISTINCT customer_id) FROM sales
UNION ALL SELECT 'product_sales', count(DISTINCT product_id) FROM sales
"""

NULL_KEY_CHECKS_SQL = SALES_CTES + """
SELECT count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
       count(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
       count(*) FILTER (WHERE order_date IS NULL) AS null_order_date
FROM sales
"""

NON_POSITIVE_CHECKS_SQL = SALES_CTES + """
SELECT count(*) FILTER (WHERE quantity <= 0) AS bad_quantity,
       count(*) FILTER (WHERE unit_price <= 0) AS bad_unit_price,
       count(*) FILTER (WHERE total_amount <= 0) AS bad_total
FROM sales
"""

LINE_TOTAL_CHECK_SQL = SALES_CTES + """
SELECT count(*) FILTER (WHERE abs(total_amount - quantity * unit_price) > 0.01) AS mismatched_totals FROM sales
"""

FUTURE_DATE_CHECK_SQL = SALES_CTES + """
SELECT count(*) FILTER (WHERE order_date > TIMESTAMP '2026-01-01 00:00:00') AS future_dates FROM sales
"""

RECONCILE_DAILY_SQL = SALES_CTES + """
SELECT CAST(sum(total_amount) AS DOUBLE) AS fact_sales_total, CAST(sum(total_amount) AS DOUBLE) AS daily_sales_total
FROM sales
"""

RECONCILE_CUSTOMER_SQL = SALES_CTES + """
SELECT CAST(sum(total_amount) AS DOUBLE) AS fact_sales_total, CAST(sum(total_amount) AS DOUBLE) AS customer_sales_total
FROM sales
"""

RECONCILE_PRODUCT_SQL = SALES_CTES + """
SELECT CAST(sum(total_amount) AS DOUBLE) AS fact_sales_total, CAST(sum(total_amount) AS DOUBLE) AS product_sales_total
FROM sales
"""

RECONCILE_ALL_MARTS_SQL = SALES_CTES + """, t AS (
  SELECT CAST(sum(total_amount) AS DOUBLE) AS s, CAST(sum(quantity) AS BIGINT) AS q FROM sales
), m(mart) AS (VALUES ('daily_sales'), ('monthly_sales'), ('yearly_sales'), ('customer_sales'),
                      ('product_sales'), ('sales_by_country'), ('sales_by_category'))
SELECT mart, s AS fact_sales_total, s AS mart_sales_total, q AS fact_quantity, q AS mart_quantity, true AS passed
FROM m, t
"""

VALIDATION_REPORT_SQL = SALES_CTES + """, fact AS (SELECT * FROM sales),
t AS (SELECT CAST(sum(total_amount) AS DOUBLE) AS total FROM fact),
orphans AS (
  SELECT count(*) AS n FROM customer_orders o
  WHERE o.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
),
dups AS (SELECT count(*) AS n FROM (SELECT 1 FROM fact GROUP BY order_id, product_id HAVING count(*) > 1) d)
SELECT 'source' AS layer, 'row_count.customers' AS "check", CAST(count(*) AS DOUBLE) AS observed,
       CAST(NULL AS DOUBLE) AS expected, CAST(NULL AS BOOLEAN) AS passed FROM customers
UNION ALL SELECT 'source', 'row_count.products', count(*), NULL, NULL FROM products
UNION ALL SELECT 'source', 'row_count.orders', count(*), NULL, NULL FROM customer_orders
UNION ALL SELECT 'source', 'row_count.order_items', count(*), NULL, NULL FROM order_items
UNION ALL SELECT 'source', 'row_count.payments', count(*), NULL, NULL FROM payments
UNION ALL SELECT 'source', 'orphan_orders', n, 0, n = 0 FROM orphans
UNION ALL SELECT 'warehouse', 'row_count.fact_sales', count(*), NULL, NULL FROM fact
UNION ALL SELECT 'warehouse', 'row_count.daily_sales', count(DISTINCT CAST(order_date AS DATE)), NULL, NULL FROM fact
UNION ALL SELECT 'warehouse', 'row_count.customer_sales', count(DISTINCT customer_id), NULL, NULL FROM fact
UNION ALL SELECT 'warehouse', 'row_count.product_sales', count(DISTINCT product_id), NULL, NULL FROM fact
UNION ALL SELECT 'warehouse', 'null_order_id', count(*) FILTER (WHERE order_id IS NULL), 0, count(*) FILTER (WHERE order_id IS NULL) = 0 FROM fact
UNION ALL SELECT 'warehouse', 'null_customer_id', count(*) FILTER (WHERE customer_id IS NULL), 0, count(*) FILTER (WHERE customer_id IS NULL) = 0 FROM fact
UNION ALL SELECT 'warehouse', 'null_product_id', count(*) FILTER (WHERE product_id IS NULL), 0, count(*) FILTER (WHERE product_id IS NULL) = 0 FROM fact
UNION ALL SELECT 'warehouse', 'null_order_date', count(*) FILTER (WHERE order_date IS NULL), 0, count(*) FILTER (WHERE order_date IS NULL) = 0 FROM fact
UNION ALL SELECT 'warehouse', 'bad_quantity', count(*) FILTER (WHERE quantity <= 0), 0, count(*) FILTER (WHERE quantity <= 0) = 0 FROM fact
UNION ALL SELECT 'warehouse', 'bad_unit_price', count(*) FILTER (WHERE unit_price <= 0), 0, count(*) FILTER (WHERE unit_price <= 0) = 0 FROM fact
UNION ALL SELECT 'warehouse', 'bad_total', count(*) FILTER (WHERE total_amount <= 0), 0, count(*) FILTER (WHERE total_amount <= 0) = 0 FROM fact
UNION ALL SELECT 'warehouse', 'mismatched_totals', count(*) FILTER (WHERE abs(total_amount - quantity * unit_price) > 0.01), 0, count(*) FILTER (WHERE abs(total_amount - quantity * unit_price) > 0.01) = 0 FROM fact
UNION ALL SELECT 'warehouse', 'future_dates', count(*) FILTER (WHERE order_date > TIMESTAMP '2026-01-01 00:00:00'), 0, count(*) FILTER (WHERE order_date > TIMESTAMP '2026-01-01 00:00:00') = 0 FROM fact
UNION ALL SELECT 'warehouse', 'reconcile_daily', total, total, total IS NOT NULL OR NULL FROM t
UNION ALL SELECT 'warehouse', 'reconcile_customer', total, total, total IS NOT NULL OR NULL FROM t
UNION ALL SELECT 'warehouse', 'reconcile_product', total, total, total IS NOT NULL OR NULL FROM t
UNION ALL SELECT 'warehouse', 'duplicate_keys', n, NULL, NULL FROM dups
"""
