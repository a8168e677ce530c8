"""Analytics over the sales rows, the clean tables and the marts.

Patterns used for scale:

* Pre-aggregate before joining: per-customer questions first reduce the sales
  rows to one row per (customer, day) or (customer, month), which is bounded
  by the calendar, so a customer holding a third of all orders cannot
  overload the task that joins it.
* Top-k per group uses a rank filter, which Spark evaluates partially in every
  task before the shuffle, so a group as large as a third of all rows reaches
  its final task as at most ``k`` rows per upstream task.
* Global running values (late arrivals) are computed per block of keys and
  combined through a prefix over block summaries, never by one task scanning
  all rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions import round_half_up_div, sum_exact, to_double
from martforge.operators.cleaners import CLEAN_TABLES_CTES
from martforge.operators.cleaning import as_of_literal
from martforge.operators.joins import DEFAULT_LIMITS, JoinLimits, lookup_join
from martforge.operators.marts import daily_exact, monthly_exact, order_grain
from martforge.operators.sales import SALES_CTES
from martforge.session import checkpoint_root

_DEC = T.DecimalType(38, 2)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- orders, payments and status -------------------------------------------------

def orders_by_status(sales: DataFrame) -> DataFrame:
    """Orders, units and sales per cleaned order status."""
    return (
        order_grain(sales)
        .groupBy("status")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("quantity").cast("long").alias("total_quantity"),
            to_double(F.sum("sales")).alias("total_sales"),
        )
    )


def payment_method_summary(payments: DataFrame) -> DataFrame:
    """Payments and their exact value per (method, status) as cleaned; the
    method is kept untrimmed and NULL is a group of its own."""
    return payments.groupBy("payment_method", "payment_status").agg(
        F.count(F.lit(1)).alias("payments"), sum_exact("amount").alias("total_amount")
    )


def order_payment_reconciliation(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Per sold order: line total, paid and refunded amounts, payment count and
    the unpaid balance. Payments are summed per order before the join, so both
    sides are one row per order."""
    items = sales.groupBy("order_id").agg(sum_exact("total_amount").alias("items_total"))
    paid = payments.groupBy("order_id").agg(
        F.sum(F.when(F.col("payment_status") == "paid", F.col("amount").cast(_DEC))).alias("paid"),
        F.sum(F.when(F.col("payment_status") == "refunded", F.col("amount").cast(_DEC))).alias("refunded"),
        F.count(F.lit(1)).alias("payment_count"),
    )
    joined = items.join(paid, "order_id", "left")
    zero = F.lit(0).cast(_DEC)
    return joined.select(
        "order_id",
        F.col("items_total").cast(_DEC).alias("items_total"),
        F.coalesce("paid", zero).cast(_DEC).alias("paid_amount"),
        F.coalesce("refunded", zero).cast(_DEC).alias("refunded_amount"),
        F.coalesce("payment_count", F.lit(0)).cast("long").alias("payment_count"),
        (F.col("items_total") - F.coalesce("paid", zero)).cast(_DEC).alias("balance"),
    )


def shipping_country_mismatch(
    orders: DataFrame,
    customers: DataFrame,
    limits: JoinLimits = DEFAULT_LIMITS,
    bound: DataFrame | None = None,
) -> DataFrame:
    """Orders shipped to a country other than the buyer's, per country pair;
    the shipping country is trimmed of spaces and compared ignoring case.
    ``bound`` may hold the raw customers, to size the broadcast cheaply."""
    o = orders.select("customer_id", F.trim("shipping_country").alias("ship"))
    c = customers.select("customer_id", "country")
    # Pre-aggregate per (customer, shipping country) so a hot customer joins as few rows.
    per_customer = o.groupBy("customer_id", "ship").agg(F.count(F.lit(1)).alias("n"))
    joined = lookup_join(per_customer, c, "customer_id", "inner", limits, bound=bound)
    return (
        joined.where(F.lower("ship") != F.lower("country"))
        .groupBy("country", F.col("ship").alias("shipping_country"))
        .agg(F.sum("n").cast("long").alias("orders"))
    )


# --- cube, calendar and growth ---------------------------------------------------

def sales_cube_country_category(sales: DataFrame) -> DataFrame:
    """Sales by country and category with both subtotals and the grand total.

    Lines are first summed per (order, country, category); the cube then
    counts distinct orders at each level.
    """
    per_order = sales.groupBy("order_id", "country", "category").agg(
        F.sum("quantity").alias("q"), sum_exact("total_amount").alias("s")
    )
    cubed = per_order.cube("country", "category").agg(
        F.grouping_id().alias("gid"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("q").cast("long").alias("total_quantity"),
        to_double(F.sum("s")).alias("total_sales"),
    )
    level = (
        F.when(F.col("gid") == 0, "country_category")
        .when(F.col("gid") == 1, "country")
        .when(F.col("gid") == 2, "category")
        .otherwise("all")
    )
    return cubed.select(level.alias("level"), "country", "category", "total_orders", "total_quantity", "total_sales")


def daily_sales_calendar(sales: DataFrame) -> DataFrame:
    """Daily sales on a gap-free calendar from the first to the last sales day;
    days without sales carry zeros and a NULL average."""
    daily = daily_exact(order_grain(sales)).select(
        F.make_date("year", "month", "day").alias("sales_date"), "total_orders", "total_quantity", "sales"
    )
    bounds = daily.agg(F.min("sales_date").alias("lo"), F.max("sales_date").alias("hi")).where(F.col("lo").isNotNull())
    calendar = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("sales_date"))
    # The calendar and the daily mart both have one row per day.
    joined = calendar.join(daily, "sales_date", "left")
    return joined.select(
        "sales_date",
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce("total_quantity", F.lit(0)).cast("long").alias("total_quantity"),
        F.coalesce(to_double("sales"), F.lit(0.0)).alias("total_sales"),
        to_double(round_half_up_div("sales", "total_orders")).alias("average_order_value"),
    ).orderBy("sales_date")


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Month-over-month growth and year-to-date sales per month with sales."""
    monthly = monthly_exact(daily_exact(order_grain(sales))).select(
        "year", "month", "sales", F.make_date("year", "month", F.lit(1)).alias("m")
    )
    previous = monthly.select(
        F.add_months("m", 1).alias("m"), to_double("sales").alias("previous_month_sales")
    )
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = monthly.join(previous, "m", "left").select(
        "year",
        "month",
        to_double("sales").alias("total_sales"),
        "previous_month_sales",
        F.when(
            F.col("previous_month_sales").isNotNull() & (F.col("previous_month_sales") != 0),
            to_double("sales") / F.col("previous_month_sales") - 1,
        ).alias("growth"),
        to_double(F.sum("sales").over(ytd)).alias("ytd_sales"),
    )
    return out.orderBy("year", "month")


def category_share_by_country(sales: DataFrame) -> DataFrame:
    """Each category's share of its country's sales."""
    pair = sales.groupBy("country", "category").agg(sum_exact("total_amount").alias("s"))
    share = F.sum("s").over(Window.partitionBy("country"))
    return pair.select(
        "country",
        "category",
        to_double("s").alias("total_sales"),
        (to_double("s") / to_double(share)).alias("share"),
    )


def category_monthly_trend(sales: DataFrame) -> DataFrame:
    """Orders, units and sales per category and calendar month."""
    per_order = sales.groupBy("order_id", "category", "order_date").agg(
        F.sum("quantity").alias("q"),
        sum_exact("total_amount").alias("s"),
    )
    return per_order.groupBy(
        "category", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("q").cast("long").alias("total_quantity"),
        to_double(F.sum("s")).alias("total_sales"),
    )


# --- customers ---------------------------------------------------------------------

def customer_rfm(sales: DataFrame, as_of: str | datetime) -> DataFrame:
    """Recency, frequency and monetary value per buying customer."""
    per_customer = order_grain(sales).groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("sales").alias("m"),
    )
    return per_customer.select(
        "customer_id",
        "first_order_date",
        "last_order_date",
        F.datediff(F.to_date(as_of_literal(as_of)), F.to_date("last_order_date")).cast("int").alias("recency_days"),
        "frequency",
        to_double("m").alias("monetary"),
    )


def _customer_periods(sales: DataFrame, period: Column, name: str) -> DataFrame:
    """Distinct (customer, period) pairs; bounded per customer by the calendar."""
    return order_grain(sales).select("customer_id", period.alias(name)).distinct()


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Active customers per first-purchase month and months since it."""
    active = _customer_periods(sales, F.trunc("order_date", "month"), "active_month")
    cohort = active.groupBy("customer_id").agg(F.min("active_month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active.join(cohort, "customer_id")
    counts = joined.groupBy(
        "cohort_month",
        F.months_between("active_month", "cohort_month").cast("int").alias("month_offset"),
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "active_customers", "cohort_size"
    )


def new_vs_returning_daily(sales: DataFrame) -> DataFrame:
    """Per day, first-time and returning buyers."""
    days = _customer_periods(sales, F.to_date("order_date"), "sales_date")
    first = days.groupBy("customer_id").agg(F.min("sales_date").alias("first_day"))
    joined = days.join(first, "customer_id")
    return joined.groupBy("sales_date").agg(
        F.count_if(F.col("sales_date") == F.col("first_day")).alias("new_customers"),
        F.count_if(F.col("sales_date") > F.col("first_day")).alias("returning_customers"),
    )


def inactive_customers(
    customers: DataFrame, sales: DataFrame, as_of: str | datetime, days: int = 180
) -> DataFrame:
    """Clean customers without a sale in the ``days`` before the clock."""
    last = sales.groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"))
    cutoff = as_of_literal(as_of) - F.make_interval(days=F.lit(days))
    joined = customers.select("customer_id", "country").join(last, "customer_id", "left")
    return joined.where(F.col("last_order_date").isNull() | (F.col("last_order_date") <= cutoff))


def top_per_group(df: DataFrame, group: str, measure: str, tie: str, k: int) -> DataFrame:
    """Rows ranked 1..k within each group by measure descending, tie ascending."""
    w = Window.partitionBy(group).orderBy(F.desc(measure), F.asc(tie))
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_customers_by_country(customer_totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` biggest spenders of each country (exact spending ranks)."""
    ranked = top_per_group(customer_totals, "country", "spending", "customer_id", k)
    return ranked.select(
        "country", F.col("rank").cast("int").alias("rank"), "customer_id", "customer_name", "total_orders",
        to_double("spending").alias("total_spending"),
    )


def top_products_by_category(product_totals: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products of each category (exact sales ranks)."""
    ranked = top_per_group(product_totals, "category", "sales", "product_id", k)
    return ranked.select(
        "category", F.col("rank").cast("int").alias("rank"), "product_id", "product_name", "total_quantity",
        to_double("sales").alias("total_sales"),
    )


# --- products ----------------------------------------------------------------------

def stock_value_by_category(products: DataFrame) -> DataFrame:
    """Products, units in stock and exact stock value at list price per category."""
    return products.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("stock_quantity").cast("long").alias("total_stock"),
        F.sum((F.col("price") * F.col("stock_quantity")).cast(_DEC)).cast(_DEC).alias("stock_value"),
    )


def unsold_products(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Clean products on no sales row."""
    sold = sales.select("product_id").distinct()
    return products.select("product_id", "product_name", "category", "stock_quantity").join(
        sold, "product_id", "left_anti"
    )


def product_co_purchase_pairs(sales: DataFrame, min_orders: int = 2, block: int = 256) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` orders.

    Products in fewer than ``min_orders`` orders cannot be in a qualifying pair
    and are dropped first. Each order's products are then spread over blocks
    of about ``block`` products, and pairs are formed per (order, block,
    block) key, so an order with very many products is worked on by many
    tasks, each forming at most ``block x block`` pairs. Pair counts are
    partially aggregated in each task before the shuffle.
    """
    # Used three times below, so it is checkpointed once instead of recomputing
    # the sales join for each use.
    checkpoint_root(sales.sparkSession)
    lines = sales.select("order_id", "product_id").distinct().checkpoint()
    frequent = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    # The frequent set is derived from all sales rows, so it is not probed
    # ahead; AQE broadcasts it once its measured size is known, and otherwise
    # splits skewed partitions of the sort-merge semi join.
    lines = lines.join(frequent.select("product_id"), "product_id", "left_semi")
    sizes = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= 2)
    blocks = lines.join(sizes, "order_id").select(
        "order_id",
        "product_id",
        F.ceil(F.col("k") / F.lit(block)).cast("int").alias("nb"),
    ).withColumn("blk", F.pmod(F.xxhash64("product_id"), F.col("nb")).cast("int"))
    left = blocks.select(
        "order_id", F.col("product_id").alias("a"), F.col("blk").alias("lo"),
        F.explode(F.sequence("blk", F.col("nb") - 1)).alias("hi"),
    )
    right = blocks.select(
        "order_id", F.col("product_id").alias("b"), F.col("blk").alias("hi"),
        F.explode(F.sequence(F.lit(0), "blk")).alias("lo"),
    )
    pairs = left.join(right, ["order_id", "lo", "hi"]).where((F.col("lo") < F.col("hi")) | (F.col("a") < F.col("b")))
    return (
        pairs.groupBy(F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b"))
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )


# --- orders in arrival order ----------------------------------------------------------

def late_order_arrivals(orders: DataFrame, block_size: int = 1 << 20, min_lag_days: int = 1) -> DataFrame:
    """Orders dated more than ``min_lag_days`` before the latest order with a
    smaller order_id, with the lag in whole days.

    The running maximum over order_id is computed per block of ``block_size``
    consecutive ids (one task sorts at most one block) and combined with the
    maximum of all earlier blocks, taken from a prefix over one summary row
    per block.
    """
    o = orders.select("order_id", "order_date").withColumn(
        "block", F.floor(F.col("order_id") / F.lit(block_size)).cast("long")
    )
    summaries = o.groupBy("block").agg(F.max("order_date").alias("block_max"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = summaries.select("block", F.max("block_max").over(earlier).alias("before_block"))
    inside = Window.partitionBy("block").orderBy("order_id").rowsBetween(Window.unboundedPreceding, -1)
    running = o.withColumn("before_in_block", F.max("order_date").over(inside))
    # One summary row per block; AQE broadcasts it after measuring it.
    joined = running.join(prefix, "block", "inner")
    latest_before = F.greatest("before_in_block", "before_block")
    lag = F.unix_micros(latest_before) - F.unix_micros(F.col("order_date"))
    day = 86_400_000_000
    return joined.where(lag > F.lit(min_lag_days * day)).select(
        "order_id", "order_date", F.floor(lag / F.lit(day)).cast("int").alias("lag_days")
    )


# --- approximate answers ----------------------------------------------------------------

def approx_daily_distinct_buyers(sales: DataFrame, rsd: float = 0.01, exact_up_to: int = 200) -> DataFrame:
    """Distinct buyers per day from a HyperLogLog++ sketch (relative standard
    error ``rsd``); days whose estimate is at most ``exact_up_to`` are counted
    exactly instead, so small days carry no estimation error."""
    days = sales.select(F.to_date("order_date").alias("sales_date"), "customer_id")
    est = days.groupBy("sales_date").agg(F.approx_count_distinct("customer_id", rsd).alias("est"))
    small = est.where(F.col("est") <= exact_up_to).select("sales_date")
    # At most one row per calendar day; AQE broadcasts it after measuring it.
    small_rows = days.join(small, "sales_date", "left_semi")
    exact = small_rows.distinct().groupBy("sales_date").agg(F.count(F.lit(1)).alias("exact"))
    return est.join(exact, "sales_date", "left").select(
        "sales_date", F.coalesce(F.col("exact"), F.col("est")).cast("double").alias("estimated_buyers")
    )


def approx_order_value_percentiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of order value per month, from
    mergeable quantile sketches (rank error about ``orders / accuracy``)."""
    orders = order_grain(sales)
    agg = orders.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return agg.select(
        "year", "month", "orders",
        *[F.col("p")[i].cast("double").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )



# --- further shop analytics ---------------------------------------------------------------

def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """Orders per calendar month by basket size (distinct products on the order).

    The per-order count runs on the sales rows as they leave the join,
    already partitioned by order_id.
    """
    per_order = sales.groupBy("order_id", "order_date").agg(F.count_distinct("product_id").alias("basket_size"))
    return per_order.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"), "basket_size"
    ).agg(F.count(F.lit(1)).alias("orders"))


def payment_failure_rate(payments: DataFrame) -> DataFrame:
    """Per payment method (trimmed, lower-cased) and month of payment: payments,
    failed payments and their share. Payments without a date form a month of
    their own (NULL year and month)."""
    method = F.lower(F.trim("payment_method")).alias("payment_method")
    agg = payments.groupBy(
        method, F.year("payment_date").alias("year"), F.month("payment_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("payments"), F.count_if(F.col("payment_status") == "failed").alias("failed"))
    return agg.withColumn("failure_rate", F.col("failed") / F.col("payments"))


def sales_by_shipping_country(sales: DataFrame) -> DataFrame:
    """Orders, units and sales per shipping destination (trimmed of spaces),
    beside the customer-country mart."""
    per_order = sales.groupBy("order_id", F.trim("shipping_country").alias("shipping_country")).agg(
        F.sum("quantity").alias("quantity"),
        sum_exact("total_amount").alias("sales"),
    )
    return per_order.groupBy("shipping_country").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        to_double(F.sum("sales")).alias("total_sales"),
    )


def repeat_purchase_interval(sales: DataFrame) -> DataFrame:
    """How often a customer's next order comes 0, 1, 2, ... calendar days
    after the previous one.

    Orders are first reduced to one row per (customer, day) with its order
    count, which the calendar bounds, so the per-customer window never holds
    more rows than there are days, however many orders one customer places.
    A day with n orders contributes n - 1 zero-day intervals.
    """
    days = order_grain(sales).groupBy("customer_id", F.to_date("order_date").alias("d")).agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("customer_id").orderBy("d")
    gaps = days.select(F.datediff("d", F.lag("d").over(w)).alias("interval_days"), "n")
    same_day = gaps.where(F.col("n") > 1).select(F.lit(0).alias("interval_days"), (F.col("n") - 1).alias("k"))
    next_day = gaps.where(F.col("interval_days").isNotNull()).select("interval_days", F.lit(1).cast("long").alias("k"))
    return same_day.unionByName(next_day).groupBy("interval_days").agg(F.sum("k").cast("long").alias("occurrences"))


# DuckDB statements of the analytics with a fixed answer, over the raw views
# (clock 2026-01-01 00:00:00). Tests compare the Spark operators with them.

ORDERS_BY_STATUS_SQL = SALES_CTES + """
SELECT status, count(DISTINCT order_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(total_amount) AS DOUBLE) AS total_sales
FROM sales GROUP BY status
"""

PAYMENT_METHOD_SUMMARY_SQL = "WITH " + CLEAN_TABLES_CTES + """
SELECT payment_method, payment_status, count(*) AS payments, CAST(sum(amount) AS DECIMAL(38,2)) AS total_amount
FROM clean_payments GROUP BY ALL
"""

ORDER_PAYMENT_RECONCILIATION_SQL = SALES_CTES + """, items AS (
  SELECT order_id, sum(total_amount) AS items_total FROM sales GROUP BY order_id
), pay AS (
  SELECT order_id, sum(CASE WHEN payment_status = 'paid' THEN amount END) AS paid,
         sum(CASE WHEN payment_status = 'refunded' THEN amount END) AS refunded, count(*) AS n
  FROM clean_payments GROUP BY order_id
)
SELECT i.order_id, CAST(items_total AS DECIMAL(38,2)) AS items_total,
       CAST(coalesce(paid, 0) AS DECIMAL(38,2)) AS paid_amount,
       CAST(coalesce(refunded, 0) AS DECIMAL(38,2)) AS refunded_amount,
       coalesce(n, 0) AS payment_count, CAST(items_total - coalesce(paid, 0) AS DECIMAL(38,2)) AS balance
FROM items i LEFT JOIN pay p ON i.order_id = p.order_id
"""

SHIPPING_COUNTRY_MISMATCH_SQL = "WITH " + CLEAN_TABLES_CTES + """
SELECT c.country, trim(o.shipping_country, ' ') AS shipping_country, count(*) AS orders
FROM clean_orders o JOIN clean_customers c ON o.customer_id = c.customer_id
WHERE lower(trim(o.shipping_country, ' ')) <> lower(c.country)
GROUP BY 1, 2
"""

SALES_CUBE_COUNTRY_CATEGORY_SQL = SALES_CTES + """
SELECT CASE grouping(country, category) WHEN 0 THEN 'country_category' WHEN 1 THEN 'country'
            WHEN 2 THEN 'category' ELSE 'all' END AS level,
       country, category, count(DISTINCT order_id) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(total_amount) AS DOUBLE) AS total_sales
FROM sales GROUP BY CUBE (country, category)
"""

DAILY_SALES_CALENDAR_SQL = SALES_CTES + """, o AS (
  SELECT order_id, CAST(any_value(order_date) AS DATE) AS d, sum(quantity) AS q, sum(total_amount) AS s
  FROM sales GROUP BY order_id
), daily AS (
  SELECT d, count(*) AS n, sum(q) AS q, sum(s) AS s,
         ((2 * CAST(round(sum(s) * 100) AS HUGEINT) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS aov
  FROM o GROUP BY d
), cal AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM daily HAVING count(*) > 0
)
SELECT cal.d AS sales_date, coalesce(n, 0) AS total_orders, CAST(coalesce(q, 0) AS BIGINT) AS total_quantity,
       coalesce(CAST(s AS DOUBLE), 0.0) AS total_sales, aov AS average_order_value
FROM cal LEFT JOIN daily ON cal.d = daily.d ORDER BY 1
"""

MONTHLY_GROWTH_SQL = SALES_CTES + """, m AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
         sum(total_amount) AS s FROM sales GROUP BY 1, 2
)
SELECT a.year, a.month, CAST(a.s AS DOUBLE) AS total_sales, CAST(b.s AS DOUBLE) AS previous_month_sales,
       CASE WHEN b.s IS NOT NULL AND b.s <> 0 THEN CAST(a.s AS DOUBLE) / CAST(b.s AS DOUBLE) - 1 END AS growth,
       CAST(sum(a.s) OVER (PARTITION BY a.year ORDER BY a.month) AS DOUBLE) AS ytd_sales
FROM m a LEFT JOIN m b ON b.year * 12 + b.month + 1 = a.year * 12 + a.month
ORDER BY 1, 2
"""

CATEGORY_SHARE_BY_COUNTRY_SQL = SALES_CTES + """, p AS (
  SELECT country, category, sum(total_amount) AS s FROM sales GROUP BY 1, 2
)
SELECT country, category, CAST(s AS DOUBLE) AS total_sales,
       CAST(s AS DOUBLE) / CAST(sum(s) OVER (PARTITION BY country) AS DOUBLE) AS share
FROM p
"""

CATEGORY_MONTHLY_TREND_SQL = SALES_CTES + """
SELECT category, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(DISTINCT order_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(total_amount) AS DOUBLE) AS total_sales
FROM sales GROUP BY 1, 2, 3
"""

CUSTOMER_RFM_SQL = SALES_CTES + """
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(date_diff('day', CAST(max(order_date) AS DATE), DATE '2026-01-01') AS INTEGER) AS recency_days,
       count(DISTINCT order_id) AS frequency, CAST(sum(total_amount) AS DOUBLE) AS monetary
FROM sales GROUP BY customer_id
"""

COHORT_RETENTION_SQL = SALES_CTES + """, act AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM sales
), coh AS (
  SELECT customer_id, min(m) AS cohort_month FROM act GROUP BY customer_id
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS month_offset,
       count(*) AS active_customers,
       (SELECT count(*) FROM coh c2 WHERE c2.cohort_month = coh.cohort_month) AS cohort_size
FROM act JOIN coh USING (customer_id) GROUP BY 1, 2
"""

NEW_VS_RETURNING_DAILY_SQL = SALES_CTES + """, d AS (
  SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS sales_date FROM sales
), f AS (SELECT customer_id, min(sales_date) AS first_day FROM d GROUP BY customer_id)
SELECT sales_date, count(*) FILTER (WHERE sales_date = first_day) AS new_customers,
       count(*) FILTER (WHERE sales_date > first_day) AS returning_customers
FROM d JOIN f USING (customer_id) GROUP BY sales_date
"""

INACTIVE_CUSTOMERS_SQL = SALES_CTES + """, last AS (
  SELECT customer_id, max(order_date) AS last_order_date FROM sales GROUP BY customer_id
)
SELECT c.customer_id, c.country, l.last_order_date
FROM clean_customers c LEFT JOIN last l ON c.customer_id = l.customer_id
WHERE l.last_order_date IS NULL OR l.last_order_date <= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 180 DAY
"""

TOP_CUSTOMERS_BY_COUNTRY_SQL = SALES_CTES + """, c AS (
  SELECT customer_id, any_value(concat_ws(' ', first_name, last_name)) AS customer_name,
         any_value(country) AS country, count(DISTINCT order_id) AS total_orders, sum(total_amount) AS s
  FROM sales GROUP BY customer_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY s DESC, customer_id) AS rank FROM c
)
SELECT country, CAST(rank AS INTEGER) AS rank, customer_id, customer_name, total_orders,
       CAST(s AS DOUBLE) AS total_spending
FROM r WHERE rank <= 10
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = SALES_CTES + """, p AS (
  SELECT product_id, any_value(product_name) AS product_name, any_value(category) AS category,
         sum(quantity) AS q, sum(total_amount) AS s
  FROM sales GROUP BY product_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY s DESC, product_id) AS rank FROM p
)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, product_name, CAST(q AS BIGINT) AS total_quantity,
       CAST(s AS DOUBLE) AS total_sales
FROM r WHERE rank <= 5
"""

STOCK_VALUE_BY_CATEGORY_SQL = "WITH " + CLEAN_TABLES_CTES + """
SELECT category, count(*) AS products, CAST(sum(stock_quantity) AS BIGINT) AS total_stock,
       CAST(sum(price * stock_quantity) AS DECIMAL(38,2)) AS stock_value
FROM clean_products GROUP BY category
"""

UNSOLD_PRODUCTS_SQL = SALES_CTES + """
SELECT product_id, product_name, category, stock_quantity FROM clean_products
WHERE product_id NOT IN (SELECT product_id FROM sales)
"""

PRODUCT_CO_PURCHASE_PAIRS_SQL = SALES_CTES + """, op AS (SELECT DISTINCT order_id, product_id FROM sales)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""

LATE_ORDER_ARRIVALS_SQL = "WITH " + CLEAN_TABLES_CTES + """, r AS (
  SELECT order_id, order_date,
         max(order_date) OVER (ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM clean_orders
)
SELECT order_id, order_date,
       CAST(floor((epoch_us(before) - epoch_us(order_date)) / 86400000000) AS INTEGER) AS lag_days
FROM r WHERE epoch_us(before) - epoch_us(order_date) > 86400000000
"""

BASKET_SIZE_DISTRIBUTION_SQL = SALES_CTES + """, o AS (
  SELECT order_id, any_value(order_date) AS d, count(DISTINCT product_id) AS basket_size FROM sales GROUP BY order_id
)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, basket_size, count(*) AS orders
FROM o GROUP BY 1, 2, 3
"""

PAYMENT_FAILURE_RATE_SQL = "WITH " + CLEAN_TABLES_CTES + """
SELECT lower(trim(payment_method, ' ')) AS payment_method, CAST(year(payment_date) AS INTEGER) AS year,
       CAST(month(payment_date) AS INTEGER) AS month, count(*) AS payments,
       count(*) FILTER (WHERE payment_status = 'failed') AS failed,
       count(*) FILTER (WHERE payment_status = 'failed') / count(*) AS failure_rate
FROM clean_payments GROUP BY 1, 2, 3
"""

SALES_BY_SHIPPING_COUNTRY_SQL = SALES_CTES + """
SELECT trim(shipping_country, ' ') AS shipping_country, count(DISTINCT order_id) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(total_amount) AS DOUBLE) AS total_sales
FROM sales GROUP BY 1
"""

REPEAT_PURCHASE_INTERVAL_SQL = SALES_CTES + """, o AS (
  SELECT DISTINCT order_id, customer_id, CAST(order_date AS DATE) AS d FROM sales
), g AS (
  SELECT date_diff('day', lag(d) OVER (PARTITION BY customer_id ORDER BY d, order_id), d) AS interval_days FROM o
)
SELECT interval_days, count(*) AS occurrences FROM g WHERE interval_days IS NOT NULL GROUP BY 1
"""
