"""Each query as a function of ``(spark, source_dir)``.

``source_dir`` holds the five raw tables as ``<name>.parquet``. Queries that
publish a dataset write it under the session's warehouse root (see
:mod:`martforge.session`) and return what they read back. The clock of these
entry points is fixed at :data:`AS_OF` so results are repeatable; the library
functions they call take it as a parameter.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.model import RAW_SCHEMAS, RAW_TABLES, REFUND_LINES_SCHEMA, REPORT_NAMES
from martforge.operators import analytics, buyer_sketches, cleaners, extract_audit, graph, marts, merchandise, quality, recommendations
from martforge.operators import references, sales_changes, sequences, stray_payments, survival
from martforge.operators.sales import FACT_COLUMNS, fact_rows, sales_join
from martforge.plans.pipeline import PUBLISHED, Warehouse, ensure_published, full_refresh, register_warehouse
from martforge.session import database_name, output_dir, run_root, use_utc
from martforge.sources import catalog
from martforge.sources.parquet import overwrite_parquet, overwrite_partitioned
from martforge.sources.raw import read_raw

AS_OF = "2026-01-01 00:00:00"
SEED = 42
JDBC_URL_CONF = "martforge.jdbc.url"
# An in-process database: it lives inside this Spark application's JVM and
# opens no port.
DEFAULT_JDBC_URL = "jdbc:derby:memory:martforge_source;create=true"


def raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_raw(spark, source_dir, name)


def cleaned(spark: SparkSession, source_dir: str, name: str, as_of: str = AS_OF) -> DataFrame:
    return cleaners.CLEANERS[name](raw(spark, source_dir, name), as_of)


def sales_rows(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The sales rows; the raw tables size the broadcasts and are sampled for hot keys."""
    return sales_join(
        cleaned(spark, source_dir, "order_items", as_of),
        cleaned(spark, source_dir, "customer_orders", as_of),
        cleaned(spark, source_dir, "products", as_of),
        cleaned(spark, source_dir, "customers", as_of),
        bounds={
            "products": raw(spark, source_dir, "products"),
            "customers": raw(spark, source_dir, "customers"),
            "order_items": raw(spark, source_dir, "order_items"),
            "orders": raw(spark, source_dir, "customer_orders"),
        },
    )


def publish(spark: SparkSession, source_dir: str, name: str, df: DataFrame, *order) -> DataFrame:
    """Write a mart as Parquet, replacing the earlier one, and read it back."""
    back = overwrite_parquet(df, f"{run_root(spark, source_dir, AS_OF)}/{name}")
    return back.orderBy(*order) if order else back


# --- cleaning -----------------------------------------------------------------

def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaned(spark, source_dir, "customers")


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaned(spark, source_dir, "products")


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaned(spark, source_dir, "customer_orders")


def clean_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaned(spark, source_dir, "order_items")


def clean_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaned(spark, source_dir, "payments")


# --- sales rows, fact and marts -------------------------------------------------

def sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_rows(spark, source_dir)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact partitioned by country, replacing any earlier fact, and
    return it as read back, columns in fact order."""
    path = f"{run_root(spark, source_dir, AS_OF)}/fact_sales"
    back = overwrite_partitioned(fact_rows(sales_rows(spark, source_dir)), path, "country")
    return back.select(*FACT_COLUMNS)


def sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.sales_summary(sales_rows(spark, source_dir))


def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(spark, source_dir, "daily_sales", marts.daily_sales(sales_rows(spark, source_dir)),
                   "year", "month", "day")


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(spark, source_dir, "monthly_sales", marts.monthly_sales(sales_rows(spark, source_dir)),
                   "year", "month")


def yearly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(spark, source_dir, "yearly_sales", marts.yearly_sales(sales_rows(spark, source_dir)), "year")


def customer_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(spark, source_dir, "customer_sales", marts.customer_sales(sales_rows(spark, source_dir)),
                   F.desc("total_spending"), "customer_id")


def product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(spark, source_dir, "product_sales", marts.product_sales(sales_rows(spark, source_dir)),
                   F.desc("total_sales"), "product_id")


def sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(spark, source_dir, "sales_by_country", marts.sales_by_country(sales_rows(spark, source_dir)),
                   F.desc("total_sales"), "country")


def sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish(spark, source_dir, "sales_by_category", marts.sales_by_category(sales_rows(spark, source_dir)),
                   F.desc("total_sales"), "category")


def top20_country_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.top_rows(marts.sales_by_country(sales_rows(spark, source_dir)), "total_sales", 20, "country")


def top20_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.top_rows(marts.sales_by_category(sales_rows(spark, source_dir)), "total_sales", 20, "category")


# --- source checks ----------------------------------------------------------------

def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.labelled_counts({REPORT_NAMES[n]: raw(spark, source_dir, n) for n in RAW_TABLES})


def orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_orders(raw(spark, source_dir, "customer_orders"), raw(spark, source_dir, "customers"))


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.cleaning_audit(
        {REPORT_NAMES[n]: raw(spark, source_dir, n) for n in RAW_TABLES},
        {REPORT_NAMES[n]: cleaned(spark, source_dir, n) for n in RAW_TABLES},
        sales_rows(spark, source_dir),
    )


# --- the published warehouse ----------------------------------------------------------

def warehouse_of(spark: SparkSession, source_dir: str) -> Warehouse:
    """Where runs over this input publish, and the catalog database they use."""
    root = f"{run_root(spark, source_dir, AS_OF)}/warehouse"
    suffix = hashlib.sha1(root.encode()).hexdigest()[:8]
    return Warehouse(root, f"{database_name(spark)}_{suffix}")


def published(spark: SparkSession, source_dir: str) -> Warehouse:
    use_utc(spark)
    return ensure_published(spark, source_dir, warehouse_of(spark, source_dir), AS_OF)


def full_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return full_refresh(spark, source_dir, warehouse_of(spark, source_dir), AS_OF)


def warehouse_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = published(spark, source_dir)
    names = ("fact_sales", "daily_sales", "customer_sales", "product_sales")
    return quality.labelled_counts({n: wh.table(spark, n) for n in names}, label="tbl", count="cnt")


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return published(spark, source_dir).table(spark, "fact_sales")


def null_key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_key_checks(_fact(spark, source_dir))


def non_positive_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.non_positive_checks(_fact(spark, source_dir))


def line_total_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.line_total_check(_fact(spark, source_dir))


def future_date_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.future_date_check(_fact(spark, source_dir), AS_OF)


def _reconcile(spark: SparkSession, source_dir: str, mart: str, column: str, label: str) -> DataFrame:
    wh = published(spark, source_dir)
    return quality.reconcile(wh.table(spark, "fact_sales"), wh.table(spark, mart), column, label)


def reconcile_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reconcile(spark, source_dir, "daily_sales", "total_sales", "daily_sales_total")


def reconcile_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reconcile(spark, source_dir, "customer_sales", "total_spending", "customer_sales_total")


def reconcile_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reconcile(spark, source_dir, "product_sales", "total_sales", "product_sales_total")


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_keys(_fact(spark, source_dir))


def reconcile_all_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = published(spark, source_dir)
    return quality.reconcile_all_marts(
        wh.table(spark, "fact_sales"), {m: wh.table(spark, m) for m in PUBLISHED if m != "fact_sales"}
    )


def validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = published(spark, source_dir)
    return spark.read.parquet(f"{wh.root}/validation_report")


def register_external_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = published(spark, source_dir)
    register_warehouse(spark, wh)
    return catalog.table_columns(spark, wh.database, list(PUBLISHED))


def recover_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = published(spark, source_dir)
    catalog.recover_partitions(spark, wh.database, "fact_sales")
    return catalog.partition_row_counts(spark, wh.database, "fact_sales", "country")


def catalog_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = published(spark, source_dir)
    return catalog.table_row_counts(spark, wh.database)


def publish_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = published(spark, source_dir)
    register_warehouse(spark, wh)
    return catalog.table_row_counts(spark, wh.database, list(PUBLISHED))


# --- analytics -------------------------------------------------------------------------

def orders_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.orders_by_status(sales_rows(spark, source_dir))


def payment_method_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.payment_method_summary(cleaned(spark, source_dir, "payments"))


def order_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.order_payment_reconciliation(sales_rows(spark, source_dir), cleaned(spark, source_dir, "payments"))


def shipping_country_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.shipping_country_mismatch(
        cleaned(spark, source_dir, "customer_orders"),
        cleaned(spark, source_dir, "customers"),
        bound=raw(spark, source_dir, "customers"),
    )


def sales_cube_country_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_cube_country_category(sales_rows(spark, source_dir))


def daily_sales_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.daily_sales_calendar(sales_rows(spark, source_dir))


def monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_growth(sales_rows(spark, source_dir))


def category_share_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.category_share_by_country(sales_rows(spark, source_dir))


def category_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.category_monthly_trend(sales_rows(spark, source_dir))


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_rfm(sales_rows(spark, source_dir), AS_OF)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.cohort_retention(sales_rows(spark, source_dir))


def new_vs_returning_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.new_vs_returning_daily(sales_rows(spark, source_dir))


def inactive_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.inactive_customers(cleaned(spark, source_dir, "customers"), sales_rows(spark, source_dir), AS_OF)


def top_customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_customers_by_country(marts.customer_exact(sales_rows(spark, source_dir)))


def top_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_products_by_category(marts.product_exact(sales_rows(spark, source_dir)))


def stock_value_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.stock_value_by_category(cleaned(spark, source_dir, "products"))


def unsold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.unsold_products(cleaned(spark, source_dir, "products"), sales_rows(spark, source_dir))


def product_co_purchase_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_co_purchase_pairs(sales_rows(spark, source_dir))


def co_purchase_components(spark: SparkSession, source_dir: str) -> DataFrame:
    pairs = analytics.product_co_purchase_pairs(sales_rows(spark, source_dir))
    return graph.component_table(pairs, "product_a", "product_b", "product_id")


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.basket_size_distribution(sales_rows(spark, source_dir))


def payment_failure_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.payment_failure_rate(cleaned(spark, source_dir, "payments"))


def sales_by_shipping_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_by_shipping_country(sales_rows(spark, source_dir))


def repeat_purchase_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.repeat_purchase_interval(sales_rows(spark, source_dir))


def refund_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    refund_lines = spark.read.schema(REFUND_LINES_SCHEMA).parquet(f"{source_dir}/refund_lines.parquet")
    return merchandise.refund_rate_by_category(sales_rows(spark, source_dir), cleaned(spark, source_dir, "payments"), refund_lines)


def stock_cover_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return merchandise.stock_cover_days(cleaned(spark, source_dir, "products"), sales_rows(spark, source_dir), AS_OF)


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the five raw tables."""
    parts = [extract_audit.column_profile(raw(spark, source_dir, n), REPORT_NAMES[n]) for n in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


def rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the raw rows that cleaning drops as a table, replacing the earlier one."""
    parts = [
        extract_audit.rejected_rows(raw(spark, source_dir, n), cleaners.RULES[n], AS_OF, REPORT_NAMES[n]) for n in RAW_TABLES
    ]
    return publish(spark, source_dir, "rejected_rows", reduce(DataFrame.unionByName, parts))


def late_order_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.late_order_arrivals(cleaned(spark, source_dir, "customer_orders"))


def approx_daily_distinct_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_daily_distinct_buyers(sales_rows(spark, source_dir))


def approx_order_value_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_order_value_percentiles(sales_rows(spark, source_dir))


# --- sources and sinks ---------------------------------------------------------------------

def jdbc_url(spark: SparkSession) -> str:
    url = spark.conf.get(JDBC_URL_CONF, None)
    if not url and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{JDBC_URL_CONF} must name the source database on a cluster")
    return url or DEFAULT_JDBC_URL


def parquet_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    path = output_dir(spark, "clean-customers")
    return overwrite_parquet(cleaned(spark, source_dir, "customers"), path)


def parquet_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    path = output_dir(spark, "clean-customers-by-country")
    return overwrite_partitioned(cleaned(spark, source_dir, "customers"), path, "country")


def source_counts(spark: SparkSession, source_dir: str) -> dict[str, int]:
    """Row counts of the given tables, as sizes for the generators (one payment per order)."""
    n = {REPORT_NAMES[t]: raw(spark, source_dir, t).count() for t in RAW_TABLES}
    n["payments"] = n["orders"]
    return n


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to ten products for each buying customer, none of them bought before."""
    return recommendations.recommend_products(sales_rows(spark, source_dir))


def repurchase_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of customers still waiting to buy again after each number of days."""
    return survival.repurchase_curve(sales_rows(spark, source_dir), AS_OF)


def purchase_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sequences of categories that at least a tenth of the buying customers follow."""
    return sequences.purchase_sequences(sales_rows(spark, source_dir))


def period_distinct_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers of every period of whole months, from summaries stored once per sales day."""
    path = output_dir(spark, "buyers-by-day")
    buyer_sketches.store_day_summaries(sales_rows(spark, source_dir), path)
    return buyer_sketches.buyers_by_month_pair(spark, path)


def extract_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The raw tables and the refund lines, by name."""
    refund_lines = spark.read.schema(REFUND_LINES_SCHEMA).parquet(f"{source_dir}/refund_lines.parquet")
    return {name: raw(spark, source_dir, name) for name in RAW_TABLES} | {"refund_lines": refund_lines}


def reference_discovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the extract that refer to a key of another table, and how completely."""
    return references.find_references(extract_tables(spark, source_dir))


def match_stray_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments without a valid order reference, with the order each was meant for where that is clear."""
    payments, orders = raw(spark, source_dir, "payments"), raw(spark, source_dir, "customer_orders")
    return stray_payments.match_stray_payments(payments, orders, sales_rows(spark, source_dir))


def category_sales_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unusual sales days and lasting changes of the sales level per category."""
    return sales_changes.category_sales_changes(sales_rows(spark, source_dir))
