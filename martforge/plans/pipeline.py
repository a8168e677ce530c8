"""The full refresh: raw tables in, clean layer, fact, marts, catalog and
validation report out.

Stages, each one Spark job over the previous stage's written output:

1. Clean each raw table and write it (``<root>/clean/<table>``); raw and clean
   row counts are observed during that single write instead of by extra scans.
2. Join the written clean tables into sales rows once, staged as Parquet in
   the session's checkpoint folder so the fact and marts do not recompute the
   join and lineage is cut (an executor lost later costs one stage, not the run).
3. Write the fact partitioned by country and the seven marts.
4. Write the validation report and the cleaning audit (raw and clean counts
   observed during stage 1, and the sales row count).
5. Register the eight tables in the catalog and recover the fact's partitions.

Every run writes to a folder of its own below the warehouse root. The catalog
is switched to it only after every write succeeded, so a run that fails leaves
the tables of the run before as they were. The database records which run its
tables belong to and which one they are being switched to: a switch that fails is taken
back, and one cut off by the end of the process is completed before the next
reader gets a table. Folders of earlier runs stay: their readers may still be
busy, and whoever owns the warehouse decides when to remove them.
"""

from __future__ import annotations

import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martforge.model import CLEAN_NAMES, MART_NAMES, RAW_TABLES, REPORT_NAMES
from martforge.operators import marts as M
from martforge.operators.cleaners import CLEANERS
from martforge.operators.joins import DEFAULT_LIMITS, JoinLimits
from martforge.operators.quality import labelled_counts, validation_report
from martforge.operators.sales import FACT_COLUMNS, SALES_CTES, fact_rows, sales_join
from martforge.session import (
    remove_own_folder,
    staging_dir,
    use_utc,
)
from martforge.sources import catalog
from martforge.sources.parquet import overwrite_parquet, overwrite_partitioned
from martforge.sources.raw import read_all_raw

PUBLISHED = ("fact_sales",) + MART_NAMES
CLEAN_OF = dict(zip(RAW_TABLES, CLEAN_NAMES))
# Held while tables are switched to a new run, and while one is looked up.
_CATALOG = threading.RLock()


def run_concurrently(jobs: list) -> None:
    """Run independent Spark jobs from several driver threads, so small jobs
    share the cluster instead of queueing behind each other; the first error
    is raised after all have finished."""
    with ThreadPoolExecutor(max_workers=max(1, min(len(jobs), 8))) as pool:
        for f in [pool.submit(job) for job in jobs]:
            f.result()


@dataclass(frozen=True)
class Warehouse:
    """Where a run publishes: a folder root and a catalog database."""

    root: str
    database: str

    def path(self, name: str) -> str:
        if name in CLEAN_NAMES:
            return f"{self.root}/clean/{name}"
        return f"{self.root}/{name}"

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        with _CATALOG:
            finish_switch(spark, self.database)
            return spark.table(f"{self.database}.{name}")

    def new_run(self) -> Warehouse:
        """The same database over a fresh folder."""
        return Warehouse(f"{self.root}/{uuid.uuid4().hex[:12]}", self.database)


def build_marts(sales: DataFrame, daily_x: DataFrame | None = None) -> dict[str, DataFrame]:
    """The seven marts over the sales rows, money exact until published.

    ``daily_x`` may hold the exact day-level sums already materialised; the
    daily, monthly and yearly marts are all derived from it.
    """
    daily_x = daily_x if daily_x is not None else M.daily_exact(M.order_grain(sales))
    monthly_x = M.monthly_exact(daily_x)
    return {
        "daily_sales": M.daily_from_exact(daily_x),
        "monthly_sales": M.monthly_from_exact(monthly_x),
        "yearly_sales": M.yearly_from_exact(M.yearly_exact(monthly_x)),
        "customer_sales": M.customer_sales(sales),
        "product_sales": M.product_sales(sales),
        "sales_by_country": M.sales_by_country(sales),
        "sales_by_category": M.sales_by_category(sales),
    }


def register_warehouse(spark: SparkSession, wh: Warehouse) -> None:
    """Switch the database to the fact and marts in the folder of ``wh``.

    If that fails, its tables are those of the run before again, or absent if
    there was none.
    """
    with _CATALOG:
        catalog.create_database(spark, wh.database)
        finish_switch(spark, wh.database)
        before = catalog.database_properties(spark, wh.database).get("run")
        catalog.set_database_properties(spark, wh.database, switching=wh.root)
        try:
            _point_tables(spark, wh)
        except BaseException:
            if before:
                _point_tables(spark, Warehouse(before, wh.database))
            else:
                catalog.drop_tables(spark, wh.database, PUBLISHED)
            catalog.set_database_properties(spark, wh.database, switching="")
            raise
        catalog.set_database_properties(spark, wh.database, run=wh.root, switching="")


def finish_switch(spark: SparkSession, database: str) -> None:
    """Complete a switch of tables that was cut off; the run's files were complete before it began."""
    with _CATALOG:
        root = catalog.database_properties(spark, database).get("switching")
        if root:
            _point_tables(spark, Warehouse(root, database))
            catalog.set_database_properties(spark, database, run=root, switching="")


def _point_tables(spark: SparkSession, wh: Warehouse) -> None:
    """Register the fact and marts over their files and recover partitions."""
    schemas = {name: spark.read.parquet(wh.path(name)).schema for name in PUBLISHED}
    for name, schema in schemas.items():
        catalog.register_table(spark, wh.database, name, wh.path(name), schema, "country" if name == "fact_sales" else None)
    catalog.recover_partitions(spark, wh.database, "fact_sales")


def full_refresh(
    spark: SparkSession,
    raw_dir: str,
    wh: Warehouse,
    as_of: str | datetime,
    limits: JoinLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run the whole batch job; returns (dataset, row_count) as read back."""
    return run_counts(spark, publish(spark, raw_dir, wh, as_of, limits))


def run_counts(spark: SparkSession, run: Warehouse) -> DataFrame:
    """Rows of each table in the run's folder."""
    return labelled_counts(
        {name: spark.read.parquet(run.path(name)) for name in (*CLEAN_NAMES, *PUBLISHED)}, label="dataset", count="row_count"
    )


def publish(
    spark: SparkSession,
    source: str | dict[str, DataFrame],
    wh: Warehouse,
    as_of: str | datetime,
    limits: JoinLimits = DEFAULT_LIMITS,
) -> Warehouse:
    """Run the whole batch job below the root of ``wh``, switch its database to
    the new tables, and return where this run's files are. ``source`` is the
    folder of the raw Parquet tables, or the raw tables by name."""
    use_utc(spark)
    wh = wh.new_run()
    raw = read_all_raw(spark, source) if isinstance(source, str) else source
    observed: dict[str, tuple[Observation, Observation]] = {}
    writes = []
    for name, df in raw.items():
        seen_raw, seen_clean = Observation(f"raw_{name}"), Observation(f"clean_{name}")
        counted = df.observe(seen_raw, F.count(F.lit(1)).alias("rows"))
        cleaned = CLEANERS[name](counted, as_of).observe(seen_clean, F.count(F.lit(1)).alias("rows"))
        writes.append(lambda d=cleaned, n=name: d.write.mode("overwrite").parquet(wh.path(CLEAN_OF[n])))
        observed[name] = (seen_raw, seen_clean)
    run_concurrently(writes)
    clean = {name: spark.read.parquet(wh.path(CLEAN_OF[name])) for name in RAW_TABLES}
    # Raw and clean counts were observed while the clean tables were written.
    audit_rows = [
        (REPORT_NAMES[name], seen_raw.get["rows"], seen_clean.get["rows"], seen_raw.get["rows"] - seen_clean.get["rows"])
        for name, (seen_raw, seen_clean) in observed.items()
    ]

    staged = staging_dir(spark, "sales")
    try:
        sales_join(
            clean["order_items"], clean["customer_orders"], clean["products"], clean["customers"], limits
        ).select(*FACT_COLUMNS, "product_name", "first_name", "last_name").write.parquet(staged)
        sales = spark.read.parquet(staged)
        # One pass over the sales rows for the three calendar marts: the
        # day-level sums are small (one row per day) and checkpointed once.
        marts = build_marts(sales, M.daily_exact(M.order_grain(sales)).checkpoint())
        run_concurrently(
            [lambda: overwrite_partitioned(fact_rows(sales), wh.path("fact_sales"), "country")]
            + [lambda n=name, m=mart: m.write.mode("overwrite").parquet(wh.path(n)) for name, mart in marts.items()]
        )
    finally:
        remove_own_folder(spark, staged)

    tables = {name: spark.read.parquet(wh.path(name)) for name in PUBLISHED}
    report = validation_report(
        {REPORT_NAMES[n]: raw[n] for n in RAW_TABLES},
        raw["customer_orders"],
        raw["customers"],
        tables["fact_sales"],
        tables,
        as_of,
    )
    overwrite_parquet(report, f"{wh.root}/validation_report")
    audit = spark.createDataFrame(
        audit_rows, "table_name string, raw_rows bigint, clean_rows bigint, dropped_rows bigint"
    ).unionByName(
        tables["fact_sales"].agg(F.count(F.lit(1)).alias("clean_rows")).select(
            F.lit("sales").alias("table_name"), F.lit(None).cast("long").alias("raw_rows"), "clean_rows",
            F.lit(None).cast("long").alias("dropped_rows"),
        )
    )
    overwrite_parquet(audit, f"{wh.root}/cleaning_audit")
    register_warehouse(spark, wh)
    return wh


_PUBLISHED_HERE: dict[tuple[str, str], Warehouse] = {}
_PUBLISHING = threading.Lock()


def ensure_published(
    spark: SparkSession,
    raw_dir: str,
    wh: Warehouse,
    as_of: str | datetime,
    limits: JoinLimits = DEFAULT_LIMITS,
) -> Warehouse:
    """Publish a root once per Spark application and return that run. Output
    left by an earlier application is never trusted."""
    key = (spark.sparkContext.applicationId, wh.root)
    with _PUBLISHING:
        if key not in _PUBLISHED_HERE:
            _PUBLISHED_HERE[key] = publish(spark, raw_dir, wh, as_of, limits)
    return _PUBLISHED_HERE[key]


# DuckDB statements of what a correct run publishes, over the raw views.
FACT_SALES_SQL = SALES_CTES + """
SELECT order_id, customer_id, product_id, order_date, quantity, CAST(unit_price AS DOUBLE) AS unit_price,
       CAST(total_amount AS DOUBLE) AS total_amount, category, status, nullif(country, '') AS country
FROM sales
"""

PUBLISHED_ROW_COUNTS_SQL = SALES_CTES + """
SELECT 'fact_sales' AS table_name, count(*) AS row_count FROM sales
UNION ALL SELECT 'daily_sales', count(DISTINCT CAST(order_date AS DATE)) FROM sales
UNION ALL SELECT 'monthly_sales', count(DISTINCT date_trunc('month', order_date)) FROM sales
UNION ALL SELECT 'yearly_sales', count(DISTINCT year(order_date)) FROM sales
UNION ALL SELECT 'customer_sales', count(DISTINCT customer_id) FROM sales
UNION ALL SELECT 'product_sales', count(DISTINCT product_id) FROM sales
UNION ALL SELECT 'sales_by_country', count(DISTINCT country) FROM sales
UNION ALL SELECT 'sales_by_category', count(DISTINCT category) FROM sales
"""

FULL_REFRESH_COUNTS_SQL = SALES_CTES + """
SELECT 'clean_customers' AS dataset, count(*) AS row_count FROM clean_customers
UNION ALL SELECT 'clean_products', count(*) FROM clean_products
UNION ALL SELECT 'clean_orders', count(*) FROM clean_orders
UNION ALL SELECT 'clean_order_items', count(*) FROM clean_order_items
UNION ALL SELECT 'clean_payments', count(*) FROM clean_payments
UNION ALL SELECT 'fact_sales', count(*) FROM sales
UNION ALL SELECT 'daily_sales', count(DISTINCT CAST(order_date AS DATE)) FROM sales
UNION ALL SELECT 'monthly_sales', count(DISTINCT date_trunc('month', order_date)) FROM sales
UNION ALL SELECT 'yearly_sales', count(DISTINCT year(order_date)) FROM sales
UNION ALL SELECT 'customer_sales', count(DISTINCT customer_id) FROM sales
UNION ALL SELECT 'product_sales', count(DISTINCT product_id) FROM sales
UNION ALL SELECT 'sales_by_country', count(DISTINCT country) FROM sales
UNION ALL SELECT 'sales_by_category', count(DISTINCT category) FROM sales
"""

RECOVERED_PARTITIONS_SQL = SALES_CTES + """
SELECT nullif(country, '') AS country, count(*) AS row_count FROM sales GROUP BY 1
"""

# The registered tables' columns as the catalog describes them: the fact and
# marts in their published order, the fact's partition column last.
REGISTERED_COLUMNS_SQL = """
SELECT table_name, column_name, CAST(position AS INTEGER) AS position, data_type, is_partition FROM (VALUES
  ('fact_sales', 'order_id', 1, 'bigint', false),
  ('fact_sales', 'customer_id', 2, 'bigint', false),
  ('fact_sales', 'product_id', 3, 'bigint', false),
  ('fact_sales', 'order_date', 4, 'timestamp', false),
  ('fact_sales', 'quantity', 5, 'int', false),
  ('fact_sales', 'unit_price', 6, 'double', false),
  ('fact_sales', 'total_amount', 7, 'double', false),
  ('fact_sales', 'category', 8, 'string', false),
  ('fact_sales', 'status', 9, 'string', false),
  ('fact_sales', 'country', 10, 'string', true),
  ('daily_sales', 'year', 1, 'int', false),
  ('daily_sales', 'month', 2, 'int', false),
  ('daily_sales', 'day', 3, 'int', false),
  ('daily_sales', 'total_orders', 4, 'bigint', false),
  ('daily_sales', 'total_quantity', 5, 'bigint', false),
  ('daily_sales', 'total_sales', 6, 'double', false),
  ('daily_sales', 'average_order_value', 7, 'double', false),
  ('monthly_sales', 'year', 1, 'int', false),
  ('monthly_sales', 'month', 2, 'int', false),
  ('monthly_sales', 'total_orders', 3, 'bigint', false),
  ('monthly_sales', 'total_quantity', 4, 'bigint', false),
  ('monthly_sales', 'total_sales', 5, 'double', false),
  ('yearly_sales', 'year', 1, 'int', false),
  ('yearly_sales', 'total_orders', 2, 'bigint', false),
  ('yearly_sales', 'total_quantity', 3, 'bigint', false),
  ('yearly_sales', 'total_sales', 4, 'double', false),
  ('customer_sales', 'customer_id', 1, 'bigint', false),
  ('customer_sales', 'customer_name', 2, 'string', false),
  ('customer_sales', 'country', 3, 'string', false),
  ('customer_sales', 'total_orders', 4, 'bigint', false),
  ('customer_sales', 'total_quantity', 5, 'bigint', false),
  ('customer_sales', 'total_spending', 6, 'double', false),
  ('product_sales', 'product_id', 1, 'bigint', false),
  ('product_sales', 'product_name', 2, 'string', false),
  ('product_sales', 'category', 3, 'string', false),
  ('product_sales', 'total_quantity', 4, 'bigint', false),
  ('product_sales', 'total_sales', 5, 'double', false),
  ('sales_by_country', 'country', 1, 'string', false),
  ('sales_by_country', 'total_sales', 2, 'double', false),
  ('sales_by_country', 'total_quantity', 3, 'bigint', false),
  ('sales_by_category', 'category', 1, 'string', false),
  ('sales_by_category', 'total_sales', 2, 'double', false),
  ('sales_by_category', 'total_quantity', 3, 'bigint', false)
) AS c(table_name, column_name, position, data_type, is_partition)
"""
