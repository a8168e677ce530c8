"""A warehouse that takes in newer extracts of orders without a full refresh.

Every load adds files and changes none. What a load holds:

* the orders that are new or differ from what is stored, and their sales rows;
* the marts after the load. Their exact sums are those of the load before, less
  the stored rows of the changed orders, plus the new rows. Days, customers and products
  without a changed order are copied, not computed again.

An order's newest load counts; a load with an order in it replaces all earlier
rows of that order. Which loads count at all is stated in one place, the view
``loads``, and the fact and marts are views that look there. Replacing that view
is a single step in the catalog, so a reader sees all tables before a load or all
after it. A load stopped anywhere else stays invisible, and taking in the same
extract again completes it.

Customers and products are looked up when an order arrives. A change of theirs
reaches orders already stored with the next full refresh.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import marts as M
from martforge.operators.cleaners import clean_orders
from martforge.operators.joins import DEFAULT_LIMITS, JoinLimits
from martforge.operators.sales import FACT_COLUMNS, sales_join
from martforge.plans.pipeline import run_concurrently
from martforge.session import use_utc
from martforge.sources import catalog

MEASURES = ("total_orders", "total_quantity", "sales", "spending")
# Exact sums kept beside the marts, each from the sales rows.
SUMS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "daily_sums": lambda sales: M.daily_exact(M.order_grain(sales)),
    "customer_sums": M.customer_exact,
    "product_sums": M.product_exact,
    "country_sums": lambda sales: M.by_dimension_exact(sales, "country"),
    "category_sums": lambda sales: M.by_dimension_exact(sales, "category"),
}
# Each mart from the sums it needs.
MARTS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "daily_sales": ("daily_sums", M.daily_from_exact),
    "monthly_sales": ("daily_sums", lambda days: M.monthly_from_exact(M.monthly_exact(days))),
    "yearly_sales": ("daily_sums", lambda days: M.yearly_from_exact(M.yearly_exact(M.monthly_exact(days)))),
    "customer_sales": ("customer_sums", M.customer_from_exact),
    "product_sales": ("product_sums", M.product_from_exact),
    "sales_by_country": ("country_sums", lambda sums: M.by_dimension_from_exact(sums, "country")),
    "sales_by_category": ("category_sums", lambda sums: M.by_dimension_from_exact(sums, "category")),
}


def changed_sums(before: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """Sums per group after some rows came and others went; groups without rows are absent.

    A clean sales row has at least one unit, so a group without units has no rows.
    """
    measures = [c for c in before.columns if c in MEASURES]
    keys = [c for c in before.columns if c not in MEASURES]
    gone = removed.select(*keys, *[(-F.col(c)).alias(c) for c in measures])
    rows = reduce(DataFrame.unionByName, [before, added, gone])
    types = {f.name: f.dataType for f in before.schema.fields}
    sums = rows.groupBy(*keys).agg(*[F.sum(c).cast(types[c]).alias(c) for c in measures])
    return sums.where("total_quantity > 0").select(*before.columns)


@dataclass(frozen=True)
class IncrementalWarehouse:
    """Where the loads' files are, and the database of the views over them."""

    root: str
    database: str

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """The fact, a mart, or what is stored for the next load, as of the last complete load."""
        return spark.table(f"{self.database}.{name}")

    def loads(self, spark: SparkSession) -> list[str]:
        """The loads that count, oldest first."""
        if not spark.catalog.tableExists(f"{self.database}.loads"):
            return []
        return [r.load for r in self.table(spark, "loads").orderBy("number").collect()]

    def switch(self, spark: SparkSession, loads: list[str]) -> None:
        """From here on these loads count."""
        values = ", ".join(f"({i}, '{load}')" for i, load in enumerate(loads, 1)) or "(0, '')"
        spark.sql(f"CREATE OR REPLACE VIEW {self.database}.loads AS SELECT * FROM VALUES {values} AS t(number, load) WHERE number > 0")

    def write(self, df: DataFrame, store: str, load: str, by: str | None = None) -> DataFrame:
        """Write a load's part of a store; returns the part read back."""
        path = f"{self.root}/{store}/load={load}"
        if by:
            df.hint("rebalance", by).write.partitionBy(by).parquet(path)
        else:
            df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def create(self, spark: SparkSession, stored: dict[str, DataFrame]) -> None:
        """Register the stores, and the views that show what counts of them."""
        for name, df in stored.items():
            by = ("load", "country") if name == "stored_lines" else ("load",)
            catalog.create_table(spark, self.database, name, f"{self.root}/{name}", df.schema, by)
        for store, view in (("stored_orders", "current_orders"), ("stored_lines", "current_lines")):
            spark.sql(f"""
                CREATE OR REPLACE VIEW {self.database}.{view} AS
                SELECT s.* FROM {self.database}.{store} s JOIN {self.database}.loads l ON s.load = l.load
                WHERE NOT EXISTS (
                    SELECT 1 FROM {self.database}.stored_orders o JOIN {self.database}.loads n ON o.load = n.load
                    WHERE n.number > 1 AND n.number > l.number AND o.order_id = s.order_id)""")
        money = {"unit_price", "total_amount"}
        columns = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" if c in money else c for c in FACT_COLUMNS)
        spark.sql(f"CREATE OR REPLACE VIEW {self.database}.fact_sales AS SELECT {columns} FROM {self.database}.current_lines")
        for name in (*SUMS, *MARTS):
            columns = ", ".join(stored[f"stored_{name}"].columns)
            spark.sql(f"""
                CREATE OR REPLACE VIEW {self.database}.{name} AS SELECT {columns} FROM {self.database}.stored_{name}
                WHERE load = (SELECT max_by(load, number) FROM {self.database}.loads)""")


def take_in_orders(
    spark: SparkSession,
    wh: IncrementalWarehouse,
    extract: DataFrame,
    items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    as_of: str | datetime,
    limits: JoinLimits = DEFAULT_LIMITS,
) -> bool:
    """Bring the fact and the seven marts up to date with a raw extract of orders;
    the first extract publishes them. False if it held nothing new.

    ``items``, ``products`` and ``customers`` are the clean tables. An order whose
    new row fails cleaning keeps its stored row, and no order is deleted.
    """
    use_utc(spark)
    loads = wh.loads(spark)
    load = uuid.uuid4().hex[:12]
    orders = clean_orders(extract, as_of)
    if loads:
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in orders.columns if c != "order_id"]
        same = reduce(lambda x, y: x & y, same, F.col("new.order_id") == F.col("old.order_id"))
        orders = orders.alias("new").join(wh.table(spark, "current_orders").alias("old"), same, "left_anti")
    changed = wh.write(orders, "stored_orders", load)
    if loads and changed.isEmpty():
        return False
    lines = sales_join(items.join(changed.select("order_id"), "order_id", "left_semi"), changed, products, customers, limits)
    # The country is kept as text too: as a folder's name, an empty one would read back as NULL.
    lines = lines.select(*[F.col(c) for c in FACT_COLUMNS], "product_name", "first_name", "last_name", F.col("country").alias("buyer_country"))
    stored = {"stored_orders": changed, "stored_lines": wh.write(lines, "stored_lines", load, "country")}

    def as_sales(rows: DataFrame) -> DataFrame:
        return rows.withColumn("country", F.col("buyer_country"))

    added = as_sales(stored["stored_lines"])
    sums = {name: build(added) for name, build in SUMS.items()}
    if loads:
        removed = as_sales(wh.table(spark, "current_lines").join(changed.select("order_id"), "order_id", "left_semi"))
        sums = {name: changed_sums(wh.table(spark, name), added_sums, SUMS[name](removed)) for name, added_sums in sums.items()}

    def keep(name: str, df: DataFrame) -> None:
        stored[f"stored_{name}"] = wh.write(df, f"stored_{name}", load)

    run_concurrently([lambda n=name, d=df: keep(n, d) for name, df in sums.items()])
    run_concurrently([lambda n=name, b=build, s=source: keep(n, b(stored[f"stored_{s}"])) for name, (source, build) in MARTS.items()])

    if not loads:
        catalog.create_database(spark, wh.database)
        wh.switch(spark, [])
        wh.create(spark, stored)
    for name in stored:
        catalog.recover_partitions(spark, wh.database, name)
    wh.switch(spark, [*loads, load])
    return True
