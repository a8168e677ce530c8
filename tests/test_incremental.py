"""Taking in newer orders: equal to a full refresh over the merged orders, also
after a stop at any write or at any change of the catalog."""

import uuid

import pytest
from pyspark.sql import functions as F

from martforge.operators.cleaners import clean_orders
from martforge.operators.merge import merge_orders, write_orders_table
from martforge.operators.sales import fact_rows, sales_join
from martforge.plans import incremental as I
from martforge.plans import queries as Q
from martforge.plans.pipeline import PUBLISHED, build_marts
from tests.conftest import normalise

CLEAN = ("order_items", "products", "customers")


def published(spark, wh):
    return {name: normalise(wh.table(spark, name).collect()) for name in PUBLISHED}


def warehouse(tmp_path):
    return I.IncrementalWarehouse(str(tmp_path / "warehouse"), f"incremental_{uuid.uuid4().hex[:8]}")


def test_equals_a_full_refresh_and_survives_stops(spark, data_root, tmp_path, monkeypatch):
    src = f"{data_root}/odd"
    clean = [Q.cleaned(spark, src, name).cache() for name in CLEAN]
    raw = Q.raw(spark, src, "customer_orders")
    first = raw.where("order_date < '2025-07-01'")
    # The newer extract moves some stored orders to another day, customer and status.
    newer = raw.where("order_date IS NULL OR order_date >= '2025-06-01'").withColumn(
        "order_date", F.when(F.col("order_id") % 3 == 0, "2025-02-03 10:00:00.0").otherwise(F.col("order_date"))
    ).withColumn("customer_id", F.when(F.col("order_id") % 4 == 0, 1).otherwise(F.col("customer_id")))
    wh = warehouse(tmp_path)
    assert I.take_in_orders(spark, wh, first, *clean, Q.AS_OF)
    before = published(spark, wh)

    def expected(orders):
        sales = sales_join(clean[0], orders, clean[1], clean[2]).cache()
        fact = fact_rows(sales).withColumn("country", F.expr("nullif(country, '')"))
        return {"fact_sales": normalise(fact.collect())} | {name: normalise(mart.collect()) for name, mart in build_marts(sales).items()}

    assert before == expected(clean_orders(first, Q.AS_OF))

    class Stopped(Exception):
        pass

    def stop_at(owner, name, call):
        real, calls = getattr(owner, name), []

        def stopping(*args, **kwargs):
            calls.append(1)
            if len(calls) == call:
                raise Stopped
            return real(*args, **kwargs)

        return lambda m: m.setattr(owner, name, stopping)

    for stop in (stop_at(I.IncrementalWarehouse, "write", 2), stop_at(I.IncrementalWarehouse, "write", 9), stop_at(I.catalog, "recover_partitions", 5), stop_at(I.IncrementalWarehouse, "switch", 1)):
        with monkeypatch.context() as m:
            stop(m)
            with pytest.raises(Stopped):
                I.take_in_orders(spark, wh, newer, *clean, Q.AS_OF)
        assert published(spark, wh) == before
    assert I.take_in_orders(spark, wh, newer, *clean, Q.AS_OF)
    orders = str(tmp_path / "orders")
    write_orders_table(clean_orders(first, Q.AS_OF), orders)
    after = published(spark, wh)
    assert after == expected(merge_orders(spark, orders, newer, Q.AS_OF)) and after != before
    assert not I.take_in_orders(spark, wh, newer, *clean, Q.AS_OF)
    assert published(spark, wh) == after


def test_a_changed_order_leaves_nothing_behind(spark, tmp_path):
    """Made-up orders: one moves to another day and buyer, which empties its old day."""
    items = spark.createDataFrame([(1, 1, 7, 2, 5.0), (2, 1, 8, 1, 1.5), (3, 2, 7, 1, 5.0)], "order_item_id long, order_id long, product_id long, quantity int, unit_price double")
    items = items.withColumn("unit_price", F.col("unit_price").cast("decimal(10,2)"))
    products = spark.createDataFrame([(7, "cup", "Home", 5), (8, "pen", "Office", 5)], "product_id long, product_name string, category string, stock_quantity int").withColumn("price", F.lit(5).cast("decimal(10,2)"))
    customers = spark.createDataFrame([(1, "A", "B", "x", "", "y"), (2, "C", "D", "x", "Oman", "y")], "customer_id long, first_name string, last_name string, email string, country string, city string").withColumn("signup_date", F.lit("2020-01-01").cast("date"))
    kind = "order_id long, customer_id long, order_date string, status string, shipping_country string"
    wh = warehouse(tmp_path)
    clean = (items, products, customers, Q.AS_OF)
    I.take_in_orders(spark, wh, spark.createDataFrame([(1, 1, "2025-01-05 10:00:00.0", "paid", "x"), (2, 2, "2025-01-06 10:00:00.0", "paid", "x")], kind), *clean)
    assert [tuple(r)[:6] for r in wh.table(spark, "daily_sales").orderBy("day").collect()] == [(2025, 1, 5, 1, 3, 11.5), (2025, 1, 6, 1, 1, 5.0)]
    I.take_in_orders(spark, wh, spark.createDataFrame([(1, 2, "2025-01-06 09:00:00.0", "paid", "x")], kind), *clean)
    assert [tuple(r) for r in wh.table(spark, "daily_sales").collect()] == [(2025, 1, 6, 2, 4, 16.5, 8.25)]
    assert [tuple(r) for r in wh.table(spark, "customer_sales").collect()] == [(2, "C D", "Oman", 2, 4, 16.5)]
    assert [tuple(r) for r in wh.table(spark, "sales_by_country").collect()] == [("Oman", 16.5, 4)]
    assert wh.table(spark, "fact_sales").count() == 3
