"""The warehouse checks report true counts on a deliberately corrupted fact
and marts (the corruption is made up for the test)."""

import datetime

from pyspark.sql import functions as F

from martforge.operators import quality
from martforge.plans import queries as Q


def corrupt(spark, data_root):
    fact = Q.fact_sales(spark, f"{data_root}/sf0.001")
    bad = spark.createDataFrame(
        [(None, None, None, None, 0, -1.0, 5.0, "x", "y", "z"),
         (1, 2, 3, datetime.datetime(2999, 1, 1), 2, 1.5, 9.99, "x", "y", "z")],
        fact.schema,
    )
    return fact, fact.unionByName(bad)


def test_checks_pass_on_the_built_fact_and_fire_on_a_corrupted_one(spark, data_root):
    fact, bad = corrupt(spark, data_root)
    assert tuple(quality.null_key_checks(fact).first()) == (0, 0, 0, 0)
    assert tuple(quality.null_key_checks(bad).first()) == (1, 1, 1, 1)
    assert tuple(quality.non_positive_checks(bad).first()) == (1, 1, 0)
    assert quality.line_total_check(bad).first()[0] == 2
    assert quality.future_date_check(bad, "2026-01-01 00:00:00").first()[0] == 1
    assert quality.duplicate_pairs(bad).where(F.col("order_id").isNull()).count() == 0


def test_reconciliation_fires_when_a_mart_is_off(spark, data_root):
    src = f"{data_root}/sf0.001"
    fact = Q.fact_sales(spark, src)
    daily = Q.daily_sales(spark, src)
    good = quality.reconcile(fact, daily, "total_sales", "daily_sales_total").first()
    assert good[0] == good[1]
    off = daily.withColumn("total_sales", F.col("total_sales") + F.when(F.col("day") == 1, 0.01).otherwise(0.0))
    bad = quality.reconcile(fact, off, "total_sales", "daily_sales_total").first()
    assert bad[0] != bad[1]
    marts = {"daily_sales": off, "monthly_sales": Q.monthly_sales(spark, src)}
    flags = {r.mart: r.passed for r in quality.reconcile_all_marts(fact, marts).collect()}
    assert flags == {"daily_sales": False, "monthly_sales": True}


def test_validation_report_expectations(spark, data_root):
    report = {(r.layer, r.check): r for r in Q.validation_report(spark, f"{data_root}/sf0.001").collect()}
    assert report[("warehouse", "null_order_id")].passed is True
    assert report[("warehouse", "reconcile_daily")].passed is True
    assert report[("warehouse", "row_count.fact_sales")].expected is None
    assert report[("source", "orphan_orders")].expected == 0.0
    assert report[("warehouse", "duplicate_keys")].passed is None
