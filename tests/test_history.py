"""Histories of extracts and the values that held at some time (rows made up for the tests)."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge.operators import history as H

KIND = "customer_id long, country string, city string"


def versions(df):
    return sorted(((r.customer_id, r.country, str(r.valid_from)[:10], str(r.valid_to)[:10]) for r in df.collect()), key=lambda r: (r[0], r[2]))


def test_versions_hold_their_periods(spark, tmp_path):
    path = str(tmp_path / "customers")
    take = lambda rows, date: versions(H.take_in_extract(spark, path, spark.createDataFrame(rows, KIND), "customer_id", date))
    assert H.read_history(spark, path) is None
    assert take([(1, "UAE", None), (2, None, "x")], "2024-01-01") == [(1, "UAE", "2024-01-01", "None"), (2, None, "2024-01-01", "None")]
    second = [(1, "Oman", None), (2, None, "x"), (3, "UAE", "y")]
    after = [(1, "UAE", "2024-01-01", "2025-01-01"), (1, "Oman", "2025-01-01", "None"), (2, None, "2024-01-01", "None"), (3, "UAE", "2025-01-01", "None")]
    assert take(second, "2025-01-01") == after
    folders = H.folder_names(spark, path)
    assert take(second, "2025-01-01") == after and take(second, "2025-02-01") == after and H.folder_names(spark, path) == folders
    # The same date again with a correction, then a return to the first country; entry 3 is gone from the extract but stays.
    assert take([(1, "Iraq", None)], "2025-01-01")[1] == (1, "Iraq", "2025-01-01", "None")
    assert take([(1, "UAE", None)], "2025-07-01") == [
        (1, "UAE", "2024-01-01", "2025-01-01"), (1, "Iraq", "2025-01-01", "2025-07-01"), (1, "UAE", "2025-07-01", "None"), *after[2:]]
    with pytest.raises(ValueError):
        take(second, "2024-06-01")


def test_a_stopped_extract_leaves_the_history(spark, tmp_path):
    path = str(tmp_path / "customers")
    H.take_in_extract(spark, path, spark.createDataFrame([(1, "UAE", None)], KIND), "customer_id", "2024-01-01")
    (tmp_path / "customers" / "00000001-stopped").mkdir()  # a folder without the mark of a complete write
    assert versions(H.read_history(spark, path)) == [(1, "UAE", "2024-01-01", "None")]
    H.take_in_extract(spark, path, spark.createDataFrame([(1, "Oman", None)], KIND), "customer_id", "2025-01-01")
    assert len(versions(H.read_history(spark, path))) == 2


def test_a_customer_who_moved_counts_in_the_old_country_before(spark, tmp_path):
    kind = "customer_id long, country string"
    customers = str(tmp_path / "customers")
    for country, date in (("UAE", "2024-01-01"), ("Oman", "2025-01-01")):
        people = H.take_in_extract(spark, customers, spark.createDataFrame([(1, country), (2, "Iraq")], kind), "customer_id", date)
    goods = H.take_in_extract(spark, str(tmp_path / "products"), spark.createDataFrame([(7, "Home")], "product_id long, category string"), "product_id", "2024-01-01")
    days = ["2023-06-01 00:00:00", "2024-12-31 23:59:59", "2025-01-01 00:00:00", "2025-01-09 00:00:00"]
    rows = [(1, 7, datetime.fromisoformat(day), 2, "3.50") for day in days] + [(2, 7, datetime(2025, 1, 1), 1, "1.00")]
    sales = spark.createDataFrame(rows, "customer_id long, product_id long, order_date timestamp, quantity int, total_amount string")
    sales = sales.withColumn("total_amount", F.col("total_amount").cast("decimal(21,2)")).withColumn("country", F.lit("elsewhere"))
    got = sorted(tuple(r) for r in H.sales_at_order_time(sales, people, goods).collect())
    assert got == [
        (2023, 6, "UAE", "Home", 2, Decimal("3.50")), (2024, 12, "UAE", "Home", 2, Decimal("3.50")),
        (2025, 1, "Iraq", "Home", 1, Decimal("1.00")), (2025, 1, "Oman", "Home", 4, Decimal("7.00"))]
