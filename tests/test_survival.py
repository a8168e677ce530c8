"""The repurchase curve, computed by hand (rows made up for the test)."""

import pytest

from martforge.operators.survival import repurchase_curve


def test_open_waits_count_until_today(spark):
    # Customer 1 waits 2 and 3 days and is still waiting after 5; customer 2 waits 3 days, then 2 so far; customer 3 has waited for 1.
    days = [(1, "01"), (1, "01"), (1, "03"), (1, "06"), (2, "06"), (2, "09"), (3, "10")]
    sales = spark.createDataFrame([(c, f"2025-01-{d} 12:00:00") for c, d in days], "customer_id long, order_date string")
    got = [tuple(r) for r in repurchase_curve(sales.selectExpr("customer_id", "CAST(order_date AS TIMESTAMP) AS order_date"), "2025-01-11 00:00:00").collect()]
    # Lengths: ended 2, 3, 3; open 5, 2, 1. At 2 days 5 waits are at risk and 1 ends; at 3 days 3 are and 2 end.
    assert [r[:3] for r in got] == [(2, 5, 1), (3, 3, 2)]
    assert [r[3] for r in got] == [pytest.approx(4 / 5), pytest.approx(4 / 5 / 3)]


def test_no_sales(spark):
    assert repurchase_curve(spark.createDataFrame([], "customer_id long, order_date timestamp"), "2025-01-11").isEmpty()
