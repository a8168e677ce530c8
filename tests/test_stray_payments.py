"""Stray payments worked out by hand (rows made up for the test)."""

from decimal import Decimal

from martforge.model import RAW_SCHEMAS
from martforge.operators.stray_payments import match_stray_payments


def test_only_mutual_single_candidates_match(spark):
    # Orders 1 to 6 by day of January and value; order 6 has a payment of its own.
    placed = {1: (1, 10), 2: (8, 20), 3: (9, 20), 4: (3, 30), 5: (20, 40), 6: (1, 50)}
    sales = spark.createDataFrame([(o, f"2025-01-{d:02} 12:00:00", Decimal(v) / 2) for o, (d, v) in placed.items() for _ in "ab"],
                                  "order_id long, order_date string, total_amount decimal(21,2)")
    orders = spark.createDataFrame([(o, 1, None, None, None) for o in placed], RAW_SCHEMAS["customer_orders"])
    paid = [
        (1, None, 8, 10),    # exactly seven days after order 1
        (2, 77, 10, 20),     # orders 2 and 3
        (3, None, 15, 20),   # orders 2 (to the second) and 3
        (4, None, 4, 30), (5, None, 5, 30),  # both could be for order 4
        (6, None, 19, 40),   # before order 5
        (7, 6, 1, 50), (8, None, 2, 50),     # order 6 is paid
        (9, None, None, 10), (10, None, 3, None),
        (11, None, 16, 20),  # order 3 alone, which others may have meant
    ]
    payments = spark.createDataFrame(
        [(p, o, "card", "paid", d and f"2025-01-{d:02} 12:00:00.0", None if v is None else Decimal(v)) for p, o, d, v in paid], RAW_SCHEMAS["payments"])
    got = match_stray_payments(payments, orders, sales.withColumn("order_date", sales.order_date.cast("timestamp"))).collect()
    assert {r.payment_id: (r.candidates, r.matched_order_id) for r in got} == {
        1: (1, 1), 2: (2, None), 3: (2, None), 4: (1, None), 5: (1, None), 6: (0, None), 8: (0, None), 9: (0, None), 10: (0, None), 11: (1, None)}
