"""The stream of unpaid orders: late and repeated payments, restarts, any order of arrival (rows made up for the tests)."""

import random
from decimal import Decimal

import pytest

from martforge.model import RAW_SCHEMAS
from martforge.operators.cleaners import clean_orders, clean_payments
from martforge.streaming import unpaid_orders
from martforge.streaming.unpaid_orders import follow_payments, read_unpaid_orders

AS_OF = "2025-01-10 00:00:00"


def _order(i, day, hour=0):
    return (i, 7, f"2025-01-{day:02} {hour:02}:00:00.0", "pending", "UAE")


def _payment(i, order, day, status="paid"):
    return (i, order, "card", status, f"2025-01-{day:02} 00:00:00.0", Decimal("5.00"))


class Shop:
    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        for name in ("customer_orders", "payments"):
            (folder / name).mkdir()

    def arrive(self, orders=(), payments=()):
        for name, rows in (("customer_orders", orders), ("payments", payments)):
            if rows:
                self.spark.createDataFrame(list(rows), RAW_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(str(self.folder / name))

    def unpaid(self, as_of=AS_OF, files=1):
        f = self.folder
        rows = follow_payments(self.spark, str(f / "customer_orders"), str(f / "payments"), str(f / "out"), str(f / "checkpoint"), as_of, files_per_batch=files)
        ids = [r.order_id for r in rows.collect()]
        assert len(ids) == len(set(ids))
        return set(ids)


def test_reports_and_withdraws(spark, tmp_path):
    shop = Shop(spark, tmp_path)
    shop.arrive(payments=[_payment(1, 1, 2), _payment(2, 404, 2), (None, 2, "card", "paid", "2025-01-02 00:00:00.0", None)])
    assert shop.unpaid() == set()
    shop.arrive(orders=[_order(1, 1), _order(2, 1), _order(3, 1), _order(4, 9, hour=1), (None, 7, "2025-01-01 00:00:00.0", "x", "y")])
    # Order 1 was paid exactly at its deadline; order 4 has time until one o'clock on the tenth.
    assert shop.unpaid() == {2, 3}
    assert {r.order_id for r in read_unpaid_orders(spark, str(tmp_path / "out"), "2025-01-10 01:00:00").collect()} == {2, 3, 4}
    # Order 2's timely payment arrives late; order 3 is paid after its deadline; failed payments settle nothing.
    shop.arrive(orders=[_order(2, 1)], payments=[_payment(3, 2, 1, " REFUNDED "), _payment(4, 3, 3), _payment(5, 3, 1, "failed")])
    assert shop.unpaid() == {3}
    # Payment 1 arrives again, naming order 0 instead: the row kept is that one, and order 1 is unpaid after all.
    shop.arrive(payments=[_payment(1, 0, 2)])
    assert shop.unpaid() == {1, 3}
    assert shop.unpaid() == {1, 3}


def test_batch_repeated_after_a_stop(spark, tmp_path, monkeypatch):
    shop = Shop(spark, tmp_path)
    shop.arrive(orders=[_order(1, 1), _order(2, 1)])
    shop.unpaid()
    shop.arrive(orders=[_order(3, 1)], payments=[_payment(1, 1, 1)])
    store = unpaid_orders._store

    def stop_before_states(rows, path, *args):
        if path.endswith("states"):
            raise OSError("stopped")
        store(rows, path, *args)

    with monkeypatch.context() as m:
        m.setattr(unpaid_orders, "_store", stop_before_states)
        with pytest.raises(Exception, match="stopped"):
            shop.unpaid()
    assert {r.order_id for r in read_unpaid_orders(spark, str(tmp_path / "out"), AS_OF).collect()} == {1, 2}
    assert shop.unpaid() == {2, 3}


def test_any_order_of_arrival_gives_the_batch_result(spark, tmp_path):
    draw = random.Random(3)
    orders = [_order(draw.randrange(60), draw.randrange(1, 12)) for _ in range(80)]
    payments = [_payment(draw.randrange(50), draw.randrange(70), draw.randrange(1, 12), draw.choice(["paid", "failed"])) for _ in range(80)]
    shop = Shop(spark, tmp_path)
    for i in range(0, 80, 20):
        shop.arrive(orders[i:i + 20], payments[i:i + 20])
    paid = [r for r in clean_payments(spark.createDataFrame(payments, RAW_SCHEMAS["payments"])).collect() if r.payment_status == "paid"]
    clean = clean_orders(spark.createDataFrame(orders, RAW_SCHEMAS["customer_orders"]), AS_OF).collect()
    day = 86400
    want = {o.order_id for o in clean if o.order_date.day <= 9
            and not any(p.order_id == o.order_id and (p.payment_date - o.order_date).total_seconds() <= day for p in paid)}
    assert want and shop.unpaid() == want
