"""Purchase sequences against a search through every possible sequence (rows made up for the test)."""

import random
from itertools import product
from pathlib import Path

import pytest

from martforge.operators.sequences import purchase_sequences


def _follows(history, sequence):
    reached = -1
    for category in sequence:
        later = [t for t, c in history if c == category and t > reached]
        if not later:
            return False
        reached = min(later)
    return True


def test_equals_search_through_all_sequences(spark):
    draw = random.Random(5)
    # Times lie six hours apart, so that several fall on one day and some coincide.
    rows = [(c, draw.randrange(12), draw.choice("AABC")) for c in range(40) for _ in range(draw.randrange(1, 9))]
    rows += [(99, t, "ABC"[t % 3]) for t in range(60)] + [(100, 3, "rare")]
    histories = {}
    for customer, time, category in rows:
        histories.setdefault(customer, []).append((time, category))
    support = {s: sum(_follows(h, s) for h in histories.values()) for n in range(1, 7) for s in product("ABC", repeat=n)}
    least = max(5, 0.15 * len(histories))
    want = {s: (n, n / support[s[:-1]]) for s, n in support.items() if len(s) > 1 and n >= least}
    assert max(map(len, want)) in (3, 4, 5)

    sales = spark.createDataFrame(rows, "customer_id long, time long, category string").selectExpr(
        "customer_id", "timestamp_seconds(1735689600 + time * 21600) AS order_date", "category")
    got = purchase_sequences(sales, min_customers=5, min_share=0.15).collect()
    assert len(got) == len(want)
    assert {tuple(r.categories): (r.customers, pytest.approx(r.next_share)) for r in got} == want


def test_nothing_frequent(spark):
    schema = "customer_id long, order_date timestamp, category string"
    got = purchase_sequences(spark.createDataFrame([], schema))
    assert got.columns == ["categories", "customers", "next_share"] and got.isEmpty()


def test_only_purchases_are_stored_however_long_the_sequences(spark):
    rows = [(customer, time, "AB"[time % 2]) for customer in range(12) for time in range(6)]
    sales = spark.createDataFrame(rows, "customer_id long, time long, category string").selectExpr(
        "customer_id", "timestamp_seconds(time) AS order_date", "category")
    stored = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(stored.glob("rdd-*"))
    got = purchase_sequences(sales).collect()
    assert max(len(r.categories) for r in got) == 6
    assert len(set(stored.glob("rdd-*")) - before) == 2
