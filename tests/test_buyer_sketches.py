"""Distinct buyers from stored daily summaries against exact counts (rows made up for the test)."""

import os

import pytest

from martforge.operators.buyer_sketches import buyers_between, buyers_by_month_pair, store_day_summaries


def _sales(spark, start, days, per_day, step):
    """``per_day`` customers a day, of which all but ``step`` also buy on the next day."""
    return spark.range(days * per_day).selectExpr(
        f"id % {per_day} + {step} * (id div {per_day}) AS customer_id",
        f"CAST(date_add(DATE '{start}', CAST(id div {per_day} AS INT)) AS TIMESTAMP) AS order_date")


def test_small_periods_are_exact_and_new_days_leave_others_alone(spark, tmp_path):
    path = str(tmp_path / "days")
    store_day_summaries(_sales(spark, "2025-01-30", 4, 20, 10), path)
    before = {f: os.path.getmtime(f) for f in map(str, tmp_path.rglob("*.parquet"))}
    store_day_summaries(_sales(spark, "2025-02-03", 1, 5, 0), path)
    assert all(os.path.getmtime(f) == t for f, t in before.items())
    got = {(str(r.first_month), str(r.last_month)): (r.estimated_buyers, r.estimated_both) for r in buyers_by_month_pair(spark, path).collect()}
    # January: customers 0 to 29; February: 20 to 49, and 0 to 4 on its third day.
    assert got == {("2025-01-01", "2025-01-01"): (30, 30), ("2025-02-01", "2025-02-01"): (35, 35), ("2025-01-01", "2025-02-01"): (50, 15)}
    assert buyers_between(spark, path, "2025-01-31", "2025-02-01").first()[0] == 30
    assert buyers_between(spark, path, "2030-01-01", "2030-02-01").first()[0] == 0


def test_large_periods_lie_within_five_percent(spark, tmp_path):
    path = str(tmp_path / "days")
    store_day_summaries(_sales(spark, "2025-01-01", 59, 20_000, 1_000), path)
    got = {(r.first_month.month, r.last_month.month): r for r in buyers_by_month_pair(spark, path).collect()}
    assert got[1, 1].estimated_buyers == pytest.approx(50_000, rel=0.05)
    assert got[1, 2].estimated_buyers == pytest.approx(78_000, rel=0.05)
    # The first 31 days reach customer 49,999; the later ones begin at 31,000.
    assert got[1, 2].estimated_both == pytest.approx(19_000, abs=0.05 * 78_000)
