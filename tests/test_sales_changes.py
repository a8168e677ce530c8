"""Planted changes in daily sales are found, and clean series stay quiet (series made up for the tests)."""

from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np

from martforge.operators.sales_changes import category_sales_changes

SCHEMA = "category string, order_date timestamp, total_amount decimal(21,2)"
START = datetime(2024, 1, 1, 12)


def _series(seed, change):
    """Two years of sales with noise, a trend, a yearly season and stronger Saturdays."""
    t = np.arange(730)
    level = 1000 * (1 + t / 1500) * (1 + 0.2 * np.sin(2 * np.pi * t / 365)) * np.where(t % 7 == 5, 1.5, 1)
    return change(t, level) * np.random.default_rng(seed).gamma(60, 1 / 60, len(t))


def test_finds_planted_changes_only(spark):
    series = {f"clean {i}": _series(i, lambda t, v: v) for i in range(8)}
    series["spikes"] = _series(20, lambda t, v: np.where(t == 100, 3 * v, np.where(t == 400, 0 * v, v)))
    series["step"] = _series(21, lambda t, v: np.where(t >= 300, 1.6 * v, v))
    series["launched"] = _series(22, lambda t, v: np.where(t >= 400, v, 0))
    series["rare"] = _series(23, lambda t, v: np.where((t > 350) & (t % 23 == 0), v, 0))
    rows = [(c, START + timedelta(days=i), Decimal(f"{v:.2f}")) for c, values in series.items() for i, v in enumerate(values) if v > 0]
    got = [(r.category, r.kind, (r.day - START.date()).days, r.score > 0) for r in category_sales_changes(spark.createDataFrame(rows, SCHEMA)).collect()]
    steps = [g for g in got if g[1] == "new level"]
    assert [g for g in got if g[1] == "unusual day" and g[0] != "rare"] == [("spikes", "unusual day", 100, True), ("spikes", "unusual day", 400, False)]
    assert [(c, up) for c, _, _, up in steps] == [("launched", True), ("step", True)]
    assert abs(steps[0][2] - 400) <= 3 and abs(steps[1][2] - 300) <= 3


def test_short_and_empty_series(spark):
    assert category_sales_changes(spark.createDataFrame([], SCHEMA)).isEmpty()
    assert category_sales_changes(spark.createDataFrame([("a", START, Decimal(1))], SCHEMA)).isEmpty()
