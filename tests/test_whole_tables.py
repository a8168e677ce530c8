"""Queries without a single exact answer, checked over the whole odd copy of
the tables against brute force computed from DuckDB."""

import math

from martforge.operators import analytics as A
from martforge.operators.sales import SALES_CTES
from martforge.plans import queries as Q
from tests.conftest import duck_for


def test_components_equal_union_find_over_pairs(spark, data_root):
    src = f"{data_root}/odd"
    pairs = duck_for(src).sql(A.PRODUCT_CO_PURCHASE_PAIRS_SQL).fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    roots = {v: find(v) for v in parent}
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    got = {r.product_id: (r.component_id, r.component_size) for r in Q.co_purchase_components(spark, src).collect()}
    assert got == {v: (r, sizes[r]) for v, r in roots.items()}


def test_distinct_buyer_estimates_within_bounds(spark, data_root):
    src = f"{data_root}/odd"
    exact = dict(duck_for(src).sql(
        SALES_CTES + "SELECT CAST(order_date AS DATE), count(DISTINCT customer_id) FROM sales GROUP BY 1").fetchall())
    got = {r.sales_date: r.estimated_buyers for r in Q.approx_daily_distinct_buyers(spark, src).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert got[day] == n if n <= 100 else abs(got[day] - n) <= 0.05 * n


def test_percentiles_within_rank_error(spark, data_root):
    src = f"{data_root}/odd"
    rows = duck_for(src).sql(SALES_CTES + """
        SELECT CAST(year(d) AS INTEGER), CAST(month(d) AS INTEGER), v FROM (
          SELECT order_id, any_value(order_date) AS d, CAST(sum(total_amount) AS DOUBLE) AS v FROM sales GROUP BY 1)
    """).fetchall()
    by_month = {}
    for y, m, v in rows:
        by_month.setdefault((y, m), []).append(v)
    got = {(r.year, r.month): r for r in Q.approx_order_value_percentiles(spark, src).collect()}
    assert set(got) == set(by_month)
    for key, values in by_month.items():
        values.sort()
        n = len(values)
        assert got[key].orders == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - getattr(got[key], name)) < 1e-9]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n + 1
