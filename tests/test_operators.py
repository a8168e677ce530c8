"""Operators without a SQL statement, checked against brute force on small
inputs built here (made up for the tests, with odd rows), and the money rules."""

import datetime
import itertools
import math
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from martforge.functions import round_half_up_div
from martforge.operators import analytics
from martforge.operators.graph import component_table
from martforge.operators.joins import JoinLimits, lookup_join

T0 = datetime.datetime(2025, 1, 1)


def test_round_half_up_div_is_exact(spark):
    cases = [(Decimal("28.65"), 2), (Decimal("0.05"), 10), (Decimal("-0.05"), 10), (Decimal("1.00"), 3),
             (Decimal("123456789012.35"), 49_999_999), (Decimal("0.00"), 7), (Decimal("5.00"), 0)]
    df = spark.createDataFrame([(str(a), n) for a, n in cases], "a string, n long").select(
        F.col("a").cast("decimal(31,2)").alias("a"), "n")
    got = [r[0] for r in df.select(round_half_up_div("a", "n")).collect()]
    want = [None if n == 0 else (a / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for a, n in cases]
    assert got == want


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([(i, 1 if i % 3 else i % 7, i * 2) for i in range(600)], "id long, k long, v long")
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(7)] + [(None, "nokey")], "k long, name string")
    plain = big.join(dim, "k")
    salted = lookup_join(big, dim, "k", "inner", JoinLimits(max_broadcast_rows=0, sample_fraction=1.0, hot_share=0.1, salts=4))
    assert sorted(plain.collect()) == sorted(salted.collect())
    left = lookup_join(big, dim.where("k < 3"), "k", "left", JoinLimits(max_broadcast_rows=0, sample_fraction=1.0, hot_share=0.1))
    assert left.count() == 600


def _sales_rows(spark, lines):
    """lines: (order_id, product_id, customer_id, order_date, quantity, cents)."""
    return spark.createDataFrame(
        [(o, p, c, d, q, Decimal(cents) / 100, Decimal(cents * q) / 100, "X", "Y", "completed")
         for o, p, c, d, q, cents in lines],
        "order_id long, product_id long, customer_id long, order_date timestamp, quantity int, "
        "unit_price decimal(10,2), total_amount decimal(21,2), country string, category string, status string",
    )


def test_co_purchase_pairs_match_brute_force(spark):
    rng = random.Random(3)
    lines = []
    for o in range(60):
        width = 40 if o == 0 else rng.randint(1, 6)  # order 0 is very wide
        for p in rng.sample(range(50), width):
            lines.append((o, p, o % 5, T0, 1, 100))
            if rng.random() < 0.1:
                lines.append((o, p, o % 5, T0, 2, 100))  # the same product on a second line
    sales = _sales_rows(spark, lines)
    got = sorted(tuple(r) for r in analytics.product_co_purchase_pairs(sales, min_orders=2, block=8).collect())
    baskets = {}
    for o, p, *_ in lines:
        baskets.setdefault(o, set()).add(p)
    counts = {}
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    assert got == sorted((a, b, n) for (a, b), n in counts.items() if n >= 2)


def test_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (3, 4), (10, 11), (12, 11), (20, 21), (21, 22), (22, 23), (23, 24), (24, 25), (5, 5), (30, 4)]
    df = spark.createDataFrame(edges, "product_a long, product_b long")
    got = {r.product_id: (r.component_id, r.component_size) for r in component_table(df, "product_a", "product_b", "product_id").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    verts = {v for e in edges for v in e}
    roots = {v: find(v) for v in verts}
    sizes = {r: list(roots.values()).count(r) for r in set(roots.values())}
    assert got == {v: (r, sizes[r]) for v, r in roots.items()}


def test_late_arrivals_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    t = T0
    for oid in range(1, 400):
        t += datetime.timedelta(hours=rng.randint(0, 30))
        late = rng.random() < 0.1
        rows.append((oid * 3, t - datetime.timedelta(days=rng.randint(2, 20)) if late else t))
    df = spark.createDataFrame(rows, "order_id long, order_date timestamp")
    got = sorted(tuple(r) for r in analytics.late_order_arrivals(df, block_size=50).collect())
    want, latest = [], None
    for oid, d in sorted(rows):
        if latest is not None and (latest - d).total_seconds() > 86400:
            want.append((oid, d, math.floor((latest - d).total_seconds() / 86400)))
        latest = d if latest is None else max(latest, d)
    assert got == want


def test_approx_distinct_buyers_bounds(spark):
    lines = []
    for day in range(3):
        buyers = [5, 80, 4000][day]
        for c in range(buyers):
            lines.append((day * 10_000 + c, 1, c, T0 + datetime.timedelta(days=day), 1, 100))
    sales = _sales_rows(spark, lines)
    got = {r.sales_date: r.estimated_buyers for r in analytics.approx_daily_distinct_buyers(sales).collect()}
    assert got[datetime.date(2025, 1, 1)] == 5 and got[datetime.date(2025, 1, 2)] == 80
    assert abs(got[datetime.date(2025, 1, 3)] - 4000) <= 0.05 * 4000


def test_percentiles_within_rank_error(spark):
    rng = random.Random(9)
    lines = [(o, 1, o % 17, T0 + datetime.timedelta(days=o % 40), 1, rng.randint(100, 500_000)) for o in range(3000)]
    sales = _sales_rows(spark, lines)
    out = {(r.year, r.month): r for r in analytics.approx_order_value_percentiles(sales).collect()}
    by_month = {}
    for o, _, _, d, _, cents in lines:
        by_month.setdefault((d.year, d.month), []).append(cents / 100)
    for key, values in by_month.items():
        values.sort()
        n = len(values)
        assert out[key].orders == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(out[key], name)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n + 1


def test_top_k_per_group_ties_and_hot_group(spark):
    rows = [(i, "A" if i % 3 else "B", Decimal(i % 5)) for i in range(1, 301)]
    df = spark.createDataFrame(rows, "product_id long, category string, sales decimal(38,2)").withColumn(
        "product_name", F.lit("p")).withColumn("total_quantity", F.lit(1).cast("long"))
    got = [(r.category, r.rank, r.product_id) for r in analytics.top_products_by_category(df, 3).orderBy("category", "rank").collect()]
    want = []
    for cat in ("A", "B"):
        ranked = sorted([r for r in rows if r[1] == cat], key=lambda r: (-r[2], r[0]))[:3]
        want += [(cat, i + 1, r[0]) for i, r in enumerate(ranked)]
    assert got == want


def test_salting_spreads_a_hot_key_over_tasks(spark):
    # A made-up table in which one key holds a third of all rows.
    big = spark.createDataFrame([(i, 1 if i % 3 == 0 else i) for i in range(3000)], "id long, k long").repartition(8)
    dim = spark.createDataFrame([(k, f"c{k}") for k in range(3000)], "k long, name string")
    limits = JoinLimits(max_broadcast_rows=0, sample_fraction=1.0, hot_share=0.05, salts=8)
    # Tiny inputs would otherwise be coalesced into one partition after the shuffle, or broadcast once measured.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = lookup_join(big, dim, "k", "inner", limits)
        rows = joined.count()
        spread = joined.where("k = 1").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert rows == 3000
    assert spread >= 4


def test_sales_join_with_raw_bounds_and_forced_salting_matches(spark, data_root):
    from martforge.operators.sales import sales_join
    from martforge.plans import queries as Q

    src = f"{data_root}/sf0.001"
    parts = [Q.cleaned(spark, src, n) for n in ("order_items", "customer_orders", "products", "customers")]
    raw = {"products": Q.raw(spark, src, "products"), "customers": Q.raw(spark, src, "customers"),
           "order_items": Q.raw(spark, src, "order_items"), "orders": Q.raw(spark, src, "customer_orders")}
    plain = sales_join(*parts)
    salted = sales_join(*parts, limits=JoinLimits(max_broadcast_rows=0, sample_fraction=0.5, hot_share=0.02, salts=5),
                        bounds=raw)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, salted.collect()))
