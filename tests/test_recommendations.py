"""Recommendations learn from purchases (made up for the test) and find those held out."""

import random
from collections import Counter

from martforge.operators.recommendations import recommend_products

KIND = "customer_id long, product_id long, score string"


def test_better_than_the_most_popular_products(spark):
    """Each customer prefers one of six groups of products; everyone buys the first few."""
    rng = random.Random(2)
    rows, held_out = [], {}
    for customer in range(600):
        own = customer % 6
        taste = {40 * own + int(40 * rng.random() ** 2) + 10 for _ in range(12)}
        basket = sorted(taste | {rng.randrange(10) for _ in range(4)})
        held_out[customer] = rng.choice([p for p in basket if p >= 10])
        rows += [(customer, p, None) for p in basket if p != held_out[customer] for _ in range(rng.randrange(1, 3))]
    rows += [(1000, p, None) for p in range(250)] + [(None, 1, None), (1, None, None)]  # a reseller who has nearly everything
    got = recommend_products(spark.createDataFrame(rows, KIND).repartition(3)).collect()
    bought = {(r[0], r[1]) for r in rows}
    offers = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        offers.setdefault(r.customer_id, []).append(r.product_id)
    assert set(offers) == set(range(600))
    assert all(len(set(offer)) == 10 for offer in offers.values()) and not bought & {(r.customer_id, r.product_id) for r in got}
    assert all(sorted(r["rank"] for r in got if r.customer_id == c) == list(range(1, 11)) for c in (0, 5))
    popular = [p for p, _ in Counter(p for _, p in bought).most_common()]
    hits = sum(held_out[c] in offers[c] for c in range(600))
    by_popularity = sum(held_out[c] in [p for p in popular if (c, p) not in bought][:10] for c in range(600))
    assert hits > 2.5 * by_popularity and hits > 180


def test_few_products_and_none(spark):
    got = recommend_products(spark.createDataFrame([(1, 7, None), (1, 8, None), (2, 7, None)], KIND)).collect()
    assert [(r.customer_id, r["rank"], r.product_id) for r in got] == [(2, 1, 8)]
    assert recommend_products(spark.createDataFrame([], KIND)).isEmpty()
