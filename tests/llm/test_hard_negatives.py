"""Hard negatives, against a search that scores every row."""

import math
import random

import pytest
from pyspark.sql import functions as F

from martforge.llm import hard_negatives as H

KIND = "vec_id long, embedding array<float>, label int, score string, rank int"  # the last two clash with names of the result


def brute_force(rows, anchors, positives=5, negatives=10, window=(30, 90)):
    usable = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in sorted(i for i in usable if i in anchors):
        vector, own = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, label) for i, (v, label) in usable.items() if i != a)
        for p, i, _ in [s for s in scored if s[2] == own][:positives]:
            fits = [s for s in scored if s[2] != own and window[0] * -p <= 100 * -s[0] <= window[1] * -p][:negatives]
            out += [(a, i, rank + 1, n[1], -p, -n[0]) for rank, n in enumerate(fits)]
    return sorted(out)


def clustered(rng, n, width):
    """Vectors around a few centres, with ties and exact copies."""
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = []
    for i in range(n):
        vector = [round(x + rng.gauss(0, 0.3), 1) for x in rng.choice(centres)]
        rows.append((i, rows[rng.randrange(i)][1] if i and rng.random() < 0.3 else vector, rng.randrange(4), None, None))
    return rows


@pytest.mark.parametrize("width,n", [(3, 1500), (20, 1500), (2, 12)])
def test_equal_to_brute_force(spark, monkeypatch, width, n):
    monkeypatch.setattr(H, "ANCHORS", 40)  # several blocks
    monkeypatch.setattr(H, "TOGETHER", 7)
    monkeypatch.setattr(H, "SCOUTED", 2)
    rows = clustered(random.Random(width), n, width)
    got = H.hard_negatives(spark.createDataFrame(rows, KIND).repartition(3), F.col("vec_id") % 20 == 0)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, {r[0] for r in rows if r[0] % 20 == 0})


def test_odd_rows(spark):
    odd = [(None, [1.0, 1.0], 1), (1, None, 1), (2, [1.0, None], 1), (3, [float("nan"), 1.0], 1), (4, [float("inf"), 1.0], 0), (5, [1.0, 1.0], None)]
    good = [(10, [1.0, 1.0], 1), (11, [0.9], 1), (12, [0.5, 0.1, 7.0], 2), (13, [], 2), (14, [0.4, 0.1], 2), (15, [3e6, 3e6], 1), (16, [2e6, 2e6], 2)]
    rows = [(*r, None, None) for r in odd + good]
    got = H.hard_negatives(spark.createDataFrame([*rows, rows[-1]], KIND), F.col("vec_id").isin(4, 10, 13, 15))
    padded = [(i, v and v + [0.0] * (3 - len(v)) if v is not None else v, *rest) for i, v, *rest in rows]
    padded = [(i, [0.0] * 3 if v == [] else v, *rest) for i, v, *rest in padded]
    assert sorted(tuple(r) for r in got.collect()) == brute_force(padded, {4, 10, 13, 15})


def test_empty_table(spark):
    got = H.hard_negatives(spark.createDataFrame([], KIND), F.lit(True))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"] and got.isEmpty()
