import random

from martforge.operators import graph


def test_a_long_shuffled_chain_and_odd_edges(spark, monkeypatch):
    ids = list(range(1000))
    random.Random(5).shuffle(ids)
    edges = [*zip(ids, ids[1:]), (2000, 2001), (2001, 2002), (2002, 2000), (3000, 3000), (None, 1), (2001, 2000)]
    rounds = []
    step = graph._link_larger
    monkeypatch.setattr(graph, "_link_larger", lambda e: rounds.append(1) or step(e))
    got = {r.vertex: r.component for r in graph.connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {**dict.fromkeys(ids, 0), **dict.fromkeys((2000, 2001, 2002), 2000), 3000: 3000}
    assert len(rounds) <= 24


def test_no_edges(spark):
    assert graph.connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
