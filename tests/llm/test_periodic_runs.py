"""Runs of repeated words, against a search that tries every period."""

import random

import numpy as np
import pytest

from martforge.llm.periodic_runs import periodic_runs, runs_of


def brute_force(words, least, repeats):
    runs = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, repeats * period):
                runs.setdefault((start, end + period), period)
            start = max(end, start) + 1
    return sorted([(a, b, p) for (a, b), p in runs.items()], key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    gone = {i for start, end, period in runs for i in range(start + period, end)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping_text(rng):
    """Random words with loops inside loops, some of them broken by one word."""
    words = [rng.choice("abcd") for _ in range(rng.randrange(1, 30))]
    for _ in range(rng.randrange(5)):
        piece = words[rng.randrange(len(words)) :][: rng.randrange(1, 15)]
        words += piece * rng.randrange(1, 9) + [rng.choice("abcd") for _ in range(rng.randrange(4))]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = "x"
    return words


@pytest.mark.parametrize("least,repeats", [(24, 3), (5, 3), (1, 3), (10, 4)])
def test_runs_equal_brute_force(least, repeats):
    rng = random.Random(least)
    for _ in range(60):
        texts = [looping_text(rng) for _ in range(5)]
        bounds = np.cumsum([0] + [len(t) for t in texts])
        words = np.array([hash(w) % 2**32 for t in texts for w in t], np.uint64)
        want = [(a + int(at), b + int(at), p) for t, at in zip(texts, bounds) for a, b, p in brute_force(t, least, repeats)]
        assert runs_of(words, bounds, least, repeats) == want


def test_documents_with_odd_rows(spark):
    rng = random.Random(8)
    texts = [looping_text(rng) for _ in range(300)]
    rows = [(i, rng.choice([" ", "\n", " \t"]).join(t) + rng.choice(["", " "]), "x") for i, t in enumerate(texts)]
    rows += [(1000, None, None), (1001, "", None), (None, " \n ", None), (1002, "la " * 20_000, None), (0, rows[0][1], "x"), (1003, "a b " * 24, None)]
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)).collect()
    assert len(got) == len(rows)
    for i, t in enumerate(texts):
        runs = brute_force(t, 24, 3)
        mine = [r for r in got if r.doc_id == i]
        assert len(mine) == 1 + (i == 0)
        assert [(r.start, r.start + r.length, r.period) for r in mine[0].runs] == runs
        assert mine[0].collapsed == collapse(t, runs)
    by_id = {r.doc_id: r for r in got}
    assert all(by_id[i].runs == [] and by_id[i].collapsed == "" for i in (1000, 1001, None))
    assert by_id[1002].collapsed == "la" and [tuple(r) for r in by_id[1002].runs] == [(0, 20_000, 1)]
    assert by_id[1003].collapsed == "a b"
    empty = periodic_runs(spark.createDataFrame([], "doc_id long, text string"))
    assert empty.columns == ["doc_id", "runs", "collapsed"] and empty.isEmpty()
