"""Exact duplicates, mixing and sharding, on rows made up for the tests."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from martforge.llm.exact_dedup import exact_duplicates
from martforge.llm.mixing import mix_sources, mixed_documents, source_targets
from martforge.llm.sharding import assign_shards, fill_table

KIND = "doc_id long, text string, source string, keep_id string"  # the last clashes with a result's name


def plain(text):
    return "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")


def expected_groups(rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[plain(text)].append((-len(text or ""), i is None, i))
    return {(i, plain(t)): (min(groups[plain(t)])[2], len(groups[plain(t)])) for i, t, *_ in rows}


def test_exact_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a b", "ab", " a b ", "a\xa0b", "", None, "long " * 5000, f"only {i}"]), "s", "x") for i in range(200)]
    rows += [(7, "ab", "s", "x"), (7, "ab", "s", "x"), (None, "nobody", "s", None), *[(1000 + i, "hot copy", None, None) for i in range(1500)]]
    want = expected_groups(rows)
    docs = spark.createDataFrame(rows, KIND)
    got = exact_duplicates(docs).collect()
    assert len(got) == len(rows)
    sha = {hashlib.sha256(text.encode()).hexdigest(): text for _, text in want}
    for r in got:
        assert (r.keep_id, r.group_size) == want[r.doc_id, sha[r.text_sha256]]
        assert r.kept == (r.doc_id == r.keep_id)


def test_texts_with_one_digest_stay_apart(spark):
    docs = spark.createDataFrame([(1, "aa"), (2, "bb"), (3, "a a"), (4, "c")], "doc_id long, text string")
    got = exact_duplicates(docs, digest=lambda text: F.char_length(text).cast("string")).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == {1: (3, 2), 3: (3, 2), 2: (2, 1), 4: (4, 1)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], KIND)
    assert exact_duplicates(docs).count() == mix_sources(docs).count() == assign_shards(docs, ["a", "b"]).count() == 0


def test_targets_share_what_small_sources_leave(spark):
    sizes = {"a": 100, "b": 100, "c": 10, "d": 500, None: 50}
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (3, 1, 2), 1.5, 2).collect()}
    weights, targets, open_ = dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1])), {}, set(sizes)
    left = 1.5 * sum(sizes.values())
    while True:
        level = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if level * weights[s] > 2 * sizes[s]}
        if not over:
            break
        targets |= {s: 2 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        open_ -= over
    targets |= {s: level * weights[s] for s in open_}
    assert all(abs(got[s] - targets[s]) < 1e-6 for s in sizes)


def test_the_mix_comes_near_its_targets_and_repeats_itself(spark):
    rng = random.Random(2)
    rows = [(i, "w\t" * rng.randint(0, 40), rng.choice(["a", "a", "a", "b", "c", None]), None) for i in range(3000)] + [(5000, None, "a", None), (None, "x y", "b", None)]
    docs = spark.createDataFrame(rows, KIND)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(3)).collect()))
    taken = defaultdict(int)
    for r in got:
        assert r.taken == r.copies * r.size <= 2 * r.size and len(r.finish) == r.copies
        taken[r.source] += r.taken
    for r in got:
        assert abs(taken[r.source] - r.target) <= 40
    order = [r.source for r in mixed_documents(docs).collect()]
    assert len(order) == sum(r.copies for r in got)
    assert abs(order[: len(order) // 2].count("a") / order.count("a") - 0.5) < 0.05


def test_shards_are_even_and_mostly_keep_their_slots():
    names = [f"s{i}" for i in range(50)]
    table = fill_table(names, 65537)
    counts = [table.count(i) for i in range(50)]
    assert max(counts) - min(counts) <= 1
    fewer = fill_table(names[:-1], 65537)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 49)
    assert moved < 0.1 * 65537


def test_rows_get_shards(spark):
    rows = [(i, "t", "s", "k") for i in range(5000)] + [(1, "other", None, None), *[(None, f"text {i}", None, None) for i in range(300)]]
    got = assign_shards(spark.createDataFrame(rows, KIND).withColumn("shard", F.lit("old")), list("abcd")).collect()
    assert len(got) == len(rows) and {r.shard for r in got} == set("abcd")
    assert len({r.shard for r in got if r.doc_id == 1}) == 1
    assert len({r.shard for r in got if r.doc_id is None}) == 4
