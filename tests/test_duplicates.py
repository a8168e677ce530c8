"""Similar customer names, against a comparison of every two (names made up for the test)."""

import random

from martforge.operators.duplicates import similar_customers

KIND = "customer_id long, first_name string, last_name string, country string, city string"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def mistyped(rng, name):
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(name) + 1)
        name = name[:at] + rng.choice(["", "é", "x", "ab"]) + name[at + rng.randrange(2) :]
    return name


def test_every_close_pair_is_found_once(spark):
    rng = random.Random(1)
    rows = []
    for i in range(260):
        size = rng.choice([1, 2, 5, 8, 60])
        first, last = ("".join(rng.choice("aeimnrsé") for _ in range(size)) for _ in range(2))
        if rows and rng.random() < 0.6:
            _, first, last, *_ = rng.choice(rows)
            first, last = mistyped(rng, first), mistyped(rng, last).upper()
        rows.append((i, first, last, rng.choice(["Oman", "Oman", "oman", ""]), None))
    odd = [(900, None, "x", "Oman", None), (901, "x", None, "Oman", None), (902, "x", "y", None, None), (903, "", "", "Oman", None)]
    got = sorted(tuple(r) for r in similar_customers(spark.createDataFrame(rows + odd, KIND)).collect())
    named = [(i, f"{first} {last}".lower(), country) for i, first, last, country, _ in [*rows, odd[-1]]]
    want = [(a, b, d) for a, x, c in named for b, y, e in named if a < b and c == e and abs(len(x) - len(y)) <= 2 and (d := edits(x, y)) <= 2]
    assert len(want) > 100 and got == sorted(want)


def test_no_customers(spark):
    assert similar_customers(spark.createDataFrame([], KIND)).isEmpty()


def test_entries_of_names_are_never_broadcast(spark):
    people = spark.createDataFrame([(i, f"Ann{i}", "Example", "Oman", None) for i in range(50)], KIND)
    found = similar_customers(people)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "[entry#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
