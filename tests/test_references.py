"""References between columns against a comparison of every two columns."""

from collections import Counter

import pytest

from martforge.operators.references import find_references
from martforge.plans import queries as Q


def _compare_all(tables):
    columns = {}
    for name, df in tables.items():
        rows = {tuple(r) for r in df.collect()}
        for i, f in enumerate(df.schema):
            columns[name, f.name] = f.dataType, Counter(r[i] for r in rows if r[i] is not None)
    want = {}
    for child, (kind, held) in columns.items():
        for parent, (other, values) in columns.items():
            if child[0] == parent[0] or kind != other or not held or not values or len(values) < 0.96 * values.total():
                continue
            coverage = sum(n for v, n in held.items() if v in values) / held.total()
            if coverage >= 0.95:
                want[child + parent] = coverage, len(held.keys() & values.keys()) / len(values)
    return want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_comparison_of_all_columns(spark, data_root, folder):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in Q.reference_discovery(spark, f"{data_root}/{folder}").collect()}
    want = _compare_all(Q.extract_tables(spark, f"{data_root}/{folder}"))
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_shares_and_empty_columns(spark):
    # Made up: 'a' is a key of four values; three of them are referred to, and one entry in twenty is unknown.
    keys = spark.createDataFrame([(i, None) for i in range(4)], "a long, b string")
    lines = spark.createDataFrame([(i, i % 3 if i < 19 else 77, str(i % 3)) for i in range(20)], "n long, ref long, text string")
    got = find_references({"keys": keys, "lines": lines, "none": keys.select("a").limit(0)}).collect()
    assert [tuple(r) for r in got if r.child_column == "ref" and r.parent_column == "a"] == [("lines", "ref", "keys", "a", 0.95, 0.75)]
    assert not [r for r in got if "text" in r or "b" in r or "none" in r]
