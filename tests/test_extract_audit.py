"""The profile of an extract's columns."""

from decimal import Decimal

from martforge.operators.extract_audit import column_profile

SCHEMA = "id bigint, price decimal(10,2), name string"


def test_profile_counts_each_column_without_multiplying_rows(spark):
    rows = [(2, Decimal("9.50"), " a"), (10, Decimal("10.00"), ""), (10, None, None), (None, None, "b")]
    profile = column_profile(spark.createDataFrame(rows, SCHEMA), "t")
    assert {tuple(r) for r in profile.collect()} == {
        ("t", "id", 4, 1, 2, "2", "10", None),
        ("t", "price", 4, 2, 2, "9.50", "10.00", None),
        ("t", "name", 4, 1, 3, "", "b", 2),
    }
    # One row per cell would let a task hold the values of all columns at once.
    assert "Generate" not in profile._jdf.queryExecution().optimizedPlan().toString()


def test_profile_of_a_table_without_rows_lists_its_columns(spark):
    found = {tuple(r) for r in column_profile(spark.createDataFrame([], SCHEMA), "t").collect()}
    assert found == {("t", "id", 0, 0, 0, None, None, None), ("t", "price", 0, 0, 0, None, None, None), ("t", "name", 0, 0, 0, None, None, 0)}
