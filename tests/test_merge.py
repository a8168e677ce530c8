"""The orders upsert: replaced, kept, added and moved rows (made up for the test)."""

import os
import shutil

import pytest

from martforge.model import RAW_SCHEMAS
from martforge.operators import merge
from martforge.operators.cleaners import clean_orders
from martforge.operators.merge import _same_blocks, merge_orders, write_orders_table

AS_OF = "2026-01-01 00:00:00"


def test_merge_replaces_keeps_adds_and_is_idempotent(spark, tmp_path):
    schema = RAW_SCHEMAS["customer_orders"]
    first = spark.createDataFrame([
        (1, 10, "2025-01-05 10:00:00.0", "pending", "UAE"),
        (2, 11, "2025-02-10 10:00:00.0", "pending", "UAE"),
        (3, 12, "2025-03-01 10:00:00.0", "shipped", "Oman"),
    ], schema)
    newer = spark.createDataFrame([
        (1, 10, "2025-04-01 09:00:00.0", " COMPLETED ", "UAE"),  # moves to April
        (2, 11, "2025-02-10 10:00:00", "completed", "UAE"),       # fails cleaning: keeps the old row
        (4, 13, "2025-04-02 08:00:00.0", None, None),             # new
    ], schema)
    path = str(tmp_path / "orders")
    write_orders_table(clean_orders(first, AS_OF), path, block_size=2)
    once = sorted(tuple(r) for r in merge_orders(spark, path, newer, AS_OF, block_size=2).collect())
    twice = sorted(tuple(r) for r in merge_orders(spark, path, newer, AS_OF, block_size=2).collect())
    assert once == twice
    assert [(r[0], r[3], r[4]) for r in once] == [
        (1, "completed", "UAE"), (2, "pending", "UAE"), (3, "shipped", "Oman"), (4, "unknown", "Unknown")]
    assert str(once[0][2]) == "2025-04-01 09:00:00"
    # Blocks 0 (key 1), 1 (keys 2, 3) and 2 (key 4).
    assert sorted(d for d in os.listdir(path) if "=" in d) == ["order_block=0", "order_block=1", "order_block=2"]


def test_a_merge_stopped_while_writing_back_is_completed(spark, tmp_path, monkeypatch):
    schema = RAW_SCHEMAS["customer_orders"]
    first = spark.createDataFrame([(i, 1, "2025-01-05 10:00:00.0", "pending", "UAE") for i in range(8)], schema)
    newer = spark.createDataFrame([(i, 2, "2025-01-05 10:00:00.0", "paid", "UAE") for i in (1, 5)], schema)
    path = str(tmp_path / "orders")
    write_orders_table(clean_orders(first, AS_OF), path, block_size=2)

    def stopped(spark, staged, path):
        shutil.rmtree(f"{path}/order_block=0")  # as when the old files are gone and the new ones not there yet
        raise OSError("disk full")

    with monkeypatch.context() as m:
        m.setattr(merge, "_write_back", stopped)
        with pytest.raises(OSError):
            merge_orders(spark, path, newer, AS_OF, block_size=2)
    got = {r.order_id: r.customer_id for r in merge.read_orders_table(spark, path).collect()}
    assert got == {i: 2 if i in (1, 5) else 1 for i in range(8)}


def test_rows_of_a_block_never_meet_in_one_task(spark):
    current = spark.range(100).selectExpr("id AS order_id", "id DIV 50 AS order_block")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if too large to estimate
    try:
        found = _same_blocks(current, current.where("order_id < 50"))
        assert found.count() == 50
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
