"""The full refresh publishes, registers and validates; a rerun is identical.
Plans keep the work in the JVM and push filters to the scans."""

import os
import shutil
import subprocess
import sys

import pytest

from martforge.plans import pipeline as P
from martforge.plans import queries as Q
from martforge.plans.pipeline import PUBLISHED


def test_rerun_gives_the_same_published_rows(spark, data_root):
    src = f"{data_root}/sf0.001"
    first = sorted(map(tuple, Q.full_refresh_run(spark, src).collect()))
    wh = Q.warehouse_of(spark, src)
    before = {n: sorted(map(tuple, wh.table(spark, n).collect()), key=repr) for n in PUBLISHED}
    second = sorted(map(tuple, Q.full_refresh_run(spark, src).collect()))
    after = {n: sorted(map(tuple, wh.table(spark, n).collect()), key=repr) for n in PUBLISHED}
    assert first == second and before == after
    cols = [r.column_name for r in Q.register_external_tables(spark, src).where("table_name = 'fact_sales'").orderBy("position").collect()]
    assert cols[-1] == "country"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_prune(spark, data_root):
    src = f"{data_root}/sf0.001"
    for query in (Q.sales, Q.daily_sales, Q.customer_sales, Q.product_co_purchase_pairs, Q.top_customers_by_country):
        plan = _plan(query(spark, src))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    dedup = _plan(Q.clean_orders(spark, src))
    assert "WindowGroupLimit" in dedup
    scan = _plan(Q.raw(spark, src, "customers").where("customer_id = 5").select("email"))
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id,5)]" in scan
    assert "ReadSchema: struct<customer_id:bigint,email:string>" in scan


def test_a_failed_refresh_leaves_the_tables_of_the_run_before(spark, data_root, monkeypatch):
    src = f"{data_root}/sf0.001"
    wh = P.Warehouse(f"{spark.conf.get('spark.sql.warehouse.dir')}/failing", "failing_dw")
    P.publish(spark, src, wh, Q.AS_OF)
    before = {n: (wh.table(spark, n).count(), wh.table(spark, n).inputFiles()) for n in P.PUBLISHED}

    def broken(*args, **kwargs):
        raise OSError("disk full")

    for stage in ("sales_join", "overwrite_partitioned", "validation_report"):
        with monkeypatch.context() as m:
            m.setattr(P, stage, broken)
            with pytest.raises(OSError):
                P.publish(spark, src, wh, Q.AS_OF)
        assert {n: (wh.table(spark, n).count(), wh.table(spark, n).inputFiles()) for n in P.PUBLISHED} == before


def test_a_switch_of_tables_is_whole(spark, data_root, monkeypatch):
    """The registration stops at some table: with an error, which takes it back, or for good, as if the process had ended."""
    src = f"{data_root}/sf0.001"
    wh = P.Warehouse(f"{spark.conf.get('spark.sql.warehouse.dir')}/it's (switching)", "switching_dw")
    register, recover = P.catalog.register_table, P.catalog.recover_partitions

    def folders():
        return {wh.table(spark, n).inputFiles()[0].split("/" + n)[0] for n in P.PUBLISHED}

    def failing(call, times, real):
        calls = []

        def maybe(*args, **kwargs):
            calls.append(1)
            if call <= len(calls) < call + times:
                raise OSError("catalog unreachable")
            return real(*args, **kwargs)

        return maybe

    with monkeypatch.context() as m:
        m.setattr(P.catalog, "register_table", failing(3, 1, register))
        with pytest.raises(OSError):
            P.publish(spark, src, wh, Q.AS_OF)
    assert P.catalog.list_tables(spark, wh.database) == []
    first = P.publish(spark, src, wh, Q.AS_OF)
    before = folders()
    assert len(before) == 1
    second = first.new_run()
    shutil.copytree(*[run.root.removeprefix("file:") for run in (first, second)])
    for name, real in (("register_table", register), ("recover_partitions", recover)):
        with monkeypatch.context() as m:
            m.setattr(P.catalog, name, failing(1 if real is recover else 5, 1, real))
            with pytest.raises(OSError):
                P.register_warehouse(spark, second)
        assert folders() == before and wh.table(spark, "fact_sales").count() > 0
    with monkeypatch.context() as m:
        m.setattr(P.catalog, "register_table", failing(5, 99, register))
        with pytest.raises(OSError):
            P.register_warehouse(spark, second)
    after = folders()
    assert len(after) == 1 and after != before and wh.table(spark, "fact_sales").count() > 0


def test_two_applications_publish_the_same_input_at_once(data_root, tmp_path):
    code = (
        "import sys; from pyspark.sql import SparkSession; from martforge.plans import queries as Q\n"
        "s = (SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false')"
        ".config('spark.sql.shuffle.partitions', '4').config('spark.sql.warehouse.dir', sys.argv[1]).getOrCreate())\n"
        "for q in (Q.full_refresh_run, Q.warehouse_row_counts): print('ROWS', sorted(map(tuple, q(s, sys.argv[2]).collect())))"
    )
    runs = [
        subprocess.Popen([sys.executable, "-c", code, f"{tmp_path}/warehouse", f"{data_root}/sf0.001"],
                         stdout=subprocess.PIPE, text=True, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
        for _ in range(2)
    ]
    said = [[x for x in r.communicate(timeout=300)[0].splitlines() if x.startswith("ROWS")] for r in runs]
    assert len(said[0]) == 2 and said[0] == said[1]


def test_top_k_is_limited_before_the_shuffle(spark, data_root):
    plan = _plan(Q.top_customers_by_country(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_refresh_audit_from_observed_counts_equals_the_audit_query(spark, data_root):
    src = f"{data_root}/sf0.001"
    wh = Q.published(spark, src)
    published = sorted(map(tuple, spark.read.parquet(f"{wh.root}/cleaning_audit").collect()), key=repr)
    assert published == sorted(map(tuple, Q.cleaning_audit(spark, src).collect()), key=repr)


def test_published_marts_hold_the_rows_of_their_queries(spark, data_root):
    src = f"{data_root}/sf0.001"
    wh = Q.published(spark, src)
    for name in PUBLISHED:
        if name == "fact_sales":
            continue
        published = sorted(map(tuple, wh.table(spark, name).collect()), key=repr)
        assert published == sorted(map(tuple, getattr(Q, name)(spark, src).collect()), key=repr), name
