"""Where tables go if the session names no warehouse."""

import os
from types import SimpleNamespace

import pytest

from martforge.session import output_dir, run_root, warehouse_root


def session(master, checkpoints="hdfs://store/checkpoints", **settings):
    default = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse"}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: checkpoints)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, *other: (default | settings).get(key, *other)), sparkContext=context)


@pytest.mark.parametrize("master", ["spark://host:7077", "yarn", "k8s://https://host", "local-cluster[3,4,1024]"])
def test_a_cluster_without_a_warehouse_publishes_in_its_shared_folder(master):
    spark = session(master)
    assert warehouse_root(spark) == "hdfs://store/checkpoints/martforge"
    assert output_dir(spark, "landing").startswith("hdfs://store/checkpoints/martforge/landing-")
    assert run_root(spark, "/data", "2026-01-01").startswith("hdfs://store/checkpoints/martforge/run-")


def test_named_folders_and_local_mode_keep_theirs():
    named = {"spark.sql.warehouse.dir": "hdfs://store/warehouse"}
    assert warehouse_root(session("yarn", **named)) == "hdfs://store/warehouse/martforge"
    assert warehouse_root(session("yarn", **{"martforge.warehouse.root": "hdfs://store/own/"})) == "hdfs://store/own"
    assert warehouse_root(session("local[4]")) == f"file:{os.getcwd()}/spark-warehouse/martforge"
