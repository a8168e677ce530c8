"""Sources and sinks: CSV leniency and round trips, Parquet replacement,
partitioned folders, JDBC and the generators. Rows are made up for the tests."""

import os
import uuid
from decimal import Decimal

from pyspark.sql import functions as F
from martforge.sources import catalog
from martforge.sources.parquet import overwrite_parquet, overwrite_partitioned


def test_parquet_overwrite_replaces(spark, tmp_path):
    path = str(tmp_path / "t")
    overwrite_parquet(spark.range(100).withColumnRenamed("id", "x"), path)
    back = overwrite_parquet(spark.range(3).withColumnRenamed("id", "x"), path)
    assert sorted(r.x for r in back.collect()) == [0, 1, 2]
    back = overwrite_parquet(spark.range(3).withColumnRenamed("id", "x"), path)
    assert back.count() == 3


def test_partitioned_overwrite_drops_old_partitions_and_keeps_text(spark, tmp_path):
    path = str(tmp_path / "p")
    old = spark.createDataFrame([(1, "Gone")], "id long, country string")
    overwrite_partitioned(old, path, "country")
    rows = [(1, "007"), (2, " Oman\t"), (3, ""), (4, "Égypte"), (5, "a/b=c")]
    back = overwrite_partitioned(spark.createDataFrame(rows, "id long, country string"), path, "country")
    assert back.columns == ["id", "country"] and dict(back.dtypes)["country"] == "string"
    assert sorted(tuple(r) for r in back.collect()) == [(1, "007"), (2, " Oman\t"), (3, None), (4, "Égypte"), (5, "a/b=c")]
    assert not any(d.startswith("country=Gone") for d in os.listdir(path))


def test_partition_filter_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "f")
    back = overwrite_partitioned(spark.createDataFrame([(1, "A"), (2, "B")], "id long, country string"), path, "country")
    plan = back.where(F.col("country") == "A")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(country" in plan


def test_recovery_registers_missing_partitions(spark, tmp_path):
    rows = spark.createDataFrame([(1, "A"), (2, "B"), (3, "B")], "id long, country string")
    back = overwrite_partitioned(rows, str(tmp_path / "f"), "country")
    catalog.create_database(spark, "recovery_test")
    catalog.register_table(spark, "recovery_test", "fact", str(tmp_path / "f"), back.schema, "country")
    assert catalog.partition_row_counts(spark, "recovery_test", "fact", "country").count() == 0
    catalog.recover_partitions(spark, "recovery_test", "fact")
    assert sorted(map(tuple, catalog.partition_row_counts(spark, "recovery_test", "fact", "country").collect())) == [("A", 1), ("B", 2)]


def test_scale_settings_bound_task_counts():
    from martforge.tuning import MAX_INPUT_SPLITS, MAX_SHUFFLE_PARTITIONS, scale_settings

    small = scale_settings(10 * 1024 * 1024)
    assert small["spark.sql.shuffle.partitions"] == "8"
    huge = scale_settings(100 * 1024 ** 4)
    assert int(huge["spark.sql.shuffle.partitions"]) == MAX_SHUFFLE_PARTITIONS
    assert 100 * 1024 ** 4 / int(huge["spark.sql.files.maxPartitionBytes"]) <= MAX_INPUT_SPLITS
