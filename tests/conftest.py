import datetime
import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW = ["customers", "products", "customer_orders", "order_items", "payments", "refund_lines"]


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="martforge-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("martforge-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


def duck_for(folder):
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalise(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = round(v, 6)
            elif isinstance(v, decimal.Decimal):
                v = round(float(v), 6)
            elif isinstance(v, datetime.datetime):
                v = v.replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, con, sql):
    got = normalise(spark_df.collect())
    want = normalise(con.sql(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
