"""The command line runs a query into a folder, after sizing the session."""

from martforge.__main__ import main
from martforge.tuning import input_bytes, scale_settings


def test_query_command_writes_the_result(spark, data_root, tmp_path):
    src = f"{data_root}/sf0.001"
    keys = list(scale_settings(input_bytes(spark, src)))
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        assert main(["query", "daily_sales", "--raw", src, "--out", str(tmp_path / "daily")]) == 0
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    written = spark.read.parquet(str(tmp_path / "daily"))
    assert written.count() > 0 and written.columns[:3] == ["year", "month", "day"]
