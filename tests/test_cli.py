import os

from tickmart.__main__ import main


def test_runs_a_job(spark, data_root, tmp_path):
    out = str(tmp_path / "bars")
    assert main(["daily_ohlcv", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
