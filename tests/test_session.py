from tickmart.session import fresh_folder, table_path, use_utc, work_root


def test_scratch_folders_live_under_the_checkpoint_folder(spark):
    root = work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = fresh_folder(spark, "x"), fresh_folder(spark, "x")
    assert a != b
    assert a.startswith(root.replace("file:", "")) or a.startswith(root)


def test_utc_and_table_paths(spark):
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert table_path("/data/feeds", "trade_ticks") == "/data/feeds/trade_ticks.parquet"
    assert table_path("s3a://bucket/feeds", "trade_ticks") == "s3a://bucket/feeds/trade_ticks.parquet"
