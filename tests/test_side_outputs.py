"""What decoders and loads leave out is written beside their result."""

import datetime as dt
from tickmart.session import fresh_folder, table_path
from tickmart.sources import raw

NOON = dt.datetime(2024, 3, 1, 12)


def outputs(spark, monkeypatch, module, job, **frames):
    """Run a job over small tables; its result, and the rows of each folder it wrote by label."""
    data, folders = fresh_folder(spark, "small-tables"), {}
    for name, frame in frames.items():
        frame.write.parquet(table_path(data, name))

    def labelled(session, label):
        return folders.setdefault(label, fresh_folder(session, label))

    monkeypatch.setattr(module, "fresh_folder", labelled)
    result = job(spark, data).collect()
    return result, {label: spark.read.parquet(folder).collect() for label, folder in folders.items()}


def test_requested_pair_days_without_ticks_are_empty_in_the_audit(spark):
    audit = spark.createDataFrame([("A", "2024-03-01", "loaded", 3, 3)], "load_symbol string, load_dt string, status string, landed_rows long, loaded_rows long")
    requested = spark.createDataFrame([("A", "2024-03-01"), ("B", "2024-03-01")], "load_symbol string, load_dt string")
    found = {(r.load_symbol, r.status, r.landed_rows) for r in raw.with_empty_pair_days(audit, requested).collect()}
    assert found == {("A", "loaded", 3), ("B", "empty", 0)}
