"""Path-based Parquet tables: typed reads that tolerate a missing folder."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)


def read_or_empty(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    """The table at ``path`` with ``schema``; an empty frame when the folder
    does not exist yet (a missing partition or table means no rows)."""
    try:
        df = spark.read.options(**options).schema(schema).parquet(path)
        df.schema  # resolves the path now, so a missing folder raises here
        return df.select(*schema.names)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty table with ``schema`` at ``path`` if nothing is there;
    an existing table is left as it is."""
    try:
        spark.read.schema(schema).parquet(path).schema
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
        else:
            raise


def written(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to the new folder ``folder`` and read it back."""
    df.write.parquet(folder)
    log.info("wrote %s", folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def writing_tasks(spark: SparkSession) -> int:
    """Tasks that share the folders of one partitioned write: enough to keep every core busy."""
    return 2 * spark.sparkContext.defaultParallelism


def deal_folders(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Share the partitions named by ``keys`` out among all cores, each to one task.

    Making a folder and its file takes longer than writing a few rows into it.
    Tasks merged by size would leave thousands of small folders to one core.
    """
    return df.repartition(writing_tasks(df.sparkSession), *keys)


#: Characters that Spark writes as %XX in the names of partition folders.
_ESCAPED = frozenset("\"#%'*/:=?\\\x7f{[]^") | {chr(c) for c in range(1, 32)}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _partition_name(column: str, value: object) -> str:
    """The folder name of a partition, with characters escaped that mean something in a path pattern."""
    text = _NULL_PARTITION if value is None or value == "" else "".join(f"%{ord(c):02X}" if c in _ESCAPED else c for c in str(value))
    return f"{column}={text}".replace(",", "\\,").replace("}", "\\}")


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, columns: Sequence[str], values: Iterable[Sequence[object]]
) -> DataFrame:
    """The rows of the given partitions of the table at ``path``.

    ``columns`` are the first partition columns and each of ``values`` holds one
    value for each of them.  The partitions' own folders are looked up, so no
    other folder is listed or read, however many the table has.  Partitions that
    don't exist have no rows.
    """
    parent, table = path.rstrip("/").rsplit("/", 1)
    folders = sorted({"/".join([table, *map(_partition_name, columns, row)]) for row in values})
    if not folders:
        return spark.createDataFrame([], schema)
    # alternatives that hold a slash are looked up one by one instead of matched against a listing
    found = read_or_empty(spark, f"{parent}/{{{','.join(folders)}}}", schema, basePath=path)
    return found.select(*schema.names)


def touched(rows: DataFrame, columns: Sequence[str]) -> list[tuple]:
    """The distinct values of partition columns in one batch, at most one for each partition that it touches."""
    return [tuple(r) for r in rows.select(*columns).distinct().collect()]
