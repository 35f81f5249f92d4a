"""Run one job over a data folder and write its result as Parquet.

    zip -r tickmart.zip tickmart
    spark-submit --py-files tickmart.zip \\
        --conf spark.checkpoint.dir=hdfs:///shared/tickmart \\
        tickmart/__main__.py daily_ohlcv /data/feeds /data/out/daily_ohlcv

or ``python -m tickmart JOB DATA_DIR OUTPUT`` for a local session.
``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickmart.plans import decode_jobs, load_jobs, model_jobs, operator_jobs, stream_jobs

_MODULES = (model_jobs, decode_jobs, load_jobs, stream_jobs, operator_jobs)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public ``(spark, data_dir)`` job function, by name."""
    out = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            params = list(getattr(fn, "__annotations__", {}))
            if params[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("JOB, DATA_DIR and OUTPUT are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; use --list")
    spark = SparkSession.builder.appName(f"tickmart-{args.job}").getOrCreate()
    available[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
