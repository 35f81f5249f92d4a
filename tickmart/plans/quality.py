"""The quality gate: every declared check evaluated on a fresh build.

Checks are declared as data (model, columns, kind).  Not-null checks of one
model are counted in a single aggregation; unique, accepted-value and
relationship checks each run one aggregation or anti join.  The report has
one row per check; offending rows of failing checks are written next to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.operators.checks import ACCEPTED_LABELS, orphan_keys, repeated_values, unaccepted_values

# Declared not-null columns per model.
NOT_NULL = {
    "stg_markets": ["coin_id", "symbol", "market_date", "current_price_usd", "market_cap_usd"],
    "stg_sentiment": ["score_date", "score", "classification"],
    "stg_trades": ["trade_id", "symbol", "price", "trade_date"],
    "daily_ohlcv": ["symbol", "trade_date", "open_price", "vwap"],
    "coin_daily_metrics": ["coin_id", "market_date", "close_price", "market_cap_usd"],
    "dim_coin": ["coin_key", "coin_id", "symbol", "first_seen_date"],
    "dim_date": ["date_key", "full_date", "year", "is_weekend"],
    "dim_sentiment": ["sentiment_key", "score_date", "score", "classification"],
    "fact_trades": ["trade_id", "date_key", "coin_key", "open_price", "close_price", "volume_usd", "market_cap_usd"],
}

# Declared unique column sets per model.
UNIQUE = {
    "stg_sentiment": [["score_date"]],
    "stg_trades": [["symbol", "trade_id"]],
    "dim_coin": [["coin_key"], ["coin_id"]],
    "dim_date": [["date_key"], ["full_date"]],
    "dim_sentiment": [["sentiment_key"], ["score_date"]],
    "fact_trades": [["trade_id"]],
}

# Declared accepted-label columns.
ACCEPTED = {"stg_sentiment": "classification", "dim_sentiment": "classification"}

# Declared relationships: (child model, column) -> (parent model, column).
RELATIONSHIPS = {("fact_trades", "date_key"): ("dim_date", "date_key"), ("fact_trades", "coin_key"): ("dim_coin", "coin_key")}


@dataclass
class GateResult:
    report: DataFrame
    passed: bool


class QualityGateFailed(RuntimeError):
    pass


def declared_check_count() -> int:
    return (
        sum(len(v) for v in NOT_NULL.values())
        + sum(len(v) for v in UNIQUE.values())
        + len(ACCEPTED)
        + len(RELATIONSHIPS)
    )


def _row(model: str, column: str, check: str, failures) -> list:
    return [F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(check).alias("check_name"),
            failures.cast("bigint").alias("failures")]


def evaluate(models: dict[str, DataFrame]) -> tuple[DataFrame, dict[tuple[str, str, str], DataFrame]]:
    """The check report and, per check, a DataFrame of its offending rows."""
    parts: list[DataFrame] = []
    offending: dict[tuple[str, str, str], DataFrame] = {}
    for model, cols in NOT_NULL.items():
        df = models[model]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("n")) for c in cols])).alias("x")
        )
        parts.append(
            stacked.select(
                F.lit(model).alias("model"),
                F.col("x.c").alias("column_name"),
                F.lit("not_null").alias("check_name"),
                F.col("x.n").cast("bigint").alias("failures"),
            )
        )
        for c in cols:
            offending[(model, c, "not_null")] = df.where(F.col(c).isNull())
    for model, sets in UNIQUE.items():
        for cols in sets:
            rep = repeated_values(models[model], cols)
            name = ",".join(cols)
            parts.append(rep.agg(*_row(model, name, "unique", F.count(F.lit(1)))))
            offending[(model, name, "unique")] = rep
    for model, col in ACCEPTED.items():
        bad = unaccepted_values(models[model], col, ACCEPTED_LABELS)
        parts.append(bad.agg(*_row(model, col, "accepted_values", F.count(F.lit(1)))))
        offending[(model, col, "accepted_values")] = bad
    for (child, ccol), (parent, pcol) in RELATIONSHIPS.items():
        orphans = orphan_keys(models[child], models[parent], {ccol: pcol})
        parts.append(orphans.agg(*_row(child, ccol, "relationships", F.count(F.lit(1)))))
        offending[(child, ccol, "relationships")] = orphans
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report, offending


def quality_gate(spark: SparkSession, models: dict[str, DataFrame], out_folder: str) -> GateResult:
    """Evaluate every check, write the report, each failing check's offending
    rows and the run's status, and tell whether the run passed.

    The report has one row per declared check (a bounded list), so it is
    brought to the driver to decide which offending-row sets to write.
    """
    report, offending = evaluate(models)
    report.write.mode("overwrite").parquet(f"{out_folder}/report")
    written = spark.read.parquet(f"{out_folder}/report")
    failing = [
        (r["model"], r["column_name"], r["check_name"])
        for r in written.where(F.col("failures") > 0).select("model", "column_name", "check_name").collect()
    ]
    for key in failing:
        model, col, check = key
        offending[key].write.mode("overwrite").parquet(
            f"{out_folder}/offending/{model}/{check}/{col.replace(',', '__')}"
        )
    status = spark.createDataFrame([("failed" if failing else "passed", len(failing))], "status string, failing_checks int")
    status.write.mode("overwrite").parquet(f"{out_folder}/status")
    return GateResult(report=written, passed=not failing)


def assert_passed(result: GateResult) -> None:
    if not result.passed:
        raise QualityGateFailed("data-quality checks failed; see the quality report")
