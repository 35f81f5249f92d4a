"""One table of everything the three feeds reject, with the reason and the original text.

Once a decoder or a source is mended, the rows of a reason can be selected and
their ``content`` decoded again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.sources.messages import classify_messages
from tickmart.sources.payloads import pick_run_date_record, sentiment_envelopes, with_elements


def _rejects(feed: str, rows: DataFrame, record_id: str, reason: str | Column, content: str) -> DataFrame:
    found = rows.withColumn("reason", F.col(reason) if isinstance(reason, str) else reason).where("reason is not null")
    return found.select(F.lit(feed).alias("feed"), F.col(record_id).alias("record_id"), "reason", F.col(content).alias("content"))


def quarantine(messages: DataFrame, market_payloads: DataFrame, sentiment_payloads: DataFrame) -> DataFrame:
    """Rejected records of all feeds: ``feed``, ``record_id``, ``reason`` and ``content``.

    Trade messages carry the reasons of their validation.  A market capture is
    rejected as ``bad_body`` (no JSON array), ``empty`` or ``missing_field`` (a
    coin without id, symbol or name); a sentiment capture as ``bad_body`` (no JSON
    object), ``api_error`` or ``no_record`` (no reading of its run date).
    """
    markets = with_elements(market_payloads.withColumn("content", F.col("body")))
    market_reason = (
        F.when(F.col("elements").isNull(), "bad_body").when(F.size("elements") == 0, "empty").when(~F.col("complete"), "missing_field")
    )
    moods = pick_run_date_record(sentiment_envelopes(sentiment_payloads.withColumn("content", F.col("body"))))
    mood_reason = (
        F.when(F.col("status") == "unparsable", "bad_body").when(F.col("status") == "error", "api_error").when(F.col("picked").isNull(), "no_record")
    )
    return (
        _rejects("trades", classify_messages(messages), "seq", "reason", "value")
        .unionByName(_rejects("markets", markets, "payload_id", market_reason, "content"))
        .unionByName(_rejects("sentiment", moods, "payload_id", mood_reason, "content"))
    )
