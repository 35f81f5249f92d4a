"""Conversions between epoch numbers, ISO-8601 text and Spark time types.

Formatting assumes the session time zone is UTC (see
:func:`tickmart.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix every ISO text in the feeds ends with.
UTC_OFFSET = "+00:00"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_iso(ms: Column | str) -> Column:
    """Epoch milliseconds to ``yyyy-MM-ddTHH:mm:ss[.ffffff]+00:00``.

    The six-digit fraction is written only when the millisecond part is not
    zero, like Python's ``datetime.isoformat``.
    """
    ms = _c(ms)
    frac = F.pmod(ms, F.lit(1000))
    base = F.date_format(F.timestamp_millis(ms), "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.when(
        frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 3, "0"), F.lit("000"))
    ).otherwise(F.lit(""))
    return F.when(ms.isNotNull(), F.concat(base, fraction, F.lit(UTC_OFFSET)))


def epoch_seconds_to_iso(seconds: Column | str) -> Column:
    """Epoch seconds to ``yyyy-MM-ddTHH:mm:ss+00:00``."""
    s = _c(seconds)
    return F.concat(
        F.date_format(F.timestamp_seconds(s), "yyyy-MM-dd'T'HH:mm:ss"), F.lit(UTC_OFFSET)
    )


def instant_to_iso6(ts: Column | str) -> Column:
    """An instant to ISO text with six fraction digits and ``+00:00``."""
    return F.concat(
        F.date_format(_c(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit(UTC_OFFSET)
    )


def iso_to_second(text: Column | str) -> Column:
    """First 19 characters as a wall-clock timestamp: fraction and offset
    are dropped, not applied."""
    return F.substring(_c(text), 1, 19).try_cast("timestamp_ntz")


def iso_to_date(text: Column | str) -> Column:
    """First 10 characters as a date."""
    return F.substring(_c(text), 1, 10).try_cast("date")


def iso_instant(text: Column | str) -> Column:
    """Full ISO text, fraction and offset applied, as an instant."""
    return _c(text).try_cast("timestamp")
