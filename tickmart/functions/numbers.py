"""Number parsing helpers for decimal text coming from the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain or exponent decimal notation, as the exchange sends prices and sizes.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_finite_number_text(text: Column) -> Column:
    """True when the text is a decimal number whose double value is finite.

    ``NaN``, ``Infinity``, empty text and anything non-numeric are false.
    """
    as_double = text.try_cast("double")
    return (
        text.isNotNull()
        & text.rlike(DECIMAL_TEXT)
        & as_double.isNotNull()
        & ~F.isnan(as_double)
        & (F.abs(as_double) != F.lit(float("inf")))
    )


def round_half_up_long(value: Column) -> Column:
    """Round a decimal value half away from zero to a whole ``bigint``."""
    return F.round(value, 0).try_cast("bigint")
