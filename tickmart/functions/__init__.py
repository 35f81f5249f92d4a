"""Reusable Column expressions: keys, time formats, calendar parts, JSON and
number parsing.  All are built-in Spark expressions, so they stay inside
whole-stage code generation."""

from tickmart.functions import jsonvar
from tickmart.functions.calendar import calendar_attributes
from tickmart.functions.keys import surrogate_key
from tickmart.functions.numbers import is_finite_number_text, round_half_up_long
from tickmart.functions.timefmt import (
    epoch_ms_to_iso,
    epoch_seconds_to_iso,
    instant_to_iso6,
    iso_instant,
    iso_to_date,
    iso_to_second,
)

__all__ = [
    "jsonvar",
    "calendar_attributes",
    "surrogate_key",
    "is_finite_number_text",
    "round_half_up_long",
    "epoch_ms_to_iso",
    "epoch_seconds_to_iso",
    "instant_to_iso6",
    "iso_instant",
    "iso_to_date",
    "iso_to_second",
]
