"""JSON helpers on Spark's VARIANT type.

Variant parsing keeps keys case-sensitive (``t`` and ``T`` are different
fields) and records each value's JSON type, which the validity rules need.
All helpers are built-in SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variant type names that hold a JSON integer.
INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse_json(text: Column) -> Column:
    """Parse JSON text to a variant; null when the text is not valid JSON."""
    return F.try_parse_json(text)


def kind(v: Column) -> Column:
    """JSON type of a variant: ``OBJECT``, ``ARRAY``, ``STRING``, ``BIGINT``,
    ``DECIMAL``, ``DOUBLE``, ``BOOLEAN``, ``VOID`` (JSON null); SQL null when
    the variant itself is missing."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z_]+)", 1)


def member(v: Column, key: str) -> Column:
    """The member ``key`` as a variant (SQL null when absent, a VOID variant
    when it is JSON null)."""
    return F.variant_get(v, f"$.{key}", "variant")


def text(v: Column, key: str) -> Column:
    """The member as text: a string without quotes, a number as its
    literal, other values as JSON; null when absent or JSON null."""
    return F.try_variant_get(v, f"$.{key}", "string")


def typed(v: Column, key: str, type_name: str) -> Column:
    """The member cast to a Spark type, null when absent or not castable."""
    return F.try_variant_get(v, f"$.{key}", type_name)


def present(v: Column, key: str) -> Column:
    """True when the member exists and is not JSON null."""
    k = kind(member(v, key))
    return k.isNotNull() & (k != "VOID")


def parse_once(df: DataFrame) -> DataFrame:
    """Keep per-row parsed columns from being recomputed downstream.

    Spark pushes a later filter below the projection that parsed the JSON
    and substitutes every reference to the parsed column with the parsing
    expression itself, so a validity filter would parse each message many
    times.  Passing the row through a one-element ``inline`` generator stops
    that: filters on its output stay above it, and the parse runs once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
