"""Hashed surrogate keys for the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that joins the key fields before hashing.
KEY_SEPARATOR = "|"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the fields as text, joined by ``|``.

    A null field hashes as the empty string (``concat_ws`` alone would skip
    it and shift the remaining fields).  Dates hash as ``yyyy-MM-dd``.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
        for c in cols
    ]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))
