"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_attributes(d: Column | str) -> dict[str, Column]:
    """Year, quarter, month, ISO week, day of week and weekend flag.

    ``day_of_week`` counts Sunday as 0 and Saturday as 6; Spark's
    ``dayofweek`` starts at Sunday = 1, hence the shift.
    """
    d = F.col(d) if isinstance(d, str) else d
    dow = F.dayofweek(d) - 1
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "week": F.weekofyear(d),
        "day_of_week": dow,
        "is_weekend": dow.isin(0, 6),
    }
