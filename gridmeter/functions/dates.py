"""Install dates from separate year, month and day columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def install_date(year: str, month: str, day: str) -> Column:
    """Date of (year, month, day) with a null or 0 month or day taken as 1.

    Impossible dates (month 13, 30 February, negative parts) and a null year
    give null instead of raising, so the row can be refused by rule.
    """
    m = F.coalesce(F.nullif(F.col(month), F.lit(0)), F.lit(1))
    d = F.coalesce(F.nullif(F.col(day), F.lit(0)), F.lit(1))
    y = F.col(year)
    stamp = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))
    # Spark accepts year 0 and negative years; calendar dates start at year 1.
    return F.when(y.between(1, 9999), stamp.cast("date"))
