"""Text helpers: white-space stripping and character lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around type words: space, tab, line feed, carriage return.
STRIP_CHARS = " \t\n\r"


def strip_ws(column) -> Column:
    """Remove surrounding spaces, tabs, CR and LF (plain ``trim`` only drops spaces)."""
    c = F.col(column) if isinstance(column, str) else column
    return F.btrim(c, F.lit(STRIP_CHARS))


def char_length(column) -> Column:
    """Length in Unicode code points."""
    c = F.col(column) if isinstance(column, str) else column
    return F.char_length(c)
