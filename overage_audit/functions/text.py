"""Text normalization used when comparing statuses and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized(c: Column) -> Column:
    """Upper-case and drop trailing spaces, so 'Pending ' and 'pending'
    compare equal to 'PENDING'. Leading spaces and inner text are kept."""
    return F.upper(F.rtrim(c))


def is_blank(c: Column) -> Column:
    """True for NULL or a cell holding only spaces (or nothing)."""
    return c.isNull() | (F.trim(c) == "")


def too_long(c: Column, width: int) -> Column:
    """More than ``width`` characters (Unicode code points, nothing trimmed),
    not all of them spaces."""
    return (F.char_length(c) > width) & ~is_blank(c)
