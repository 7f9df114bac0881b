"""Typing rules for the date and usage cells of an export row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from overage_audit.functions.text import is_blank

# A usage cell, after removing surrounding spaces, must be a signed decimal
# numeral with an optional exponent; 'NaN', 'Infinity' and commas fail.
NUMBER_NUMERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Accepted date texts: ISO 'yyyy-mm-dd' and month-first 'm/d/yyyy', from year 1 on.
DATE_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z|^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def number_value(c: Column) -> Column:
    """Double value of a usage cell; NULL when blank or not a number."""
    core = F.trim(c)
    return F.when(core.rlike(NUMBER_NUMERAL), core.try_cast("double"))


def is_bad_number(c: Column) -> Column:
    return ~is_blank(c) & ~F.trim(c).rlike(NUMBER_NUMERAL)


def date_value(c: Column) -> Column:
    """Date of a bill-cycle cell written 'yyyy-mm-dd' or 'm/d/yyyy'.

    The text must name a real calendar date (no 2/30); anything else,
    including 'yyyy-mm' or 'TBD', gives NULL.
    """
    month, day, year = (F.split_part(c, F.lit("/"), F.lit(i)) for i in (1, 2, 3))
    iso = F.when(F.contains(c, F.lit("/")), F.concat_ws("-", year, month, day)).otherwise(c)
    return F.when(c.rlike(DATE_TEXT), iso.try_cast("date"))


def is_bad_date(c: Column) -> Column:
    return ~is_blank(c) & date_value(c).isNull()
