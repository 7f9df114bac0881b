"""Currency text to exact two-place amounts, and recovery-rate text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from overage_audit.functions.text import is_blank

# What is left of a money cell after removing '$', ',' and surrounding
# spaces must be a plain decimal numeral with an optional leading minus.
MONEY_NUMERAL = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def money_core(c: Column) -> Column:
    return F.trim(F.regexp_replace(c, r"[$,]", ""))


def money_value(c: Column) -> Column:
    """Parse currency text such as '$1,234.50' or ' 15 ' into decimal(10,2).

    Rounds half up to four places, then half up to two, the way a money
    type followed by a two-place decimal does, so '1.00495' gives 1.01.
    Values that do not fit decimal(10,2) and text that is not money give
    NULL; use :func:`is_bad_money` to tell the two apart from a blank cell.
    """
    core = money_core(c)
    return F.when(
        core.rlike(MONEY_NUMERAL),
        core.try_cast("decimal(19,4)").try_cast("decimal(10,2)"),
    )


def is_bad_money(c: Column) -> Column:
    """A cell that holds something (not NULL, not only spaces) that is not money."""
    return ~is_blank(c) & money_value(c).isNull()


def rate_text(credits: Column, charges: Column) -> Column:
    """100 * credits / charges as text with two decimals and '%', e.g. '54.55%'.

    Rounded half away from zero in exact integer arithmetic on cents, so no
    intermediate rounding can move the last digit. A zero, NULL or missing
    denominator, or NULL credits, gives just '%' instead of failing the job.
    """
    c = (credits * 100).cast("decimal(38,0)")
    b = (charges * 100).cast("decimal(38,0)")
    hundredths = F.call_function("div", F.abs(c) * 20000 + F.abs(b), F.abs(b) * 2)
    negative = (F.signum(c) * F.signum(b)) < 0
    text = F.format_string(
        "%s%d.%02d%%",
        F.when(negative & (hundredths > 0), F.lit("-")).otherwise(F.lit("")),
        F.call_function("div", hundredths, F.lit(100)),
        hundredths % 100,
    )
    return F.when(credits.isNull() | charges.isNull() | (charges == 0), F.lit("%")).otherwise(text)
