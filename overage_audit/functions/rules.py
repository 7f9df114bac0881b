"""The audit rule: what a charge should have been and which label it gets.

A charge is recomputed at RATE dollars per *started* GB over the allowance.
The usage rule is the one written back to the disputes table; the claim
rule is the earlier variant that zeroes the true GB when the whole charge
was claimed back. Both label with the same three tests, first match wins,
and a comparison with NULL never holds, so a missing input leaves the label
NULL instead of guessing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from overage_audit.config import INVALID, OVERCHARGE, RATE, VALID


def billed_gb(data_overage: Column, rate: int = RATE) -> Column:
    """Whole GB implied by the billed dollars: ceiling(dollars / rate)."""
    return F.ceil(data_overage / F.lit(rate)).cast("bigint")


def true_gb(allowance: Column, true_usage: Column) -> Column:
    """Started GB over the allowance, 0 within it, NULL if either is NULL.

    The difference is taken in double precision as stored, so
    ceiling(2.2 - 1.2) is 2; it is deliberately not clamped with greatest(),
    which would turn NULL into 0.
    """
    return (
        F.when(true_usage <= allowance, F.lit(0).cast("bigint"))
        .otherwise(F.ceil(true_usage - allowance))
        .cast("bigint")
    )


def claim_true_gb(data_overage: Column, asking_cred: Column, allowance: Column, true_usage: Column) -> Column:
    """Earlier measure: 0 when the whole charge was claimed back, otherwise
    the unclamped rounded-up excess, negative under the allowance."""
    return (
        F.when(asking_cred == data_overage, F.lit(0).cast("bigint"))
        .otherwise(F.ceil(true_usage - allowance))
        .cast("bigint")
    )


def true_charge(gb: Column, rate: int = RATE) -> Column:
    """Dollars that should have been billed for ``gb`` started GB; NULL when no
    64-bit number holds them, so one absurd usage leaves only its own row
    unlabelled."""
    return F.try_multiply(gb, F.lit(rate).cast("bigint"))


def label(allowance: Column, true_usage: Column, data_overage: Column,
          billed: Column, gb: Column, charge: Column) -> Column:
    """INVALID / OVERCHARGE / VALID, first test that holds, else NULL."""
    return (
        F.when((allowance >= true_usage) & (charge == 0), F.lit(INVALID))
        .when((gb < billed) & (charge > 0), F.lit(OVERCHARGE))
        .when((gb >= billed) & (charge >= data_overage), F.lit(VALID))
    )


def usage_label(allowance: Column, true_usage: Column, data_overage: Column, rate: int = RATE) -> Column:
    """The usage rule, written back to the disputes table."""
    gb = true_gb(allowance, true_usage)
    return label(allowance, true_usage, data_overage, billed_gb(data_overage, rate), gb, true_charge(gb, rate))


def claim_label(allowance: Column, true_usage: Column, data_overage: Column,
                asking_cred: Column, rate: int = RATE) -> Column:
    """The claim rule: the same tests over the claim-based true GB."""
    gb = claim_true_gb(data_overage, asking_cred, allowance, true_usage)
    return label(allowance, true_usage, data_overage, billed_gb(data_overage, rate), gb, true_charge(gb, rate))


def charge_difference(data_overage: Column, charge: Column) -> Column:
    """Signed dollars billed beyond what should have been charged, exact in cents;
    NULL when they don't fit twelve digits."""
    return (data_overage - charge).try_cast("decimal(12,2)")
