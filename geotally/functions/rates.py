"""Rates and identifiers derived from census counts and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _guarded(n: Column, renters: Column, value: Column) -> Column:
    # Branch order matters: no filings gives 0 even when renters is unknown.
    return (
        F.when(n == 0, F.lit(0))
        .when(renters == 0, F.lit(0))
        .when(renters.isNull(), F.lit(None))
        .otherwise(value)
    )


def _int_div(a: Column, b: Column) -> Column:
    """Exact integer division of non-negative whole numbers (SQL ``div``); NULL for 0."""
    return F.when(b != 0, F.call_function("div", a, b))


def filing_rate_whole(n_filings, renter_count) -> Column:
    """Filings per 100 renter households as a whole number, halves rounded up.

    Computed exactly on integers, ``(200·n + r) div (2·r)``, so 1/8 gives 13 and
    23/40 gives 58 (a float division would land just below the half). May exceed 100.
    """
    n = _col(n_filings).cast("long")
    r = _col(renter_count).cast("long")
    return _guarded(n, r, _int_div(n * 200 + r, r * 2)).cast("long")


def filing_rate_cents(n_filings, renter_count) -> Column:
    """Filings per 100 renter households to two decimals, halves rounded up, as decimal(18,2)."""
    n = _col(n_filings).cast("long")
    r = _col(renter_count).cast("long")
    hundredths = _int_div(n * 20000 + r, r * 2)
    value = (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")
    return _guarded(n, r, value).cast("decimal(18,2)")


def renter_rate(owner_count, renter_count) -> Column:
    """Renters as a whole percentage of households: 100 with only renters, 0 with none.

    The share is computed in floating point and rounded half to even, so 1/8 gives 12.
    """
    o = _col(owner_count)
    r = _col(renter_count)
    share = F.rint(r.cast("double") / (o + r).cast("double") * 100.0).cast("long")
    return (
        F.when((o == 0) & (r > 0), F.lit(100).cast("long"))
        .when(o == 0, F.lit(0).cast("long"))
        .when(r == 0, F.lit(0).cast("long"))
        .otherwise(share)
    )


def households(owner_count, renter_count) -> Column:
    """Owners plus renters; NULL when either is NULL."""
    return (_col(owner_count) + _col(renter_count)).cast("int")


def populated(owner_count, renter_count) -> Column:
    """Any households, with SQL NULL logic: a NULL count passes if the other is positive."""
    return (_col(renter_count) > 0) | (_col(owner_count) > 0)


def strip_leading_zeros(c) -> Column:
    """Removes leading '0' characters only (spaces and other characters stay)."""
    return F.regexp_replace(_col(c), r"^0+", "")


def block_group_id(tractce, blkgrpce, trim_first: bool = True) -> Column:
    """Short block-group id: tract code without leading zeros followed by the group digit.

    ``trim_first`` trims the tract before joining; otherwise the joined text is
    trimmed, which differs only for an all-zero code ('0' against '').
    """
    if trim_first:
        return F.concat(strip_leading_zeros(tractce), _col(blkgrpce))
    return strip_leading_zeros(F.concat(_col(tractce), _col(blkgrpce)))
