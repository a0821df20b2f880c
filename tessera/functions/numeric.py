"""Exact arithmetic helpers.

Means and shares that are reported rounded must be rounded from the exact
ratio, not from a binary approximation of it: ``2.675`` held as a double is
slightly below ``2.675`` and would round down.  These helpers divide integers
(or fixed-point decimals) with integer division, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_up_units(numerator: Column | str, denominator: Column | str, digits: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero, in units of ``10**-digits``.

    The numerator may be an integer or a decimal with up to six fraction
    digits; the denominator must be a positive integer (a count).  The
    quotient is taken as ``(x - pmod(x, d)) / d``, which is a whole number, so
    no intermediate rounding happens.  Returns a LONG, or null when the
    denominator is null or zero.
    """
    num = _col(numerator).cast("decimal(38,6)")
    den = _col(denominator).cast("decimal(38,0)")
    twice_den = F.when(den > 0, den * F.lit(2))
    scaled = F.abs(num) * F.lit(2 * 10 ** digits) + den
    whole = ((scaled - F.pmod(scaled, twice_den)) / twice_den).cast("long")
    return F.when(num < 0, -whole).otherwise(whole)


def ratio_half_up_double(numerator: Column | str, denominator: Column | str, digits: int = 2) -> Column:
    """Exact ratio rounded half up to ``digits`` decimals, as DOUBLE."""
    return ratio_half_up_units(numerator, denominator, digits).cast("double") / F.lit(float(10 ** digits))


def ratio_half_up_decimal(numerator: Column | str, denominator: Column | str, digits: int = 2,
                          precision: int = 18) -> Column:
    """Exact ratio rounded half up to ``digits`` decimals, as DECIMAL(precision, digits)."""
    units = ratio_half_up_units(numerator, denominator, digits).cast("decimal(38,0)")
    return (units / F.lit(10 ** digits)).cast(f"decimal({precision},{digits})")


def round_to(col: Column | str, digits: int = 2) -> Column:
    """Round half up (Spark's ``round``)."""
    return F.round(_col(col), digits)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Division that gives null instead of failing on a zero denominator."""
    return F.try_divide(_col(numerator), _col(denominator))
