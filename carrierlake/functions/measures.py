"""Exact ratio and mean arithmetic for the reports.

Percentages and means are rounded half away from zero from exact integer
arithmetic, never from a pre-rounded decimal or a double, so results do not
depend on intermediate scales.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carrierlake.functions.text import col_

_WIDE = "decimal(30,0)"


def _floor_div(x: Column, y: Column) -> Column:
    """Exact floor(x / y) for integral decimals x >= 0 and y > 0."""
    return ((x - F.pmod(x, y)) / y).cast(_WIDE)


def rounded_quotient(num: Column, den: Column) -> Column:
    """round-half-away-from-zero(num / den) for integral num and den > 0."""
    num = num.cast(_WIDE)
    den = den.cast(_WIDE)
    mag = _floor_div((F.abs(num) * 2 + den).cast(_WIDE), (den * 2).cast(_WIDE))
    return F.when(num < 0, -mag).otherwise(mag)


def pct(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole as decimal(5,2), half away from zero; NULL if whole is 0."""
    part, whole = col_(part), col_(whole)
    hundredths = rounded_quotient(part.cast(_WIDE) * 10000, whole)
    return F.when(whole > 0, (hundredths / 100).cast("decimal(5,2)"))


def pct_of_amounts(part_cents: Column | str, whole_cents: Column | str, out: str = "decimal(12,2)") -> Column:
    """100 * part / whole for cent amounts, half away from zero; NULL if whole is 0."""
    part, whole = col_(part_cents), col_(whole_cents)
    hundredths = rounded_quotient(part.cast(_WIDE) * 10000, whole)
    return F.when(whole > 0, (hundredths / 100).cast(out))


def cents(amount: Column | str) -> Column:
    """A decimal(.,2) money value as an exact integral number of cents."""
    return (col_(amount) * 100).cast(_WIDE)


def mean_from_cents(total_cents: Column | str, count: Column | str,
                    out: str = "decimal(12,2)") -> Column:
    """Exact mean of money values given their sum in cents, rounded to cents."""
    total_cents, count = col_(total_cents), col_(count)
    return F.when(count > 0, (rounded_quotient(total_cents, count) / 100).cast(out))


def diff_of_means(s1: Column, n1: Column, s2: Column, n2: Column,
                  out: str = "decimal(13,2)") -> Column:
    """Exact s1/n1 - s2/n2 (sums in cents), rounded half away from zero to cents."""
    num = s1.cast(_WIDE) * n2.cast(_WIDE) - s2.cast(_WIDE) * n1.cast(_WIDE)
    den = n1.cast(_WIDE) * n2.cast(_WIDE)
    return (rounded_quotient(num, den) / 100).cast(out)


def sign_of_diff(s1: Column, n1: Column, s2: Column, n2: Column) -> Column:
    """Sign of s1/n1 - s2/n2, computed exactly by cross multiplication."""
    num = s1.cast(_WIDE) * n2.cast(_WIDE) - s2.cast(_WIDE) * n1.cast(_WIDE)
    return F.signum(num)


def mean_sort_key(total_cents: Column | str, count: Column | str) -> Column:
    """Orders groups by their mean, ``total_cents`` (not negative) over ``count``; equal means get equal keys.

    The key is the mean's whole part and its first 30 decimal places.  Two
    different means s1/n1 and s2/n2 differ by at least 1/(n1*n2), so it tells
    them apart for groups of up to 10^15 rows each.
    """
    n = col_(count).cast("decimal(38,0)")
    rest, parts = col_(total_cents).cast("decimal(38,0)"), []
    for _ in range(3):
        left = F.pmod(rest, n)
        parts.append(((rest - left) / n).cast(_WIDE))
        rest = (left.cast("decimal(15,0)") * F.lit(10**15).cast("decimal(16,0)")).cast("decimal(38,0)")
    return F.struct(*[part.alias(f"part_{i}") for i, part in enumerate(parts)])
