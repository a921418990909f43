"""Exact rounding of ratios and shared rounding of doubles.

Report ratios are exact rationals (counts over counts, cents over counts).
They are rounded half away from zero in integer arithmetic, so the result
never depends on how a decimal or double quotient was truncated first:

    round(n / d, s) = sign(n) * ((2*|n|*10^s + d) div (2*d)) / 10^s,  d > 0

Inexact doubles (means of doubles, interpolated percentiles) share one
formula, sign(x) * floor(|x| * 10^s + 0.5) / 10^s.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(money: Column | str) -> Column:
    """A decimal(.,2) amount as an exact integer number of cents."""
    return (_col(money) * 100).cast(_WIDE)


def ratio(num: Column | str, den: Column | str, scale: int = 2) -> Column:
    """num / den for integer-valued columns, rounded half away from zero.

    NULL when either side is NULL or den is 0. Returns a double.
    """
    n = _col(num).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    p = F.lit(10**scale).cast(_WIDE)
    two = F.lit(2).cast(_WIDE)
    k = F.call_function("div", two * F.abs(n) * p + F.abs(d), two * F.abs(d))
    signed = F.when((n < 0) != (d < 0), -k).otherwise(k)
    return F.when(d != 0, signed.cast("double") / float(10**scale))


def pct(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """100 * part / whole for counts, exactly rounded; NULL when whole is 0."""
    return ratio(_col(part).cast(_WIDE) * 100, whole, scale)


def money_pct(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """100 * part / whole for two money amounts, exactly rounded."""
    return ratio(cents(part) * 100, cents(whole), scale)


def money_per(amount: Column | str, count: Column | str, scale: int = 2) -> Column:
    """A money amount divided by a count, exactly rounded (e.g. average order value)."""
    return ratio(cents(amount), _col(count).cast(_WIDE) * 100, scale)


def round_half_away(x: Column | str, scale: int = 2) -> Column:
    """Round an inexact double half away from zero."""
    c = _col(x).cast("double")
    p = float(10**scale)
    return F.signum(c) * F.floor(F.abs(c) * p + 0.5) / p


def safe_div(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when den is 0 or NULL (never raises)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


#: Least common multiple of 1 to 20.
SCORE_PARTS = 232_792_560


def score_parts(score: Column | str) -> Column:
    """An order's mean score as a whole number of parts of 1/232792560, exact for up to 20 reviews."""
    return F.round(_col(score) * SCORE_PARTS).cast(_WIDE)


def mean_score(score: Column | str, scale: int = 2) -> Column:
    """Aggregate: the mean of per-order mean scores, rounded half away from zero.

    An order's mean is a sum of whole scores over its number of reviews, so in
    parts of 1/232792560 it is a whole number for up to 20 reviews; adding
    these keeps ties exact where a mean of doubles would not.
    """
    return ratio(F.sum(score_parts(score)), F.count(_col(score)).cast(_WIDE) * SCORE_PARTS, scale)
