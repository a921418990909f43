"""Student t tail probabilities and quantiles as vectorised Spark functions.

Spark has no t distribution. These pandas UDFs run only on result rows (one
per test), never on the data path.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# nodes and weights of the half-line rule s = exp(pi/2 * sinh(k)); it covers every scale of s that doubles can hold
_STEP = 1 / 64
_K = np.arange(-4.5, 4.5, _STEP)
_NODES = np.exp(np.pi / 2 * np.sinh(_K))
_WEIGHTS = _STEP * np.pi / 2 * np.cosh(_K) * _NODES


def _gamma_ratio(z: float) -> float:
    """gamma(z + 1/2) / (gamma(z) * sqrt(z)), by its asymptotic series above 30 and recurrence up to there."""
    factor, start = 1.0, z
    while z < 30:
        factor *= z / (z + 0.5)
        z += 1
    r = 1 / z
    series = 1 - r / 8 + r**2 / 128 + 5 * r**3 / 1024 - 21 * r**4 / 32768 - 399 * r**5 / 262144 + 869 * r**6 / 4194304
    return factor * series * math.sqrt(z / start)


def t_tails(t: float, dof: float) -> float:
    """Two-sided tail probability P(|T| >= |t|) for Student t with `dof` degrees, by integrating the density.

    The density at t is taken out of the integral, so small tails keep their
    relative accuracy; one rule serves all degrees of freedom.
    """
    if math.isnan(t) or math.isnan(dof) or dof <= 0:
        return float("nan")
    t = abs(t)
    if math.isinf(t):
        return 0.0
    power = -(dof + 1) / 2
    beyond = np.exp(power * np.log1p(_NODES * (2 * t + _NODES) / (dof + t * t)))
    density = _gamma_ratio(dof / 2) / math.sqrt(2 * math.pi) * math.exp(power * math.log1p(t * t / dof))
    return min(1.0, 2 * density * float((_WEIGHTS * beyond).sum()))


def t_quantile(confidence: float, dof: float) -> float:
    """The t value whose two-sided tail probability is 1 - confidence."""
    if math.isnan(dof) or dof <= 0:
        return float("nan")
    low, high = 0.0, 1.0
    while t_tails(high, dof) > 1 - confidence:
        high *= 2
    while (middle := (low + high) / 2) not in (low, high):
        low, high = (middle, high) if t_tails(middle, dof) > 1 - confidence else (low, middle)
    return high


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of a t statistic; NULL when t or the degrees are NULL."""

    @F.pandas_udf("double")  # made per call: workers import this module without a session
    def tails(ts: pd.Series, dofs: pd.Series) -> pd.Series:
        return pd.Series([t_tails(float(a), float(b)) for a, b in zip(ts, dofs)], dtype="float64")

    return F.when(t.isNotNull() & dof.isNotNull() & (dof > 0), tails(t.cast("double"), dof.cast("double")))


def t_critical(conf: float, dof: Column) -> Column:
    """Two-sided critical t value for confidence `conf` (e.g. 0.95)."""

    @F.pandas_udf("double")
    def critical(dofs: pd.Series) -> pd.Series:
        return pd.Series([t_quantile(conf, float(d)) for d in dofs], dtype="float64")

    return F.when(dof.isNotNull() & (dof > 0), critical(dof.cast("double")))


def spearman_t(rho: Column, n: Column) -> Column:
    """t = rho * sqrt((n-2) / (1-rho^2)); infinite when |rho| = 1."""
    r = rho.cast("double")
    dof = (n - 2).cast("double")
    return F.when(
        r.isNotNull() & (n > 2),
        F.when(F.abs(r) >= 1.0, F.signum(r) * F.lit(float("inf"))).otherwise(
            r * F.sqrt(dof / (F.lit(1.0) - r * r))
        ),
    )
