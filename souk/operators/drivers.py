"""What drives negative reviews: a logistic regression with errors clustered by buyer."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.lineage import stored
from souk.operators.blocks import with_buyer
from souk.operators.explore import order_features
from souk.operators.model import Model

PREDICTORS = ("delivery_deviation_days", "delivery_time_days", "items_count", "product_gmv", "freight_value")
#: Newton steps converge in about eight; what has not by then has no finite maximum.
STEPS = 40


def fit_logistic(rows: DataFrame, predictors: list[str], outcome: str, cluster: str) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients (intercept first) and clustered errors of a logistic regression without penalty.

    None if the likelihood has no unique finite maximum. Every Newton step is one
    distributed sum of the gradient and the second derivatives; only these few
    numbers reach the driver. Predictors are standardised while fitting.
    """
    stats = rows.agg(
        F.count(F.lit(1)), F.sum(outcome), *[F.avg(p) for p in predictors], *[F.stddev_pop(p) for p in predictors]
    ).first()
    n, positive, k = stats[0], stats[1] or 0, len(predictors) + 1
    if positive in (0, n) or n <= k or min(stats[1 + k :]) <= 0:
        return None
    means, spreads = np.array(stats[2 : 1 + k], float), np.array(stats[1 + k :], float)
    x = [F.lit(1.0), *[(F.col(p) - m) / s for p, m, s in zip(predictors, means.tolist(), spreads.tolist())]]
    rows = stored(rows.select(F.col(outcome).cast("double").alias("y"), F.col(cluster).alias("cluster"), *[c.alias(f"x{i}") for i, c in enumerate(x)]))
    x = [F.col(f"x{i}") for i in range(k)]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]

    def probability(beta: np.ndarray) -> tuple[Column, Column]:
        eta = sum((float(b) * c for b, c in zip(beta[1:], x[1:])), F.lit(float(beta[0])))
        return eta, 1 / (1 + F.exp(-eta))

    def derivatives(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        eta, p = probability(beta)
        fitted = rows.select("y", *x, eta.alias("eta"), p.alias("p"))
        # log(1 + exp(eta)) without overflow
        likelihood = F.sum(F.col("y") * F.col("eta") - F.greatest("eta", F.lit(0.0)) - F.log1p(F.exp(-F.abs("eta"))))
        slope, curve = F.col("y") - F.col("p"), F.col("p") * (1 - F.col("p"))
        found = fitted.agg(likelihood, *[F.sum(slope * c) for c in x], *[F.sum(curve * x[i] * x[j]) for i, j in pairs]).first()
        second = np.zeros((k, k))
        for (i, j), value in zip(pairs, found[1 + k :]):
            second[i, j] = second[j, i] = value
        return found[0], np.array(found[1 : 1 + k]), second

    beta = np.zeros(k)
    best, gradient, second = derivatives(beta)
    if np.linalg.cond(second) > 1e12:
        return None
    for _ in range(STEPS):
        try:
            step = np.linalg.solve(second, gradient)
        except np.linalg.LinAlgError:
            return None
        new = derivatives(beta + step)
        while not new[0] >= best - 1e-9 * abs(best) and np.abs(step).max() > 1e-12:
            step /= 2
            new = derivatives(beta + step)
        beta, (best, gradient, second) = beta + step, new
        if np.abs(step).max() < 1e-9:
            break
        if best > -1e-7 * n:
            # every outcome is certain: the coefficients would grow for ever
            return None
    else:
        return None

    _, p = probability(beta)
    scores = rows.groupBy("cluster").agg(*[F.sum((F.col("y") - p) * c).alias(f"s{i}") for i, c in enumerate(x)])
    found = scores.agg(F.count(F.lit(1)), *[F.sum(F.col(f"s{i}") * F.col(f"s{j}")) for i, j in pairs]).first()
    groups, middle = found[0], np.zeros((k, k))
    for (i, j), value in zip(pairs, found[1:]):
        middle[i, j] = middle[j, i] = value
    inverse = np.linalg.inv(second)
    factor = groups / (groups - 1) * (n - 1) / (n - k) if groups > 1 else math.nan
    # back to the predictors' own units
    back = np.diag(np.concatenate([[1.0], 1 / spreads]))
    back[0, 1:] = -means / spreads
    covariance = back @ (inverse @ middle @ inverse * factor) @ back.T
    return back @ beta, np.sqrt(np.diag(covariance))


def negative_review_drivers(m: Model) -> DataFrame:
    """How lateness, speed, order size and cost weigh on the odds of a mean score of at most 2."""
    buyers = with_buyer(m.orders.select("order_id", "customer_id"), m.customers).select("order_id", "customer_unique_id")
    sample = order_features(m).join(buyers, "order_id").dropna(subset=["avg_review_score", *PREDICTORS])
    rows = stored(
        sample.select((F.col("avg_review_score") <= 2).cast("int").alias("negative"), "customer_unique_id", *[F.col(p).cast("double").alias(p) for p in PREDICTORS])
    )
    fitted = fit_logistic(rows, list(PREDICTORS), "negative", "customer_unique_id")
    terms = ["intercept", *PREDICTORS]
    values = [(t, None, None, None, None) for t in terms]
    if fitted is not None:
        number = lambda v: float(v) if math.isfinite(v) else None
        values = [
            (t, float(c), number(e), math.exp(min(c, 700.0)), math.erfc(abs(c / e) / math.sqrt(2)) if number(e) else None)
            for t, c, e in zip(terms, *fitted)
        ]
    found = m.orders.sparkSession.createDataFrame(values, "term string, coefficient double, std_error double, odds_ratio double, p_value double")
    size = rows.agg(F.count(F.lit(1)).alias("orders"))
    return found.crossJoin(size).select("term", "orders", "coefficient", "std_error", "odds_ratio", "p_value")
