"""Rank-correlation tests against NumPy computations of the same statistics."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from souk.functions.stats import t_quantile, t_tails
from souk.operators import inference, marts
from souk.operators.inference import clustered_spearman, spearman_test
from souk.plans.loading import load_model


def _avg_ranks(v: np.ndarray) -> np.ndarray:
    return pd.Series(v).rank(method="average").to_numpy()


def test_spearman_test_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(-10, 10, size=200).astype(float)
    y = np.clip(np.round(4 - x / 5 + rng.normal(0, 1, size=200)), 1, 5)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    row = spearman_test(df, "x", "y").first()
    rho = np.corrcoef(_avg_ranks(x), _avg_ranks(y))[0, 1]
    t = rho * math.sqrt(198 / (1 - rho * rho))
    assert row["n"] == 200
    assert row["rho"] == pytest.approx(rho, rel=1e-9)
    assert row["t_stat"] == pytest.approx(t, rel=1e-9)
    assert row["p_value"] == pytest.approx(t_tails(t, 198.0), rel=1e-9)


def test_clustered_spearman_matches_the_sandwich_formula(spark):
    rng = np.random.default_rng(2)
    g = rng.integers(0, 60, size=300)
    x = rng.gamma(2.0, 300.0, size=300).round(1)
    y = (x / 40 + rng.normal(0, 5, size=300)).round(2)
    df = spark.createDataFrame([(int(a), float(b), float(c)) for a, b, c in zip(g, x, y)], "g int, x double, y double")
    row = clustered_spearman(df, "x", "y", "g").first()
    rx, ry = _avg_ranks(x), _avg_ranks(y)
    zx, zy = (rx - rx.mean()) / rx.std(), (ry - ry.mean()) / ry.std()
    rho = float(np.mean(zx * zy))
    s = pd.Series(zx * (zy - rho * zx)).groupby(g).sum().to_numpy()
    n, G = 300, len(np.unique(g))
    se = math.sqrt(G / (G - 1) * (n - 1) / (n - 2) * float(np.sum(s * s))) / n
    tc = t_quantile(0.95, G - 1)
    assert (row["n"], row["clusters"]) == (n, G)
    assert row["rho"] == pytest.approx(rho, rel=1e-9)
    assert row["se"] == pytest.approx(se, rel=1e-9)
    assert row["ci_low"] == pytest.approx(rho - tc * se, rel=1e-9)
    assert row["p_value"] == pytest.approx(t_tails(rho / se, G - 1.0), rel=1e-6, abs=1e-300)


def _plain_test(x, y) -> tuple[int, float, float]:
    rho = np.corrcoef(_avg_ranks(np.asarray(x, float)), _avg_ranks(np.asarray(y, float)))[0, 1]
    return len(x), rho, t_tails(rho * math.sqrt((len(x) - 2) / (1 - rho * rho)), len(x) - 2.0)


def _holm(ps: list[float]) -> list[float]:
    adjusted, worst = [0.0] * len(ps), 0.0
    for i, at in enumerate(sorted(range(len(ps)), key=ps.__getitem__)):
        worst = max(worst, (len(ps) - i) * ps[at])
        adjusted[at] = min(1.0, worst)
    return adjusted


def test_hypothesis_report_matches_numpy(spark, data_dir):
    m = load_model(spark, f"{data_dir}/sf0.001")
    rows = inference.hypothesis_report(m).collect()
    assert [r["test_id"] for r in rows] == [1, 2, 3, 4]
    samples = {
        1: inference.delivery_review_sample(m).select("delivery_deviation_days", "avg_review_score"),
        3: inference.distance_delivery_sample(m).select("max_seller_distance_km", "delivery_time_days"),
        4: marts.dashboard_installment_orders(m).select("installments", "product_gmv"),
    }
    for test, sample in samples.items():
        n, rho, p = _plain_test(*zip(*sample.dropna().collect()))
        row = rows[test - 1]
        assert (row["n"], row["rho"], row["p_value"]) == (n, pytest.approx(rho, rel=1e-9), pytest.approx(p, rel=1e-6))
    assert [r["p_value_holm"] for r in rows] == pytest.approx(_holm([r["p_value"] for r in rows]), rel=1e-9)


def test_state_tests_match_numpy(spark, data_dir):
    m = load_model(spark, f"{data_dir}/sf0.01")
    rows = {r["state"]: r for r in inference.state_spearman_tests(m).where("rho is not null and abs(rho) < 1").collect()}
    sample = inference.delivery_review_sample(m).select("customer_state", "delivery_deviation_days", "avg_review_score").toPandas()
    assert len(rows) > 5
    for state, row in rows.items():
        own = sample[sample.customer_state == state]
        n, rho, p = _plain_test(own.delivery_deviation_days, own.avg_review_score)
        assert (row["n"], row["rho"], row["p_value"]) == (n, pytest.approx(rho, rel=1e-9), pytest.approx(p, rel=1e-6))
