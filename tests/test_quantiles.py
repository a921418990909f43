"""Exact percentiles and average ranks against NumPy and pandas, in one value range and in many."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from souk.functions.quantiles import average_ranks, percentiles, spearman

QS = [0.0, 0.01, 0.25, 0.5, 0.9, 0.99, 1.0]


@pytest.fixture(params=["one", "many"])
def ranges(spark, request):
    """Lets adaptive execution merge the small value ranges, or keeps all of them apart."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(request.param == "one").lower())
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _frame(spark, rng, n_groups=4):
    rows = []
    for g in range(n_groups):
        n = int(rng.integers(1, 400)) if g else 1500  # group 0 is hot
        vals = rng.choice(np.round(rng.normal(50, 20, size=n), 1), size=n)  # many repeats
        rows += [(f"g{g}", float(v)) for v in vals]
    rows += [("g1", None), ("g2", None)]
    return spark.createDataFrame(rows, "g string, v double"), pd.DataFrame(rows, columns=["g", "v"])


def test_grouped_percentiles_match_numpy(spark, ranges):
    rng = np.random.default_rng(7)
    df, pdf = _frame(spark, rng)
    got = {r["g"]: r for r in percentiles(df, "v", QS, [f"q{i}" for i in range(len(QS))], by=["g"]).collect()}
    for g, part in pdf.dropna().groupby("g"):
        want = np.quantile(part["v"].to_numpy(), QS, method="linear")
        assert got[g]["n"] == len(part)
        for i, w in enumerate(want):
            assert got[g][f"q{i}"] == pytest.approx(w, rel=1e-12, abs=1e-12)


def test_global_percentiles_match_numpy(spark, ranges):
    rng = np.random.default_rng(11)
    df, pdf = _frame(spark, rng)
    row = percentiles(df, "v", [0.5, 0.9], ["med", "p90"]).first()
    vals = pdf["v"].dropna().to_numpy()
    assert row["med"] == pytest.approx(np.quantile(vals, 0.5))
    assert row["p90"] == pytest.approx(np.quantile(vals, 0.9))


def test_percentiles_of_empty_input_give_no_row(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert percentiles(df, "v", [0.5]).count() == 0


def test_average_ranks_share_ties(spark, ranges):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 20.0), (4, 30.0), (5, None)], "id int, v double")
    got = {r["id"]: r["rank"] for r in average_ranks(df, "v").collect()}
    assert got == {1: 1.0, 2: 2.5, 3: 2.5, 4: 4.0, 5: None}


def test_average_ranks_match_pandas(spark, ranges):
    rng = np.random.default_rng(3)
    vals = rng.integers(0, 40, size=500).astype(float)
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "id int, v double")
    got = pd.Series({r["id"]: r["rank"] for r in average_ranks(df, "v").collect()}).sort_index()
    want = pd.Series(vals).rank(method="average")
    assert np.allclose(got.to_numpy(), want.to_numpy())


def test_spearman_matches_pandas_and_drops_incomplete_rows(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 20, size=300).astype(float)
    y = (x + rng.normal(0, 5, size=300)).round()
    rows = [(float(a), float(b)) for a, b in zip(x, y)] + [(None, 1.0), (2.0, None)]
    df = spark.createDataFrame(rows, "x double, y double")
    r = spearman(df, "x", "y").first()
    assert r["n"] == 300
    want = pd.Series(x).rank().corr(pd.Series(y).rank())
    assert r["rho"] == pytest.approx(want, rel=1e-9)


def test_spearman_of_a_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert spearman(df, "x", "y").first()["rho"] is None


def test_grouped_spearman(spark):
    rows = [("a", float(i), float(i)) for i in range(10)] + [("b", float(i), float(-i)) for i in range(10)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r["g"]: r["rho"] for r in spearman(df, "x", "y", by=["g"]).collect()}
    assert got["a"] == pytest.approx(1.0) and got["b"] == pytest.approx(-1.0)
