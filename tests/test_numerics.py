"""Exact rounding, distance and Student t against closed forms."""

from __future__ import annotations

import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from souk.functions.geo import great_circle_km
from souk.functions.numeric import mean_score, money_per, pct, ratio, round_half_away
from souk.functions.stats import t_quantile, t_tails, t_two_sided_p
from souk.operators.reports import _seconds_quantile


def test_ratio_rounds_half_away_from_zero_exactly(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (2, 3), (5, 0), (None, 3)], "n long, d long")
    got = [r[0] for r in df.select(ratio("n", "d")).collect()]
    assert got == [0.13, -0.13, 0.67, None, None]


def test_percent_and_money_per(spark):
    df = spark.createDataFrame([(1, 3, "10.05", 2)], "a long, b long, m string, c long")
    row = df.select(pct("a", "b").alias("p"), money_per(F.col("m").cast("decimal(10,2)"), "c").alias("mp")).first()
    assert row["p"] == 33.33 and row["mp"] == 5.03


def test_round_half_away_on_doubles(spark):
    df = spark.createDataFrame([(2.345,), (-2.5,), (0.125,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 0)).collect()]
    assert got == [2.0, -3.0, 0.0]


def test_great_circle_is_null_on_missing_and_clamped(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 90.0), (10.0, 10.0, 10.0, 10.0), (None, 0.0, 0.0, 0.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(great_circle_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert got[0] == pytest.approx(6371 * math.pi / 2)
    assert got[1] == pytest.approx(0.0, abs=1e-3)  # the law of cosines loses a few centimetres near zero
    assert got[2] is None


@pytest.mark.parametrize("t", [0.0, 0.5, 1.0, 2.5, 10.0])
def test_t_tail_matches_closed_forms(t):
    assert t_tails(t, 1.0) == pytest.approx(1 - 2 / math.pi * math.atan(abs(t)), abs=1e-12)
    assert t_tails(t, 2.0) == pytest.approx(1 - abs(t) / math.sqrt(2 + t * t), abs=1e-12)


def test_t_tail_tends_to_normal():
    assert t_tails(1.959963984540054, 1e9) == pytest.approx(0.05, abs=1e-9)


def test_t_quantile_inverts_the_tail():
    for dof in (1.0, 2.0, 10.0, 1000.0):
        assert t_tails(t_quantile(0.95, dof), dof) == pytest.approx(0.05, abs=1e-9)
    assert t_quantile(0.95, 1.0) == pytest.approx(12.706204736, rel=1e-8)


def test_t_p_value_column(spark):
    df = spark.createDataFrame([(2.0, 2.0), (None, 3.0)], "t double, d double")
    got = [r[0] for r in df.select(t_two_sided_p(F.col("t"), F.col("d"))).collect()]
    assert got[0] == pytest.approx(1 - 2 / math.sqrt(6)) and got[1] is None


@pytest.mark.parametrize("dof", [1e6, 1e9, 1e12])
def test_t_tails_approach_the_normal_ones(dof):
    for t in (0.5, 2.0, 5.0):
        # the first term by which the two differ
        assert t_tails(t, dof) == pytest.approx(math.erfc(t / math.sqrt(2)), rel=(1 + t**4) / dof + 1e-10)


def test_mean_scores_round_ties_away_from_zero(spark):
    # averages of exactly 4.225 and, with thirds in it, 4.005
    whole = [5.0] * 49 + [4.5] + [3.5] * 49 + [1.5]
    thirds = [13 / 3, 14 / 3, 3.0] * 33 + [26.5 - 22.0]
    for scores in (whole, thirds):
        exact = sum(Fraction(x).limit_denominator(3) for x in scores) / len(scores)
        want = float(math.floor(exact * 100 + Fraction(1, 2))) / 100
        df = spark.createDataFrame([(x,) for x in scores], "x double")
        assert df.agg(mean_score("x")).first()[0] == want


def test_quantiles_of_seconds_round_exactly(spark):
    df = spark.createDataFrame([(3690.0,), (3654.0,)], "x double")
    assert [r[0] for r in df.select(_seconds_quantile(F.col("x"), 3600)).collect()] == [1.03, 1.02]
