"""Rankings, timelines, texts and regressions on small hand-made tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from souk.operators import forecast, texts, timelines
from souk.operators.drivers import fit_logistic, negative_review_drivers
from souk.operators.model import TABLE_NAMES, Model
from souk.plans import analysis
from souk.plans.loading import load_model
from tests.builders import customer, geo, item, model, order, review, seller


def test_backlog_counts_each_open_order_in_one_stage(spark):
    day = "2022-01-{} 12:00:00".format
    m = model(spark, market_orders=[
        order("a", "c", purchase=day("01"), approved=day("02"), carrier=day("04"), delivered=day("06"), estimated=day("04")),
        order("b", "c", status="shipped", purchase=day("03"), approved=None, carrier=day("02"), delivered=None, estimated=day("20")),
        order("c", "c", purchase=day("02"), approved=day("02"), carrier=day("02"), delivered=day("02")),
        order("d", "c", status="canceled", purchase=day("07"), approved=None, carrier=None, delivered=None),
        order("e", "c", purchase=day("01"), delivered=None),
    ])
    got = [(r[0].day, *r[1:]) for r in timelines.fulfillment_backlog(m).collect()]
    #      day, purchased, delivered, open, awaiting approval, awaiting carrier, in transit, overdue
    assert got == [(1, 1, 0, 1, 1, 0, 0, 0), (2, 1, 1, 1, 0, 1, 0, 0), (3, 1, 0, 2, 0, 1, 1, 0), (4, 0, 0, 2, 0, 0, 2, 0),
                   (5, 0, 0, 2, 0, 0, 2, 1), (6, 0, 1, 1, 0, 0, 1, 0), (7, 0, 0, 1, 0, 0, 1, 0)]
    assert timelines.fulfillment_backlog(model(spark)).count() == 0


def test_recent_buyers_count_as_censored(spark):
    at = lambda d: (dt.datetime(2022, 1, 1) + dt.timedelta(days=d)).isoformat(" ")
    # buyer: days of orders. One returns the same day, one after 10 days, one not in 30 and one has had 5 days
    visits = {"w": [0, 0, 3], "x": [0, 10], "y": [0], "z": [25], "v": [30]}
    rows = [(b, i, d) for b, ds in visits.items() for i, d in enumerate(ds)]
    m = model(spark, market_orders=[order(f"{b}{i}", f"{b}{i}", purchase=at(d)) for b, i, d in rows], customers=[customer(f"{b}{i}", b) for b, i, _ in rows])
    got = [tuple(r) for r in timelines.time_to_second_order(m).collect()]
    assert [r[:3] for r in got] == [(0, 5, 1), (10, 2, 1)]
    assert np.allclose([r[3] for r in got], [1 / 5, 1 - 4 / 5 * 1 / 2])


def test_places_follow_the_zip_or_the_cleaned_name(spark):
    m = model(
        spark,
        customers=[customer("c1", "b", "01000", " SÃO  Paulo / SP", "SP"), customer("c2", "b", "01000", "Osasco", "SP"), customer("c3", "b", "09999", "Embu-Guaçu\t", "SP")],
        sellers=[seller("s1", "01000", "são paulo", "RJ")],
        geolocation=[geo("01000", -23, -46, "São Paulo", "SP")],
    )
    got = {r["party_id"]: tuple(r)[2:] for r in texts.place_standardization(m).collect()}
    assert got == {
        "c1": ("sao paulo", "SP", "zip", True), "c2": ("sao paulo", "SP", "zip", False),
        "c3": ("embu-guacu", "SP", "declared", True), "s1": ("sao paulo", "SP", "zip", False),
    }


def test_words_are_letters_with_their_marks(spark):
    messages = [(1, "Não CHEGOU!\r\nnao chegou"), (5, "chegou-bem \U0001f600 2x"), (2, "não"), (4, " \n"), (3, None), (5, "́x́")]
    m = model(spark, reviews=[review(f"r{i}", "o", s, t) for i, (s, t) in enumerate(messages)])
    got = {r["word"]: tuple(r)[1:] for r in texts.review_terms(m).collect()}
    assert got == {
        "não": (2, 2, 0, 2.0), "nao": (1, 1, 0, 2.0), "chegou": (2, 1, 1, 1.0), "bem": (1, 0, 1, 0.0), "x": (1, 0, 1, 0.0), "x́": (1, 0, 1, 0.0),
    }


def _newton(x, y, clusters):
    x = np.column_stack([np.ones(len(x)), x])
    b = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        h = (x * (p * (1 - p))[:, None]).T @ x
        b = b + np.linalg.solve(h, x.T @ (y - p))
    scores = np.array([(x * (y - p)[:, None])[clusters == c].sum(axis=0) for c in np.unique(clusters)])
    g, n, k = len(scores), len(x), x.shape[1]
    inverse = np.linalg.inv(h)
    return b, np.sqrt(np.diag(inverse @ scores.T @ scores @ inverse) * g / (g - 1) * (n - 1) / (n - k))


def test_regression_matches_numpy_and_refuses_separable_data(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 2)) * [1, 300] + [5, -1000]
    y = (rng.random(500) < 1 / (1 + np.exp(-(x[:, 0] - 5 + (x[:, 1] + 1000) / 400)))).astype(int)
    clusters = rng.integers(0, 80, 500)
    frame = lambda y: spark.createDataFrame([(float(a), float(b), int(c), int(d)) for (a, b), c, d in zip(x, y, clusters)], "a double, b double, y int, c int")
    fitted = fit_logistic(frame(y), ["a", "b"], "y", "c")
    assert np.allclose(fitted, _newton(x, y, clusters), rtol=1e-6)
    assert fit_logistic(frame(x[:, 0] > 5), ["a", "b"], "y", "c") is None
    assert fit_logistic(frame(np.ones(500)), ["a", "b"], "y", "c") is None
    assert fit_logistic(frame(y).withColumn("b", F.col("a") * 2), ["a", "b"], "y", "c") is None


def test_fitted_odds_add_up_to_the_negative_orders(spark, data_dir):
    m = load_model(spark, f"{data_dir}/sf0.01")
    rows = {r["term"]: r for r in negative_review_drivers(m).collect()}
    assert len(rows) == 6 and all(math.isclose(r["odds_ratio"], math.exp(r["coefficient"])) for r in rows.values())
    empty = negative_review_drivers(model(spark)).collect()
    assert {(r["orders"], r["coefficient"], r["p_value"]) for r in empty} == {(0, None, None)}


def test_forecast_beats_the_median(spark, data_dir):
    rows = analysis.delivery_time_forecast(spark, f"{data_dir}/sf0.01").collect()
    past, _ = forecast.split_orders(load_model(spark, f"{data_dir}/sf0.01"))
    usual = np.median([r[0] for r in past.select(forecast.delivery_measures(past)[0]).collect()])
    assert all(r["predicted_delivery_days"] >= 0 for r in rows) and len({r["order_id"] for r in rows}) == len(rows)
    actual = [(r["predicted_delivery_days"], r["actual_delivery_days"]) for r in rows if r["actual_delivery_days"] is not None]
    assert len(actual) >= 200
    assert np.mean([abs(p - a) for p, a in actual]) <= 0.9 * np.mean([abs(usual - a) for _, a in actual])


def test_later_events_change_no_forecast(spark, data_dir):
    m = load_model(spark, f"{data_dir}/sf0.001")

    def forecasts(orders):
        changed = Model(**{name: orders if name == "orders" else getattr(m, name) for name in TABLE_NAMES})
        past, recent = forecast.split_orders(changed)
        found = forecast.predict_delivery_times(changed, recent, forecast.fit_delivery_times(changed, past))
        return {r["order_id"]: r["predicted_delivery_days"] for r in found.collect()}

    _, recent = forecast.split_orders(m)
    new = F.col("order_purchase_timestamp") >= F.lit(recent.agg(F.min("order_purchase_timestamp")).first()[0])
    early = F.lit(dt.datetime(2021, 1, 1)).cast("timestamp_ntz")
    altered = m.orders.withColumn("order_status", F.when(new, "delivered").otherwise(F.col("order_status")))
    for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"):
        altered = altered.withColumn(c, F.when(new, early).otherwise(F.col(c)))
    assert forecasts(m.orders) == forecasts(altered.select(m.orders.columns)) != {}


def test_forecast_without_a_past_is_the_promise(spark):
    m = model(spark, market_orders=[order("o1", "c1", status="created", delivered=None), order("o2", "c1")], order_items=[item("o1", 1)])
    past, recent = forecast.split_orders(m)
    assert forecast.fit_delivery_times(m, past) is None
    assert [tuple(r) for r in forecast.predict_delivery_times(m, recent, None).collect()] == [("o1", 10.0, None)]
