"""Ratios, medians and bin edges that a computation in doubles would get wrong."""

from __future__ import annotations

import pytest

from souk.operators import explore, reports
from tests.builders import customer, item, model, order, review


def test_items_are_averaged_over_all_delivered_orders(spark):
    m = model(
        spark,
        market_orders=[order(f"o{i}", f"c{i}") for i in range(4)],
        customers=[customer(f"c{i}", f"b{i}") for i in range(4)],
        order_items=[item("o0", 1), item("o0", 2), item("o1", 1)],
    )
    assert reports.business_overview(m).first()["avg_items_per_order"] == 0.75


def test_the_median_of_mean_scores_rounds_half_away_from_zero(spark):
    # the mean scores are 4.2 and 4.25, so the median is 4.225
    scores = {"o1": [5, 4, 4, 4, 4], "o2": [5, 4, 4, 4]}
    m = model(
        spark,
        market_orders=[order(o, o) for o in scores],
        reviews=[review(f"r{i}", o, s) for o, ss in scores.items() for i, s in enumerate(ss)],
    )
    assert reports.review_overview(m).first()["median_order_review_score"] == 4.23


@pytest.mark.parametrize("feature, scale", [("delivery_deviation_days", 1), ("product_gmv", 0.01), ("delivery_time_days", 1 / 86400)])
def test_values_on_an_edge_open_their_bin(spark, feature, scale):
    # 60 bins from -60 to 2: an edge at every 62/60, so -29 opens bin 31
    df = spark.createDataFrame([(float(v * scale),) for v in (-60, -29, 2)], f"{feature} double")
    counts = {r["bin"]: r["count"] for r in explore.histogram(df, [feature]).collect() if r["count"]}
    assert counts == {1: 1, 31: 1, 60: 1}
    every = spark.createDataFrame([(float(v * scale),) for v in range(-60, 61)], f"{feature} double")
    # two values open each bin, and the last one also holds the upper edge
    assert [r["count"] for r in explore.histogram(every, [feature]).orderBy("bin").collect()] == [2] * 59 + [3]
