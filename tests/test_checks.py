"""Reconciliation suites: every named check is present, totals reconcile, corruption is caught."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from souk.operators import checks
from souk.plans.loading import load_model
from tests.builders import customer, item, model, order, payment, review

EXPECTED_COUNTS = {
    "order_coverage_checks": 4,
    "monthly_checks": 6,
    "product_checks": 7,
    "customer_checks": 8,
    "retention_checks": 6,
    "rfm_checks": 6,
    "geography_checks": 15,
    "seller_checks": 8,
    "payment_checks": 13,
    "delivery_checks": 16,
    "freight_checks": 6,
    "review_checks": 14,
    "dashboard_order_checks": 7,
    "dashboard_item_checks": 8,
    "dashboard_geography_checks": 4,
    "dashboard_payment_checks": 6,
}

# checks that count anomalies the test tables contain on purpose
DATA_ANOMALIES = {"carrier_before_approval", "customer_delivery_before_carrier", "delivered_orders_without_items"}


def test_all_134_checks_run_and_totals_reconcile(spark, data_dir):
    m = load_model(spark, f"{data_dir}/sf0.01")
    suites = {**checks.REPORT_CHECK_SUITES, **checks.MART_CHECK_SUITES}
    names = []
    for suite, fn in suites.items():
        rows = fn(m).collect()
        assert len(rows) == EXPECTED_COUNTS[suite], suite
        for r in rows:
            names.append(r["check_name"])
            assert r["status"] in {"PASS", "FAIL", "KNOWN_DATA_ISSUE"}
            if r["check_name"] not in DATA_ANOMALIES:
                assert r["status"] == "PASS", (suite, r)
    assert len(names) == len(set(names)) == 134


def _small_model(spark, **extra):
    rows = dict(
        market_orders=[order("o1", "c1"), order("o2", "c2")],
        customers=[customer("c1", "b1"), customer("c2", "b2")],
        order_items=[item("o1", 1), item("o2", 1)],
        payments=[payment("o1", 1), payment("o2", 1)],
        reviews=[review("r1", "o1"), review("r2", "o2")],
    )
    rows.update(extra)
    return model(spark, **rows)


def _status(df):
    return {r["check_name"]: r["status"] for r in df.collect()}


def test_clean_small_model_passes(spark):
    got = _status(checks.dashboard_order_checks(_small_model(spark)))
    assert set(got.values()) == {"PASS"}


def test_repeated_order_breaks_the_order_mart_grain(spark):
    m = _small_model(spark, market_orders=[order("o1", "c1"), order("o1", "c1"), order("o2", "c2")])
    got = _status(checks.dashboard_order_checks(m))
    assert got["dashboard_orders_order_id_unique"] == "FAIL"


def test_order_without_payment_is_reported_and_can_be_pinned(spark):
    m = _small_model(spark, payments=[payment("o1", 1)])
    assert _status(checks.order_coverage_checks(m))["delivered_orders_without_payment"] == "FAIL"
    pinned = _status(checks.order_coverage_checks(m, known={"delivered_orders_without_payment": 1}))
    assert pinned["delivered_orders_without_payment"] == "KNOWN_DATA_ISSUE"


def test_delivered_order_without_items_is_reported(spark):
    m = _small_model(spark, order_items=[item("o1", 1)])
    assert _status(checks.order_coverage_checks(m))["delivered_orders_without_items"] == "FAIL"


def test_items_of_a_missing_order_are_caught_by_relationship_validation(spark):
    m = _small_model(spark, order_items=[item("o1", 1), item("o2", 1), item("ghost", 1)])
    got = {r["relationship"]: r["unmatched_rows"] for r in checks.relationship_validation(m).collect()}
    assert got["items_to_orders"] == 1


def test_a_seller_missing_from_the_ranking_is_caught(spark, monkeypatch):
    m = _small_model(spark, order_items=[item("o1", 1, sid="s1", price=30), item("o2", 1, sid="s2", price=10)])
    assert set(_status(checks.seller_checks(m)).values()) == {"PASS"}
    whole = checks.reports.top_sellers(m)
    # made-up fault: the best seller is left out and the second keeps its rank's place
    monkeypatch.setattr(checks.reports, "top_sellers", lambda _: whole.where("seller_id = 's2'").withColumn("gmv_rank", F.lit(1)))
    assert _status(checks.seller_checks(m))["seller_ranking_is_contiguous"] == "FAIL"


def test_known_issues_are_pinned_by_number_and_worth(spark):
    m = _small_model(spark, payments=[payment("o1", 1, inst=0, value="12.50"), payment("o2", 1)])
    name = "credit_card_nonpositive_installments"
    status = lambda pin: _status(checks.payment_checks(m, known={name: pin}))[name]
    assert [status(p) for p in (1, (1, Decimal("12.50")), (1, Decimal("12.51")), (2, None))] == ["KNOWN_DATA_ISSUE"] * 2 + ["FAIL"] * 2


def test_seller_shares_are_measured_against_the_control_total(spark, monkeypatch):
    m = _small_model(spark, order_items=[item("o1", 1, sid="s1", price=30), item("o2", 1, sid="s2", price=10)])
    whole = checks.reports.seller_report
    monkeypatch.setattr(checks.reports, "seller_report", lambda m, sold=None: whole(m, sold).where("seller_id = 's1'"))
    assert _status(checks.seller_checks(m))["seller_gmv_shares_sum_to_100"] == "FAIL"


def test_items_lost_from_the_freight_orders_are_caught(spark, monkeypatch):
    m = _small_model(spark)
    assert set(_status(checks.freight_checks(m)).values()) == {"PASS"}
    whole = checks.reports._freight_orders
    monkeypatch.setattr(checks.reports, "_freight_orders", lambda m, by_state=False: whole(m, by_state).where("order_id = 'o1'"))
    assert _status(checks.freight_checks(m))["state_freight_items_match"] == "FAIL"


def test_reviews_without_a_score_are_caught(spark):
    assert set(_status(checks.review_checks(_small_model(spark))).values()) == {"PASS"}
    m = _small_model(spark, reviews=[review("r1", "o1"), review("r2", "o2", score=None)])
    assert _status(checks.review_checks(m))["null_order_review_score"] == "FAIL"
