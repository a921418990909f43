"""Hand-computed edge cases of the business rules."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from souk.operators import blocks, curate, explore, inference, marts, quality, reports
from souk.operators.checks import equal, none, run_checks
from tests.builders import customer, geo, item, model, order, payment, product, raw_tables, review, seller


def test_order_mart_sums_children_once(spark):
    m = model(
        spark,
        market_orders=[order("o1", "c1"), order("o2", "c2", status="canceled", delivered=None)],
        customers=[customer("c1", "b1"), customer("c2", "b2")],
        order_items=[item("o1", 1, price=10), item("o1", 2, pid="p2", price=20)],
        payments=[payment("o1", 1, value=15), payment("o1", 2, kind="voucher", value=15)],
        reviews=[review("r1", "o1", 4), review("r2", "o1", 5)],
    )
    rows = {r["order_id"]: r for r in marts.dashboard_orders(m).collect()}
    o1, o2 = rows["o1"], rows["o2"]
    assert o1["product_value"] == Decimal("30.00") and o1["avg_review_score"] == 4.5
    assert (o1["items_count"], o1["payment_records_count"], o1["review_records_count"]) == (2, 2, 2)
    assert (o2["items_count"], o2["payment_records_count"], o2["review_records_count"]) == (0, 0, 0)
    assert o2["product_value"] is None and o2["total_payment_value"] is None and o2["avg_review_score"] is None
    assert o2["delivery_time_days"] is None and o2["is_canceled"]


def test_buyer_with_two_records_in_one_month_is_repeat_and_new(spark):
    m = model(
        spark,
        market_orders=[order("o1", "c1"), order("o2", "c2", purchase="2022-01-20 10:00:00")],
        customers=[customer("c1", "b1"), customer("c2", "b1")],
    )
    assert {r["is_repeat_customer"] for r in marts.dashboard_orders(m).collect()} == {True}
    row = reports.new_vs_returning_buyers(m).first()
    assert (row["monthly_active_buyers"], row["new_buyers"], row["returning_buyers"]) == (1, 1, 0)


def test_monthly_gap_is_filled_with_zeros(spark):
    m = model(
        spark,
        market_orders=[order("o1", "c1", purchase="2022-01-10 10:00:00"), order("o2", "c2", purchase="2022-03-10 10:00:00")],
        customers=[customer("c1", "b1"), customer("c2", "b2")],
        order_items=[item("o1", 1), item("o2", 1)],
    )
    rows = reports.monthly_dynamics(m).collect()
    assert [r["month"].month for r in rows] == [1, 2, 3]
    feb, mar = rows[1], rows[2]
    assert feb["total_orders"] == 0 and feb["product_gmv"] == Decimal("0.00") and feb["aov"] is None
    assert feb["delivered_orders_mom_growth"] == -100.0
    assert mar["delivered_orders_mom_growth"] is None


def test_cohort_triangle_is_zero_filled_and_stops_at_last_month(spark):
    m = model(
        spark,
        market_orders=[
            order("o1", "c1", purchase="2022-01-10 10:00:00"),
            order("o2", "c2", purchase="2022-03-10 10:00:00"),
        ],
        customers=[customer("c1", "b1"), customer("c2", "b2")],
    )
    rows = [(r["cohort_month"].month, r["month_number"], r["active_customers"], r["retention_rate"]) for r in reports.cohort_retention(m).collect()]
    assert rows == [(1, 0, 1, 100.0), (1, 1, 0, 0.0), (1, 2, 0, 0.0), (3, 0, 1, 100.0)]


def test_recency_counts_from_the_day_after_the_last_purchase(spark):
    m = model(
        spark,
        market_orders=[order("o1", "c1", purchase="2022-01-10 10:00:00"), order("o2", "c2", purchase="2022-01-20 23:00:00")],
        customers=[customer("c1", "b1"), customer("c2", "b2")],
    )
    got = {r["customer_unique_id"]: r["recency_days"] for r in reports.rfm_table(m).collect()}
    assert got == {"b2": 1, "b1": 11}


def test_order_score_counts_once_per_category(spark):
    m = model(
        spark,
        market_orders=[order("o1", "c1"), order("o2", "c2")],
        customers=[customer("c1", "b1"), customer("c2", "b2")],
        order_items=[item("o1", 1), item("o1", 2), item("o1", 3), item("o2", 1)],
        products=[product("p1", "cat_a")],
        reviews=[review("r1", "o1", 1), review("r2", "o2", 5)],
    )
    row = reports.category_performance(m).first()
    assert row["avg_order_review_score"] == 3.0 and row["orders_with_review"] == 2


def test_category_labels(spark):
    m = model(
        spark,
        market_orders=[order("o1", "c1")],
        customers=[customer("c1", "b1")],
        order_items=[item("o1", 1, pid="p1"), item("o1", 2, pid="p2"), item("o1", 3, pid="p3")],
        products=[product("p1", "untranslated"), product("p2", None), product("p3", "cat_a")],
        categories=[("cat_a", "Category A")],
    )
    assert {r["category"] for r in reports.category_performance(m).collect()} == {"untranslated", "unknown", "Category A"}
    labels = {(r["product_category_name"], r["category_name"]) for r in marts.dashboard_order_categories(m).collect()}
    assert labels == {("untranslated", "untranslated"), ("unknown", "Unknown"), ("cat_a", "Category A")}


def test_geolocation_drops_repeats_before_medians_and_mode(spark):
    g = spark.createDataFrame(
        [("01000", 1.0, -40.0, "b", "AA")] * 3 + [("01000", 3.0, -40.0, "a", "AA")],
        "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, geolocation_city string, geolocation_state string",
    )
    row = curate.consolidate_geolocation(g).first()
    assert row["geolocation_lat"] == 2.0 and row["geolocation_city"] == "a"


def test_invalid_geography_nulls_mart_distance_but_counts_in_distance_summary(spark):
    m = model(
        spark,
        market_orders=[order("o1", "c1"), order("o2", "c2"), order("o3", "c3")],
        customers=[customer("c1", "b1", "01000"), customer("c2", "b2", "01001"), customer("c3", "b3", "09999")],
        order_items=[item("o1", 1, sid="s1"), item("o2", 1, sid="s1"), item("o3", 1, sid="s1")],
        sellers=[seller("s1", "02000", state="BB")],
        geolocation=[
            geo("01000", -23.0, -46.0, state="AA"),
            geo("01001", 45.0, -46.0, state="AA"),  # outside the country
            geo("02000", -22.0, -43.0, state="BB"),
        ],
    )
    pairs = {r["order_id"]: r for r in marts.dashboard_order_sellers(m).collect()}
    assert pairs["o1"]["has_valid_geolocation"] and pairs["o1"]["distance_km"] > 0
    assert not pairs["o2"]["has_valid_geolocation"] and pairs["o2"]["distance_km"] is None
    assert pairs["o3"]["customer_lat"] is None and pairs["o3"]["distance_km"] is None
    assert reports.distance_summary(m).first()["pairs_with_distance"] == 2


def test_order_distances_need_every_pair_valid(spark):
    m = model(
        spark,
        market_orders=[order("o1", "c1")],
        customers=[customer("c1", "b1", "01000")],
        order_items=[item("o1", 1, sid="s1"), item("o1", 2, sid="s2")],
        sellers=[seller("s1", "02000", state="BB"), seller("s2", "03000", state="CC")],
        geolocation=[geo("01000", -23.0, -46.0, state="AA"), geo("02000", -22.0, -43.0, state="BB"), geo("03000", -22.0, -43.0, state="XX")],
    )
    row = marts.dashboard_order_geography(m).first()
    assert (row["seller_pairs_count"], row["valid_geo_pairs_count"], row["has_complete_geolocation"]) == (2, 1, False)
    assert row["max_seller_distance_km"] is None and row["avg_seller_distance_km"] is None


def test_primary_method_sums_values_and_breaks_ties_by_name(spark):
    pays = spark.createDataFrame(
        [("o1", 1, "voucher", 1, Decimal("30")), ("o1", 2, "voucher", 1, Decimal("30")), ("o1", 3, "credit_card", 1, Decimal("50")),
         ("o2", 1, "boleto", 1, Decimal("50")), ("o2", 2, "credit_card", 1, Decimal("50"))],
        "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value decimal(10,2)",
    )
    got = {r["order_id"]: r["primary_payment_type"] for r in reports.primary_methods(pays).collect()}
    assert got == {"o1": "voucher", "o2": "boleto"}


def test_installment_flags_and_samples(spark):
    m = model(
        spark,
        market_orders=[order("o1", "c1"), order("o2", "c2"), order("o3", "c3")],
        customers=[customer("c1", "b1"), customer("c2", "b2"), customer("c3", "b3")],
        order_items=[item("o1", 1), item("o2", 1), item("o3", 1)],
        payments=[payment("o1", 1, inst=0), payment("o2", 1, inst=3), payment("o2", 2, kind="voucher"), payment("o3", 1, inst=2)],
    )
    flags = {(r["order_id"], r["payment_sequential"]): r for r in marts.dashboard_payments(m).collect()}
    assert flags[("o1", 1)]["has_invalid_installments"] and not flags[("o1", 1)]["has_valid_installments"]
    assert {r["order_id"] for r in marts.dashboard_installment_orders(m).collect()} == {"o3"}
    usage = reports.installment_usage(m).first()
    assert (usage["credit_card_orders"], usage["installment_orders"]) == (2, 2)
    assert {r["payment_installments"] for r in reports.installment_distribution(m).collect()} == {2, 3}


def test_delivery_on_the_estimated_day_is_not_late(spark):
    o = spark.createDataFrame(
        [order("o1", "c1", delivered="2022-01-20 23:59:00", estimated="2022-01-20 00:00:00")],
        raw_tables(spark)["market_orders"].schema,
    )
    row = blocks.delivery_features(o).first()
    assert row["delivery_deviation_days"] == 0 and row["is_late"] is False


def test_negative_stage_drops_only_that_stage(spark):
    m = model(
        spark,
        market_orders=[
            order("o1", "c1", purchase="2022-01-10 00:00:00", approved="2022-01-10 02:00:00", carrier="2022-01-09 00:00:00", delivered="2022-01-12 00:00:00"),
            order("o2", "c2", purchase="2022-01-10 00:00:00", approved="2022-01-10 04:00:00", carrier="2022-01-11 04:00:00", delivered="2022-01-13 04:00:00"),
        ],
    )
    row = reports.fulfillment_stage_times(m).first()
    assert row["avg_approval_time_hours"] == 3.0
    assert row["avg_approved_to_carrier_days"] == 1.0  # o1's negative handover is dropped
    assert row["avg_carrier_to_customer_days"] == 2.5


def test_timeliness_group_edges(spark):
    devs = [-1, 0, 1, 3, 4, 7, 8]
    df = spark.createDataFrame([(d,) for d in devs], "d int")
    got = [r["g"] for r in df.select(reports.timeliness_group(F.col("d")).alias("g")).collect()]
    assert got == ["early", "on estimated date", "1-3 days late", "1-3 days late", "4-7 days late", "4-7 days late", "8+ days late"]


def test_satisfaction_group_edges(spark):
    df = spark.createDataFrame([(2.0,), (2.5,), (3.5,), (4.0,)], "s double")
    got = [r["g"] for r in df.select(reports.satisfaction_group(F.col("s")).alias("g")).collect()]
    assert got == ["negative", "neutral/mixed", "neutral/mixed", "positive"]


def test_only_a_line_break_counts_as_a_comment(spark):
    r = spark.createDataFrame(
        [review("r1", "o1", 5, None), review("r2", "o2", 5, ""), review("r3", "o3", 5, "   "), review("r4", "o4", 5, "\r\n")],
        raw_tables(spark)["reviews"].schema,
    )
    got = {x["order_id"]: x["has_comment"] for x in blocks.order_review_scores(r).collect()}
    assert got == {"o1": False, "o2": False, "o3": False, "o4": True}


def test_duplicate_rows_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1)], "x string, y int")
    row = quality.duplicate_rows({"t": df}).first()
    assert (row["total_rows"], row["distinct_rows"], row["duplicate_rows"]) == (3, 2, 1)


def test_pinned_counts_give_known_data_issue(spark):
    row = spark.createDataFrame([(0, 14, 13)], "a long, b long, c long")
    checks = [none("x", "a"), none("y", "b"), none("z", "c")]
    got = {r["check_name"]: r["status"] for r in run_checks(row, checks, {"x": 14, "y": 14, "z": 14}).collect()}
    assert got == {"x": "PASS", "y": "KNOWN_DATA_ISSUE", "z": "FAIL"}


def test_equal_check_tolerates_only_rounding(spark):
    row = spark.createDataFrame([(Decimal("10.00"), Decimal("10.004"), Decimal("10.01"))], "a decimal(10,3), b decimal(10,3), c decimal(10,3)")
    got = {r["check_name"]: r["status"] for r in run_checks(row, [equal("x", "a", "b"), equal("y", "a", "c")]).collect()}
    assert got == {"x": "PASS", "y": "FAIL"}


def test_holm_adjustment(spark):
    df = spark.createDataFrame([(1, 0.01), (2, 0.04), (3, 0.03), (4, 0.005)], "test_id int, p_value double")
    got = {r["test_id"]: r["p_value_holm"] for r in inference.holm_adjust(df, key="test_id").collect()}
    assert got == pytest.approx({1: 0.03, 2: 0.06, 3: 0.06, 4: 0.02})


def test_histogram_closes_the_last_bin_and_handles_constants(spark):
    df = spark.createDataFrame([(float(v), 5.0) for v in range(61)], "a double, b double")
    rows = explore.histogram(df, ["a", "b"], bins=60).collect()
    a = [r for r in rows if r["feature"] == "a"]
    b = [r for r in rows if r["feature"] == "b"]
    assert len(a) == 60 and sum(r["count"] for r in a) == 61 and a[-1]["count"] == 2
    assert len(b) == 1 and b[0]["count"] == 61


def test_scatter_sample_is_repeatable_and_complete_when_small(spark):
    df = spark.createDataFrame([(f"o{i}",) for i in range(20)], "order_id string")
    first = [r["order_id"] for r in explore.scatter_sample(df, n=5).collect()]
    assert first == [r["order_id"] for r in explore.scatter_sample(df, n=5).collect()]
    assert explore.scatter_sample(df, n=50).count() == 20


def test_require_grain_raises_on_repeats_and_nulls(spark):
    from souk.operators.checks import GrainViolation, require_grain

    ok = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    assert require_grain(ok, ["k"], ["v"]) is ok
    with pytest.raises(GrainViolation):
        require_grain(spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int"), ["k"])
    with pytest.raises(GrainViolation):
        require_grain(spark.createDataFrame([("a", None)], "k string, v int"), ["k"], ["v"])


def test_trimmed_histograms_hold_every_kept_value(spark):
    values = [float(v) for v in range(1000)] + [1e6] * 5
    df = spark.createDataFrame([(v, -v) for v in values], "product_gmv double, delivery_deviation_days double")
    got = explore.trimmed_histogram(df, upper=["product_gmv"], both=["delivery_deviation_days"]).collect()
    low, high = np.quantile(values, 0.99), np.quantile([-v for v in values], 0.01)
    counts = {f: sum(r["count"] for r in got if r["feature"] == f) for f in ("product_gmv", "delivery_deviation_days")}
    top = np.quantile([-v for v in values], 0.99)
    assert counts == {
        "product_gmv": sum(v <= low for v in values),
        "delivery_deviation_days": sum(high <= -v <= top for v in values),
    }
    assert len(got) == 120 and max(r["bin_high"] for r in got) <= low


def test_a_value_on_an_edge_falls_into_the_bin_it_opens(spark):
    df = spark.createDataFrame([(0.0,), (23.0,), (46.0,)], "v double")
    assert [r["bin"] for r in explore.histogram(df, ["v"]).where("count > 0").collect()] == [1, 31, 60]
