"""Validation of the curated layer and reconciliation of reports and marts.

A check compares an expected with an actual value, or counts violations
that should be zero. Every suite computes all of its measures as one row
(one-row aggregates joined together), then unpivots them into one result row
per named check with one fixed schema:

    check_name, expected_value, actual_value, difference, status

status is PASS, FAIL or KNOWN_DATA_ISSUE. A violation check is a known data
issue only when its count, and its worth where that is given too, equal those
that the caller pins in `known` (empty by default). Checks run on the real report and
mart outputs, against totals computed independently from the base tables.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.catalog import required_columns
from souk.functions.geo import EARTH_RADIUS_KM
from souk.operators import marts, reports
from souk.operators.blocks import CANCELED, delivered_items, delivered_orders, is_delivered, join_customers
from souk.operators.model import Model
from souk.operators.ranking import ranking_faults, sales_ranking

VALUE = "decimal(38,6)"
#: Known issues by check: their number, or their number and worth.
Known = Mapping[str, int | tuple[int, Decimal | None]]


@dataclass(frozen=True)
class Check:
    """One named check over a one-row frame of measures.

    kind 'equal' passes when expected and actual agree at `scale` places;
    kind 'none' expects `actual` (a violation count) to be zero; `worth` is the
    amount of money that the violations concern.
    """

    name: str
    actual: Column
    expected: Column | None = None
    kind: str = "equal"
    scale: int = 2
    worth: Column | None = None


def equal(name: str, expected: Column | str, actual: Column | str, scale: int = 2) -> Check:
    e = F.col(expected) if isinstance(expected, str) else expected
    a = F.col(actual) if isinstance(actual, str) else actual
    return Check(name, a, e, "equal", scale)


def none(name: str, violations: Column | str, worth: Column | None = None) -> Check:
    v = F.col(violations) if isinstance(violations, str) else violations
    return Check(name, v, None, "none", 0, worth)


def one_row(*frames: DataFrame) -> DataFrame:
    """Join one-row frames side by side (each is a single broadcast row)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.crossJoin(F.broadcast(f))
    return out


def run_checks(row: DataFrame, checks: Sequence[Check], known: Known | None = None) -> DataFrame:
    """Unpivot a one-row frame of measures into one result row per check."""
    known = {name: pin if isinstance(pin, tuple) else (pin, None) for name, pin in (known or {}).items()}
    structs = []
    for i, c in enumerate(checks):
        count, worth = known.get(c.name, (None, None))
        same_worth = F.lit(True) if worth is None else F.coalesce((c.worth if c.worth is not None else F.lit(None)) == F.lit(worth), F.lit(False))
        actual = F.coalesce(c.actual.cast(VALUE), F.lit(0).cast(VALUE)) if c.kind == "none" else c.actual.cast(VALUE)
        expected = F.lit(0).cast(VALUE) if c.kind == "none" else c.expected.cast(VALUE)
        structs.append(
            F.struct(
                F.lit(i).alias("pos"),
                F.lit(c.name).alias("check_name"),
                expected.alias("expected_value"),
                actual.alias("actual_value"),
                F.lit(c.kind).alias("kind"),
                F.lit(c.scale).alias("scale"),
                F.when(same_worth, F.lit(count)).cast(VALUE).alias("pinned"),
            )
        )
    rows = row.select(F.explode(F.array(*structs)).alias("c")).select("c.*")
    diff = F.col("actual_value") - F.col("expected_value")
    scaled_equal = F.abs(diff) < F.pow(F.lit(10.0), -F.col("scale")) / 2
    passed = F.when(F.col("kind") == "none", F.col("actual_value") == 0).otherwise(
        F.coalesce(
            scaled_equal | (F.col("expected_value").isNull() & F.col("actual_value").isNull()),
            F.lit(False),
        )
    )
    status = (
        F.when(passed, "PASS")
        .when(F.col("pinned").isNotNull() & (F.col("actual_value") == F.col("pinned")), "KNOWN_DATA_ISSUE")
        .otherwise("FAIL")
    )
    return rows.select(
        "check_name",
        "expected_value",
        "actual_value",
        diff.alias("difference"),
        status.alias("status"),
    )


# ---------------------------------------------------------------- independent totals


def control_totals(m: Model) -> DataFrame:
    """Independent one-row totals over delivered orders used to reconcile every report."""
    d = delivered_orders(m).select("order_id", "customer_id")
    buyers = join_customers(m, d, "customer_unique_id").where(F.col("customer_unique_id").isNotNull())
    per_buyer = buyers.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("n"))
    items = m.items.join(d.select("order_id"), "order_id", "left_semi")
    pays = m.payments.join(d.select("order_id"), "order_id", "left_semi")
    return one_row(
        d.agg(F.count(F.lit(1)).cast("long").alias("delivered_orders")),
        per_buyer.agg(
            F.count(F.lit(1)).cast("long").alias("delivered_customers"),
            F.count_if(F.col("n") > 1).cast("long").alias("repeat_customers"),
        ),
        items.agg(
            F.count(F.lit(1)).cast("long").alias("items_sold"),
            F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(20,2)").alias("product_gmv"),
        ),
        pays.agg(F.coalesce(F.sum("payment_value"), F.lit(0)).cast("decimal(20,2)").alias("total_payment_value")),
    )


def _sum(df: DataFrame, col: str | Column, alias: str) -> DataFrame:
    c = F.col(col) if isinstance(col, str) else col
    return df.agg(F.coalesce(F.sum(c), F.lit(0)).alias(alias))


def _count(df: DataFrame, cond: Column | None, alias: str) -> DataFrame:
    if cond is None:
        return df.agg(F.count(F.lit(1)).alias(alias))
    return df.agg(F.count_if(cond).alias(alias))


def _extra_rows(df: DataFrame, keys: Sequence[str], alias: str) -> DataFrame:
    """Rows beyond the first per key (0 when the grain holds)."""
    return one_row(
        df.agg(F.count(F.lit(1)).alias("_r")),
        df.select(*keys).distinct().agg(F.count(F.lit(1)).alias("_d")),
    ).select((F.col("_r") - F.col("_d")).alias(alias))


# ---------------------------------------------------------------- layer validation


def layer_row_counts(raw: Mapping[str, DataFrame], m: Model) -> DataFrame:
    """Raw against curated rows for the seven row-preserving tables."""
    curated = m.tables()
    parts = []
    for t in ("market_orders", "customers", "order_items", "products", "sellers", "payments", "reviews"):
        parts.append(
            one_row(
                raw[t].agg(F.count(F.lit(1)).cast("long").alias("raw_rows")),
                curated[t].agg(F.count(F.lit(1)).cast("long").alias("analytics_rows")),
            ).select(F.lit(t).alias("table_name"), "raw_rows", "analytics_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_validation(m: Model) -> DataFrame:
    """Completed categories, untranslated ones, products with unknown category; coordinate grain."""
    cats = m.categories
    unknown = (
        m.products.where(F.col("product_category_name").isNotNull())
        .join(cats.select("product_category_name"), "product_category_name", "left_anti")
    )
    geo = m.geolocation
    per_zip = geo.groupBy("geolocation_zip_code_prefix").agg(F.count(F.lit(1)).alias("n"))
    return one_row(
        cats.agg(
            F.count(F.lit(1)).cast("long").alias("categories"),
            F.count_if(F.col("product_category_name_english").isNull()).cast("long").alias("untranslated_categories"),
        ),
        unknown.agg(F.count(F.lit(1)).cast("long").alias("products_with_unknown_category")),
        per_zip.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("geolocation_rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_geolocation_zips"),
            F.count_if(F.col("n") > 1).cast("long").alias("repeated_geolocation_zips"),
        ),
    ).select(
        "categories",
        "untranslated_categories",
        "products_with_unknown_category",
        "geolocation_rows",
        "distinct_geolocation_zips",
        "repeated_geolocation_zips",
    )


REQUIRED_FIELD_TABLES = ("customers", "market_orders", "order_items")


def required_field_validation(m: Model) -> DataFrame:
    """Rows missing any required field in customers, orders and items."""
    tables = m.tables()
    parts = []
    for t in REQUIRED_FIELD_TABLES:
        cond = F.lit(False)
        for c in required_columns(t):
            cond = cond | F.col(c).isNull()
        parts.append(
            tables[t].agg(F.count_if(cond).cast("long").alias("rows_with_missing_required")).select(
                F.lit(t).alias("table_name"), "rows_with_missing_required"
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def relationship_validation(m: Model) -> DataFrame:
    """Child rows with a non-NULL foreign key and no parent, for four relationships."""
    rels = (
        ("orders_to_customers", m.orders, "customer_id", m.customers, "customer_id"),
        ("items_to_orders", m.items, "order_id", m.orders, "order_id"),
        ("items_to_products", m.items, "product_id", m.products, "product_id"),
        ("items_to_sellers", m.items, "seller_id", m.sellers, "seller_id"),
    )
    parts = []
    for name, child, ck, parent, pk in rels:
        keys = parent.select(F.col(pk).alias(ck)).distinct()
        parts.append(
            child.where(F.col(ck).isNotNull())
            .join(keys, ck, "left_anti")
            .agg(F.count(F.lit(1)).cast("long").alias("unmatched_rows"))
            .select(F.lit(name).alias("relationship"), "unmatched_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def geo_coverage_validation(m: Model) -> DataFrame:
    """Distinct customer and seller ZIP prefixes, and those missing from consolidated coordinates."""
    zips = m.geolocation.select(F.col("geolocation_zip_code_prefix").alias("z")).distinct()
    parts = []
    for side, df, col in (("customer", m.customers, "customer_zip_code_prefix"), ("seller", m.sellers, "seller_zip_code_prefix")):
        vals = df.select(F.col(col).alias("z")).where(F.col("z").isNotNull()).distinct()
        parts.append(
            one_row(
                vals.agg(F.count(F.lit(1)).cast("long").alias("distinct_zips")),
                vals.join(zips, "z", "left_anti").agg(F.count(F.lit(1)).cast("long").alias("missing_zips")),
            ).select(F.lit(side).alias("side"), "distinct_zips", "missing_zips")
        )
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- report reconciliation


def order_coverage_checks(m: Model, known: Known | None = None) -> DataFrame:
    d = delivered_orders(m).select("order_id", "customer_id")
    with_buyer = join_customers(m, d, "customer_unique_id", how="left")
    mart = marts.dashboard_orders(m)
    row = one_row(
        d.join(m.items.select("order_id"), "order_id", "left_anti").agg(F.count(F.lit(1)).alias("no_items")),
        d.join(m.payments.select("order_id"), "order_id", "left_anti").agg(F.count(F.lit(1)).alias("no_pay")),
        with_buyer.agg(F.count_if(F.col("customer_unique_id").isNull()).alias("no_buyer")),
        _extra_rows(mart, ["order_id"], "dup"),
    )
    checks = [
        none("delivered_orders_without_items", "no_items"),
        none("delivered_orders_without_payment", "no_pay"),
        none("delivered_orders_without_customer_unique_id", "no_buyer"),
        none("order_level_join_duplicates", "dup"),
    ]
    return run_checks(row, checks, known)


def monthly_checks(m: Model, known: Known | None = None) -> DataFrame:
    md = reports.monthly_dynamics(m)
    ct = control_totals(m)
    base = m.orders.agg(
        F.count(F.lit(1)).alias("all_orders"), F.count_if(F.col("order_status") == CANCELED).alias("all_canceled")
    )
    sums = md.agg(
        *[
            F.sum(c).alias(f"m_{c}")
            for c in ("total_orders", "delivered_orders", "canceled_orders", "items_sold", "product_gmv", "total_payment_value")
        ]
    )
    row = one_row(sums, ct, base)
    checks = [
        equal("monthly_total_orders_match_overall", "all_orders", "m_total_orders", 0),
        equal("monthly_delivered_orders_match_overall", "delivered_orders", "m_delivered_orders", 0),
        equal("monthly_canceled_orders_match_overall", "all_canceled", "m_canceled_orders", 0),
        equal("monthly_items_sold_match_overall", "items_sold", "m_items_sold", 0),
        equal("monthly_product_gmv_matches_overall", "product_gmv", "m_product_gmv"),
        equal("monthly_payment_value_matches_overall", "total_payment_value", "m_total_payment_value"),
    ]
    return run_checks(row, checks, known)


def product_checks(m: Model, known: Known | None = None) -> DataFrame:
    cp = reports.category_performance(m)
    pp = reports.product_report(m)
    ct = control_totals(m)
    di = delivered_items(m)
    multi = (
        di.select("product_id", "category").distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    )
    row = one_row(
        ct,
        cp.agg(
            F.sum("items_sold").alias("c_items"),
            F.sum("product_gmv").alias("c_gmv"),
            F.count_if(F.col("orders_with_review") > F.col("orders")).alias("c_cov"),
        ),
        pp.agg(
            F.sum("items_sold").alias("p_items"),
            F.sum("product_gmv").alias("p_gmv"),
            F.count_if(F.col("orders_with_review") > F.col("orders")).alias("p_cov"),
        ),
        multi.agg(F.count_if(F.col("n") > 1).alias("multi")),
    )
    checks = [
        equal("category_items_match_overall", "items_sold", "c_items", 0),
        equal("category_gmv_matches_overall", "product_gmv", "c_gmv"),
        equal("product_items_match_overall", "items_sold", "p_items", 0),
        equal("product_gmv_matches_overall", "product_gmv", "p_gmv"),
        none("products_mapped_to_multiple_categories", "multi"),
        none("category_review_coverage_exceeds_orders", "c_cov"),
        none("product_review_coverage_exceeds_orders", "p_cov"),
    ]
    return run_checks(row, checks, known)


def customer_checks(m: Model, known: Known | None = None) -> DataFrame:
    pf = reports.purchase_frequency_buckets(m)
    cv = reports.customer_value_summary(m)
    bt = reports.buyer_totals(m)
    ct = control_totals(m)
    row = one_row(
        ct,
        pf.agg(
            F.sum("customers").alias("f_all"),
            F.sum(F.when(F.col("order_frequency") != "1 order", F.col("customers"))).alias("f_repeat"),
        ),
        cv.select(F.col("customers").alias("v_customers")),
        bt.agg(
            F.sum("orders").alias("b_orders"),
            F.sum("items").alias("b_items"),
            F.sum("gmv").alias("b_gmv"),
            F.sum("paid").alias("b_paid"),
        ),
        bt.where(F.col("customer_unique_id").isNotNull()).agg(F.sum("orders").alias("b_buyer_orders")),
    )
    checks = [
        equal("frequency_customers_match", "delivered_customers", "f_all", 0),
        equal("frequency_repeat_customers_match", "repeat_customers", F.coalesce(F.col("f_repeat"), F.lit(0)), 0),
        equal("customer_order_counts_match_delivered_orders", "delivered_orders", "b_buyer_orders", 0),
        equal("customer_count_matches_overall", "delivered_customers", "v_customers", 0),
        equal("customer_orders_match_overall", "delivered_orders", "b_orders", 0),
        equal("customer_items_match_overall", "items_sold", "b_items", 0),
        equal("customer_gmv_matches_overall", "product_gmv", "b_gmv"),
        equal("customer_payment_value_matches_overall", "total_payment_value", "b_paid"),
    ]
    return run_checks(row, checks, known)


def retention_checks(m: Model, known: Known | None = None) -> DataFrame:
    nr = reports.new_vs_returning_buyers(m)
    cr = reports.cohort_retention(m)
    ct = control_totals(m)
    row = one_row(
        ct,
        nr.agg(
            F.count_if(F.col("monthly_active_buyers") != F.col("new_buyers") + F.col("returning_buyers")).alias("nr_bad"),
            F.sum("new_buyers").alias("nr_new"),
        ),
        cr.agg(
            F.count_if((F.col("month_number") == 0) & (F.col("active_customers") != F.col("cohort_size"))).alias("c0"),
            F.count_if(F.col("active_customers") > F.col("cohort_size")).alias("c_exceed"),
            F.count_if(F.col("month_number") < 0).alias("c_neg"),
            F.sum(F.when(F.col("month_number") == 0, F.col("cohort_size"))).alias("c_size"),
        ),
    )
    checks = [
        none("monthly_active_equals_new_plus_returning", "nr_bad"),
        equal("each_customer_is_new_exactly_once", "delivered_customers", "nr_new", 0),
        none("cohort_month_zero_equals_cohort_size", "c0"),
        none("cohort_active_customers_exceed_size", "c_exceed"),
        none("negative_cohort_month_number", "c_neg"),
        equal("cohort_customers_match_delivered_customers", "delivered_customers", "c_size", 0),
    ]
    return run_checks(row, checks, known)


def rfm_checks(m: Model, known: Known | None = None) -> DataFrame:
    rfm = reports.rfm_table(m).where(F.col("customer_unique_id").isNotNull())
    ct = control_totals(m)
    row = one_row(
        ct,
        rfm.agg(
            F.count(F.lit(1)).alias("r_n"),
            F.sum("frequency").alias("r_freq"),
            F.sum("monetary").alias("r_money"),
            F.count_if(F.col("recency_days") < 1).alias("r_rec"),
            F.count_if(F.col("frequency") < 1).alias("r_f"),
            F.count_if(F.col("monetary").isNull()).alias("r_null"),
        ),
    )
    checks = [
        equal("rfm_customer_count_matches", "delivered_customers", "r_n", 0),
        equal("rfm_frequency_matches_delivered_orders", "delivered_orders", "r_freq", 0),
        equal("rfm_monetary_matches_product_gmv", "product_gmv", "r_money"),
        none("rfm_recency_less_than_one", "r_rec"),
        none("rfm_frequency_less_than_one", "r_f"),
        none("rfm_null_monetary", "r_null"),
    ]
    return run_checks(row, checks, known)


def geography_checks(m: Model, known: Known | None = None) -> DataFrame:
    ct = control_totals(m)
    st = reports.sales_by_customer_state(m)
    city = reports.city_report(m)
    ss = reports.sales_by_seller_state(m)
    gc = reports.geolocation_coverage(m)
    ds = reports.distance_summary(m)
    d = join_customers(m, delivered_orders(m).select("order_id", "customer_id"), "customer_state", "customer_city", how="left")
    di = m.items.join(delivered_orders(m).select("order_id"), "order_id", "left_semi").join(
        m.sellers.select("seller_id", "seller_state"), "seller_id", "left"
    )
    pairs = reports.delivered_pair_points(m).where("both_found").select(
        reports.great_circle("c_lat", "c_lng", "s_lat", "s_lng").alias("km")
    )
    half = math.pi * EARTH_RADIUS_KM
    row = one_row(
        ct,
        st.agg(F.sum("orders").alias("s_o"), F.sum("items_sold").alias("s_i"), F.sum("product_gmv").alias("s_g")),
        city.agg(F.sum("orders").alias("c_o"), F.sum("items_sold").alias("c_i"), F.sum("product_gmv").alias("c_g")),
        d.agg(
            F.count_if(F.col("customer_state").isNull()).alias("no_state"),
            F.count_if(F.col("customer_city").isNull()).alias("no_city"),
        ),
        ss.agg(F.sum("items_sold").alias("ss_i"), F.sum("product_gmv").alias("ss_g")),
        di.agg(F.count_if(F.col("seller_state").isNull()).alias("no_seller_state")),
        gc.select("pairs_with_geolocation"),
        ds.select("pairs_with_distance"),
        pairs.agg(
            F.count_if(F.col("km") < 0).alias("neg_km"),
            F.count_if(F.col("km") > half).alias("far_km"),
            F.count_if(F.col("km").isNull()).alias("null_km"),
        ),
    )
    checks = [
        equal("customer_state_orders_match_overall", "delivered_orders", "s_o", 0),
        equal("customer_state_items_match_overall", "items_sold", "s_i", 0),
        equal("customer_state_gmv_matches_overall", "product_gmv", "s_g"),
        equal("customer_city_orders_match_overall", "delivered_orders", "c_o", 0),
        equal("customer_city_items_match_overall", "items_sold", "c_i", 0),
        equal("customer_city_gmv_matches_overall", "product_gmv", "c_g"),
        none("delivered_orders_without_customer_state", "no_state"),
        none("delivered_orders_without_customer_city", "no_city"),
        equal("seller_state_items_match_overall", "items_sold", "ss_i", 0),
        equal("seller_state_gmv_matches_overall", "product_gmv", "ss_g"),
        none("delivered_items_without_seller_state", "no_seller_state"),
        equal("geolocation_pairs_match_distance_pairs", "pairs_with_geolocation", "pairs_with_distance", 0),
        none("negative_customer_seller_distance", "neg_km"),
        none("distance_exceeds_half_earth_circumference", "far_km"),
        none("null_distance_after_geo_join", "null_km"),
    ]
    return run_checks(row, checks, known)


def seller_checks(m: Model, known: Known | None = None, ranking: DataFrame | None = None) -> DataFrame:
    """`ranking` is the complete sales ranking to check, by default that of `m`."""
    ct = control_totals(m)
    sp = reports.seller_report(m)
    ranked = (ranking if ranking is not None else sales_ranking(m)).where("kind = 'seller'")
    sc = reports.seller_concentration(m)
    di = m.items.join(delivered_orders(m).select("order_id"), "order_id", "left_semi")
    # rank k of the report must hold the k-th largest GMV of all sellers
    ts = reports.top_sellers(m)
    largest = sp.select(F.col("product_gmv").alias("_gmv")).distinct().orderBy(F.desc_nulls_last("_gmv")).limit(20)
    largest = largest.withColumn("_rank", F.row_number().over(Window.orderBy(F.desc_nulls_last("_gmv"))))
    misplaced = ts.join(F.broadcast(largest), F.col("gmv_rank") == F.col("_rank"), "left")
    row = one_row(
        ct,
        di.agg(F.countDistinct("seller_id").alias("sellers")),
        sp.agg(
            F.sum("items_sold").alias("p_items"),
            F.sum("product_gmv").alias("p_gmv"),
            F.count_if(F.col("orders_with_review") > F.col("orders")).alias("p_cov"),
        ),
        misplaced.agg(F.count_if(~F.col("product_gmv").eqNullSafe(F.col("_gmv"))).alias("misplaced")),
        ranking_faults(ranked).agg(F.coalesce(F.sum("faults"), F.lit(0)).alias("faults")),
        ranked.agg(F.count(F.lit(1)).alias("ranked")),
        sc.select(
            "active_sellers",
            (
                (F.col("top_10_sellers_gmv_share") > F.col("top_50_sellers_gmv_share")).cast("int")
                + (F.col("top_50_sellers_gmv_share") > F.col("top_100_sellers_gmv_share")).cast("int")
            ).alias("non_mono"),
            (
                (F.col("top_10_sellers_gmv_share") > 100).cast("int")
                + (F.col("top_50_sellers_gmv_share") > 100).cast("int")
                + (F.col("top_100_sellers_gmv_share") > 100).cast("int")
            ).alias("above_100"),
        ),
    )
    checks = [
        equal("seller_count_matches_overall", "sellers", "active_sellers", 0),
        equal("seller_items_match_overall", "items_sold", "p_items", 0),
        equal("seller_gmv_matches_overall", "product_gmv", "p_gmv"),
        none("seller_review_coverage_exceeds_orders", "p_cov"),
        equal("seller_gmv_shares_sum_to_100", F.lit(100), F.try_divide(F.col("p_gmv") * 100, F.col("product_gmv")), 2),
        none("seller_ranking_is_contiguous", F.col("misplaced") + F.col("faults") + F.abs(F.col("ranked") - F.col("sellers"))),
        none("seller_concentration_shares_not_monotonic", "non_mono"),
        none("seller_concentration_share_above_100", "above_100"),
    ]
    return run_checks(row, checks, known)


def payment_checks(m: Model, known: Known | None = None) -> DataFrame:
    ct = control_totals(m)
    pm = reports.payment_method_mix(m)
    idist = reports.installment_distribution(m)
    iu = reports.installment_usage(m)
    mp = reports.multiple_payments_summary(m)
    pp = reports.primary_payment_method(m)
    dpay = m.payments.join(delivered_orders(m).select("order_id"), "order_id", "left_semi")
    card = F.col("payment_type") == "credit_card"
    bad = card & (F.col("payment_installments").isNull() | (F.col("payment_installments") <= 0))
    per_order = dpay.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("payment_type").alias("methods"),
        F.bool_or(card).alias("any_card"),
        F.bool_or(card & (F.col("payment_installments") > 0)).alias("valid_card"),
    )
    gmv = m.items.groupBy("order_id").agg(F.sum("price").alias("gmv"))
    eligible = per_order.join(gmv, "order_id")
    card_orders = eligible.where("valid_card")
    row = one_row(
        ct,
        pm.agg(F.sum("payment_value").alias("pm_value")),
        one_row(
            pm.agg(F.sum("payment_value").alias("_a")), dpay.agg(F.sum("payment_value").alias("_b"))
        ).select(F.try_divide(F.col("_a") * 100, F.col("_b")).alias("pm_share_sum")),
        dpay.agg(
            F.count_if(bad).alias("card_bad"),
            F.sum(F.when(bad, F.col("payment_value"))).alias("card_bad_value"),
            F.count_if(card).alias("card_records"),
        ),
        idist.agg(F.sum("credit_card_payment_records").alias("id_records")),
        per_order.agg(F.count_if(F.col("any_card") & ~F.col("valid_card")).alias("excluded")),
        iu.select("credit_card_orders", "installment_orders"),
        card_orders.agg(F.count(F.lit(1)).alias("e_card_orders"), F.sum("gmv").alias("e_card_gmv")),
        reports.installment_order_frame(m).agg(
            F.coalesce(F.sum(F.when(F.col("_inst"), F.col("gmv"))), F.lit(0)).alias("_gi"),
            F.coalesce(F.sum(F.when(~F.col("_inst"), F.col("gmv"))), F.lit(0)).alias("_gn"),
        ).select((F.col("_gi") + F.col("_gn")).alias("iu_gmv")),
        mp.select("orders_with_payment", "orders_with_multiple_payment_records", "orders_with_multiple_payment_methods"),
        per_order.agg(
            F.count_if(F.col("records") == 1).alias("single_records"),
            F.count_if(F.col("methods") <= 1).alias("single_methods"),
            F.count_if(F.col("methods") > F.col("records")).alias("methods_gt_records"),
            F.count_if((F.col("methods") > 1) & (F.col("records") == 1)).alias("multi_method_single"),
        ),
        pp.agg(F.sum("orders").alias("pp_orders"), F.sum("product_gmv").alias("pp_gmv")),
        eligible.agg(F.count(F.lit(1)).alias("el_orders"), F.sum("gmv").alias("el_gmv")),
    )
    checks = [
        equal("payment_method_value_matches_overall", "total_payment_value", "pm_value"),
        equal("payment_method_value_shares_sum_to_100", F.lit(100), "pm_share_sum", 2),
        none("credit_card_nonpositive_installments", "card_bad", F.col("card_bad_value")),
        equal("credit_card_installment_records_reconcile", "card_records", F.col("id_records") + F.col("card_bad"), 0),
        none("credit_card_orders_excluded_from_installment_analysis", "excluded"),
        equal("installment_groups_orders_match", "e_card_orders", "credit_card_orders", 0),
        equal("installment_groups_gmv_matches", "e_card_gmv", "iu_gmv"),
        equal(
            "payment_record_buckets_reconcile",
            "orders_with_payment",
            F.col("orders_with_multiple_payment_records") + F.col("single_records"),
            0,
        ),
        equal(
            "payment_method_buckets_reconcile",
            "orders_with_payment",
            F.col("orders_with_multiple_payment_methods") + F.col("single_methods"),
            0,
        ),
        none("payment_methods_exceed_payment_records", "methods_gt_records"),
        none("multiple_method_orders_without_multiple_records", "multi_method_single"),
        equal("primary_method_orders_match_payment_orders", "el_orders", "pp_orders", 0),
        equal("primary_method_gmv_matches_eligible_gmv", "el_gmv", "pp_gmv"),
    ]
    return run_checks(row, checks, known)


def delivery_checks(m: Model, known: Known | None = None) -> DataFrame:
    ct = control_totals(m)
    ov = reports.delivery_overview(m)
    d = delivered_orders(m)
    month = reports._delivery_measures(reports._delivery_frame(m), ["month"])
    state = reports._delivery_measures(reports._delivery_frame(m, by_state=True), ["customer_state"])
    with_customer = join_customers(m, d, how="left_semi")
    sec = F.timestamp_diff("SECOND", F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))
    dev = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date"))
    ts = {
        "p": F.col("order_purchase_timestamp"),
        "a": F.col("order_approved_at"),
        "c": F.col("order_delivered_carrier_date"),
        "d": F.col("order_delivered_customer_date"),
        "e": F.col("order_estimated_delivery_date"),
    }
    row = one_row(
        ct,
        ov.select(
            "orders_with_delivery_comparison",
            "late_orders",
            F.col("orders_with_delivery_timestamp").alias("ov_ts"),
        ),
        d.agg(
            F.count_if(dev <= 0).alias("not_late"),
            F.count_if(ts["p"].isNull()).alias("m_p"),
            F.count_if(ts["a"].isNull()).alias("m_a"),
            F.count_if(ts["c"].isNull()).alias("m_c"),
            F.count_if(ts["d"].isNull()).alias("m_d"),
            F.count_if(ts["e"].isNull()).alias("m_e"),
            F.count_if(ts["a"] < ts["p"]).alias("a_before_p"),
            F.count_if(ts["c"] < ts["a"]).alias("c_before_a"),
            F.count_if(ts["d"] < ts["c"]).alias("d_before_c"),
            F.count_if(ts["d"] < ts["p"]).alias("d_before_p"),
            F.count(sec).alias("n_sec"),
            F.count(dev).alias("n_dev"),
        ),
        month.agg(F.sum("delivered_orders").alias("mo_n"), F.sum("_n_sec").alias("mo_sec"), F.sum("_n_dev").alias("mo_dev")),
        state.agg(F.sum("delivered_orders").alias("st_n"), F.sum("_n_sec").alias("st_sec"), F.sum("_n_dev").alias("st_dev")),
        with_customer.agg(
            F.count(F.lit(1)).alias("wc_n"),
            F.count(sec).alias("wc_sec"),
            F.count(dev).alias("wc_dev"),
        ),
    )
    checks = [
        equal("delivery_classification_reconciles", "orders_with_delivery_comparison", F.col("late_orders") + F.col("not_late"), 0),
        none("missing_purchase_timestamp", "m_p"),
        none("missing_approval_timestamp", "m_a"),
        none("missing_carrier_delivery_timestamp", "m_c"),
        none("missing_customer_delivery_timestamp", "m_d"),
        none("missing_estimated_delivery_timestamp", "m_e"),
        none("approval_before_purchase", "a_before_p"),
        none("carrier_before_approval", "c_before_a"),
        none("customer_delivery_before_carrier", "d_before_c"),
        none("customer_delivery_before_purchase", "d_before_p"),
        equal("monthly_delivery_orders_match", "delivered_orders", "mo_n", 0),
        equal("monthly_delivery_date_coverage_matches", "n_sec", "mo_sec", 0),
        equal("monthly_delivery_comparison_matches", "n_dev", "mo_dev", 0),
        equal("state_delivery_orders_match", "wc_n", "st_n", 0),
        equal("state_delivery_date_coverage_matches", "wc_sec", "st_sec", 0),
        equal("state_delivery_comparison_matches", "wc_dev", "st_dev", 0),
    ]
    return run_checks(row, checks, known)


def freight_checks(m: Model, known: Known | None = None) -> DataFrame:
    ct = control_totals(m)
    fo = reports.freight_overview(m)
    fs = reports.freight_by_state(m)
    di = m.items.join(delivered_orders(m).select("order_id"), "order_id", "left_semi")
    with_state = (
        join_customers(m, delivered_orders(m), how="left_semi")
        .join(m.items.select("order_id"), "order_id", "left_semi")
    )
    state_items = m.items.join(with_state.select("order_id"), "order_id", "left_semi")
    row = one_row(
        ct,
        fo.select("items_sold", F.col("product_gmv").alias("fo_gmv"), "total_freight_value", "orders_with_items")
        .withColumnRenamed("items_sold", "fo_items"),
        di.agg(F.sum("freight_value").alias("freight_all")),
        fs.agg(
            F.sum("product_gmv").alias("fs_gmv"),
            F.sum("total_freight_value").alias("fs_freight"),
        ),
        reports._freight_orders(m, by_state=True).agg(F.sum("items_count").alias("fs_items")),
        state_items.agg(F.count(F.lit(1)).alias("ws_items"), F.sum("price").alias("ws_gmv"), F.sum("freight_value").alias("ws_freight")),
    )
    checks = [
        equal("freight_items_match_overall", "items_sold", "fo_items", 0),
        equal("freight_product_gmv_matches_overall", "product_gmv", "fo_gmv"),
        equal("freight_value_matches_overall", "freight_all", "total_freight_value"),
        equal("state_freight_items_match", "ws_items", "fs_items", 0),
        equal("state_freight_gmv_matches", "ws_gmv", "fs_gmv"),
        equal("state_freight_value_matches", "ws_freight", "fs_freight"),
    ]
    return run_checks(row, checks, known)


def review_checks(m: Model, known: Known | None = None) -> DataFrame:
    ov = reports.review_overview(m)
    sd = reports.satisfaction_distribution(m)
    rm = reports.reviews_by_month(m)
    rt = reports.reviews_by_timeliness(m)
    frame = reports._reviewed_delivered(m)
    reviewed = frame.where("reviewed")
    dev = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date"))
    monthly = frame.groupBy(F.trunc(F.to_date("order_purchase_timestamp"), "month")).agg(
        F.count_if(F.col("avg_review_score") >= 4).alias("pos"), F.count_if(F.col("avg_review_score") <= 2).alias("neg")
    )
    row = one_row(
        ov.select(
            "delivered_orders",
            "reviewed_orders",
            "positive_review_orders",
            "negative_review_orders",
            "orders_with_comment",
        ),
        reviewed.agg(
            F.count_if(F.col("avg_review_score") < 1).alias("below"),
            F.count_if(F.col("avg_review_score") > 5).alias("above"),
            F.count_if(
                (F.col("avg_review_score") > 2) & (F.col("avg_review_score") < 4)
            ).alias("neutral"),
            F.count(dev).alias("with_dates"),
        ),
        # orders whose reviews all lack a score count as unreviewed in the reports
        frame.agg(F.count_if((F.col("review_records_count") > 0) & F.col("avg_review_score").isNull()).alias("null_score")),
        sd.agg(F.sum("reviewed_orders").alias("sd_orders"), F.sum("orders_with_comment").alias("sd_comments")),
        rm.agg(F.sum("delivered_orders").alias("rm_delivered"), F.sum("reviewed_orders").alias("rm_reviewed")),
        monthly.agg(F.sum("pos").alias("rm_pos"), F.sum("neg").alias("rm_neg")),
        rt.agg(
            F.sum("reviewed_orders").alias("rt_orders"),
            F.sum(F.when(F.col("delivery_group").isin(*reports.TIMELINESS_GROUPS), F.col("reviewed_orders"))).alias("rt_named"),
        ),
    )
    checks = [
        none("reviewed_orders_exceed_delivered_orders", (F.col("reviewed_orders") > F.col("delivered_orders")).cast("int")),
        none(
            "review_satisfaction_groups_do_not_reconcile",
            (
                F.col("positive_review_orders") + F.col("negative_review_orders") + F.col("neutral")
                != F.col("reviewed_orders")
            ).cast("int"),
        ),
        none("review_comments_exceed_reviewed_orders", (F.col("orders_with_comment") > F.col("reviewed_orders")).cast("int")),
        none("order_review_score_below_one", "below"),
        none("order_review_score_above_five", "above"),
        none("null_order_review_score", "null_score"),
        equal("satisfaction_group_orders_match", "reviewed_orders", "sd_orders", 0),
        equal("satisfaction_group_comments_match", "orders_with_comment", "sd_comments", 0),
        equal("monthly_review_delivered_orders_match", "delivered_orders", "rm_delivered", 0),
        equal("monthly_reviewed_orders_match", "reviewed_orders", "rm_reviewed", 0),
        equal("monthly_positive_reviews_match", "positive_review_orders", "rm_pos", 0),
        equal("monthly_negative_reviews_match", "negative_review_orders", "rm_neg", 0),
        equal("delivery_review_groups_reconcile", "with_dates", "rt_orders", 0),
        none("null_delivery_review_group", F.col("rt_orders") - F.coalesce("rt_named", F.lit(0))),
    ]
    return run_checks(row, checks, known)


# ---------------------------------------------------------------- mart checks


def dashboard_order_checks(
    m: Model, known: Known | None = None, mart: DataFrame | None = None
) -> DataFrame:
    mart = mart if mart is not None else marts.dashboard_orders(m)
    base = one_row(
        m.orders.agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(is_delivered()).alias("delivered"),
            F.count_if(F.col("order_status") == CANCELED).alias("canceled"),
        ),
        m.items.join(m.orders.select("order_id"), "order_id", "left_semi").agg(
            F.count(F.lit(1)).alias("items"), F.sum("price").alias("gmv")
        ),
        m.payments.join(m.orders.select("order_id"), "order_id", "left_semi").agg(F.sum("payment_value").alias("paid")),
    )
    row = one_row(
        base,
        mart.agg(
            F.count(F.lit(1)).alias("m_rows"),
            F.count_if("is_delivered").alias("m_delivered"),
            F.count_if("is_canceled").alias("m_canceled"),
            F.sum("items_count").alias("m_items"),
            F.sum("product_value").alias("m_gmv"),
            F.sum("total_payment_value").alias("m_paid"),
        ),
        _extra_rows(mart, ["order_id"], "m_dup"),
    )
    checks = [
        equal("dashboard_orders_row_count_matches", "orders", "m_rows", 0),
        none("dashboard_orders_order_id_unique", "m_dup"),
        equal("dashboard_orders_delivered_count_matches", "delivered", "m_delivered", 0),
        equal("dashboard_orders_canceled_count_matches", "canceled", "m_canceled", 0),
        equal("dashboard_orders_items_sold_matches", "items", "m_items", 0),
        equal("dashboard_orders_product_gmv_matches", "gmv", "m_gmv"),
        equal("dashboard_orders_payment_value_matches", "paid", "m_paid"),
    ]
    return run_checks(row, checks, known)


def dashboard_item_checks(
    m: Model,
    known: Known | None = None,
    categories: DataFrame | None = None,
    sellers: DataFrame | None = None,
) -> DataFrame:
    cats = categories if categories is not None else marts.dashboard_order_categories(m)
    sellers = sellers if sellers is not None else marts.dashboard_order_sellers(m)
    row = one_row(
        m.items.agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("gmv"), F.sum("freight_value").alias("freight")),
        _extra_rows(cats, ["order_id", "product_category_name"], "c_dup"),
        cats.agg(F.sum("items_count").alias("c_items"), F.sum("product_value").alias("c_gmv"), F.sum("freight_value").alias("c_freight")),
        _extra_rows(sellers, ["order_id", "seller_id"], "s_dup"),
        sellers.agg(F.sum("items_count").alias("s_items"), F.sum("product_value").alias("s_gmv"), F.sum("freight_value").alias("s_freight")),
    )
    checks = [
        none("dashboard_categories_grain_unique", "c_dup"),
        equal("dashboard_categories_items_match", "items", "c_items", 0),
        equal("dashboard_categories_product_value_matches", "gmv", "c_gmv"),
        equal("dashboard_categories_freight_matches", "freight", "c_freight"),
        none("dashboard_sellers_grain_unique", "s_dup"),
        equal("dashboard_sellers_items_match", "items", "s_items", 0),
        equal("dashboard_sellers_product_value_matches", "gmv", "s_gmv"),
        equal("dashboard_sellers_freight_matches", "freight", "s_freight"),
    ]
    return run_checks(row, checks, known)


def dashboard_geography_checks(
    m: Model,
    known: Known | None = None,
    sellers: DataFrame | None = None,
    geography: DataFrame | None = None,
) -> DataFrame:
    sellers = sellers if sellers is not None else marts.dashboard_order_sellers(m)
    geo = geography if geography is not None else marts.order_geography(sellers)
    row = one_row(
        sellers.agg(
            F.count_if(
                (F.col("has_valid_geolocation") & F.col("distance_km").isNull())
                | (~F.col("has_valid_geolocation") & F.col("distance_km").isNotNull())
            ).alias("flag_bad"),
            F.count_if(F.col("distance_km") < 0).alias("neg"),
        ),
        _extra_rows(geo, ["order_id"], "g_dup"),
        geo.agg(
            F.count_if(
                F.col("has_complete_geolocation") != (F.col("seller_pairs_count") == F.col("valid_geo_pairs_count"))
            ).alias("g_flag")
        ),
    )
    checks = [
        none("seller_geo_flag_distance_consistent", "flag_bad"),
        none("negative_distance", "neg"),
        none("dashboard_order_geography_grain_unique", "g_dup"),
        none("dashboard_order_geography_complete_flag_consistent", "g_flag"),
    ]
    return run_checks(row, checks, known)


def dashboard_payment_checks(
    m: Model,
    known: Known | None = None,
    payments: DataFrame | None = None,
    installments: DataFrame | None = None,
) -> DataFrame:
    pays = payments if payments is not None else marts.dashboard_payments(m)
    inst = installments if installments is not None else marts.dashboard_installment_orders(m)
    per_order = m.payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("payment_type").alias("t"),
        F.min("payment_installments").alias("i"),
    )
    eligible = (
        per_order.where((F.col("n") == 1) & (F.col("t") == "credit_card") & (F.col("i") > 0))
        .join(delivered_orders(m).select("order_id"), "order_id", "left_semi")
        .join(m.items.select("order_id"), "order_id", "left_semi")
    )
    eligible_gmv = m.items.join(eligible.select("order_id"), "order_id", "left_semi")
    row = one_row(
        m.payments.agg(F.count(F.lit(1)).alias("records"), F.sum("payment_value").alias("paid")),
        pays.agg(F.count(F.lit(1)).alias("p_rows"), F.sum("payment_value").alias("p_paid")),
        _extra_rows(pays, ["order_id", "payment_sequential"], "p_dup"),
        eligible.agg(F.count(F.lit(1)).alias("e_orders")),
        eligible_gmv.agg(F.sum("price").alias("e_gmv")),
        inst.agg(F.count(F.lit(1)).alias("i_rows"), F.sum("product_gmv").alias("i_gmv")),
        _extra_rows(inst, ["order_id"], "i_dup"),
    )
    checks = [
        equal("dashboard_payments_record_count_matches", "records", "p_rows", 0),
        none("dashboard_payments_grain_unique", "p_dup"),
        equal("dashboard_payments_value_matches", "paid", "p_paid"),
        equal("dashboard_installments_order_count_matches", "e_orders", "i_rows", 0),
        none("dashboard_installments_order_id_unique", "i_dup"),
        equal("dashboard_installments_gmv_matches", "e_gmv", "i_gmv"),
    ]
    return run_checks(row, checks, known)


REPORT_CHECK_SUITES = {
    "order_coverage_checks": order_coverage_checks,
    "monthly_checks": monthly_checks,
    "product_checks": product_checks,
    "customer_checks": customer_checks,
    "retention_checks": retention_checks,
    "rfm_checks": rfm_checks,
    "geography_checks": geography_checks,
    "seller_checks": seller_checks,
    "payment_checks": payment_checks,
    "delivery_checks": delivery_checks,
    "freight_checks": freight_checks,
    "review_checks": review_checks,
}

MART_CHECK_SUITES = {
    "dashboard_order_checks": dashboard_order_checks,
    "dashboard_item_checks": dashboard_item_checks,
    "dashboard_geography_checks": dashboard_geography_checks,
    "dashboard_payment_checks": dashboard_payment_checks,
}

# Checks whose failure means a mart's grain is broken: a refresh must stop on them.
GRAIN_CHECKS = (
    "dashboard_orders_order_id_unique",
    "dashboard_categories_grain_unique",
    "dashboard_sellers_grain_unique",
    "dashboard_order_geography_grain_unique",
    "dashboard_payments_grain_unique",
    "dashboard_installments_order_id_unique",
)



class GrainViolation(ValueError):
    """Raised when a frame repeats a key or has a NULL where none is allowed."""


def require_grain(df: DataFrame, keys: Sequence[str], not_null: Sequence[str] = ()) -> DataFrame:
    """Return `df` after checking that `keys` identify its rows and `not_null` columns are filled.

    The check is one aggregate job over the key counts; it raises
    GrainViolation with the counts when the grain does not hold, so an
    analysis never silently runs on a fanned-out or incomplete frame.
    """
    nulls = F.lit(False)
    for c in list(keys) + list(not_null):
        nulls = nulls | F.col(c).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.count_if(nulls).alias("_nulls"))
    row = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n") - 1)), F.lit(0)).alias("repeated"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).alias("nulls"),
    ).first()
    if row["repeated"] or row["nulls"]:
        raise GrainViolation(
            f"grain {list(keys)} broken: {row['repeated']} repeated key rows, {row['nulls']} rows with NULLs"
        )
    return df
