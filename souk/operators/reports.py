"""The thirty-one business reports over the curated model.

Rules shared by every report: order counts and status rates use all orders;
sales, item and buyer measures use delivered orders only (status exactly
'delivered'). GMV is the sum of item prices, without freight. A buyer is the
customer_unique_id behind an order's customer_id. "Month" is the purchase
month. Ratios are exact and rounded half away from zero to 2 places (GMV
shares of single products and sellers to 4); percentages are 100*a/b and
NULL when b is 0.

Plans reduce items, payments and reviews to order grain before joining,
shuffle once per join key (order_id, customer_id), attach one-row totals by
broadcasting a single row, and take top-n rows with a distributed top-k
before computing anything per survivor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.numeric import SCORE_PARTS, mean_score, money_pct, money_per, pct, ratio, round_half_away, score_parts
from souk.functions.quantiles import percentiles
from souk.operators.blocks import (
    CANCELED,
    attribute_reviews,
    buyer_months,
    delivered_items,
    delivered_orders,
    great_circle,
    is_delivered,
    join_customers,
    order_review_scores,
    sold_items,
    with_category,
)
from souk.operators.model import Model

MONEY = "decimal(20,2)"


# ---------------------------------------------------------------- helpers


def _one_row(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach a one-row frame of totals to every row (broadcast of one row)."""
    return df.crossJoin(F.broadcast(totals))


def _item_totals(m: Model) -> DataFrame:
    return m.items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items_count"),
        F.sum("price").cast(MONEY).alias("gmv"),
        F.sum("freight_value").cast(MONEY).alias("freight"),
    )


def _payment_totals(m: Model) -> DataFrame:
    return m.payments.groupBy("order_id").agg(F.sum("payment_value").cast(MONEY).alias("paid"))


def _delivered_frame(
    m: Model,
    items: bool = True,
    payments: bool = False,
    buyer_cols: Sequence[str] = ("customer_unique_id",),
    inner_buyer: bool = True,
) -> DataFrame:
    """Delivered orders joined to buyer fields and optional order-grain totals."""
    o = delivered_orders(m).select("order_id", "customer_id", "order_purchase_timestamp")
    if buyer_cols:
        o = join_customers(m, o, *buyer_cols, how="inner" if inner_buyer else "left")
    if items:
        o = o.join(_item_totals(m), "order_id", "left")
    if payments:
        o = o.join(_payment_totals(m), "order_id", "left")
    return o


def _month(ts: str = "order_purchase_timestamp") -> Column:
    return F.trunc(F.to_date(ts), "month")


def _money_quantile(c: Column) -> Column:
    """A percentile computed in cents, rounded half away to whole cents, in currency units."""
    return F.signum(c) * F.floor(F.abs(c) + 0.5) / 100.0


def _seconds_quantile(c: Column, unit: int) -> Column:
    """A median or 0.9 quantile of whole seconds (so a multiple of a tenth) in larger units, exactly rounded."""
    return ratio(F.round(c * 10), 10 * F.lit(unit))


def _gmv_rank(df: DataFrame, col: str = "product_gmv") -> DataFrame:
    # dense rank over a small aggregated table (one row per category / kept row)
    return df.withColumn("gmv_rank", F.dense_rank().over(Window.orderBy(F.col(col).desc_nulls_last())).cast("int"))


# ---------------------------------------------------------------- overview and trends


def business_overview(m: Model) -> DataFrame:
    """One-row marketplace summary (volumes and rates over all orders, sales over delivered)."""
    all_orders = join_customers(m, m.orders, "customer_unique_id", how="left").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(is_delivered()).alias("delivered_orders"),
        F.count_if(F.col("order_status") == CANCELED).alias("canceled_orders"),
        F.countDistinct("customer_unique_id").alias("total_customers"),
        F.min(F.to_date("order_purchase_timestamp")).alias("first_order_date"),
        F.max(F.to_date("order_purchase_timestamp")).alias("last_order_date"),
    )
    per_buyer = _delivered_frame(m, items=False).groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("n"))
    buyer_stats = per_buyer.where(F.col("customer_unique_id").isNotNull()).agg(
        F.count(F.lit(1)).alias("delivered_customers"),
        F.count_if(F.col("n") > 1).alias("repeat_customers"),
    )
    dframe = delivered_orders(m).join(_item_totals(m), "order_id", "left").join(_payment_totals(m), "order_id", "left")
    sales = dframe.agg(
        F.sum("items_count").alias("items_sold"),
        F.sum("gmv").cast(MONEY).alias("product_gmv"),
        F.sum("paid").cast(MONEY).alias("total_payment_value"),
    )
    di = delivered_items(m)
    assortment = di.agg(
        F.countDistinct("product_id").alias("sold_sku_count"),
        F.countDistinct("seller_id").alias("active_sellers"),
        F.countDistinct("product_category_name").alias("known_active_categories"),
    )
    row = all_orders.crossJoin(buyer_stats).crossJoin(sales).crossJoin(assortment)
    return row.select(
        F.col("total_orders").cast("long"),
        F.col("delivered_orders").cast("long"),
        pct("delivered_orders", "total_orders").alias("delivered_rate"),
        F.col("canceled_orders").cast("long"),
        pct("canceled_orders", "total_orders").alias("cancellation_rate"),
        F.col("total_customers").cast("long"),
        "first_order_date",
        "last_order_date",
        F.col("delivered_customers").cast("long"),
        F.col("repeat_customers").cast("long"),
        pct("repeat_customers", "delivered_customers").alias("repeat_customer_rate"),
        ratio("delivered_orders", "delivered_customers").alias("purchase_frequency"),
        F.col("items_sold").cast("long"),
        ratio("items_sold", "delivered_orders").alias("avg_items_per_order"),
        F.col("sold_sku_count").cast("long"),
        F.col("active_sellers").cast("long"),
        F.col("known_active_categories").cast("long"),
        "product_gmv",
        "total_payment_value",
        money_per("product_gmv", "delivered_orders").alias("aov"),
    )


def monthly_dynamics(m: Model) -> DataFrame:
    """Gap-filled monthly series of orders, buyers and sales with month-over-month growth."""
    orders = m.orders.select("order_id", "order_status", _month().alias("month"))
    counts = orders.groupBy("month").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("order_status") == CANCELED).alias("canceled_orders"),
    )
    # every delivered order counts, with or without a customer record; buyers count where known
    frame = _delivered_frame(m, items=True, payments=True, inner_buyer=False).withColumn("month", _month())
    sales = frame.groupBy("month").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.countDistinct("customer_unique_id").alias("monthly_active_buyers"),
        F.sum("items_count").alias("items_sold"),
        F.sum("gmv").cast(MONEY).alias("product_gmv"),
        F.sum("paid").cast(MONEY).alias("total_payment_value"),
    )
    bounds = orders.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    zero = F.lit(0).cast("long")
    filled = (
        calendar.join(counts, "month", "left")
        .join(sales, "month", "left")
        .select(
            "month",
            F.coalesce("total_orders", zero).alias("total_orders"),
            F.coalesce("delivered_orders", zero).alias("delivered_orders"),
            F.coalesce("canceled_orders", zero).alias("canceled_orders"),
            F.coalesce("monthly_active_buyers", zero).alias("monthly_active_buyers"),
            F.coalesce(F.col("items_sold").cast("long"), zero).alias("items_sold"),
            F.coalesce("product_gmv", F.lit(0).cast(MONEY)).alias("product_gmv"),
            F.coalesce("total_payment_value", F.lit(0).cast(MONEY)).alias("total_payment_value"),
        )
    )
    # the calendar has one row per month, so an ordered window over it is small
    w = Window.orderBy("month")
    prev_month = F.lag("month").over(w)
    prev = {c: F.lag(c).over(w) for c in ("delivered_orders", "product_gmv", "monthly_active_buyers")}
    with_prev = filled.select(
        "*",
        prev_month.alias("_pm"),
        *[v.alias(f"_prev_{k}") for k, v in prev.items()],
    )

    def growth(cur: str, money: bool = False) -> Column:
        p = F.col(f"_prev_{cur}")
        g = money_pct(F.col(cur) - p, p) if money else pct(F.col(cur) - p, p)
        return F.when(F.col("_pm").isNotNull() & (p != 0), g)

    return with_prev.select(
        "month",
        "total_orders",
        "delivered_orders",
        pct("delivered_orders", "total_orders").alias("delivered_rate"),
        "canceled_orders",
        pct("canceled_orders", "total_orders").alias("cancellation_rate"),
        "monthly_active_buyers",
        "items_sold",
        ratio("items_sold", "delivered_orders").alias("avg_items_per_order"),
        "product_gmv",
        "total_payment_value",
        money_per("product_gmv", "delivered_orders").alias("aov"),
        growth("delivered_orders").alias("delivered_orders_mom_growth"),
        growth("product_gmv", money=True).alias("gmv_mom_growth"),
        growth("monthly_active_buyers").alias("buyers_mom_growth"),
    ).orderBy("month")


# ---------------------------------------------------------------- products and categories


def category_performance(m: Model) -> DataFrame:
    """Sales, reach and review scores per category of delivered items, GMV descending."""
    di = delivered_items(m)
    agg = di.groupBy("category").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items_sold"),
        F.countDistinct("product_id").alias("sku_count"),
        F.countDistinct("seller_id").alias("active_sellers"),
        F.sum("price").cast(MONEY).alias("product_gmv"),
    )
    total = di.agg(F.sum("price").cast(MONEY).alias("_total"))
    scores = order_review_scores(m.reviews)
    revs = attribute_reviews(di, scores, ["category"])
    out = _one_row(agg.join(revs, "category", "left"), total).select(
        "category",
        "orders",
        "items_sold",
        "sku_count",
        "active_sellers",
        "product_gmv",
        money_pct("product_gmv", "_total").alias("gmv_share"),
        money_per("product_gmv", "items_sold").alias("aiv"),
        ratio("items_sold", "orders").alias("avg_category_items_per_order"),
        F.coalesce("orders_with_review", F.lit(0)).cast("long").alias("orders_with_review"),
        pct(F.coalesce("orders_with_review", F.lit(0)), "orders").alias("order_review_coverage"),
        "avg_order_review_score",
    )
    return _gmv_rank(out).orderBy(F.col("product_gmv").desc_nulls_last(), "category")


def product_report(m: Model, sold: DataFrame | None = None) -> DataFrame:
    """Reach, GMV and reviews of every delivered product, or of those in `sold` (delivered items) only."""
    everything = sold_items(m)
    items = with_category(m, everything if sold is None else sold)
    rows = items.groupBy("product_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items_sold"),
        F.countDistinct("seller_id").alias("active_sellers"),
        F.sum("price").cast(MONEY).alias("product_gmv"),
        F.min("category").alias("category"),
    )
    total = everything.agg(F.sum("price").cast(MONEY).alias("_total"))
    revs = attribute_reviews(items, order_review_scores(m.reviews), ["product_id"])
    return _one_row(rows.join(revs, "product_id", "left"), total).select(
        "product_id",
        "category",
        "orders",
        "items_sold",
        "active_sellers",
        "product_gmv",
        money_pct("product_gmv", "_total", 4).alias("gmv_share"),
        money_per("product_gmv", "items_sold").alias("aiv"),
        F.coalesce("orders_with_review", F.lit(0)).cast("long").alias("orders_with_review"),
        pct(F.coalesce("orders_with_review", F.lit(0)), "orders").alias("order_review_coverage"),
        "avg_order_review_score",
    )


def _best(sold: DataFrame, key: str, n: int) -> DataFrame:
    """Delivered items of the n products or sellers with the largest GMV; ranked on GMV alone, before anything is joined."""
    gmv = sold.groupBy(key).agg(F.sum("price").alias("_gmv"))
    best = gmv.orderBy(F.col("_gmv").desc_nulls_last(), key).limit(n).select(key)
    return sold.join(F.broadcast(best), key, "left_semi")  # n rows


def top_products(m: Model, n: int = 20) -> DataFrame:
    """The n products with the largest delivered GMV (ties by product_id), with reach and reviews."""
    out = product_report(m, _best(sold_items(m), "product_id", n))
    return _gmv_rank(out).orderBy(F.col("product_gmv").desc_nulls_last(), "product_id")


# ---------------------------------------------------------------- customers


def _buyer_order_counts(m: Model) -> DataFrame:
    return (
        _delivered_frame(m, items=False)
        .where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


FREQUENCY_BUCKETS = ("1 order", "2 orders", "3 orders", "4+ orders")


def purchase_frequency_buckets(m: Model) -> DataFrame:
    """Buyers by number of delivered orders: 1, 2, 3 and 4+; every bucket present."""
    spark = m.orders.sparkSession
    per_buyer = _buyer_order_counts(m)
    bucket = (
        F.when(F.col("orders") == 1, "1 order")
        .when(F.col("orders") == 2, "2 orders")
        .when(F.col("orders") == 3, "3 orders")
        .otherwise("4+ orders")
    )
    counts = per_buyer.groupBy(bucket.alias("order_frequency")).agg(F.count(F.lit(1)).alias("customers"))
    spine = spark.createDataFrame([(b, i) for i, b in enumerate(FREQUENCY_BUCKETS)], "order_frequency string, _o int")
    total = per_buyer.agg(F.count(F.lit(1)).alias("_total"))
    joined = spine.join(counts, "order_frequency", "left").withColumn(
        "customers", F.coalesce("customers", F.lit(0)).cast("long")
    )
    return (
        _one_row(joined, total)
        .select("order_frequency", "customers", pct("customers", "_total").alias("customer_share"), "_o")
        .orderBy("_o")
        .drop("_o")
    )


def buyer_totals(m: Model) -> DataFrame:
    """Per buyer over delivered orders: orders, items, GMV and payment value (NULL sums when absent)."""
    frame = _delivered_frame(m, items=True, payments=True)
    return frame.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items_count").alias("items"),
        F.sum("gmv").cast(MONEY).alias("gmv"),
        F.sum("paid").cast(MONEY).alias("paid"),
    )


def customer_value_summary(m: Model) -> DataFrame:
    """One row: buyers, median orders, mean items, mean and median GMV, mean payment value."""
    bt = buyer_totals(m)
    sums = bt.agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("items").alias("_items"),
        F.count("items").alias("_items_n"),
        F.sum("gmv").alias("_gmv"),
        F.count("gmv").alias("_gmv_n"),
        F.sum("paid").alias("_paid"),
        F.count("paid").alias("_paid_n"),
    )
    med_orders = percentiles(bt, "orders", [0.5], ["_med_orders"]).drop("n")
    med_gmv = percentiles(
        bt.select((F.col("gmv") * 100).alias("gmv_cents")), "gmv_cents", [0.5], ["_med_gmv"]
    ).drop("n")
    row = _attach(_attach(sums, med_orders), med_gmv)
    return row.select(
        F.col("customers").cast("long"),
        round_half_away("_med_orders").alias("median_orders_per_customer"),
        ratio("_items", "_items_n").alias("avg_items_per_customer"),
        money_per("_gmv", "_gmv_n").alias("avg_customer_gmv"),
        _money_quantile(F.col("_med_gmv")).alias("median_customer_gmv"),
        money_per("_paid", "_paid_n").alias("avg_customer_payment_value"),
    )


def _attach(left: DataFrame, at_most_one_row: DataFrame) -> DataFrame:
    """Left-join a frame of at most one row (NULLs when it is empty) to every row."""
    return left.join(F.broadcast(at_most_one_row), F.lit(True), "left")


def new_vs_returning_buyers(m: Model) -> DataFrame:
    """Monthly active buyers split into new (first delivered month) and returning."""
    bm = buyer_months(m)
    g = bm.groupBy("month").agg(
        F.count(F.lit(1)).alias("monthly_active_buyers"),
        F.count_if(F.col("month") == F.col("first_month")).alias("new_buyers"),
    )
    return g.select(
        "month",
        F.col("monthly_active_buyers").cast("long"),
        F.col("new_buyers").cast("long"),
        (F.col("monthly_active_buyers") - F.col("new_buyers")).cast("long").alias("returning_buyers"),
        pct("new_buyers", "monthly_active_buyers").alias("new_buyer_share"),
        pct(F.col("monthly_active_buyers") - F.col("new_buyers"), "monthly_active_buyers").alias(
            "returning_buyer_share"
        ),
    ).orderBy("month")


def cohort_retention(m: Model) -> DataFrame:
    """Zero-filled cohort triangle: share of each first-month cohort active k months later."""
    bm = buyer_months(m).withColumn(
        "month_number", F.months_between("month", "first_month").cast("int")
    )
    sizes = bm.where(F.col("month_number") == 0).groupBy(F.col("first_month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    active = bm.groupBy(F.col("first_month").alias("cohort_month"), "month_number").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    last = bm.agg(F.max("month").alias("_last"))
    spine = _one_row(sizes, last).select(
        "cohort_month",
        "cohort_size",
        F.explode(
            F.sequence(F.lit(0), F.greatest(F.lit(0), F.months_between("_last", "cohort_month").cast("int")))
        ).alias("month_number"),
    )
    return (
        spine.join(active, ["cohort_month", "month_number"], "left")
        .select(
            "cohort_month",
            F.col("month_number").cast("int"),
            F.col("cohort_size").cast("long"),
            F.coalesce("active_customers", F.lit(0)).cast("long").alias("active_customers"),
            pct(F.coalesce("active_customers", F.lit(0)), "cohort_size").alias("retention_rate"),
        )
        .orderBy("cohort_month", "month_number")
    )


def rfm_table(m: Model) -> DataFrame:
    """Recency (days to the day after the last delivered purchase), frequency and monetary per buyer.

    The result has one row per buyer and is left unsorted: ordering a table
    that grows with the buyer base would cost a global sort for nothing.
    """
    frame = _delivered_frame(m, items=True).withColumn("d", F.to_date("order_purchase_timestamp"))
    per_buyer = frame.groupBy("customer_unique_id").agg(
        F.max("d").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("gmv").cast(MONEY).alias("monetary"),
    )
    ref = frame.agg(F.date_add(F.max("d"), 1).alias("_ref"))
    return _one_row(per_buyer, ref).select(
        "customer_unique_id",
        F.datediff("_ref", "_last").cast("int").alias("recency_days"),
        F.col("frequency").cast("long"),
        "monetary",
    )


# ---------------------------------------------------------------- geography


def sales_by_customer_state(m: Model) -> DataFrame:
    """Delivered sales by the customer's declared state, GMV descending."""
    frame = _delivered_frame(m, items=True, buyer_cols=("customer_unique_id", "customer_state"))
    g = frame.groupBy(F.col("customer_state").alias("state")).agg(
        F.countDistinct("customer_unique_id").alias("customers"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("items_count").alias("items_sold"),
        F.sum("gmv").cast(MONEY).alias("product_gmv"),
    )
    total = frame.agg(F.sum("gmv").cast(MONEY).alias("_total"))
    return (
        _one_row(g, total)
        .select(
            "state",
            F.col("customers").cast("long"),
            F.col("orders").cast("long"),
            F.col("items_sold").cast("long"),
            "product_gmv",
            money_pct("product_gmv", "_total").alias("gmv_share"),
            money_per("product_gmv", "orders").alias("aov"),
            ratio("orders", "customers").alias("orders_per_customer"),
            ratio("items_sold", "orders").alias("avg_items_per_order"),
        )
        .orderBy(F.col("product_gmv").desc_nulls_last(), "state")
    )


def city_report(m: Model, n: int | None = None) -> DataFrame:
    """Buyers, orders and GMV of every customer city, kept apart by state, or of the n with the largest GMV."""
    frame = _delivered_frame(
        m, items=True, buyer_cols=("customer_unique_id", "customer_state", "customer_city")
    )
    g = frame.groupBy(F.col("customer_state").alias("state"), F.col("customer_city").alias("city")).agg(
        F.countDistinct("customer_unique_id").alias("customers"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("items_count").alias("items_sold"),
        F.sum("gmv").cast(MONEY).alias("product_gmv"),
    )
    if n is not None:
        g = g.orderBy(F.col("product_gmv").desc_nulls_last(), "state", "city").limit(n)
    total = frame.agg(F.sum("gmv").cast(MONEY).alias("_total"))
    return _one_row(g, total).select(
        "state",
        "city",
        F.col("customers").cast("long"),
        F.col("orders").cast("long"),
        F.col("items_sold").cast("long"),
        "product_gmv",
        money_pct("product_gmv", "_total").alias("gmv_share"),
        money_per("product_gmv", "orders").alias("aov"),
    )


def top_customer_cities(m: Model, n: int = 20) -> DataFrame:
    """The n (state, city) pairs with the largest delivered GMV."""
    return city_report(m, n).orderBy(F.col("product_gmv").desc_nulls_last(), "state", "city")


def sales_by_seller_state(m: Model) -> DataFrame:
    """Delivered item sales by the seller's declared state (orders do not add across states)."""
    di = m.items.join(delivered_orders(m).select("order_id"), "order_id", "left_semi").join(
        m.sellers.select("seller_id", "seller_state"), "seller_id"
    )
    g = di.groupBy(F.col("seller_state").alias("state")).agg(
        F.countDistinct("seller_id").alias("sellers"),
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items_sold"),
        F.countDistinct("product_id").alias("sku_count"),
        F.sum("price").cast(MONEY).alias("product_gmv"),
    )
    total = di.agg(F.sum("price").cast(MONEY).alias("_total"))
    return (
        _one_row(g, total)
        .select(
            "state",
            F.col("sellers").cast("long"),
            F.col("orders").cast("long"),
            F.col("items_sold").cast("long"),
            F.col("sku_count").cast("long"),
            "product_gmv",
            money_pct("product_gmv", "_total").alias("gmv_share"),
            money_per("product_gmv", "items_sold").alias("aiv"),
            money_per("product_gmv", "sellers").alias("avg_gmv_per_seller"),
        )
        .orderBy(F.col("product_gmv").desc_nulls_last(), "state")
    )


def delivered_pair_points(m: Model) -> DataFrame:
    """Distinct delivered (order, seller) pairs with both ZIPs' consolidated points (NULL when absent)."""
    pairs = (
        m.items.join(delivered_orders(m).select("order_id"), "order_id", "left_semi")
        .select("order_id", "seller_id")
        .distinct()
    )
    cust = join_customers(m, delivered_orders(m).select("order_id", "customer_id"), "customer_zip_code_prefix")
    geo = m.geolocation.select("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng")
    return (
        pairs.join(cust.select("order_id", "customer_zip_code_prefix"), "order_id", "left")
        .join(m.sellers.select("seller_id", "seller_zip_code_prefix"), "seller_id", "left")
        .join(
            geo.toDF("customer_zip_code_prefix", "c_lat", "c_lng").withColumn("c_found", F.lit(True)),
            "customer_zip_code_prefix",
            "left",
        )
        .join(
            geo.toDF("seller_zip_code_prefix", "s_lat", "s_lng").withColumn("s_found", F.lit(True)),
            "seller_zip_code_prefix",
            "left",
        )
        .withColumn("both_found", F.col("c_found").isNotNull() & F.col("s_found").isNotNull())
    )


def geolocation_coverage(m: Model) -> DataFrame:
    """Share of delivered order-seller pairs whose customer and seller ZIPs both have coordinates."""
    p = delivered_pair_points(m).agg(
        F.count(F.lit(1)).alias("delivered_order_seller_pairs"),
        F.count_if("both_found").alias("pairs_with_geolocation"),
    )
    return p.select(
        F.col("delivered_order_seller_pairs").cast("long"),
        F.col("pairs_with_geolocation").cast("long"),
        pct("pairs_with_geolocation", "delivered_order_seller_pairs").alias("geolocation_coverage"),
    )


def distance_summary(m: Model) -> DataFrame:
    """Distance statistics over delivered pairs with both points (no state or bounds test)."""
    d = (
        delivered_pair_points(m)
        .where("both_found")
        .select(great_circle("c_lat", "c_lng", "s_lat", "s_lng").alias("km"))
    )
    stats = d.agg(
        F.count(F.lit(1)).alias("pairs_with_distance"),
        F.avg("km").alias("_avg"),
        F.max("km").alias("_max"),
    )
    q = percentiles(d, "km", [0.5, 0.9], ["_med", "_p90"]).drop("n")
    return _attach(stats, q).select(
        F.col("pairs_with_distance").cast("long"),
        round_half_away("_avg").alias("avg_distance_km"),
        round_half_away("_med").alias("median_distance_km"),
        round_half_away("_p90").alias("p90_distance_km"),
        round_half_away("_max").alias("max_distance_km"),
    )


# ---------------------------------------------------------------- sellers


def _seller_gmv(m: Model) -> DataFrame:
    """Delivered GMV per seller."""
    return sold_items(m).groupBy("seller_id").agg(F.sum("price").cast(MONEY).alias("product_gmv"))


def seller_report(m: Model, sold: DataFrame | None = None) -> DataFrame:
    """Reach, GMV and reviews of every delivered seller, or of those in `sold` (delivered items) only."""
    everything = sold_items(m)
    items = everything if sold is None else sold
    rows = items.groupBy("seller_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items_sold"),
        F.countDistinct("product_id").alias("sku_count"),
        F.sum("price").cast(MONEY).alias("product_gmv"),
    )
    total = everything.agg(F.sum("price").cast(MONEY).alias("_total"))
    revs = attribute_reviews(items, order_review_scores(m.reviews), ["seller_id"])
    return _one_row(rows.join(revs, "seller_id", "left"), total).select(
        "seller_id",
        F.col("orders").cast("long"),
        F.col("items_sold").cast("long"),
        F.col("sku_count").cast("long"),
        "product_gmv",
        money_pct("product_gmv", "_total", 4).alias("gmv_share"),
        money_per("product_gmv", "items_sold").alias("aiv"),
        money_per("product_gmv", "orders").alias("avg_seller_gmv_per_order"),
        F.coalesce("orders_with_review", F.lit(0)).cast("long").alias("orders_with_review"),
        pct(F.coalesce("orders_with_review", F.lit(0)), "orders").alias("order_review_coverage"),
        "avg_order_review_score",
    )


def top_sellers(m: Model, n: int = 20) -> DataFrame:
    """The n sellers with the largest delivered GMV (ties by seller_id), with reach and reviews."""
    out = seller_report(m, _best(sold_items(m), "seller_id", n))
    return _gmv_rank(out).orderBy(F.col("product_gmv").desc_nulls_last(), "seller_id")


def seller_concentration(m: Model, tops: Sequence[int] = (10, 50, 100)) -> DataFrame:
    """Share of delivered GMV held by the largest 10, 50 and 100 sellers (ties by seller_id)."""
    sg = _seller_gmv(m)
    k = max(tops)
    ranked = (
        sg.orderBy(F.col("product_gmv").desc_nulls_last(), "seller_id")
        .limit(k)
        .withColumn(
            "_r", F.row_number().over(Window.orderBy(F.col("product_gmv").desc_nulls_last(), "seller_id"))
        )
    )  # at most max(tops) rows
    top_sums = ranked.agg(
        *[F.sum(F.when(F.col("_r") <= t, F.col("product_gmv"))).alias(f"_top{t}") for t in tops]
    )
    stats = sg.agg(
        F.count(F.lit(1)).alias("active_sellers"),
        F.sum("product_gmv").cast(MONEY).alias("total_product_gmv"),
    )
    med = percentiles(sg.select((F.col("product_gmv") * 100).alias("c")), "c", [0.5], ["_med"]).drop("n")
    row = _attach(stats.crossJoin(top_sums), med)
    return row.select(
        F.col("active_sellers").cast("long"),
        "total_product_gmv",
        _money_quantile(F.col("_med")).alias("median_seller_gmv"),
        money_per("total_product_gmv", "active_sellers").alias("avg_seller_gmv"),
        *[money_pct(f"_top{t}", "total_product_gmv").alias(f"top_{t}_sellers_gmv_share") for t in tops],
    )


# ---------------------------------------------------------------- payments


def _delivered_payments(m: Model) -> DataFrame:
    return m.payments.join(delivered_orders(m).select("order_id"), "order_id", "left_semi")


def payment_method_mix(m: Model) -> DataFrame:
    """Use and value of each payment method over delivered orders."""
    pay = _delivered_payments(m)
    g = pay.groupBy("payment_type").agg(
        F.countDistinct("order_id").alias("orders_using_method"),
        F.sum("payment_value").cast(MONEY).alias("payment_value"),
    )
    total = pay.agg(
        F.countDistinct("order_id").alias("_orders"), F.sum("payment_value").cast(MONEY).alias("_value")
    )
    return (
        _one_row(g, total)
        .select(
            "payment_type",
            F.col("orders_using_method").cast("long"),
            pct("orders_using_method", "_orders").alias("order_usage_share"),
            "payment_value",
            money_pct("payment_value", "_value").alias("payment_value_share"),
            money_per("payment_value", "orders_using_method").alias("avg_method_value_per_order_using_method"),
        )
        .orderBy(F.col("payment_value").desc_nulls_last(), "payment_type")
    )


def _valid_card() -> Column:
    return (F.col("payment_type") == "credit_card") & (F.col("payment_installments") > 0)


def installment_distribution(m: Model) -> DataFrame:
    """Credit-card payment records of delivered orders (installments > 0) by installment count."""
    card = _delivered_payments(m).where(_valid_card())
    g = card.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("credit_card_payment_records"),
        F.sum("payment_value").cast(MONEY).alias("credit_card_payment_value"),
    )
    total = card.agg(F.count(F.lit(1)).alias("_records"))
    return (
        _one_row(g, total)
        .select(
            F.col("payment_installments").cast("int"),
            F.col("credit_card_payment_records").cast("long"),
            pct("credit_card_payment_records", "_records").alias("payment_record_share"),
            "credit_card_payment_value",
            money_per("credit_card_payment_value", "credit_card_payment_records").alias(
                "avg_credit_card_payment_value"
            ),
        )
        .orderBy("payment_installments")
    )


def installment_order_frame(m: Model) -> DataFrame:
    """Delivered orders with items and a valid card record: GMV and whether any record has > 1 installment."""
    per_order = (
        _delivered_payments(m)
        .groupBy("order_id")
        .agg(
            F.bool_or(_valid_card()).alias("_card"),
            F.bool_or(_valid_card() & (F.col("payment_installments") > 1)).alias("_inst"),
        )
        .where("_card")
    )
    gmv = m.items.groupBy("order_id").agg(F.sum("price").alias("gmv"))
    return per_order.join(gmv, "order_id")


def installment_usage(m: Model) -> DataFrame:
    """Card orders paying in installments (> 1) and their mean product value."""
    s = installment_order_frame(m).agg(
        F.count(F.lit(1)).alias("credit_card_orders"),
        F.count_if("_inst").alias("installment_orders"),
        F.sum(F.when(~F.col("_inst"), F.col("gmv"))).alias("_gmv_non"),
        F.sum(F.when(F.col("_inst"), F.col("gmv"))).alias("_gmv_inst"),
    )
    return s.select(
        F.col("credit_card_orders").cast("long"),
        F.col("installment_orders").cast("long"),
        pct("installment_orders", "credit_card_orders").alias("installment_order_share"),
        money_per("_gmv_non", F.col("credit_card_orders") - F.col("installment_orders")).alias(
            "avg_product_value_non_installment_orders"
        ),
        money_per("_gmv_inst", "installment_orders").alias("avg_product_value_installment_orders"),
    )


def multiple_payments_summary(m: Model) -> DataFrame:
    """How often delivered orders are paid with several records or several methods."""
    per_order = (
        _delivered_payments(m)
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("payment_type").alias("methods"))
    )
    s = per_order.agg(
        F.count(F.lit(1)).alias("orders_with_payment"),
        F.count_if(F.col("records") > 1).alias("orders_with_multiple_payment_records"),
        F.count_if(F.col("methods") > 1).alias("orders_with_multiple_payment_methods"),
        F.sum("records").alias("_records"),
        F.max("records").alias("max_payment_records_per_order"),
        F.max("methods").alias("max_payment_methods_per_order"),
    )
    return s.select(
        F.col("orders_with_payment").cast("long"),
        F.col("orders_with_multiple_payment_records").cast("long"),
        pct("orders_with_multiple_payment_records", "orders_with_payment").alias("multiple_payment_records_share"),
        F.col("orders_with_multiple_payment_methods").cast("long"),
        pct("orders_with_multiple_payment_methods", "orders_with_payment").alias("multiple_payment_methods_share"),
        ratio("_records", "orders_with_payment").alias("avg_payment_records_per_order"),
        F.col("max_payment_records_per_order").cast("long"),
        F.col("max_payment_methods_per_order").cast("long"),
    )


def primary_methods(payments: DataFrame) -> DataFrame:
    """Per order, the payment type with the largest summed value (ties by type name)."""
    by_type = payments.groupBy("order_id", "payment_type").agg(F.sum("payment_value").alias("v"))
    return by_type.groupBy("order_id").agg(
        F.min(F.struct((-F.col("v")).alias("neg_v"), F.col("payment_type").alias("t"))).alias("_p")
    ).select("order_id", F.col("_p.t").alias("primary_payment_type"))


def primary_payment_method(m: Model) -> DataFrame:
    """Delivered orders with items and payments, and their GMV, by primary payment method."""
    prim = primary_methods(_delivered_payments(m))
    gmv = m.items.groupBy("order_id").agg(F.sum("price").alias("gmv"))
    g = prim.join(gmv, "order_id").groupBy("primary_payment_type").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("gmv").cast(MONEY).alias("product_gmv")
    )
    return g.select(
        "primary_payment_type",
        F.col("orders").cast("long"),
        "product_gmv",
        money_per("product_gmv", "orders").alias("aov"),
    ).orderBy(F.col("product_gmv").desc_nulls_last(), "primary_payment_type")


# ---------------------------------------------------------------- delivery


def _delivery_frame(m: Model, by_state: bool = False) -> DataFrame:
    o = delivered_orders(m)
    if by_state:
        o = join_customers(m, o, "customer_state")
    sec = F.timestamp_diff("SECOND", F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))
    dev = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date"))
    return o.select("*", sec.alias("_sec"), dev.alias("_dev"), _month().alias("month"))


def _delivery_measures(frame: DataFrame, by: Sequence[str]) -> DataFrame:
    by = list(by)
    agg = frame.groupBy(*by).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count("_sec").alias("_n_sec"),
        F.sum("_sec").alias("_sum_sec"),
        F.count("_dev").alias("_n_dev"),
        F.sum("_dev").alias("_sum_dev"),
        F.count_if(F.col("_dev") > 0).alias("late_orders"),
        F.sum(F.when(F.col("_dev") > 0, F.col("_dev"))).alias("_sum_late"),
    )
    q = percentiles(frame, "_sec", [0.5, 0.9], ["_med", "_p90"], by=by).drop("n")
    return agg.join(q, by, "left") if by else _attach(agg, q)


def _delivery_columns() -> list[Column]:
    return [
        F.col("delivered_orders").cast("long"),
        ratio("_sum_sec", F.col("_n_sec") * 86400).alias("avg_delivery_days"),
        _seconds_quantile(F.col("_med"), 86400).alias("median_delivery_days"),
        _seconds_quantile(F.col("_p90"), 86400).alias("p90_delivery_days"),
        F.col("late_orders").cast("long"),
        pct("late_orders", "_n_dev").alias("late_delivery_rate"),
        ratio("_sum_dev", "_n_dev").alias("avg_delivery_deviation_days"),
    ]


def delivery_overview(m: Model) -> DataFrame:
    """Delivery speed and lateness over delivered orders (one row)."""
    t = _delivery_measures(_delivery_frame(m), [])
    return t.select(
        F.col("delivered_orders").cast("long"),
        F.col("_n_sec").cast("long").alias("orders_with_delivery_timestamp"),
        pct("_n_sec", "delivered_orders").alias("delivery_timestamp_coverage"),
        ratio("_sum_sec", F.col("_n_sec") * 86400).alias("avg_delivery_days"),
        _seconds_quantile(F.col("_med"), 86400).alias("median_delivery_days"),
        _seconds_quantile(F.col("_p90"), 86400).alias("p90_delivery_days"),
        F.col("_n_dev").cast("long").alias("orders_with_delivery_comparison"),
        F.col("late_orders").cast("long"),
        pct("late_orders", "_n_dev").alias("late_delivery_rate"),
        ratio("_sum_dev", "_n_dev").alias("avg_delivery_deviation_days"),
        ratio("_sum_late", "late_orders").alias("avg_late_days"),
    )


def fulfillment_stage_times(m: Model) -> DataFrame:
    """Mean and median of approval (hours), handover to carrier and carrier transit (days)."""
    o = delivered_orders(m)

    def secs(a: str, b: str) -> Column:
        d = F.timestamp_diff("SECOND", F.col(a), F.col(b))
        return F.when(d >= 0, d)

    stages = o.select(
        secs("order_purchase_timestamp", "order_approved_at").alias("approval"),
        secs("order_approved_at", "order_delivered_carrier_date").alias("to_carrier"),
        secs("order_delivered_carrier_date", "order_delivered_customer_date").alias("transit"),
    )
    sums = stages.agg(
        *[F.sum(c).alias(f"_s_{c}") for c in ("approval", "to_carrier", "transit")],
        *[F.count(c).alias(f"_n_{c}") for c in ("approval", "to_carrier", "transit")],
    )
    long = stages.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("stage"), F.col(c).alias("s")) for c in ("approval", "to_carrier", "transit")])
        ).alias("x")
    ).select("x.stage", "x.s")
    med = percentiles(long, "s", [0.5], ["med"], by=["stage"]).agg(
        *[F.max(F.when(F.col("stage") == c, F.col("med"))).alias(f"_m_{c}") for c in ("approval", "to_carrier", "transit")]
    )
    row = sums.crossJoin(med)
    units = {"approval": 3600, "to_carrier": 86400, "transit": 86400}
    names = {
        "approval": ("avg_approval_time_hours", "median_approval_time_hours"),
        "to_carrier": ("avg_approved_to_carrier_days", "median_approved_to_carrier_days"),
        "transit": ("avg_carrier_to_customer_days", "median_carrier_to_customer_days"),
    }
    cols: list[Column] = []
    for c in ("approval", "to_carrier", "transit"):
        cols.append(ratio(f"_s_{c}", F.col(f"_n_{c}") * units[c]).alias(names[c][0]))
        cols.append(_seconds_quantile(F.col(f"_m_{c}"), units[c]).alias(names[c][1]))
    return row.select(*cols)


def delivery_by_month(m: Model) -> DataFrame:
    """Monthly delivery speed and lateness of delivered orders (months with deliveries only)."""
    t = _delivery_measures(_delivery_frame(m), ["month"])
    return t.select("month", *_delivery_columns()).orderBy("month")


def delivery_by_state(m: Model) -> DataFrame:
    """Delivery speed and lateness by customer state, slowest first."""
    t = _delivery_measures(_delivery_frame(m, by_state=True), ["customer_state"])
    return t.select(F.col("customer_state").alias("state"), *_delivery_columns()).orderBy(
        F.col("avg_delivery_days").desc_nulls_last(), "state"
    )


# ---------------------------------------------------------------- freight


def _freight_orders(m: Model, by_state: bool = False) -> DataFrame:
    o = delivered_orders(m).select("order_id", "customer_id")
    if by_state:
        o = join_customers(m, o, "customer_state")
    return o.join(_item_totals(m), "order_id")


def freight_overview(m: Model) -> DataFrame:
    """Freight relative to product value over delivered orders with items (one row)."""
    o = _freight_orders(m)
    s = o.agg(
        F.count(F.lit(1)).alias("orders_with_items"),
        F.sum("items_count").alias("items_sold"),
        F.sum("gmv").cast(MONEY).alias("product_gmv"),
        F.sum("freight").cast(MONEY).alias("total_freight_value"),
    )
    med = percentiles(o.select((F.col("freight") * 100).alias("c")), "c", [0.5], ["_med"]).drop("n")
    return _attach(s, med).select(
        F.col("orders_with_items").cast("long"),
        F.col("items_sold").cast("long"),
        "product_gmv",
        "total_freight_value",
        money_per("total_freight_value", "orders_with_items").alias("avg_freight_value_per_order"),
        _money_quantile(F.col("_med")).alias("median_freight_value_per_order"),
        money_per("total_freight_value", "items_sold").alias("avg_freight_value_per_item"),
        money_pct("total_freight_value", "product_gmv").alias("freight_to_product_gmv_pct"),
    )


def freight_by_state(m: Model) -> DataFrame:
    """Freight per order by customer state for delivered orders with items, mean freight descending."""
    o = _freight_orders(m, by_state=True)
    s = o.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("gmv").cast(MONEY).alias("product_gmv"),
        F.sum("freight").cast(MONEY).alias("total_freight_value"),
    )
    med = percentiles(
        o.select("customer_state", (F.col("freight") * 100).alias("c")), "c", [0.5], ["_med"], by=["customer_state"],
    ).drop("n")
    return (
        s.join(med, "customer_state", "left")
        .select(
            F.col("customer_state").alias("state"),
            F.col("orders").cast("long"),
            "product_gmv",
            "total_freight_value",
            money_per("total_freight_value", "orders").alias("avg_freight_value_per_order"),
            _money_quantile(F.col("_med")).alias("median_freight_value_per_order"),
            money_pct("total_freight_value", "product_gmv").alias("freight_to_product_gmv_pct"),
        )
        .orderBy(F.col("avg_freight_value_per_order").desc_nulls_last(), "state")
    )


# ---------------------------------------------------------------- reviews


def _reviewed_delivered(m: Model) -> DataFrame:
    """Delivered orders with their order-grain review score and comment flag (NULL when unreviewed)."""
    o = delivered_orders(m).select(
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"
    )
    return o.join(order_review_scores(m.reviews), "order_id", "left").withColumn(
        "reviewed", F.col("avg_review_score").isNotNull()
    )


def review_overview(m: Model) -> DataFrame:
    """Review coverage, scores and comment rate over delivered orders (one row)."""
    o = _reviewed_delivered(m)
    s = o.agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if("reviewed").alias("reviewed_orders"),
        mean_score("avg_review_score").alias("_avg"),
        F.count_if(F.col("avg_review_score") >= 4).alias("positive_review_orders"),
        F.count_if(F.col("avg_review_score") <= 2).alias("negative_review_orders"),
        F.count_if(F.col("reviewed") & F.col("has_comment")).alias("orders_with_comment"),
    )
    med = percentiles(o.select(score_parts("avg_review_score").alias("_parts")), "_parts", [0.5], ["_med"]).drop("n")
    return _attach(s, med).select(
        F.col("delivered_orders").cast("long"),
        F.col("reviewed_orders").cast("long"),
        pct("reviewed_orders", "delivered_orders").alias("order_review_coverage"),
        F.col("_avg").alias("avg_order_review_score"),
        ratio(F.round(F.col("_med") * 2), F.lit(2 * SCORE_PARTS)).alias("median_order_review_score"),
        F.col("positive_review_orders").cast("long"),
        pct("positive_review_orders", "reviewed_orders").alias("positive_review_rate"),
        F.col("negative_review_orders").cast("long"),
        pct("negative_review_orders", "reviewed_orders").alias("negative_review_rate"),
        F.col("orders_with_comment").cast("long"),
        pct("orders_with_comment", "reviewed_orders").alias("review_comment_rate"),
    )


def satisfaction_group(score: Column) -> Column:
    return F.when(score <= 2, "negative").when(score >= 4, "positive").otherwise("neutral/mixed")


def satisfaction_distribution(m: Model) -> DataFrame:
    """Reviewed delivered orders in negative (<= 2), neutral/mixed and positive (>= 4) groups."""
    o = _reviewed_delivered(m).where("reviewed")
    g = o.groupBy(satisfaction_group(F.col("avg_review_score")).alias("satisfaction_group")).agg(
        F.count(F.lit(1)).alias("reviewed_orders"),
        mean_score("avg_review_score").alias("_avg"),
        F.count_if("has_comment").alias("orders_with_comment"),
    )
    total = o.agg(F.count(F.lit(1)).alias("_total"))
    order = F.when(F.col("satisfaction_group") == "negative", 0).when(
        F.col("satisfaction_group") == "neutral/mixed", 1
    ).otherwise(2)
    return (
        _one_row(g, total)
        .select(
            "satisfaction_group",
            F.col("reviewed_orders").cast("long"),
            pct("reviewed_orders", "_total").alias("reviewed_order_share"),
            F.col("_avg").alias("avg_order_review_score"),
            F.col("orders_with_comment").cast("long"),
            pct("orders_with_comment", "reviewed_orders").alias("review_comment_rate"),
        )
        .orderBy(order)
    )


def reviews_by_month(m: Model) -> DataFrame:
    """Monthly review coverage and score mix of delivered orders."""
    o = _reviewed_delivered(m).withColumn("month", _month())
    g = o.groupBy("month").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if("reviewed").alias("reviewed_orders"),
        mean_score("avg_review_score").alias("_avg"),
        F.count_if(F.col("avg_review_score") >= 4).alias("_pos"),
        F.count_if(F.col("avg_review_score") <= 2).alias("_neg"),
    )
    return g.select(
        "month",
        F.col("delivered_orders").cast("long"),
        F.col("reviewed_orders").cast("long"),
        pct("reviewed_orders", "delivered_orders").alias("order_review_coverage"),
        F.col("_avg").alias("avg_order_review_score"),
        pct("_pos", "reviewed_orders").alias("positive_review_rate"),
        pct("_neg", "reviewed_orders").alias("negative_review_rate"),
    ).orderBy("month")


TIMELINESS_GROUPS = ("early", "on estimated date", "1-3 days late", "4-7 days late", "8+ days late")


def timeliness_group(dev: Column) -> Column:
    return (
        F.when(dev < 0, "early")
        .when(dev == 0, "on estimated date")
        .when(dev <= 3, "1-3 days late")
        .when(dev <= 7, "4-7 days late")
        .otherwise("8+ days late")
    )


def reviews_by_timeliness(m: Model) -> DataFrame:
    """Review scores of reviewed delivered orders by how early or late they arrived."""
    o = _reviewed_delivered(m).where("reviewed").withColumn(
        "_dev", F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date"))
    ).where(F.col("_dev").isNotNull())
    g = o.groupBy(timeliness_group(F.col("_dev")).alias("delivery_group")).agg(
        F.count(F.lit(1)).alias("reviewed_orders"),
        F.sum("_dev").alias("_sum_dev"),
        mean_score("avg_review_score").alias("_avg"),
        F.count_if(F.col("avg_review_score") >= 4).alias("_pos"),
        F.count_if(F.col("avg_review_score") <= 2).alias("_neg"),
    )
    order = F.array_position(F.array(*[F.lit(x) for x in TIMELINESS_GROUPS]), F.col("delivery_group"))
    return g.select(
        "delivery_group",
        F.col("reviewed_orders").cast("long"),
        ratio("_sum_dev", "reviewed_orders").alias("avg_delivery_deviation_days"),
        F.col("_avg").alias("avg_order_review_score"),
        pct("_pos", "reviewed_orders").alias("positive_review_rate"),
        pct("_neg", "reviewed_orders").alias("negative_review_rate"),
    ).orderBy(order)


# Every report by name, in catalogue order.
REPORTS = {
    "business_overview": business_overview,
    "monthly_dynamics": monthly_dynamics,
    "category_performance": category_performance,
    "top_products": top_products,
    "purchase_frequency_buckets": purchase_frequency_buckets,
    "customer_value_summary": customer_value_summary,
    "new_vs_returning_buyers": new_vs_returning_buyers,
    "cohort_retention": cohort_retention,
    "rfm_table": rfm_table,
    "sales_by_customer_state": sales_by_customer_state,
    "top_customer_cities": top_customer_cities,
    "sales_by_seller_state": sales_by_seller_state,
    "geolocation_coverage": geolocation_coverage,
    "distance_summary": distance_summary,
    "top_sellers": top_sellers,
    "seller_concentration": seller_concentration,
    "payment_method_mix": payment_method_mix,
    "installment_distribution": installment_distribution,
    "installment_usage": installment_usage,
    "multiple_payments_summary": multiple_payments_summary,
    "primary_payment_method": primary_payment_method,
    "delivery_overview": delivery_overview,
    "fulfillment_stage_times": fulfillment_stage_times,
    "delivery_by_month": delivery_by_month,
    "delivery_by_state": delivery_by_state,
    "freight_overview": freight_overview,
    "freight_by_state": freight_by_state,
    "review_overview": review_overview,
    "satisfaction_distribution": satisfaction_distribution,
    "reviews_by_month": reviews_by_month,
    "reviews_by_timeliness": reviews_by_timeliness,
}


# ---------------------------------------------------------------- further views of the same data


def seller_delivery_performance(m: Model) -> DataFrame:
    """Per seller over its delivered orders: lateness, delivery speed and the orders' review score.

    An order counts once per seller in it, whatever its item count; speed uses
    orders with a delivery timestamp, lateness those with both dates.
    """
    pairs = (
        m.items.join(delivered_orders(m).select("order_id"), "order_id", "left_semi")
        .select("seller_id", "order_id")
        .distinct()
    )
    o = _delivery_frame(m).select("order_id", "_sec", "_dev")
    scores = order_review_scores(m.reviews).select("order_id", "avg_review_score")
    g = (
        pairs.join(o, "order_id")
        .join(scores, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("_sec").alias("_n_sec"),
            F.sum("_sec").alias("_sum_sec"),
            F.count("_dev").alias("_n_dev"),
            F.count_if(F.col("_dev") > 0).alias("late_orders"),
            F.count("avg_review_score").alias("orders_with_review"),
            mean_score("avg_review_score").alias("_avg_score"),
        )
    )
    return g.select(
        "seller_id",
        F.col("orders").cast("long"),
        F.col("late_orders").cast("long"),
        pct("late_orders", "_n_dev").alias("late_delivery_rate"),
        ratio("_sum_sec", F.col("_n_sec") * 86400).alias("avg_delivery_days"),
        F.col("orders_with_review").cast("long"),
        F.col("_avg_score").alias("avg_order_review_score"),
    )


def category_monthly_sales(m: Model) -> DataFrame:
    """Per purchase month and category of delivered items: orders, items, GMV and share of the month's GMV."""
    di = delivered_items(m).join(
        m.orders.select("order_id", _month().alias("month")), "order_id"
    )
    g = di.groupBy("month", "category").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items_sold"),
        F.sum("price").cast(MONEY).alias("product_gmv"),
    )
    month_total = g.groupBy("month").agg(F.sum("product_gmv").alias("_month_gmv"))  # one row per month
    return (
        g.join(month_total, "month")
        .select(
            "month",
            "category",
            F.col("orders").cast("long"),
            F.col("items_sold").cast("long"),
            "product_gmv",
            money_pct("product_gmv", "_month_gmv").alias("month_gmv_share"),
        )
        .orderBy("month", F.col("product_gmv").desc_nulls_last(), "category")
    )
