"""Dashboard marts: wide, unrounded tables with a declared grain.

They cover every order status except the installment mart, which keeps
delivered single-payment card orders. Every child table is reduced to the
mart's grain before joining, so marts add up to the base tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.geo import great_circle_km, in_country
from souk.operators.blocks import (
    CANCELED,
    DELIVERED,
    category_label,
    is_delivered,
    join_customers,
    order_item_totals,
    order_payment_totals,
    order_review_scores,
)
from souk.operators.model import Model


def buyer_delivered_counts(m: Model) -> DataFrame:
    """Delivered orders per buyer over all time."""
    return (
        join_customers(m, m.orders.where(is_delivered()), "customer_unique_id")
        .where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("customer_delivered_orders"))
    )


def order_delivered_counts(m: Model) -> DataFrame:
    """Per order (each with one customer): the delivered orders of its buyer over all time."""
    orders = join_customers(m, m.orders.select("order_id", "customer_id"), "customer_unique_id")
    return orders.join(buyer_delivered_counts(m), "customer_unique_id").select("order_id", "customer_delivered_orders")


def dashboard_orders(m: Model, delivered_counts: DataFrame | None = None) -> DataFrame:
    """One row per order of any status with buyer, place, child totals and delivery measures.

    `delivered_counts` are stored `order_delivered_counts`; without them whole orders are joined to their buyers' counts.
    """
    o = m.orders
    items = order_item_totals(m.items)
    pays = order_payment_totals(m.payments).drop("payment_methods_count")
    revs = order_review_scores(m.reviews).drop("has_comment")
    delivered = is_delivered()
    joined = (
        join_customers(m, o, "customer_unique_id", "customer_city", "customer_state", how="left")
        .join(items, "order_id", "left")
        .join(pays, "order_id", "left")
        .join(revs, "order_id", "left")
    )
    if delivered_counts is not None:
        joined = joined.join(delivered_counts, "order_id", "left")
    else:
        joined = joined.join(buyer_delivered_counts(m), "customer_unique_id", "left")
    seconds = F.timestamp_diff("SECOND", F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))
    deviation = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date"))
    delivered_orders = F.coalesce(F.col("customer_delivered_orders"), F.lit(0)).cast("long")
    return joined.select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "order_status",
        (F.col("order_status") == DELIVERED).alias("is_delivered"),
        (F.col("order_status") == CANCELED).alias("is_canceled"),
        "order_purchase_timestamp",
        F.to_date("order_purchase_timestamp").alias("order_purchase_date"),
        F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("order_month"),
        F.year("order_purchase_timestamp").cast("int").alias("order_year"),
        F.month("order_purchase_timestamp").cast("int").alias("order_month_number"),
        "customer_city",
        "customer_state",
        delivered_orders.alias("customer_delivered_orders"),
        (delivered_orders > 1).alias("is_repeat_customer"),
        F.coalesce("items_count", F.lit(0)).cast("long").alias("items_count"),
        F.coalesce("unique_products_count", F.lit(0)).cast("long").alias("unique_products_count"),
        F.coalesce("sellers_count", F.lit(0)).cast("long").alias("sellers_count"),
        F.coalesce("payment_records_count", F.lit(0)).cast("long").alias("payment_records_count"),
        F.coalesce("review_records_count", F.lit(0)).cast("long").alias("review_records_count"),
        F.col("product_value").cast("decimal(20,2)").alias("product_value"),
        F.col("freight_value").cast("decimal(20,2)").alias("freight_value"),
        F.col("total_payment_value").cast("decimal(20,2)").alias("total_payment_value"),
        "avg_review_score",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        F.when(delivered, seconds.cast("double") / 86400).alias("delivery_time_days"),
        F.when(delivered, deviation).cast("int").alias("delivery_deviation_days"),
        F.when(delivered, deviation > 0).alias("is_late"),
    )


def dashboard_order_categories(m: Model) -> DataFrame:
    """Items of each order grouped by original category ('unknown' when NULL or no product)."""
    # products are labelled first, so items are never dealt out by the few category names
    original = F.coalesce("product_category_name", F.lit("unknown"))
    named = category_label(F.col("product_category_name_english"), F.nullif(original, F.lit("unknown")), "Unknown")
    products = (
        m.products.select("product_id", "product_category_name")
        .join(m.categories, "product_category_name", "left")
        .select("product_id", original.alias("product_category_name"), named.alias("category_name"))
    )
    labelled = m.items.join(products, "product_id", "left").select(
        "order_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        F.coalesce("product_category_name", F.lit("unknown")).alias("product_category_name"),
        F.coalesce("category_name", F.lit("Unknown")).alias("category_name"),
    )
    # category_name depends on the name alone (the completed lookup has one row per name)
    return (
        order_item_totals(labelled, by=("order_id", "product_category_name", "category_name"))
        .select(
            "order_id",
            "product_category_name",
            "category_name",
            "items_count",
            "unique_products_count",
            "sellers_count",
            F.col("product_value").cast("decimal(20,2)").alias("product_value"),
            F.col("freight_value").cast("decimal(20,2)").alias("freight_value"),
        )
    )


def _points(m: Model, prefix: str) -> DataFrame:
    g = m.geolocation
    return g.select(
        F.col("geolocation_zip_code_prefix").alias(f"{prefix}_zip_code_prefix"),
        F.col("geolocation_lat").alias(f"{prefix}_lat"),
        F.col("geolocation_lng").alias(f"{prefix}_lng"),
        F.col("geolocation_state").alias(f"{prefix}_geo_state"),
        F.lit(True).alias(f"{prefix}_found"),
    )


def order_seller_pairs(m: Model, orders: DataFrame | None = None) -> DataFrame:
    """Distinct (order, seller) pairs with item totals, places, points and validity.

    `orders`, when given, restricts pairs to those orders (a semi join).
    """
    items = m.items if orders is None else m.items.join(orders.select("order_id"), "order_id", "left_semi")
    totals = items.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("items_count"),
        F.countDistinct("product_id").alias("unique_products_count"),
        F.sum("price").cast("decimal(20,2)").alias("product_value"),
        F.sum("freight_value").cast("decimal(20,2)").alias("freight_value"),
    )
    cust = join_customers(
        m, m.orders.select("order_id", "customer_id"), "customer_zip_code_prefix", "customer_city", "customer_state", how="left"
    )
    sellers = m.sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")
    joined = (
        totals.join(cust, "order_id", "left")
        .join(sellers, "seller_id", "left")
        .join(_points(m, "customer"), "customer_zip_code_prefix", "left")
        .join(_points(m, "seller"), "seller_zip_code_prefix", "left")
    )
    valid = (
        F.col("customer_found").isNotNull()
        & F.col("seller_found").isNotNull()
        & (F.col("customer_geo_state") == F.col("customer_state"))
        & (F.col("seller_geo_state") == F.col("seller_state"))
        & in_country(F.col("customer_lat"), F.col("customer_lng"))
        & in_country(F.col("seller_lat"), F.col("seller_lng"))
    )
    valid = F.coalesce(valid, F.lit(False))
    return joined.withColumn("has_valid_geolocation", valid).withColumn(
        "distance_km",
        F.when(
            valid,
            great_circle_km(F.col("customer_lat"), F.col("customer_lng"), F.col("seller_lat"), F.col("seller_lng")),
        ),
    )


def dashboard_order_sellers(m: Model) -> DataFrame:
    """One row per (order, seller) with both places, coordinates, item totals and valid distance."""
    return order_seller_pairs(m).select(
        "order_id",
        "seller_id",
        "seller_city",
        "seller_state",
        "customer_city",
        "customer_state",
        "customer_lat",
        "customer_lng",
        "seller_lat",
        "seller_lng",
        "items_count",
        "unique_products_count",
        "product_value",
        "freight_value",
        "has_valid_geolocation",
        "distance_km",
    )


def order_geography(pairs: DataFrame) -> DataFrame:
    """Per order: seller pairs, valid pairs, completeness and distances when complete."""
    g = pairs.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("seller_pairs_count"),
        F.count_if("has_valid_geolocation").alias("valid_geo_pairs_count"),
        F.max("distance_km").alias("_max"),
        F.avg("distance_km").alias("_avg"),
    )
    complete = F.col("seller_pairs_count") == F.col("valid_geo_pairs_count")
    return g.select(
        "order_id",
        F.col("seller_pairs_count").cast("long").alias("seller_pairs_count"),
        F.col("valid_geo_pairs_count").cast("long").alias("valid_geo_pairs_count"),
        complete.alias("has_complete_geolocation"),
        F.when(complete, F.col("_max")).alias("max_seller_distance_km"),
        F.when(complete, F.col("_avg")).alias("avg_seller_distance_km"),
    )


def dashboard_order_geography(m: Model) -> DataFrame:
    """Per order with items: seller pairs, valid pairs, farthest and mean distance when complete."""
    return order_geography(dashboard_order_sellers(m))


def dashboard_payments(m: Model) -> DataFrame:
    """Payment records flagged for single-record orders and valid or invalid card installments."""
    per_order = m.payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("payment_records_count"))
    card = F.col("payment_type") == "credit_card"
    inst = F.col("payment_installments")
    return m.payments.join(per_order, "order_id", "left").select(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
        F.col("payment_records_count").cast("long").alias("payment_records_count"),
        (F.col("payment_records_count") == 1).alias("is_single_payment_order"),
        F.coalesce(card & (inst > 0), F.lit(False)).alias("has_valid_installments"),
        F.coalesce(card & (inst.isNull() | (inst <= 0)), F.lit(False)).alias("has_invalid_installments"),
    )


def dashboard_installment_orders(m: Model) -> DataFrame:
    """Delivered orders with items and exactly one payment record, that record a card with installments > 0."""
    single = (
        m.payments.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.first("payment_type").alias("payment_type"),
            F.first("payment_installments").alias("installments"),
            F.first("payment_value").alias("payment_value"),
        )
        .where(
            (F.col("n") == 1) & (F.col("payment_type") == "credit_card") & (F.col("installments") > 0)
        )
    )
    gmv = m.items.groupBy("order_id").agg(F.sum("price").cast("decimal(20,2)").alias("product_gmv"))
    orders = m.orders.where(is_delivered()).select("order_id", "customer_id", "order_purchase_timestamp")
    return (
        join_customers(m, orders.join(single, "order_id").join(gmv, "order_id"), "customer_unique_id", "customer_state", how="left")
        .select(
            "order_id",
            F.to_date("order_purchase_timestamp").alias("order_purchase_date"),
            F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("order_month"),
            "customer_unique_id",
            "customer_state",
            F.col("installments").cast("int").alias("installments"),
            F.col("payment_value").cast("decimal(10,2)").alias("payment_value"),
            "product_gmv",
        )
    )
