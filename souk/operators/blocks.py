"""Order-grain reductions and shared derivations used by every report.

Child tables (items, payments, reviews) are reduced to order grain before
they are joined to orders, so joins never fan out and every sum counts each
child row exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.geo import great_circle_km
from souk.functions.numeric import mean_score
from souk.operators.model import Model

DELIVERED = "delivered"
CANCELED = "canceled"
SECONDS_PER_DAY = 86400


def is_delivered(col: str = "order_status") -> Column:
    return F.col(col) == F.lit(DELIVERED)


def has_comment(message: Column) -> Column:
    """A comment is a message that is not empty after trimming U+0020 spaces."""
    return F.btrim(message, F.lit(" ")) != F.lit("")


def order_item_totals(items: DataFrame, by: Sequence[str] = ("order_id",)) -> DataFrame:
    """Per group (default: per order): units, distinct products and sellers, price and freight sums."""
    # an order's few products fit in a set; two distinct counts would shuffle three copies of the items
    distinct = lambda c: F.size(F.collect_set(c)).cast("long")
    return items.groupBy(*by).agg(
        F.count(F.lit(1)).alias("items_count"),
        distinct("product_id").alias("unique_products_count"),
        distinct("seller_id").alias("sellers_count"),
        F.sum("price").alias("product_value"),
        F.sum("freight_value").alias("freight_value"),
    )


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: payment records, distinct methods and total paid value."""
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_records_count"),
        F.countDistinct("payment_type").alias("payment_methods_count"),
        F.sum("payment_value").alias("total_payment_value"),
    )


def order_review_scores(reviews: DataFrame) -> DataFrame:
    """Per order: review records, mean score and whether any comment was written."""
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_records_count"),
        F.avg("review_score").cast("double").alias("avg_review_score"),
        F.coalesce(F.bool_or(has_comment(F.col("review_comment_message"))), F.lit(False)).alias("has_comment"),
    )


def delivery_measures(orders: DataFrame) -> list[Column]:
    """Delivery time (fractional days), deviation from the estimate (whole days), lateness."""
    seconds = F.timestamp_diff("SECOND", F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))
    deviation = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date"))
    return [
        (seconds.cast("double") / SECONDS_PER_DAY).alias("delivery_time_days"),
        deviation.cast("int").alias("delivery_deviation_days"),
        (deviation > 0).alias("is_late"),
    ]


def delivery_features(orders: DataFrame) -> DataFrame:
    """Per order of any status: delivery_time_days, delivery_deviation_days, is_late."""
    return orders.select("order_id", *delivery_measures(orders))


def delivery_seconds() -> Column:
    return F.timestamp_diff("SECOND", F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))


def delivered_orders(m: Model) -> DataFrame:
    return m.orders.where(is_delivered())


def with_buyer(orders: DataFrame, customers: DataFrame, cols: Sequence[str] = ("customer_unique_id",)) -> DataFrame:
    """Attach buyer fields by customer_id (left join: an order without a customer row keeps NULLs)."""
    return orders.join(customers.select("customer_id", *cols), "customer_id", "left")


def join_customers(m: Model, orders: DataFrame, *cols: str, how: str = "inner") -> DataFrame:
    """`orders` (with order_id and customer_id) joined to `cols` of their customers."""
    if m.order_customers is not None:
        return orders.join(m.order_customers.select("order_id", *cols), "order_id", how)
    return orders.join(m.customers.select("customer_id", *cols), "customer_id", how)


def buyer_months(m: Model) -> DataFrame:
    """Distinct (buyer, purchase month) of delivered orders with each buyer's first month."""
    months = (
        join_customers(m, delivered_orders(m), "customer_unique_id")
        .where(F.col("customer_unique_id").isNotNull())
        .select("customer_unique_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"))
        .distinct()
    )
    first = Window.partitionBy("customer_unique_id")
    return months.withColumn("first_month", F.min("month").over(first))


def category_label(english: Column, original: Column, fallback: str = "unknown") -> Column:
    """English category name, else the original name, else a fallback label."""
    return F.coalesce(english, original, F.lit(fallback))


def sold_items(m: Model) -> DataFrame:
    """Items of delivered orders."""
    return m.items.join(delivered_orders(m).select("order_id"), "order_id", "left_semi")


def delivered_items(m: Model) -> DataFrame:
    """Items of delivered orders with `category` (English, original, else 'unknown')."""
    return with_category(m, sold_items(m))


def with_category(m: Model, items: DataFrame) -> DataFrame:
    """`items` with their product's `category` (English, original, else 'unknown')."""
    # products are labelled first, so items are never dealt out by the few category names
    labelled = (
        m.products.select("product_id", "product_category_name")
        .join(m.categories, "product_category_name", "left")
        .select(
            "product_id",
            "product_category_name",
            "product_category_name_english",
            category_label(F.col("product_category_name_english"), F.col("product_category_name")).alias("category"),
        )
    )
    return items.join(labelled, "product_id", "left").withColumn("category", F.coalesce("category", F.lit("unknown")))


def attribute_reviews(items: DataFrame, scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per entity: reviewed orders and mean order score over distinct (entity, order) pairs.

    An order's score counts once per entity, whatever its item count.
    """
    pairs = items.select(*by, "order_id").distinct()
    return (
        pairs.join(scores.select("order_id", "avg_review_score"), "order_id", "left")
        .groupBy(*by)
        .agg(
            F.count("avg_review_score").alias("orders_with_review"),
            mean_score("avg_review_score").alias("avg_order_review_score"),
        )
    )


def great_circle(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    return great_circle_km(F.col(lat1), F.col(lng1), F.col(lat2), F.col(lng2))
