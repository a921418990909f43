"""Curation and order-grain building-block jobs over the raw tables in `root`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.operators import blocks, curate
from souk.plans.loading import load_model, load_raw


def category_completion(spark: SparkSession, root: str) -> DataFrame:
    """The category lookup completed with every category used by products."""
    raw = load_raw(spark, root)
    return curate.complete_categories(raw["categories"], raw["products"])


def geolocation_consolidation(spark: SparkSession, root: str) -> DataFrame:
    """One point, city and state per ZIP prefix from raw coordinate observations."""
    return curate.consolidate_geolocation(load_raw(spark, root)["geolocation"])


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """Violations of every key, foreign-key and required-field constraint of the curated model."""
    return curate.audit_constraints(load_model(spark, root))


def order_item_totals(spark: SparkSession, root: str) -> DataFrame:
    """Items reduced to one row per order."""
    t = blocks.order_item_totals(load_raw(spark, root)["order_items"])
    return t.select(
        "order_id",
        "items_count",
        "unique_products_count",
        "sellers_count",
        t["product_value"].cast("decimal(20,2)").alias("product_value"),
        t["freight_value"].cast("decimal(20,2)").alias("freight_value"),
    )


def order_payment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Payment records reduced to one row per order."""
    t = blocks.order_payment_totals(load_raw(spark, root)["payments"])
    return t.withColumn("total_payment_value", t["total_payment_value"].cast("decimal(20,2)"))


def order_review_scores(spark: SparkSession, root: str) -> DataFrame:
    """Reviews reduced to one row per order."""
    return blocks.order_review_scores(load_raw(spark, root)["reviews"])


def delivery_features(spark: SparkSession, root: str) -> DataFrame:
    """Delivery time, deviation and lateness per order."""
    return blocks.delivery_features(load_raw(spark, root)["market_orders"])


def buyer_months(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active buyer months of delivered orders with each buyer's first month."""
    return blocks.buyer_months(load_model(spark, root))
