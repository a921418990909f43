"""Forecast of delivery times from what is known when an order is placed."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.blocks import delivery_measures, is_delivered
from souk.operators.marts import order_seller_pairs
from souk.operators.model import Model

#: Days before the latest purchase that are forecast; all before them is learned from.
HORIZON = 90
NUMBERS = ("promised_days", "weekday", "purchase_hour", "month", "distance_km", "sellers", "items", "product_value", "freight_value", "weight")
PLACES = ("customer_state", "seller_state")


def purchase_features(m: Model, orders: DataFrame) -> DataFrame:
    """One row per order of `orders` that has items, with numbers and places known at purchase."""
    bought = F.col("order_purchase_timestamp")
    heads = orders.select(
        "order_id",
        F.datediff(F.to_date("order_estimated_delivery_date"), F.to_date(bought)).alias("promised_days"),
        F.dayofweek(bought).alias("weekday"),
        F.hour(bought).alias("purchase_hour"),
        F.month(bought).alias("month"),
    )
    parts = order_seller_pairs(m, orders).groupBy("order_id").agg(
        F.max("distance_km").alias("distance_km"),
        F.count(F.lit(1)).alias("sellers"),
        F.sum("items_count").alias("items"),
        F.sum("product_value").alias("product_value"),
        F.sum("freight_value").alias("freight_value"),
        F.first("customer_state").alias("customer_state"),
        F.min("seller_state").alias("seller_state"),
    )
    weights = m.items.select("order_id", "product_id").join(m.products.select("product_id", "product_weight_g"), "product_id")
    weights = weights.groupBy("order_id").agg(F.sum("product_weight_g").alias("weight"))
    known = heads.join(parts, "order_id").join(weights, "order_id", "left")
    # trees split a number that stands for "not known" off from the others
    return known.select("order_id", *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in NUMBERS], *[F.coalesce(c, F.lit("")).alias(c) for c in PLACES])


def split_orders(m: Model) -> tuple[DataFrame, DataFrame]:
    """Orders delivered before the cutoff, to learn from, and all orders bought since.

    The cutoff is the start of the day HORIZON days before the latest purchase.
    An order that was bought since then is never learned from, whatever its
    later timestamps say.
    """
    last = m.orders.agg(F.max(F.to_date("order_purchase_timestamp")).alias("last"))
    cutoff = F.date_sub("last", HORIZON).cast("timestamp_ntz")
    dated = m.orders.crossJoin(F.broadcast(last))
    recent = F.col("order_purchase_timestamp") >= cutoff
    past = dated.where(~recent & is_delivered() & (F.col("order_delivered_customer_date") < cutoff))
    return past.drop("last"), dated.where(recent).drop("last")


def fit_delivery_times(m: Model, past: DataFrame) -> PipelineModel | None:
    """A forest that predicts the logarithm of one plus the days; None without orders to learn from.

    On the logarithm, the few very late orders do not outweigh the others.
    """
    days = F.log1p(F.greatest(delivery_measures(past)[0], F.lit(0.0))).alias("log_days")
    rows = purchase_features(m, past).join(past.select("order_id", days), "order_id").cache()
    try:
        if rows.isEmpty():
            return None
        indexed = [f"{c}_index" for c in PLACES]
        stages = [
            StringIndexer(inputCols=list(PLACES), outputCols=indexed, handleInvalid="keep"),
            VectorAssembler(inputCols=[*NUMBERS, *indexed], outputCol="features"),
            RandomForestRegressor(labelCol="log_days", predictionCol="predicted", numTrees=50, maxDepth=6, minInstancesPerNode=10, subsamplingRate=0.7, maxBins=64, seed=1),
        ]
        return Pipeline(stages=stages).fit(rows)
    finally:
        rows.unpersist()


def predict_delivery_times(m: Model, orders: DataFrame, model: PipelineModel | None) -> DataFrame:
    """order_id, predicted_delivery_days and actual_delivery_days of the orders that have items.

    Without a model the promised time is the prediction; none is below 0.
    """
    known = purchase_features(m, orders)
    scored = known.withColumn("days", F.col("promised_days")) if model is None else model.transform(known).withColumn("days", F.expm1("predicted"))
    actual = orders.select("order_id", F.when(is_delivered(), delivery_measures(orders)[0]).alias("actual_delivery_days"))
    return scored.join(actual, "order_id").select("order_id", F.greatest("days", F.lit(0.0)).alias("predicted_delivery_days"), "actual_delivery_days")
