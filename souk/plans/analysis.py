"""Rankings, timelines, texts and models over the raw tables in `root`."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from souk.operators import drivers, forecast, ranking, texts, timelines
from souk.plans.layers import dataset_folder
from souk.plans.loading import load_model
from souk.sources.layers import new_version


def sales_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every product, seller and customer city ranked by delivered sales."""
    return ranking.sales_ranking(load_model(spark, root))


def fulfillment_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Open orders day by day, by the stage at which they wait."""
    return timelines.fulfillment_backlog(load_model(spark, root))


def time_to_second_order(spark: SparkSession, root: str) -> DataFrame:
    """The share of buyers who have returned, by days since their first order."""
    return timelines.time_to_second_order(load_model(spark, root))


def place_standardization(spark: SparkSession, root: str) -> DataFrame:
    """One clean city and state for every customer and seller."""
    return texts.place_standardization(load_model(spark, root))


def review_terms(spark: SparkSession, root: str) -> DataFrame:
    """Words of review messages and how they go with negative scores."""
    return texts.review_terms(load_model(spark, root))


def negative_review_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Lateness, speed, order size and cost weighed together as drivers of negative reviews."""
    return drivers.negative_review_drivers(load_model(spark, root))


def delivery_time_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast the delivery times of the last 90 days' orders with a model of those delivered before.

    The model is stored under `models/delivery_time` in the data set's folder;
    `PipelineModel.load` and `predict_delivery_times` score new orders with it.
    """
    m = load_model(spark, root)
    past, recent = forecast.split_orders(m)
    model = forecast.fit_delivery_times(m, past)
    if model is not None:
        path = f"{dataset_folder(spark, root)}/models/delivery_time/{new_version()}"
        model.write().save(path)
        model = PipelineModel.load(path)
    return forecast.predict_delivery_times(m, recent, model)
