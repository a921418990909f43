"""Exploratory statistics and hypothesis-test jobs over the raw tables in `root`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.functions.lineage import stored
from souk.operators import explore, inference
from souk.operators.checks import require_grain
from souk.plans.layers import dealt_by_order, publish_tables, published_layers
from souk.plans.loading import load_model


def order_features(spark: SparkSession, root: str) -> DataFrame:
    """Analysis frame of delivered orders."""
    return explore.order_features(load_model(spark, root))


def describe_order_features(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of each order feature."""
    return explore.describe(explore.order_features(load_model(spark, root)))


def tail_counts(spark: SparkSession, root: str) -> DataFrame:
    """The 99th percentile of each feature and how many orders lie above it."""
    return explore.tail_counts(explore.order_features(load_model(spark, root)))


def trimmed_order_features(spark: SparkSession, root: str) -> DataFrame:
    """Order features without the extreme rows."""
    return explore.trimmed_order_features(load_model(spark, root))


def feature_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Sixty equal-width bins per order feature."""
    return explore.histogram(explore.order_features(load_model(spark, root)))


def box_stats_by_score(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of delivery time and deviation per whole review score."""
    return explore.box_stats_by_score(load_model(spark, root))


def largest_orders(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest delivered orders by each feature."""
    return explore.largest_orders(load_model(spark, root))


def comment_rate_by_score(spark: SparkSession, root: str) -> DataFrame:
    """Share of reviews with a comment per score."""
    return explore.comment_rate_by_score(load_model(spark, root))


def scatter_sample(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable 5000-order sample for scatter plots."""
    return explore.scatter_sample_orders(load_model(spark, root))


def spearman_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise rank correlations among the order features."""
    return explore.spearman_matrix(explore.order_features(load_model(spark, root)))


def geo_sample_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Delivered pairs and orders with valid geography."""
    return explore.geo_sample_coverage(load_model(spark, root))


def correlation_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Distance correlations on all data and without the top 1% distances."""
    return explore.correlation_sensitivity(load_model(spark, root))


def installment_value_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders and median GMV per installment count among single-payment card orders."""
    return explore.installment_value_summary(load_model(spark, root))


def analysis_sample_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of the four samples behind the hypothesis tests."""
    return inference.analysis_sample_sizes(load_model(spark, root))


def average_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Average ranks of delivery time over delivered orders."""
    return inference.delivery_time_ranks(load_model(spark, root))


def spearman_test(spark: SparkSession, root: str) -> DataFrame:
    """Rank correlation test of delivery deviation against review score."""
    return inference.deviation_score_test(load_model(spark, root))


def cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    """How valid order-seller pairs cluster within orders."""
    return inference.cluster_profile(load_model(spark, root))


def clustered_spearman_test(spark: SparkSession, root: str) -> DataFrame:
    """Distance against freight with an order-clustered robust error."""
    return inference.distance_freight_test(load_model(spark, root))


def state_spearman_tests(spark: SparkSession, root: str) -> DataFrame:
    """Deviation against score per customer state, Holm-adjusted."""
    return inference.state_spearman_tests(load_model(spark, root))


def hypothesis_report(spark: SparkSession, root: str) -> DataFrame:
    """Four rank-correlation tests with Holm-adjusted p-values."""
    return inference.hypothesis_report(load_model(spark, root))


def exploratory_statistics_run(spark: SparkSession, root: str) -> DataFrame:
    """Produce every exploratory table over the curated layer and store each by name.

    Stops with GrainViolation if the features do not have one row per order.
    Returns (table_name, rows) read back from the written `exploration` layer version.
    """
    m = dealt_by_order(published_layers(spark, root)[1])
    # most tables start from one row per order: computed and checked once
    features = require_grain(stored(explore.order_features(m)), ["order_id"], ["items_count"])
    tables = {
        "order_features": features,
        "describe_order_features": explore.describe(features),
        "tail_counts": explore.tail_counts(features),
        "trimmed_order_features": explore.trimmed_order_features(m),
        "feature_histograms": explore.histogram(features),
        "box_stats_by_score": explore.box_stats_by_score(m),
        "largest_orders": explore.largest_orders(m),
        "comment_rate_by_score": explore.comment_rate_by_score(m),
        "scatter_sample": explore.scatter_sample_orders(m),
        "spearman_matrix": explore.spearman_matrix(features),
        "geo_sample_coverage": explore.geo_sample_coverage(m),
        "correlation_sensitivity": explore.correlation_sensitivity(m),
        "installment_value_summary": explore.installment_value_summary(m),
    }
    return publish_tables(spark, root, "exploration", tables)


def gmv_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of order value, overall and by card installments."""
    return explore.order_value_box_stats(load_model(spark, root))


def trimmed_feature_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Histograms of order features without their extreme tails."""
    return explore.trimmed_histogram(explore.order_features(load_model(spark, root)))
