"""Business report jobs: one function (spark, root) per report over the raw tables in `root`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from souk.operators import reports
from souk.operators.model import Model
from souk.plans.loading import load_model


def _job(report: Callable[[Model], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    def run(spark: SparkSession, root: str) -> DataFrame:
        return report(load_model(spark, root))

    run.__name__, run.__doc__ = report.__name__, report.__doc__
    return run


business_overview = _job(reports.business_overview)
monthly_dynamics = _job(reports.monthly_dynamics)
category_performance = _job(reports.category_performance)
top_products = _job(reports.top_products)
purchase_frequency_buckets = _job(reports.purchase_frequency_buckets)
customer_value_summary = _job(reports.customer_value_summary)
new_vs_returning_buyers = _job(reports.new_vs_returning_buyers)
cohort_retention = _job(reports.cohort_retention)
rfm_table = _job(reports.rfm_table)
sales_by_customer_state = _job(reports.sales_by_customer_state)
top_customer_cities = _job(reports.top_customer_cities)
sales_by_seller_state = _job(reports.sales_by_seller_state)
geolocation_coverage = _job(reports.geolocation_coverage)
distance_summary = _job(reports.distance_summary)
top_sellers = _job(reports.top_sellers)
seller_concentration = _job(reports.seller_concentration)
payment_method_mix = _job(reports.payment_method_mix)
installment_distribution = _job(reports.installment_distribution)
installment_usage = _job(reports.installment_usage)
multiple_payments_summary = _job(reports.multiple_payments_summary)
primary_payment_method = _job(reports.primary_payment_method)
delivery_overview = _job(reports.delivery_overview)
fulfillment_stage_times = _job(reports.fulfillment_stage_times)
delivery_by_month = _job(reports.delivery_by_month)
delivery_by_state = _job(reports.delivery_by_state)
freight_overview = _job(reports.freight_overview)
freight_by_state = _job(reports.freight_by_state)
review_overview = _job(reports.review_overview)
satisfaction_distribution = _job(reports.satisfaction_distribution)
reviews_by_month = _job(reports.reviews_by_month)
reviews_by_timeliness = _job(reports.reviews_by_timeliness)
seller_delivery_performance = _job(reports.seller_delivery_performance)
category_monthly_sales = _job(reports.category_monthly_sales)
