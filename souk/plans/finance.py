"""Finance and cross-selling jobs over the raw tables in `root`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.lineage import stored
from souk.operators import finance
from souk.plans.layers import dataset_folder
from souk.plans.loading import load_model
from souk.sources.layers import publish_layer


class TotalsDiffer(RuntimeError):
    """Raised when reconciled orders do not add up to the source tables."""


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile charges with payments; publish the orders to follow up as `finance/payment_differences`.

    Nothing is published unless both totals equal those of the items and payments.
    """
    m = load_model(spark, root)
    result = stored(finance.payment_reconciliation(m))
    found = result.agg(F.sum("charged"), F.sum("paid")).first()
    charged = m.items.agg(F.sum(F.col("price") + F.col("freight_value"))).first()[0]
    paid = m.payments.agg(F.sum("payment_value")).first()[0]
    if (found[0] or 0, found[1] or 0) != (charged or 0, paid or 0):
        raise TotalsDiffer(f"charged {found[0]} of {charged}, paid {found[1]} of {paid}")
    publish_layer(spark, {"payment_differences": result.where("outcome <> 'matched'")}, dataset_folder(spark, root), "finance")
    return result


def known_data_issues(spark: SparkSession, root: str) -> DataFrame:
    """Known and new anomalies among delivered orders."""
    return finance.known_data_issues(load_model(spark, root))


def category_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Categories that the same buyers buy."""
    return finance.category_affinity(load_model(spark, root))
