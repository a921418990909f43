"""Loading the model from a folder of raw Parquet sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.functions.lineage import checkpoint_folder
from souk.operators.curate import curate
from souk.operators.model import Model
from souk.sources.raw import read_raw


def load_raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The nine raw tables under `root`, in their declared schemas."""
    return read_raw(spark, root)


def load_model(spark: SparkSession, root: str) -> Model:
    """The curated model built lazily from the raw tables under `root`."""
    return curate(read_raw(spark, root))


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for published layers.

    `spark.checkpoint.dir` itself, so later sessions find them; without that
    setting the session's own checkpoint folder, and layers last as long as it does.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    return named.rstrip("/") if named else checkpoint_folder(spark)
