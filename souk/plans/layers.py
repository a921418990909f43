"""Layer jobs: publish the raw and curated layers, and read them for batch runs."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.catalog import RAW_TABLES
from souk.functions.lineage import dealt
from souk.operators.curate import audit_constraints, curate
from souk.operators.model import Model
from souk.sources.layers import current_version, publish_layer, read_layer, register_views, version_dir
from souk.plans.loading import load_raw, shared_folder
from souk.streaming import ingest as intake


#: Rows of the larger of orders and items in a bucket (about 10 MB).
BUCKET_ROWS = 100_000


class ConstraintViolation(RuntimeError):
    """Raised when the curated layer breaks a key, foreign-key or required-field rule."""


def dataset_folder(spark: SparkSession, root: str) -> str:
    """Where layers built from the sources under `root` live inside the shared folder."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/souk/{tag}"


def row_counts(spark: SparkSession, base: str, names, label: str = "table_name") -> DataFrame:
    """Rows of each written table under `base`, read back from storage."""
    out = None
    for name in names:
        c = spark.read.parquet(f"{base}/{name}").agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(name).alias(label), "rows"
        )
        out = c if out is None else out.unionByName(c)
    return out


def raw_layer_load(spark: SparkSession, root: str) -> DataFrame:
    """Read the nine sources with their declared schemas and publish them unchanged as a new raw layer.

    A value that does not fit its type fails the job before the commit, so the
    previous raw version stays current; a rerun writes a fresh version.
    Returns (table_name, rows) as written.
    """
    folder = dataset_folder(spark, root)
    raw = load_raw(spark, root)
    version = publish_layer(spark, raw, folder, "raw")
    return row_counts(spark, version_dir(folder, "raw", version), RAW_TABLES)


def _raw_layer(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    folder = dataset_folder(spark, root)
    if current_version(spark, folder, "raw") is None:
        raw_layer_load(spark, root).collect()  # nine rows of counts
    return read_layer(spark, folder, "raw", list(RAW_TABLES))


def _audit_or_refuse(spark: SparkSession, base: str) -> None:
    written = Model.from_tables({t: spark.read.parquet(f"{base}/{t}") for t in RAW_TABLES})
    bad = audit_constraints(written).where(F.col("violations") > 0).collect()  # at most one row per constraint
    if bad:
        detail = ", ".join(f"{r['constraint_name']}={r['violations']}" for r in bad)
        raise ConstraintViolation(f"curated layer not published; violations: {detail}")


def curated_layer_publish(spark: SparkSession, root: str) -> DataFrame:
    """Curate the current raw layer, audit every constraint and publish atomically.

    Any violation refuses the publish (the previous version stays current)
    and reports the count per constraint. Curated tables are registered as
    views for SQL readers. Returns (table_name, rows) as written.
    """
    folder = dataset_folder(spark, root)
    m = curate(_raw_layer(spark, root))
    version = publish_layer(spark, m.tables(), folder, "curated", audit=lambda base: _audit_or_refuse(spark, base))
    base = version_dir(folder, "curated", version)
    register_views({t: spark.read.parquet(f"{base}/{t}") for t in RAW_TABLES})
    return row_counts(spark, base, RAW_TABLES)


def published_layers(spark: SparkSession, root: str) -> tuple[dict[str, DataFrame], Model]:
    """The current raw and curated layers of `root`, as written; whichever is missing is published first.

    New source data enters with the next `raw_layer_load` and `curated_layer_publish`.
    """
    folder = dataset_folder(spark, root)
    raw = _raw_layer(spark, root)
    if current_version(spark, folder, "curated") is None:
        curated_layer_publish(spark, root)
    return raw, Model.from_tables(read_layer(spark, folder, "curated", list(RAW_TABLES)))


def order_buckets(m: Model) -> int:
    """How many buckets the rows of `m` are dealt into by order."""
    rows = max(m.orders.count(), m.items.count())
    return max(m.orders.sparkSession.sparkContext.defaultParallelism, -(-rows // BUCKET_ROWS))


def dealt_by_order(m: Model) -> Model:
    """The published model `m` stored once more, dealt by order, for jobs that join an order's rows many times.

    Orders, their customers, items, payments and reviews then meet without a
    shuffle. Rests on the keys of the curated layer: one row per order and customer.
    """
    buckets = order_buckets(m)
    known = m.customers.withColumn("_known", F.lit(True))
    orders = dealt(m.orders.join(known, "customer_id", "left"), "order_id", buckets)
    tables = m.tables() | {"market_orders": orders.select(m.orders.columns)}
    for name in ("order_items", "payments", "reviews"):
        tables[name] = dealt(tables[name], "order_id", buckets)
    return Model.from_tables(tables, order_customers=orders.where("_known").select("order_id", *m.customers.columns[1:]))


def publish_tables(
    spark: SparkSession, root: str, layer: str, tables: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Publish named result tables as a new version of `layer`; return their written row counts."""
    folder = dataset_folder(spark, root)
    version = publish_layer(spark, tables, folder, layer)
    return row_counts(spark, version_dir(folder, layer, version), list(tables), label)


def streaming_curated_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Take in new orders, items, payments and reviews as streams; sound rows reach the curated tables.

    Rows that break a constraint are quarantined with its name. Rows whose order
    has not come yet are published as the `waiting` layer; they are accepted by
    a later run if it comes. Returns (table_name, accepted_rows, quarantined_rows).
    """
    folder, arrived = dataset_folder(spark, root), load_raw(spark, root)
    target = f"{folder}/intake"
    intake.ingest(spark, root, target, arrived)
    tables = [t for t in intake.STREAMED if t != "market_orders"]
    version = publish_layer(spark, {t: intake.waiting_rows(arrived, t) for t in tables}, folder, "waiting")
    return intake.intake_totals(spark, target, read_layer(spark, folder, "waiting", tables, version))
