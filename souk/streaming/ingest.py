"""Continuous intake of orders and their items, payments and reviews.

Each table is a stream of its own and rows may arrive in any order. An order is
sound if its customer is known; the other rows are joined with the stream of
judged orders, so a row that comes before its order waits in the join's state
and is judged with it. Rows are appended unchanged to one table per stream,
partitioned by the constraint that they break (`sound` if none).

Progress, waiting rows and the list of committed files live in the target
folder. A run that was stopped goes on where it was: files left behind by an
unfinished batch are never read. How rows are spread over files and batches
does not change which are accepted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.catalog import RAW_SCHEMAS
from souk.sources.raw import declared, source_path

STREAMED = ("market_orders", "order_items", "payments", "reviews")
SOUND = "sound"
#: Constraints of single rows: the column, and the table and key that must hold its value.
KNOWN = {
    "market_orders": {"unknown_customer": ("customer_id", "customers")},
    "order_items": {"unknown_product": ("product_id", "products"), "unknown_seller": ("seller_id", "sellers")},
    "payments": {},
    "reviews": {},
}
NOT_ACCEPTED, NO_ORDER = "order_not_accepted", "order_missing"


def _judged(rows: DataFrame, table: str, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """`rows` with the first constraint of their own that they break in `_breaks`, NULL if none."""
    broken: list[Column] = []
    for name, (column, dimension) in KNOWN[table].items():
        known = dimensions[dimension].select(F.col(column).alias(f"_{column}")).distinct().withColumn(f"_has_{column}", F.lit(True))
        rows = rows.join(known, F.col(column) == F.col(f"_{column}"), "left")
        broken.append(F.when(F.col(f"_has_{column}").isNull(), F.lit(name)))
    return rows.select(*RAW_SCHEMAS[table].names, F.coalesce(*broken, F.lit(None).cast("string")).alias("_breaks"))


def judged_stream(table: str, stream: Callable[[str], DataFrame], dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of a stream, each once it can be judged, with the constraint that they break in `status`."""
    orders = _judged(stream("market_orders"), "market_orders", dimensions)
    if table == "market_orders":
        return orders.withColumnRenamed("_breaks", "status").fillna(SOUND, ["status"])
    heads = orders.select(F.col("order_id").alias("_order"), F.when(F.col("_breaks").isNotNull(), F.lit(NOT_ACCEPTED)).alias("_order_breaks"))
    rows = _judged(stream(table), table, dimensions).join(heads, F.col("order_id") == F.col("_order"))
    return rows.select(*RAW_SCHEMAS[table].names, F.coalesce("_breaks", "_order_breaks", F.lit(SOUND)).alias("status"))


def ingest(spark: SparkSession, root: str, target: str, dimensions: Mapping[str, DataFrame], files_per_batch: int = 1000) -> None:
    """Take in everything that has arrived under `root` since the last run, then stop.

    Each source `<root>/<table>.parquet` is a file or a folder that files are
    added to. `target` keeps the tables and the progress, and belongs to one
    `root`. Order ids are unique. Orders stay in the joins' state for good, as
    a review may come years later; large shops run this with Spark's RocksDB
    state store, which keeps it on disk.
    """

    def stream(table: str) -> DataFrame:
        stored = spark.read.parquet(source_path(root, table)).schema
        # as a pattern, the path may name a file; a plain path has to be a folder
        rows = spark.readStream.schema(stored).option("maxFilesPerTrigger", files_per_batch).parquet(source_path(root, f"{{{table}}}"))
        return declared(rows, table)

    running = [
        judged_stream(table, stream, dimensions)
        .writeStream.format("parquet")
        .partitionBy("status")
        .option("path", f"{target}/{table}")
        .option("checkpointLocation", f"{target}/_progress/{table}")
        .trigger(availableNow=True)
        .start()
        for table in STREAMED
    ]
    try:
        for query in running:
            query.awaitTermination()
    finally:
        for query in running:
            query.stop()


def ingested(spark: SparkSession, target: str, table: str) -> DataFrame:
    """All rows judged so far, with their `status`."""
    schema = T.StructType([*RAW_SCHEMAS[table].fields, T.StructField("status", T.StringType())])
    return spark.read.schema(schema).parquet(f"{target}/{table}")


def accepted_rows(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The curated rows of a streamed table."""
    return ingested(spark, target, table).where(F.col("status") == SOUND).drop("status")


def waiting_rows(arrived: Mapping[str, DataFrame], table: str) -> DataFrame:
    """Rows of a table whose order has not arrived, with the status that they have until it does."""
    rows = arrived[table].join(arrived["market_orders"].select("order_id"), "order_id", "left_anti")
    return rows.select(*RAW_SCHEMAS[table].names, F.lit(NO_ORDER).alias("status"))


def intake_totals(spark: SparkSession, target: str, waiting: Mapping[str, DataFrame]) -> DataFrame:
    """Per streamed table: accepted_rows and quarantined_rows, those still waiting among the latter."""
    parts = []
    for table in STREAMED:
        rows = ingested(spark, target, table).select("status")
        if table in waiting:
            rows = rows.unionByName(waiting[table].select("status"))
        accepted = F.count_if(F.col("status") == SOUND)
        parts.append(rows.agg(accepted.alias("accepted_rows"), (F.count(F.lit(1)) - accepted).alias("quarantined_rows")).select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)
