"""Stored intermediate results in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    `spark.checkpoint.dir` names it. Without that setting a folder inside the
    session's warehouse serves, which every executor can reach as well.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        named = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(named or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def cut(df: DataFrame) -> DataFrame:
    """Materialise `df` as a reliable checkpoint and return a DataFrame reading it.

    Used where one derived table feeds many branches of a plan (consolidated
    coordinates, rank inputs): later plans start from the stored rows instead
    of repeating the derivation, and a lost executor recomputes from storage.
    """
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def dealt(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Like `stored`, in buckets by the hash of `key`.

    Tables dealt by the same key into as many buckets are joined and grouped
    on it without a shuffle. The session's catalog keeps the table's layout.
    """
    spark, name = df.sparkSession, f"dealt_{uuid.uuid4().hex}"
    writer = df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key)
    writer.option("path", f"{checkpoint_folder(spark)}/tables/{name}").saveAsTable(name)
    return spark.table(name)


def stored(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` once as a fresh Parquet table in the shared folder and return a reader of it.

    For layouts that must not be computed twice (partition numbers, row
    positions) and for wide rows: columns are compressed (by the session's codec
    or the given one) and pruned on reading.
    """
    spark = df.sparkSession
    path = f"{checkpoint_folder(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
