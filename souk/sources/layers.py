"""Versioned Parquet layers with an all-or-nothing switch.

A layer lives under `{root}/{layer}/`. Each publish writes every table into a
fresh version folder `v=<version>/<table>/` and, only after all writes (and
any audit) succeed, appends one row to the layer's commit log `_commits/`.
Readers take the newest committed version, so a failed or interrupted
publish never becomes visible and the previous version stays current. The
commit log is written with Spark's own output committer, so the switch works
on any Hadoop-compatible store and needs no file listing or rename.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType(), False),
        T.StructField("committed_at", T.StringType(), False),
        T.StructField("tables", T.ArrayType(T.StringType()), False),
    ]
)


def _layer_dir(root: str, layer: str) -> str:
    return f"{root.rstrip('/')}/{layer}"


def new_version() -> str:
    """A sortable, unique version id: UTC time plus a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def publish_layer(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    root: str,
    layer: str,
    audit: Callable[[str], None] | None = None,
    version: str | None = None,
) -> str:
    """Write `tables` as a new version of `layer` and make it current.

    `audit`, when given, receives the written version's folder and must raise
    to refuse the publish; it runs after every write and before the commit.
    Returns the version id. On any failure the previous version stays current.
    """
    version = version or new_version()
    base = f"{_layer_dir(root, layer)}/v={version}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{base}/{name}")
    if audit is not None:
        audit(base)
    commit = spark.createDataFrame(
        [(version, _dt.datetime.now(_dt.timezone.utc).isoformat(), sorted(tables))], _COMMIT_SCHEMA
    )
    commit.coalesce(1).write.mode("append").json(f"{_layer_dir(root, layer)}/_commits")
    return version


def current_version(spark: SparkSession, root: str, layer: str) -> str | None:
    """The newest committed version of a layer, or None when none exists."""
    path = f"{_layer_dir(root, layer)}/_commits"
    try:
        log = spark.read.schema(_COMMIT_SCHEMA).json(path)
        row = log.orderBy(F.col("version").desc()).select("version").first()
    except Exception as exc:  # a layer that was never committed has no log
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return None if row is None else row["version"]


def version_dir(root: str, layer: str, version: str) -> str:
    return f"{_layer_dir(root, layer)}/v={version}"


def read_layer(
    spark: SparkSession, root: str, layer: str, tables: list[str], version: str | None = None
) -> dict[str, DataFrame]:
    """Read tables of the current (or a given) committed version of a layer."""
    version = version or current_version(spark, root, layer)
    if version is None:
        raise FileNotFoundError(f"layer {layer!r} under {root!r} has no committed version")
    base = version_dir(root, layer, version)
    return {t: spark.read.parquet(f"{base}/{t}") for t in tables}


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Expose DataFrames by name to `spark.sql` readers as temporary views."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
