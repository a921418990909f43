"""Typed readers for the nine raw marketplace sources.

Every source is read into its declared schema from the catalog; a value that
does not fit its declared type aborts the read instead of turning into NULL.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.catalog import RAW_SCHEMAS, RAW_TABLES

# Never present in the sources: keeps quoted empty text ("") apart from NULL.
_NO_NULL_MARKER = "\u0000<no-null>\u0000"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one Parquet source `{root}/{table}.parquet` into its declared schema.

    Columns are selected by name and cast with ANSI semantics, so a stored
    value that does not fit (overflow, bad text) fails the job. Column pruning
    and filters still reach the Parquet scan through the projection.
    """
    return declared(spark.read.parquet(source_path(root, table)), table)


def source_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def declared(df: DataFrame, table: str) -> DataFrame:
    """The columns of a source, batch or stream, in their declared types."""
    return df.select([_typed(df, table, f.name, f.dataType) for f in RAW_SCHEMAS[table].fields])


def _typed(df: DataFrame, table: str, name: str, dtype) -> Column:
    """The column in its declared type; a stored value that does not fit raises, whatever the session's ANSI mode."""
    if df.schema[name].dataType == dtype:
        return F.col(name)
    cast = F.col(name).try_cast(dtype)
    message = F.lit(f"{table}.{name}: value does not fit {dtype.simpleString()}: ")
    failed = F.col(name).isNotNull() & cast.isNull()
    if isinstance(df.schema[name].dataType, T.NumericType):
        # a cast that cuts or rounds a number loses part of it
        failed = failed | (cast.cast(df.schema[name].dataType) != F.col(name))
    return F.when(failed, F.raise_error(F.concat(message, F.col(name).cast("string")))).otherwise(cast).alias(name)


class RawTables(Mapping):
    """The nine raw tables of one folder, each read on first use only."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._read: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in RAW_SCHEMAS:
            raise KeyError(table)
        if table not in self._read:
            self._read[table] = read_table(self._spark, self._root, table)
        return self._read[table]

    def __iter__(self) -> Iterator[str]:
        return iter(RAW_TABLES)

    def __len__(self) -> int:
        return len(RAW_TABLES)


def read_raw(spark: SparkSession, root: str) -> RawTables:
    """All nine raw tables from one folder, keyed by source name (read lazily)."""
    return RawTables(spark, root)


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a headed CSV export of one source into its declared schema.

    Quoted fields may hold doubled quotes and line breaks; an unquoted empty
    field is NULL while a quoted empty field ("") is empty text; ZIP prefixes
    stay text so leading zeros survive; the first malformed value fails the
    read (FAILFAST). Multi-line CSV cannot be split, so convert it to Parquet
    once and run everything else from the Parquet copy.
    """
    schema = RAW_SCHEMAS[table]
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("nullValue", _NO_NULL_MARKER)
        .option("emptyValue", "")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("enforceSchema", False)
        .csv(path)
    )
