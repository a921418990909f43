"""Exact copies found by sorting the contents.

Texts are range-partitioned at sampled splitters and sorted (Spark's sort
spills to disk), which places equal texts next to each other; neighbours are
then compared in full. The sort key begins with a short prefix and a hash,
so splitters stay small and texts that share a beginning spread out, and it
ends with the identifier, so a text with very many copies is spread over as
many partitions as its rows need. Runs that touch the edge of a partition
are joined by a table of at most two rows for each partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions.lineage import stored


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the sorted texts of a partition by the number of their run of equals and its digest."""
    last, run, digest = None, -1, ""
    for batch in batches:
        runs, digests = [], []
        for value in batch.column(0):
            text = value.as_py()
            if text != last:
                last, run, digest = text, run + 1, hashlib.sha256(text).hexdigest()
            runs.append(run)
            digests.append(digest)
        yield pa.RecordBatch.from_arrays(
            [pa.array(runs, pa.int64()), pa.array(digests, pa.string()), *batch.columns[1:]],
            names=["_run", "_digest", *batch.schema.names[1:]],
        )


def exact_copies(
    docs: DataFrame, text: Column, key: str = "doc_id", keep_largest: bool = True, carry: bool = False
) -> DataFrame:
    """Group rows of equal text: `key`, keep_id, group_size, kept, text_sha256; one row per input row.

    `text` is the normalised text, compared byte for byte; null counts as
    empty. Of each group the row with the largest (or smallest) `key` stays;
    a null key loses against any other, and of rows that repeat the staying
    key one stays. With `carry`, the input row comes along as a struct `doc`.
    An empty table gives an empty result.
    """
    best = F.col("_id").desc_nulls_last() if keep_largest else F.col("_id").asc_nulls_last()
    whole = F.coalesce(text, F.lit("")).cast("binary")
    carried = [F.struct("*").alias("doc")] if carry else []
    keyed = docs.select(whole.alias("_text"), F.col(f"`{key}`").cast("long").alias("_id"), *carried)
    order = [F.substring("_text", 1, 16), F.xxhash64("_text"), F.col("_text"), best]
    laid = (
        keyed.repartitionByRange(order[0], order[1], best)
        .sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id())
    )
    kinds = [f for f in laid.schema.fields if f.name != "_text"]
    schema = T.StructType([T.StructField("_run", T.LongType()), T.StructField("_digest", T.StringType()), *kinds])
    runs = stored(laid.mapInArrow(_number_runs, schema)).withColumn("_part", F.shiftright("_at", 33))

    mine = Window.partitionBy("_part", "_run")
    chosen = F.max if keep_largest else F.min
    counted = runs.withColumns(
        {"_n": F.count(F.lit(1)).over(mine), "_best": chosen("_id").over(mine), "_first": F.min("_at").over(mine)}
    )
    lasts = runs.groupBy("_part").agg(F.max("_run").alias("_last"))
    split = (
        runs.join(F.broadcast(lasts), "_part")
        .where((F.col("_run") == 0) | (F.col("_run") == F.col("_last")))
        .groupBy("_digest")
        .agg(
            F.count(F.lit(1)).alias("_all_n"),
            chosen("_id").alias("_all_best"),
            F.min("_at").alias("_all_first"),
            F.max("_part").alias("_to"),
        )
        .where(F.shiftright("_all_first", 33) < F.col("_to"))
        .drop("_to")
    )
    return counted.join(F.broadcast(split), "_digest", "left").select(
        F.col("_id").alias(key),
        F.coalesce("_all_best", "_best").alias("keep_id"),
        F.coalesce("_all_n", "_n").alias("group_size"),
        (F.col("_at") == F.coalesce("_all_first", "_first")).alias("kept"),
        F.col("_digest").alias("text_sha256"),
        *(["doc"] if carry else []),
    )
