"""Mixing sources to target weights that change over the training run.

Every source has a mean weight and a ramp: its weight at time t (0 to 1) is
weight * (1 + ramp * (2t - 1)). The mean weights share out the words of the
run; a source that would be read more often than `repeats` times stops there
and the others share the rest. A document's copies then lie one after the
other along its source's cumulative words, in a seeded random order, and the
inverse of the source's integrated schedule turns that place into a training
position, so a source with a falling ramp is met mostly early.

Cumulative words come from sums over hash buckets of each source, so the
documents themselves are never sorted or gathered by source: a source that
holds most rows is summed before the shuffle like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.lineage import cut

#: Sums are kept for so many hash buckets of each source.
BUCKETS = 1024
#: The bucket sums are broadcast up to so many rows (40 bytes each), and joined by a shuffle beyond.
BROADCAST_ROWS = 500_000


def shares(sizes: DataFrame, share: float, repeats: float) -> DataFrame:
    """Target words of each source: `sizes` (source, size, weight, ramp) with a column `target`.

    The targets sum to `share` times all words and follow the weights, but
    none exceeds `repeats` times its source. Ordered by repeats * size /
    weight, the sources that hit their limit come first, so running sums give
    the level that the others share. One row per source is handled here.
    """
    most = F.col("size") * F.lit(float(repeats))
    rising = Window.orderBy(F.try_divide(most, "weight"), F.col("source").asc_nulls_first())
    whole = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = rising.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rest = F.sum("size").over(whole) * share - (F.sum(most).over(running) - most)
    weights = F.sum("weight").over(whole) - (F.sum("weight").over(running) - F.col("weight"))
    level = F.try_divide(rest, weights)
    return (
        sizes.withColumn("_level", level)
        .withColumn("_level", F.max(F.when(F.col("_level") * F.col("weight") <= most, F.col("_level"))).over(whole))
        .withColumn("target", F.coalesce(F.least(most, F.col("_level") * F.col("weight")), most).cast("double"))
        .drop("_level")
    )


def _when(done: Column, ramp: Column) -> Column:
    """The time by which the share `done` of a source's demand has been met."""
    still = F.lit(1.0) - ramp
    return F.try_divide(2 * done, still + F.sqrt(still * still + 4 * ramp * done))


def curriculum_mix(
    docs: DataFrame,
    plan: DataFrame,
    words: Column,
    share: float = 1.5,
    repeats: int = 2,
    seed: int = 17,
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """One row per document: `doc` (the row as a struct), size, source_size, target, taken, positions.

    `plan` has source, weight (above 0) and ramp (-1 to 1); a null source is
    a source too, and documents of sources without a plan are left out.
    `words` measures a document; null counts as 0. `positions` is an array of
    the document's training positions (0 to 1), one for each copy taken, and
    `taken` is their number times its size. A source's taken words miss its
    target by about half a document or one part in 1024. Repeated rows are
    documents of their own; equal seeds give equal mixes, whatever the layout.
    """
    drawn = F.xxhash64(F.lit(seed), F.col(f"`{key}`"))
    sized = docs.select(
        F.struct("*").alias("doc"),
        F.col(f"`{source}`").alias("_source"),
        F.coalesce(words, F.lit(0)).cast("long").alias("size"),
        F.pmod(drawn, F.lit(BUCKETS)).cast("int").alias("_bucket"),
        (F.pmod(F.shiftright(drawn, 20), F.lit(1 << 20)) / (1 << 20)).alias("_within"),
    )
    sums = sized.groupBy("_source", "_bucket").agg(F.sum("size").alias("_words"))
    sizes = sums.groupBy(F.col("_source").alias("_s")).agg(F.sum("_words").alias("size"))
    planned = shares(
        sizes.join(plan, F.col("_s").eqNullSafe(plan["source"])).select("source", "size", "weight", "ramp"),
        share,
        repeats,
    )
    before = F.sum("_words").over(Window.partitionBy("_source").orderBy("_bucket")) - F.col("_words")
    places = cut(
        sums.withColumn("_before", before)
        .join(planned, F.col("_source").eqNullSafe(F.col("source")))
        .select(
            F.col("source").alias("_s"), F.col("_bucket").alias("_b"), "_words", "_before",
            F.col("size").alias("source_size"), "target", "ramp",
        )
    )
    small = places.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    joined = sized.join(
        F.broadcast(places) if small else places,
        F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_bucket") == F.col("_b")),
    )
    # a document alone in its bucket starts where the bucket does; others spread over it
    start = F.col("_before") + F.col("_within") * F.greatest(F.col("_words") - F.col("size"), F.lit(0))
    middles = F.transform(
        F.sequence(F.lit(0), F.lit(repeats - 1)), lambda c: c * F.col("source_size") + start + F.col("size") / 2
    )
    met = F.filter(middles, lambda m: m < F.col("target"))
    return joined.select(
        "doc",
        "size",
        "source_size",
        "target",
        (F.size(met) * F.col("size")).cast("long").alias("taken"),
        F.transform(met, lambda m: _when(m / F.col("target"), F.col("ramp"))).alias("positions"),
    )


def training_order(mixed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The mixed documents as training rows: one for each copy taken, range-sorted by position.

    `keep` names columns of the mixture that follow those of the documents;
    "position" is that of the copy.
    """
    placed = mixed.select("*", F.explode("positions").alias("position"))
    return placed.repartitionByRange("position").sortWithinPartitions("position").select("doc.*", *keep)


def training_position(docs: DataFrame) -> DataFrame:
    """`docs` with each row's `position` (from 0) in its table, which was written in training order.

    Files are read in any order and packed by size, so the place comes from
    the files themselves: their names count up, and rows keep their order.
    """
    name = F.col("_metadata.file_name")
    # names grow longer after 100,000 files
    upward = Window.orderBy(F.length("_file"), "_file")
    files = docs.groupBy(name.alias("_file")).agg(F.count("*").alias("_rows"))
    files = files.select("_file", (F.sum("_rows").over(upward) - F.col("_rows")).alias("_before"))
    placed = docs.select("*", name.alias("_file"), F.col("_metadata.row_index").alias("_row"))
    # one row for each file
    return placed.join(F.broadcast(files), "_file").select(*docs.columns, (F.col("_before") + F.col("_row")).alias("position"))


def cycled_plan(docs: DataFrame, cycle: list[tuple[float, float]], source: str = "source") -> DataFrame:
    """A plan that deals (weight, ramp) pairs in turn to the sources by code point, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    dealt = F.element_at(
        F.array(*[F.struct(F.lit(float(w)).alias("weight"), F.lit(float(r)).alias("ramp")) for w, r in cycle]),
        turn % len(cycle) + 1,
    )
    return (
        docs.select(F.col(f"`{source}`").alias("source")).distinct()
        .withColumn("_dealt", dealt).select("source", "_dealt.weight", "_dealt.ramp")
    )
