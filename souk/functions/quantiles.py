"""Exact interpolated percentiles and average ranks that scale with skew.

Both rest on one distributed layout of a column, the same at every size:

1. Rows are reduced to distinct values with their multiplicity (a shuffle
   with map-side combine), so a value repeated a billion times is one row.
2. The counts are range-partitioned by group and value and written once with
   their partition number, so ranges are fixed and never split equal values.
3. Prefix sums over the totals of each (group, partition) give every range its
   starting position; a window inside the range gives exact positions.

So no task ever holds more than one value range, whatever the size of the
column or of a hot group, and nothing is collected. Percentiles interpolate
between the values at 0-based positions floor(q*(n-1)) and ceil(q*(n-1)) (the
usual linear, PERCENTILE_CONT rule); average ranks give tied values the mean
of the positions they occupy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.lineage import cut, stored


def _positions(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Distinct non-NULL values per group (a struct `_g`) with count `_c`, last position `_end` and group size `_n`."""
    group = F.struct(*by) if by else F.struct(F.lit(0).alias("_all"))
    counts = (
        df.select(group.alias("_g"), F.col(value).cast("double").alias("_v"))
        .where(F.col("_v").isNotNull() & ~F.isnan("_v"))
        .groupBy("_g", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    ranges = stored(counts.repartitionByRange("_g", "_v").withColumn("_range", F.spark_partition_id()))
    totals = ranges.groupBy("_g", "_range").agg(F.sum("_c").alias("_total"))
    group_wide = Window.partitionBy("_g")
    before = F.sum("_total").over(group_wide.orderBy("_range")) - F.col("_total")
    starts = totals.select("_g", "_range", before.alias("_start"), F.sum("_total").over(group_wide).alias("_n"))
    inside = Window.partitionBy("_g", "_range").orderBy("_v")
    return (
        ranges.withColumn("_end", F.sum("_c").over(inside))
        .join(starts, ["_g", "_range"])
        .withColumn("_end", F.col("_start") + F.col("_end"))
    )


def percentiles(
    df: DataFrame,
    value: str,
    qs: Sequence[float],
    names: Sequence[str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Exact interpolated percentiles of `value` per group of `by`.

    Returns one row per group that has a non-NULL value, with `by`, `n` (the
    non-NULL count) and one double column per q (named by `names`).
    """
    by = list(by)
    names = list(names or [f"p{int(round(q * 100))}" for q in qs])

    def at(position: Column) -> Column:
        """The value that occupies a 0-based position."""
        return F.max(F.when((F.col("_end") - F.col("_c") <= position) & (position < F.col("_end")), F.col("_v")))

    place = [F.lit(float(q)) * (F.col("_n") - 1) for q in qs]
    ends = [e for j, p in enumerate(place) for e in (at(F.floor(p)).alias(f"_lo{j}"), at(F.ceil(p)).alias(f"_hi{j}"))]
    found = _positions(df, value, by).groupBy("_g").agg(F.first("_n").alias("_n"), *ends)
    return found.select(
        *([F.col("_g")[b].alias(b) for b in by]),
        F.col("_n").alias("n"),
        *[
            (F.col(f"_lo{j}") + (p - F.floor(p)) * (F.col(f"_hi{j}") - F.col(f"_lo{j}"))).alias(name)
            for j, (p, name) in enumerate(zip(place, names))
        ],
    )


def value_ranks(df: DataFrame, value: str, by: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """One row per (group, distinct non-NULL value) with its ascending average rank.

    The value column keeps its name and is cast to double; ties share the mean
    of the positions they occupy.
    """
    by = list(by)
    return _positions(df, value, by).select(
        *[F.col("_g")[b].alias(b) for b in by],
        F.col("_v").alias(value),
        (F.col("_end") - (F.col("_c") - 1) / 2.0).alias(rank_col),
    )


def average_ranks(df: DataFrame, value: str, by: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """Append the ascending average rank of `value` within each group of `by`.

    Ties share the mean of the positions they occupy (10, 20, 20, 30 give 1,
    2.5, 2.5, 4). Rows with a NULL value get a NULL rank. Ranks are joined
    back to rows by (group, value); a very frequent value is one row on the
    rank side, and adaptive execution splits a skewed join partition.
    """
    by = list(by)
    ranked = value_ranks(df, value, by, rank_col).withColumnRenamed(value, "_v")
    keyed = df.withColumn("_v", F.col(value).cast("double"))
    return keyed.join(ranked, by + ["_v"], "left").drop("_v")


def ranked_pairs(df: DataFrame, x: str, y: str, by: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Complete (x, y) rows of `df` with both columns' average ranks `_rx`, `_ry`.

    Rows missing x or y are dropped first, so both rankings use the same
    rows. Each column is ranked on its own value counts and joined back, so
    the plan grows linearly with the input. `keep` columns ride along.
    """
    by = list(by)
    base = cut(
        df.select(*by, *keep, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")).where(
            F.col("_x").isNotNull() & F.col("_y").isNotNull() & ~F.isnan("_x") & ~F.isnan("_y")
        )
    )
    rx = value_ranks(base, "_x", by, "_rx")
    ry = value_ranks(base, "_y", by, "_ry")
    return base.join(rx, by + ["_x"]).join(ry, by + ["_y"])


def spearman(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Spearman rank correlation per group: `by`, n and rho.

    Rows missing x or y are dropped first; each column is then ranked with
    average ranks and rho is the Pearson correlation of the ranks, computed
    from population (co)variances so that a constant column gives NULL rather
    than a division error.
    """
    by = list(by)
    return ranked_pairs(df, x, y, by).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(
            F.covar_pop("_rx", "_ry"), F.sqrt(F.var_pop("_rx") * F.var_pop("_ry"))
        ).alias("rho"),
    )
