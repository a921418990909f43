"""Shards cut from a Hilbert curve through several metadata columns.

Rows that are close in language, source and length get close positions on
the curve, so each shard (and each row group in it) covers a small box of
the metadata space and a reader can skip files by the minimum and maximum
of any of those columns. Everything runs as DataFrame functions:

1. each column becomes a number that keeps its order (strings by their first
   seven bytes) and is quantised at approximate quantiles of all rows;
2. the quantised coordinates give the curve index, bit by bit;
3. a range sort by (index, tie columns) is written once; the number of rows
   in the partitions before a row plus its place in its own partition is its
   position, and equal runs of positions are the shards.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions.lineage import stored


def _ordinal(column: Column, kind: T.DataType) -> Column:
    """A double in the order of the column's values; null sorts first."""
    if isinstance(kind, T.StringType):
        head = F.rpad(F.substring(F.hex(column), 1, 14), 14, "0")
        number = F.conv(head, 16, 10).cast("double")
    else:
        number = column.cast("double")
    return F.coalesce(number, F.lit(-1.0))


def _rotate_left(value: Column, by: Column, n: int) -> Column:
    # the shift is a column, so the bits are moved by multiplication with a power of two
    power = F.element_at(F.array(*[F.lit(1 << k) for k in range(n)]), (by % n) + 1)
    wide = value * power
    return wide.bitwiseAND((1 << n) - 1).bitwiseOR(F.floor(wide / (1 << n)).cast("int"))


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Index on the Hilbert curve of integer coordinates below 2**bits, as a long.

    From the highest bit down, the cell's corner number is turned into the
    curve's current frame (entry corner, direction), ranked along the Gray
    code, and the frame is moved into that sub-cube.
    """
    n = len(coordinates)
    gray = [w ^ (w >> 1) for w in range(1 << n)]
    rank = [gray.index(g) for g in range(1 << n)]
    trailing = [next(k for k in range(n + 1) if not (w >> k) & 1) for w in range(1 << n)]
    entry = [0 if w == 0 else gray[2 * ((w - 1) // 2)] for w in range(1 << n)]
    turn = [0 if w == 0 else trailing[w if w % 2 else w - 1] % n for w in range(1 << n)]

    def pick(table: list[int], at: Column) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in table]), at + 1)

    corners = F.array(
        *[
            reduce(
                lambda a, b: a.bitwiseOR(b),
                [F.shiftleft(F.shiftright(c.cast("int"), b).bitwiseAND(1), k) for k, c in enumerate(coordinates)],
            )
            for b in reversed(range(bits))
        ]
    )

    def step(acc: Column, corner: Column) -> Column:
        # rotating right by direction + 1 is rotating left by n - (direction + 1)
        local = _rotate_left(corner.bitwiseXOR(acc["entry"]), F.lit(2 * n - 1) - acc["turn"], n)
        ranked = F.struct(acc["index"].alias("index"), acc["entry"].alias("entry"), acc["turn"].alias("turn"), pick(rank, local).alias("w"))
        return F.transform(
            F.array(ranked),
            lambda s: F.struct(
                (s["index"] * (1 << n) + s["w"]).alias("index"),
                s["entry"].bitwiseXOR(_rotate_left(pick(entry, s["w"]), s["turn"] + 1, n)).alias("entry"),
                ((s["turn"] + pick(turn, s["w"]) + 1) % n).alias("turn"),
            ),
        )[0]

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("entry"), F.lit(0).alias("turn"))
    return F.aggregate(corners, start, step, lambda acc: acc["index"])


def hilbert_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    ties: Sequence[str],
    bits: int = 5,
) -> DataFrame:
    """`rows` with `shard` (0 to shards - 1), `slot` (gapless from 0) and `curve`, the curve index.

    Row counts of the shards differ by at most one. `ties` order rows of one
    cell; together they should tell rows apart, so that reruns agree. Nulls
    in a dimension count as its smallest value, repeated rows take slots of
    their own, and an empty table gives an empty result. The input should be
    narrow: its columns are written once to the shared folder.
    """
    kinds = {f.name: f.dataType for f in rows.schema.fields}
    numbers = [_ordinal(F.col(f"`{d}`"), kinds[d]) for d in dimensions]
    cuts = [k / (1 << bits) for k in range(1, 1 << bits)]
    bounds = rows.agg(*[F.percentile_approx(x, cuts, 10_000) for x in numbers]).first()
    cells = [
        reduce(lambda a, b: a + b, [(x > F.lit(b)).cast("int") for b in sorted(set(bs or [0.0]))])
        for x, bs in zip(numbers, bounds)
    ]
    order = ["_curve", *[f"_tie{k}" for k in range(len(ties))]]
    keyed = rows.select(
        F.struct("*").alias("_row"),
        hilbert_index(cells, bits).alias("_curve"),
        *[F.col(f"`{t}`").alias(f"_tie{k}") for k, t in enumerate(ties)],
    )
    laid = stored(
        keyed.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("_row", "_curve", F.monotonically_increasing_id().alias("_at"))
    )
    part = F.shiftright("_at", 33)
    # one row for each partition of the sort
    whole = Window.orderBy("_part")
    starts = (
        laid.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            "_part",
            (F.sum("_n").over(whole) - F.col("_n")).alias("_start"),
            F.sum("_n").over(whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_all"),
        )
    )
    position = F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1)
    shard = F.call_function("div", F.col("_position") * shards, F.col("_all"))
    first = F.call_function("div", F.col("_shard") * F.col("_all") + (shards - 1), F.lit(shards).cast("long"))
    return (
        laid.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")
        .withColumn("_position", position)
        .withColumn("_shard", shard)
        .select(
            "_row.*",
            F.col("_shard").cast("int").alias("shard"),
            (F.col("_position") - first).alias("slot"),
            F.col("_curve").alias("curve"),
        )
    )
