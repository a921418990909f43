"""Nearest vectors through balanced posting lists.

A bounded sample of the vectors is halved again and again at the median of
its widest direction, which gives equally full cells; their centres head the
posting lists. A graph that links every centre to its nearest ones finds the
centres near any vector. Vectors near a boundary enter several lists. How
many of its nearest lists a query reads is measured: a sample of the queries
is compared with all vectors, and the lists that hold their true neighbours
tell how far to go, however many lists there are.

Equal vectors are searched as one. Lists are cut into blocks by a hash, so
no task holds more than a block of vectors and a block of queries, whatever
the size of a list; a block's cosines are one matrix product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.lineage import cut

#: Vectors that the centres are fitted on, at most.
SAMPLE = 32_768
#: Distinct vectors for each list, as long as a list keeps SMALLEST_CELL vectors of the sample.
LIST, SMALLEST_CELL = 1000, 16
#: A vector enters up to REPLICAS lists within REPLICA_RATIO times its nearest centre's distance.
REPLICAS, REPLICA_RATIO = 3, 1.1
#: Queries read as many lists as PILOTS of them need to find this share of their true neighbours.
RECALL, PILOTS = 0.995, 512
#: Links of each centre in the graph.
LINKS = 24
#: Vectors or queries in a block.
BLOCK = 1024


@dataclass(frozen=True)
class Centres:
    """Centres of the posting lists and the graph between them."""

    points: np.ndarray
    links: np.ndarray

    def near(self, vectors: np.ndarray, ratio: float, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of `vectors` and lists whose centre is within `ratio` of the nearest one's distance."""
        ids, distances = self._search(vectors, min(2 * most, len(self.points)))
        keep = distances <= distances[:, :1] * ratio
        keep[:, most:] = False
        rows, at = np.nonzero(keep)
        return rows, ids[rows, at]

    def apart(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distances of unit vectors from every centre."""
        return (self.points**2).sum(axis=1) + 1 - 2 * vectors @ self.points.T

    def nearest(self, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of `vectors` and their `most` nearest lists, out of all."""
        lists = np.argpartition(self.apart(vectors), most - 1, axis=1)[:, :most]
        return np.repeat(np.arange(len(vectors)), most), lists.ravel()

    def _search(self, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centres found from a few entry points along the links, nearest first."""
        n = len(vectors)
        row = np.arange(n)[:, None]
        lengths = (self.points**2).sum(axis=1)
        seen = np.zeros((n, len(self.points)), bool)
        open_ = np.zeros_like(seen)
        distances = np.full(seen.shape, np.inf, np.float32)
        front = np.tile(np.unique(np.linspace(0, len(self.points) - 1, 8).astype(int)), (n, 1))
        while True:
            found = np.einsum("qfd,qd->qf", self.points[front], vectors)
            new = ~seen[row, front]
            distances[row, front] = np.maximum(lengths[front] + 1 - 2 * found, 0)
            seen[row, front] = True
            open_[row, front] |= new
            best = np.argpartition(distances, beam - 1, axis=1)[:, :beam]
            waiting = np.where(open_[row, best], distances[row, best], np.inf)
            step = np.argsort(waiting, axis=1)[:, :2]
            if np.isinf(waiting[row, step]).all():
                order = np.argsort(distances[row, best], axis=1, kind="stable")
                best = best[row, order]
                return best, np.sqrt(distances[row, best])
            chosen = best[row, step]
            open_[row, chosen] = False
            front = self.links[chosen].reshape(n, -1)


def fit_centres(sample: np.ndarray, cell: int) -> Centres:
    """Halve unit vectors into equally full cells of at most `cell`; link each centre to its nearest."""
    cells = [sample]
    while max(map(len, cells)) > cell:
        halves = []
        for part in cells:
            spread = part - part.mean(axis=0)
            direction = spread[np.argmax((spread**2).sum(axis=1))]
            for _ in range(4):
                direction = spread.T @ (spread @ direction)
                direction /= max(float(np.linalg.norm(direction)), 1e-12)
            order = np.argsort(spread @ direction, kind="stable")
            halves += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
        cells = halves
    points = np.stack([c.mean(axis=0) for c in cells]).astype(np.float32)
    lengths = (points**2).sum(axis=1)
    apart = lengths[:, None] + lengths - 2 * points @ points.T
    return Centres(points, np.argsort(apart, axis=1, kind="stable")[:, 1 : LINKS + 1] if len(points) > 1 else np.zeros((1, 1), int))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long vectors as rows of doubles."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # scaled by the largest component first, so that tiny and huge vectors keep their direction
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(vector: Column) -> Column:
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def _listed(rows: DataFrame, choose: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """`rows` (group, vector) once for each list that `choose` gives them."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                row, lists = choose(_unit(_matrix(part.column(1))).astype(np.float32))
                for low in range(0, len(row), 16 * BLOCK):
                    some = slice(low, low + 16 * BLOCK)
                    found = part.take(pa.array(row[some]))
                    yield pa.RecordBatch.from_arrays([*found.columns, pa.array(lists[some], pa.int32())], names=["group", "vector", "list"])

    kind = rows.schema["vector"].dataType.simpleString()
    return rows.mapInArrow(enter, f"group long, vector {kind}, list int")


def _lists_to_read(groups: DataFrame, pilots: pa.Table, centres: Centres, k: int) -> int:
    """How many of their nearest lists `pilots` must read to find RECALL of their k nearest others in `groups`."""
    own, asked = pilots["group"].to_numpy(), _unit(_matrix(pilots["vector"]))
    turn = np.argsort(np.argsort(centres.apart(asked.astype(np.float32)), axis=1), axis=1) + 1

    def seek(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, reads = np.full((len(own), k), -np.inf), np.zeros((len(own), k), np.int64)
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                vectors = _unit(_matrix(part.column(1)))
                cosines = np.where(own[:, None] == part.column(0).to_numpy(), -np.inf, asked @ vectors.T)
                row, lists = centres.near(vectors.astype(np.float32), REPLICA_RATIO, REPLICAS)
                first = np.minimum.reduceat(turn[:, lists], np.searchsorted(row, np.arange(len(part))), axis=1)
                scores, reads = np.hstack([scores, cosines]), np.hstack([reads, first])
                top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                scores, reads = np.take_along_axis(scores, top, axis=1), np.take_along_axis(reads, top, axis=1)
        pilot, at = np.nonzero(scores > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (pilot, scores[pilot, at], reads[pilot, at])], names=["pilot", "score", "reads"])

    best = Window.partitionBy("pilot").orderBy(F.desc("score"))
    found = groups.select("group", "vector").mapInArrow(seek, "pilot long, score double, reads long")
    reads = found.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k).select("reads").toArrow()["reads"].to_numpy()
    return int(np.quantile(reads, RECALL, method="higher")) if len(reads) else 1


def _compare(k: int):
    """The k best vectors of a block for each query of a block, by cosines in double precision."""

    def best(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        names = ["query", "found"]
        kind = pa.list_(pa.struct([("group", pa.int64()), ("score", pa.float64())]))
        if not len(queries) or not len(vectors):
            return pa.table([pa.array([], pa.int64()), pa.array([], kind)], names=names)
        cosines = _unit(_matrix(queries["vector"])) @ _unit(_matrix(vectors["vector"])).T
        groups = vectors["group"].to_numpy()
        # equal cosines go to the smaller group, so the columns are ordered by group first
        order = np.argsort(groups, kind="stable")
        cosines, groups = cosines[:, order], groups[order]
        top = np.argsort(-cosines, axis=1, kind="stable")[:, :k]
        scores = np.take_along_axis(cosines, top, axis=1)
        pairs = pa.StructArray.from_arrays([pa.array(groups[top].ravel()), pa.array(scores.ravel())], names=["group", "score"])
        ends = pa.array(np.arange(len(queries) + 1, dtype=np.int32) * top.shape[1])
        return pa.table([queries["group"], pa.ListArray.from_arrays(ends, pairs)], names=names)

    return best


def nearest_vectors(rows: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k nearest other rows of each query row by cosine: query_id, rank (from 1), `key`, score.

    Null and zero vectors, vectors with null or non-finite components and
    vectors of another length than most take no part, nor do rows without a
    key. Ties go to the smaller key. With fewer candidates, all are returned.
    Rows that repeat a key count as one candidate each time they differ in
    their vector.
    """
    sound = rows.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    sound = sound.where(F.col("id").isNotNull() & _usable(F.col("vector")))
    lengths = sound.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    sound = sound.where(F.size("vector") == (lengths["length"] if lengths else 0))

    # of equal vectors only the k + 1 smallest keys can be among anyone's k nearest
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    groups = cut(
        sound.select("id", "vector").distinct().withColumn("_n", smallest).where(F.col("_n") <= k + 1)
        .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
        .select(F.col("ids")[0].alias("group"), "vector", "ids")
    )
    members = sound.where("asks").select("id", "vector").distinct().join(groups.select("group", "vector"), "vector")
    members = cut(members.select("id", "group"))
    asked = groups.join(members.select("group").distinct(), "group", "left_semi").select("group", "vector")

    count = groups.count()
    sample = groups.select("vector").orderBy(F.xxhash64("group")).limit(SAMPLE).toArrow()
    pilots = asked.orderBy(F.xxhash64("group")).limit(PILOTS).toArrow()
    if not len(pilots):
        # nothing is asked, so `members` is empty
        return members.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("group").alias(key), F.lit(0.0).alias("score"))
    cell = max(SMALLEST_CELL, -(-len(sample) * LIST // count))
    centres = fit_centres(_unit(_matrix(sample["vector"])), cell)

    lists = len(centres.points)
    vector_blocks = -(-count * min(REPLICAS, lists) // (lists * BLOCK))
    probed = _lists_to_read(groups, pilots, centres, k)
    query_blocks = -(-asked.count() * probed // (lists * BLOCK)) or 1
    block = lambda n: F.pmod(F.xxhash64("group"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    entries = _listed(groups.select("group", "vector"), lambda v: centres.near(v, REPLICA_RATIO, REPLICAS))
    entries = entries.withColumn("held", block(vector_blocks)).withColumn("asking", every(query_blocks))
    probes = _listed(asked, lambda v: centres.nearest(v, probed))
    probes = probes.withColumn("asking", block(query_blocks)).withColumn("held", every(vector_blocks))
    at = ["list", "held", "asking"]
    found = probes.groupBy(*at).cogroup(entries.groupBy(*at)).applyInArrow(
        _compare(k + 1), "query long, found array<struct<group:long,score:double>>"
    )

    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "group")
    best = (
        found.select("query", F.inline("found")).groupBy("query", "group").agg(F.max("score").alias("score"))
        .withColumn("_n", F.row_number().over(nearest)).where(F.col("_n") <= k + 1)
        .join(groups.select("group", "ids"), "group")
        .groupBy("query")
        .agg(F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct((-F.col("score")).alias("far"), i.alias("id"))))).alias("near"))
    )
    others = F.slice(F.array_sort(F.filter("near", lambda c: c["id"] != F.col("id"))), 1, k)
    return (
        members.join(best, F.col("group") == F.col("query"))
        .select(F.col("id").alias("query_id"), F.posexplode(others).alias("_at", "_found"))
        .select("query_id", (F.col("_at") + 1).alias("rank"), F.col("_found.id").alias(key), (-F.col("_found.far")).alias("score"))
    )
