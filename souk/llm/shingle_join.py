"""Documents whose five-word shingles overlap by a Jaccard similarity of 0.8 or more.

Under any fixed order of all shingles, two sets that similar share one of
their first |x| - ceil(0.8 |x|) + 1 shingles. The join uses several orders:
rarer shingles come first in each, ties are broken by different hashes. Pairs
must pass the filter of every order before sets are compared.

1. One pass hashes every text into its set. Equal sets are one node from
   here on, so copies cost nothing more. The pass also counts shingles in a
   table of fixed size, which only serves to order them.
2. A second pass deals out the first shingles of each order. Shingles met in
   one document disappear at once. Those met in a few pair up their nodes,
   and a pair stays if the number of shared first shingles still allows the
   similarity. Those met in many link their nodes to the smallest one.
3. The links of each order form families, and only nodes in one family under
   every order can be similar.
4. A third pass fetches the sets of these nodes. Families are cut into blocks
   and each pair of blocks is compared by one exact matrix product, which
   returns a row per node, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.lineage import stored
from souk.llm.components import components
from souk.llm.shingles import mixed, shingle_sets

ORDERS = 2
#: Counters for the frequency of shingles, in pieces that are summed apart.
COUNTERS, PIECES = 1 << 22, 1024
#: Shingles met in more nodes than this link them to one node instead of pairing them up.
FREQUENT = 128
#: First shingles in a bucket, nodes in a block, and nodes compared in one task.
BUCKET, BLOCK, BATCH = 500_000, 256, 2048


def _node(shingles: np.ndarray) -> int:
    """The identity of a set of shingles."""
    total = np.array([shingles.sum(dtype=np.uint64), len(shingles)], np.uint64)
    return int(mixed(mixed(total[:1]) + total[1:]).view(np.int64)[0])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document with its node and set size; at the end the task's counts of shingles."""
    names = ["id", "size", "node", "piece", "counts"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
    counts, seen = np.zeros(COUNTERS, np.uint16), set()
    for batch in batches:
        sizes, nodes = [], []
        for shingles in shingle_sets(batch.column(1)):
            node = _node(shingles) if len(shingles) else None
            sizes.append(len(shingles))
            nodes.append(node)
            if node is not None and node not in seen:
                seen.add(node)
                counts[_counter(shingles)] += 1
        n = len(sizes)
        columns = [batch.column(0), pa.array(sizes, kinds[1]), pa.array(nodes, kinds[2]), pa.nulls(n, kinds[3]), pa.nulls(n, kinds[4])]
        yield pa.RecordBatch.from_arrays(columns, names=names)
    parts = np.minimum(counts, 255).astype(np.uint8).reshape(PIECES, -1)
    columns = [pa.nulls(PIECES, k) for k in kinds[:3]]
    yield pa.RecordBatch.from_arrays(
        [*columns, pa.array(range(PIECES), kinds[3]), pa.array([p.tobytes() for p in parts], kinds[4])], names=names
    )


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def _levels(counts: DataFrame) -> np.ndarray:
    """How frequent the shingles of each counter are, in powers of two of the mean."""

    def add(pieces: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(p.as_py(), np.uint8).astype(np.int64) for p in pieces["counts"])
        return pa.table({"piece": pieces["piece"][:1], "total": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    summed = counts.groupBy("piece").applyInArrow(add, "piece int, total binary").toArrow().sort_by("piece")
    total = np.concatenate([np.frombuffer(p.as_py(), np.float32) for p in summed["total"]])
    return np.ceil(np.log2(np.maximum(total / max(total.mean(), 1.0), 1.0))).astype(np.uint8)


def _prefix_size(size: np.ndarray | int):
    return size - (4 * size + 4) // 5 + 1


def _first_shingles(shingles: np.ndarray, levels: np.ndarray, order: int) -> np.ndarray:
    """The shingles that a similar set must share one of, under the given order."""
    key = (levels[_counter(shingles)].astype(np.uint64) << np.uint64(58)) | (mixed(shingles + np.uint64(order)) >> np.uint64(6))
    n = int(_prefix_size(len(shingles)))
    return shingles[np.argpartition(key, n - 1)[:n]] if n < len(shingles) else shingles


def _runs(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of equals in a sorted array."""
    starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]])) if len(tokens) else np.empty(0, int)
    return starts, np.diff(np.append(starts, len(tokens)))


def _deal(levels, buckets: int):
    """Map texts to their first shingles, packed by bucket: token, node, and a flag for frequent tokens.

    A token that is frequent in this task alone leaves it once, with a link
    from each of its nodes to the smallest: a combiner for the links below.
    """
    width = np.uint64(-(-(1 << 64) // buckets)) if buckets > 1 else None

    def packed(order: int, tokens: list[np.ndarray], nodes: list[int]) -> pa.RecordBatch:
        token = np.concatenate(tokens)
        node = np.repeat(np.array(nodes, np.int64), [len(t) for t in tokens])
        at = np.lexsort((node, token))
        token, node = token[at], node[at]
        starts, lengths = _runs(token)
        frequent = np.repeat(lengths > FREQUENT, lengths)
        first = np.zeros(len(token), bool)
        first[starts] = True
        links = np.stack([node, np.repeat(node[starts], lengths)], axis=1)[frequent & ~first]
        kept = ~frequent | first
        token, node, frequent = token[kept], node[kept], frequent[kept]
        bucket = (token // width).astype(np.int64) if width else np.zeros(len(token), np.int64)
        ends = np.searchsorted(bucket, np.arange(buckets + 1))
        # the links are no longer about tokens and go to any bucket, each pair once
        links = np.unique(links, axis=0)
        shares = np.array_split(links, buckets)
        spans = list(zip(ends[:-1], ends[1:]))
        return pa.RecordBatch.from_arrays(
            [
                pa.array([order] * buckets, pa.int32()),
                pa.array(range(buckets), pa.int32()),
                *[pa.array([c[a:b].tobytes() for a, b in spans], pa.binary()) for c in (token, node, frequent)],
                pa.array([s.tobytes() for s in shares], pa.binary()),
            ],
            names=["turn", "bucket", "tokens", "nodes", "frequent", "links"],
        )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, nodes, tokens, held = set(), [], [[] for _ in range(ORDERS)], 0
        for batch in batches:
            for shingles in shingle_sets(batch.column(0)):
                node = _node(shingles) if len(shingles) else None
                if node is None or node in seen:
                    continue
                seen.add(node)
                nodes.append(node)
                for order in range(ORDERS):
                    tokens[order].append(_first_shingles(shingles, levels.value, order))
                held += len(tokens[0][-1])
                if held > 4 * BUCKET:
                    yield from (packed(o, t, nodes) for o, t in enumerate(tokens))
                    nodes, tokens, held = [], [[] for _ in range(ORDERS)], 0
        if nodes:
            yield from (packed(o, t, nodes) for o, t in enumerate(tokens))

    return deal


def _shared(bucket: pa.Table) -> pa.Table:
    """Tokens of a bucket that several nodes share, and links for the frequent ones."""
    whole = lambda name, kind: np.frombuffer(b"".join(x.as_py() for x in bucket[name]), kind)
    token, node, frequent = whole("tokens", np.uint64), whole("nodes", np.int64), whole("frequent", bool)
    at = np.lexsort((node, token))
    token, node, frequent = token[at], node[at], frequent[at]
    new = np.ones(len(token), bool)
    new[1:] = (token[1:] != token[:-1]) | (node[1:] != node[:-1])
    if len(token):
        starts, lengths = _runs(token)
        many = (lengths > FREQUENT) | np.logical_or.reduceat(frequent, starts)
        frequent = np.repeat(many, lengths)
        shared = np.repeat(lengths > 1, lengths) & new
        head = np.repeat(node[starts], lengths)
    else:
        shared, head = new, node
    few = shared & ~frequent
    far = np.concatenate([np.stack([node, head], axis=1)[shared & frequent], whole("links", np.int64).reshape(-1, 2)])
    far = np.unique(far[far[:, 0] != far[:, 1]], axis=0)
    n = int(few.sum())
    return pa.table(
        {
            "turn": pa.array([bucket["turn"][0].as_py()] * (n + len(far)), pa.int32()),
            "token": pa.concat_arrays([pa.array(token[few].view(np.int64)), pa.nulls(len(far), pa.int64())]),
            "node": pa.array(np.concatenate([node[few], far[:, 0]])),
            "head": pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(far[:, 1])]),
        }
    )


def _families(shared: DataFrame, sizes: DataFrame) -> DataFrame:
    """`node` and `family`: nodes that may be similar under every order have equal families."""
    few = shared.where("head is null").select("turn", "token", "node").join(sizes, "node")
    other = few.select("turn", "token", F.col("node").alias("other"), F.col("size").alias("other_size"))
    near = (F.col("node") < F.col("other")) & (5 * F.least("size", "other_size") >= 4 * F.greatest("size", "other_size"))
    rest = lambda size: F.floor((4 * F.col(size) + 4) / 5) - 1
    pairs = (
        few.join(other, ["turn", "token"]).where(near)
        .groupBy("turn", "node", "other").agg(F.count(F.lit(1)).alias("common"), F.first("size").alias("size"), F.first("other_size").alias("other_size"))
        # the most that two sets can share, given what their first shingles share
        .where(9 * (F.col("common") + F.greatest(rest("size"), rest("other_size"))) >= 4 * (F.col("size") + F.col("other_size")))
    )
    links = pairs.select("turn", "node", "other").unionByName(
        shared.where("head is not null").select("turn", "node", F.col("head").alias("other"))
    )
    links = stored(links)
    key = lambda name: F.xxhash64("turn", name)
    found = components(links.select(key("node").alias("a"), key("other").alias("b")))
    ends = links.select("turn", "node").unionByName(links.select("turn", F.col("other").alias("node"))).distinct()
    placed = ends.join(found.withColumnRenamed("node", "_key"), key("node") == F.col("_key")).select("turn", "node", "component")
    every = [placed.where(F.col("turn") == o).select("node", F.col("component").alias(f"_{o}")) for o in range(ORDERS)]
    return reduce(lambda a, b: a.join(b, "node"), every).select("node", F.xxhash64(*[f"_{o}" for o in range(ORDERS)]).alias("family"))


def _wanted(nodes: DataFrame) -> np.ndarray:
    """A bit table of fixed size that holds all `nodes` and few others."""
    words = nodes.groupBy(F.shiftrightunsigned("node", 44).cast("int").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(node & 63 as int)))").alias("bits")
    ).toArrow()
    table = np.zeros(1 << 20, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table


def _fetch(wanted):
    """Map texts to the sets of the wanted nodes."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            nodes, sets = [], []
            for shingles in shingle_sets(batch.column(0)):
                node = _node(shingles) if len(shingles) else None
                if node is None or node in seen:
                    continue
                if (int(wanted.value[(node & (1 << 64) - 1) >> 44]) >> (node & 63)) & 1:
                    seen.add(node)
                    nodes.append(node)
                    sets.append(shingles.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())], names=["node", "shingles"])

    return fetch


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, by matrix products over shared shingles."""
    of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    tokens = np.concatenate(sets)
    at = np.argsort(tokens, kind="stable")
    starts, lengths = _runs(tokens[at])
    shared = np.repeat(lengths > 1, lengths)
    column = np.repeat(np.cumsum(lengths > 1) - 1, lengths)[shared]
    of = of[at][shared]
    total = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[of[a:b], column[a:b] - low] = 1
        total += held @ held.T
    return total


def _compare(group: pa.Table) -> pa.Table:
    """For each node of a block: a linked node to hang under, and how many it is linked with."""
    family, part = group["family"].to_numpy(), group["part"].to_numpy()
    order = np.argsort(family, kind="stable")
    sets, nodes, heads, links = group["shingles"], group["node"].to_numpy(), [], []
    out = []
    for a, n in zip(*_runs(family[order])):
        mine = order[a : a + n]
        own = [np.frombuffer(sets[int(i)].as_py(), np.uint64) for i in mine]
        size = np.array([len(s) for s in own])
        common = _overlaps(own)
        linked = 9 * common >= 4 * (size[:, None] + size)
        np.fill_diagonal(linked, False)
        # pairs inside one part are counted where a part meets itself
        between = part[mine][:, None] != part[mine]
        if between.any():
            linked &= between
        label = np.arange(n)
        while True:
            reached = np.minimum(label, np.where(linked, label, n).min(axis=1))
            reached = reached[reached]
            if (reached == label).all():
                break
            label = reached
        out.append(mine)
        heads.append(nodes[mine][label])
        links.append(linked.sum(axis=1))
    return pa.table({"node": nodes[np.concatenate(out)], "head": np.concatenate(heads), "links": np.concatenate(links)})


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: `key`, n_shingles, component_id and n_links.

    `component_id` is the smallest `key` reachable over documents that share
    100 * intersection >= 80 * union of their shingles, itself included, and
    `n_links` counts the different sets that the document is linked with, so
    copies count once. Null, empty and blank texts have no shingles and link
    with nothing. Rows may repeat; an empty table gives an empty result.
    """
    texts = docs.select(F.col(f"`{text}`").alias("text"))
    described = stored(
        docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text")).mapInArrow(
            _describe, "id long, size long, node long, piece int, counts binary"
        )
    )
    documents = described.where("piece is null").select("id", "size", "node")
    sizes = documents.where("node is not null").select("node", "size").distinct()
    total = documents.agg(F.sum("size")).first()[0]
    if not total:
        return documents.select(F.col("id").alias(key), F.col("size").alias("n_shingles"), F.col("id").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    send = docs.sparkSession.sparkContext.broadcast
    levels = send(_levels(described.where("piece is not null").select("piece", "counts")))
    buckets = 1 + total // (5 * BUCKET)
    dealt = texts.mapInArrow(_deal(levels, buckets), "turn int, bucket int, tokens binary, nodes binary, frequent binary, links binary")
    shared = stored(dealt.groupBy("turn", "bucket").applyInArrow(_shared, "turn int, token long, node long, head long"))
    families = stored(_families(shared, sizes))

    counts = families.groupBy("family").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = families.join(counts, "family")
    sets = texts.mapInArrow(_fetch(send(_wanted(members.select("node")))), "node long, shingles binary").dropDuplicates(["node"])
    # a family of up to BLOCK nodes is one part; in a larger one every part meets every part
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    batches = 1 + families.count() // BATCH
    met = (
        members.withColumn("parts", parts).withColumn("part", F.pmod("node", F.col("parts")).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            "node", "family", "part",
            F.when(F.col("parts") > 1, F.col("family")).otherwise(F.pmod("family", F.lit(batches))).alias("group"),
            F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"),
        )
    )
    compared = stored(
        met.join(sets, "node").groupBy("group", "low", "high").applyInArrow(_compare, "node long, head long, links long")
    )
    found = components(compared.select(F.col("node").alias("a"), F.col("head").alias("b"))).withColumnRenamed("component", "root")
    degrees = compared.groupBy("node").agg(F.sum("links").alias("links"))
    rooted = (
        documents.join(found.join(degrees, "node"), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    smallest = rooted.where("root is not null").groupBy("root").agg(F.min("id").alias("first"))
    return rooted.join(smallest, "root", "left").select(
        F.col("id").alias(key),
        F.col("size").alias("n_shingles"),
        F.coalesce("first", "id").alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
    )
