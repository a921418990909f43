"""How filters interact: what each one removes in every order they could run in.

One pass counts documents by the set of filters that they fail, so 2**k cells
stand for the corpus. A walk then visits all subsets of filters, switching one
on or off at a time (a Gray code); a cell keeps count of its failing filters
that are on, and only when that count leaves or reaches nought do its documents
leave or join the survivors. With the survivors of every subset stored, any
step of any order is the difference of two subsets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repeats_of_earlier(rows: DataFrame, content: str, key: str = "doc_id", into: str = "repeated") -> DataFrame:
    """`rows` with the boolean column `into`: another row with equal `content` has a smaller key.

    `content` is best a digest, as the rows are shuffled. The smallest key of
    every content is joined back by key, so however often a content occurs, no
    task gets all its rows. Rows that share content and key are not repeats of
    each other; a null key comes after all others. A column that is already
    named `into` is replaced.
    """
    first = rows.groupBy(F.col(f"`{content}`").alias("_content")).agg(F.min(f"`{key}`").alias("_key"))
    same = rows[f"`{key}`"].eqNullSafe(first["_key"]) & rows[f"`{content}`"].eqNullSafe(first["_content"])
    kept = [rows[f"`{c}`"] for c in rows.columns if c != into]
    return rows.join(first.withColumn("_first", F.lit(True)), same, "left").select(*kept, F.col("_first").isNull().alias(into))


def failure_cells(docs: DataFrame, filters: Mapping[str, Column], measures: Mapping[str, Column], part: Column) -> DataFrame:
    """Sums of `measures` by `part` and by the filters failed: bit i of `cell` stands for the ith filter.

    A condition that is null counts as passed, a measure that is null as nought.
    """
    cell = sum((F.when(failed, F.lit(1 << i)).otherwise(F.lit(0)) for i, failed in enumerate(filters.values())), F.lit(0))
    sums = [F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(name) for name, m in measures.items()]
    return docs.groupBy(part.alias("part"), cell.cast("int").alias("cell")).agg(*sums)


def survivors_of_subsets(cells: np.ndarray, sums: np.ndarray, k: int) -> np.ndarray:
    """Row s holds the sums over the documents that pass all filters of subset s."""
    active = np.zeros(len(cells), np.int64)
    running = sums.sum(axis=0)
    found = np.empty((1 << k, sums.shape[1]), np.int64)
    found[0] = running
    subset = 0
    for step in range(1, 1 << k):
        # the filter whose turn it is has the number of the lowest set bit
        switched = (step & -step).bit_length() - 1
        subset ^= 1 << switched
        fails = (cells >> switched) & 1 == 1
        if subset >> switched & 1:
            running = running - sums[fails & (active == 0)].sum(axis=0)
            active += fails
        else:
            active -= fails
            running = running + sums[fails & (active == 0)].sum(axis=0)
        found[subset] = running
    return found


def order_steps(found: np.ndarray, names: Sequence[str], measures: Sequence[str]) -> pd.DataFrame:
    """A row for every step of every order: kept, removed, redundant, unique_fails, `<measure>_lost` and shapley.

    `found` are the survivors of all subsets, the first column counting documents.
    """
    k, every = len(names), (1 << len(names)) - 1
    rows = found[:, 0]
    fails = [rows[0] - rows[1 << i] for i in range(k)]
    alone = [rows[every ^ (1 << i)] - rows[every] for i in range(k)]
    # removed by a filter after each subset of others, times the orders in which just they come first
    share = [
        sum(factorial(s.bit_count()) * factorial(k - 1 - s.bit_count()) * int(rows[s] - rows[s | 1 << i]) for s in range(1 << k) if not s >> i & 1)
        for i in range(k)
    ]
    out = []
    for order in permutations(range(k)):
        name, before = "".join(names[i] for i in order), 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            lost = found[before] - found[after]
            out.append((name, step, rows[after], lost[0], fails[i] - lost[0], alone[i], *lost[1:], share[i]))
            before = after
    columns = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", *[f"{m}_lost" for m in measures], "shapley"]
    return pd.DataFrame(out, columns=columns)


def filter_audit(docs: DataFrame, filters: Mapping[str, Column], measures: Mapping[str, Column] | None = None, part: Column | None = None) -> DataFrame:
    """Every step of every order of `filters`, per part: see `order_steps`.

    `filters` maps names to conditions that removed documents meet (up to seven
    filters: there are k! orders), and `measures` maps names to further numbers
    whose losses are followed. Only counts leave the first pass: each part has
    at most 2**k cells, which one task walks. Parts without documents, so also
    empty tables, give no rows; a null part counts as the empty string.
    """
    names, measures = list(filters), dict(measures or {})
    if not 1 <= len(names) <= 7:
        raise ValueError("one to seven filters can be audited")
    cells = failure_cells(docs, filters, {"documents": F.lit(1), **measures}, F.coalesce(part, F.lit("")) if part is not None else F.lit(""))
    followed = list(measures)

    def walk(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        found = survivors_of_subsets(group["cell"].to_numpy(np.int64), group[["documents", *followed]].to_numpy(np.int64), len(names))
        steps = order_steps(found, names, followed)
        steps.insert(0, "part", key[0])
        return steps

    counts = ", ".join(f"{c} long" for c in ["kept", "removed", "redundant", "unique_fails", *[f"{m}_lost" for m in followed], "shapley"])
    return cells.groupBy("part").applyInPandas(walk, f"part string, filter_order string, step int, {counts}")
