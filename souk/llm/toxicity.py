"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its words and of their beginnings (so inflected forms
share a term), each hashed into one of 2**20 buckets. Besides a weight for each
term, the machine learns a short vector for each, and the product of two
vectors is the weight of the pair: an insult next to a mention of people counts
for more than both alone, or for less.

The terms of all labelled texts given are counted by label, and those that tell
the labels apart better than chance would explain are selected; Spark's
distributed trainer fits the machine on the few selected terms of every text. A
fitted machine takes five megabytes at most, whatever the size of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.lineage import stored
from souk.llm.shingles import blocks, mixed, text_bytes

BUCKET_BITS = 20
#: The most terms whose weights are learnt; also the bound on what the driver and every task hold.
SELECTED = 4096
#: Bytes of the word beginnings that are terms of their own.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Length of a term's vector, and steps of the trainer.
FACTORS, STEPS = 4, 60
#: Log odds of a label that is the only one.
CERTAIN = 40.0

_BASE = 0x9E3779B97F4A7C15
_rng = np.random.default_rng(1306)
# letters are a-z, with A-Z lowered, and all bytes of characters outside ASCII; everything else separates words
_LETTERS = np.zeros(256, np.uint64)
_LETTERS[ord("a") : ord("z") + 1] = _rng.integers(1, 1 << 63, 26, dtype=np.uint64)
_LETTERS[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1]
_LETTERS[128:] = _rng.integers(1, 1 << 63, 128, dtype=np.uint64)


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size + 1, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def text_terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of rows: their number, and row in the block and bucket of every term, repeats included."""
    data, offsets = text_bytes(column)
    for first, last in blocks(offsets):
        own = offsets[first : last + 1] - offsets[first]
        values = _LETTERS[data[offsets[first] : offsets[last]]]
        letter = np.concatenate([values != 0, [False]])
        starts, ends = letter.copy(), ~letter
        starts[1:] &= ~letter[:-1]
        ends[1:] &= letter[:-1]
        ends[0] = False
        # a word ends with its text
        edges = own[1:-1][letter[own[1:-1]] & (own[1:-1] > 0)]
        edges = edges[letter[edges - 1]]
        starts[edges] = ends[edges] = True
        start, end = np.flatnonzero(starts), np.flatnonzero(ends)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(values * _powers(_BASE, len(values))[:-1])])
        inverse = _powers(pow(_BASE, -1, 1 << 64), len(values))[start]
        row = np.searchsorted(own, start, "right") - 1
        rows, hashes = [row], [mixed((sums[end] - sums[start]) * inverse)]
        for size in BEGINNINGS:
            longer = end - start > size
            rows.append(row[longer])
            hashes.append(mixed((sums[start[longer] + size] - sums[start[longer]]) * inverse[longer] + np.uint64(size)))
        yield last - first, np.concatenate(rows), (np.concatenate(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _distinct_terms(column: pa.Array, kept: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """As `text_terms`, each term once a row, in order; with `kept`, only buckets that have a place in it, by that place."""
    for count, row, term in text_terms(column):
        if kept is not None:
            term = kept[term]
            row, term = row[term >= 0], term[term >= 0]
        pairs = np.unique((row << BUCKET_BITS) | term)
        yield count, pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


def _term_lists(docs: DataFrame, kept: np.ndarray | None = None) -> Column:
    """The distinct terms of every whole text as an array of numbers."""
    sent = docs.sparkSession.sparkContext.broadcast(kept)

    @F.arrow_udf("array<int>")
    def terms(texts: pa.Array) -> pa.Array:
        sizes, found = [np.zeros(1, np.int64)], [np.empty(0, np.int64)]
        for count, row, term in _distinct_terms(texts, sent.value):
            sizes.append(np.bincount(row, minlength=count))
            found.append(term)
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), pa.array(np.concatenate(found).astype(np.int32)))

    return terms(F.col("text"))


@dataclass(frozen=True)
class Machine:
    """The places of the selected buckets (-1 for the others) and their fitted weights and vectors."""

    places: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text."""
        parts = [np.empty(0)]
        for count, row, term in _distinct_terms(column, self.places):
            total = self.bias + np.bincount(row, self.weights[term], count)
            for factor in self.vectors.T:
                # half of (sum squared minus sum of squares) is the sum over pairs
                total += (np.bincount(row, factor[term], count) ** 2 - np.bincount(row, factor[term] ** 2, count)) / 2
            parts.append(1 / (1 + np.exp(-np.clip(total, -500, 500))))
        return np.concatenate(parts)


def fit_machine(labelled: DataFrame, text: str = "text", label: str = "label", selected: int = SELECTED, steps: int = STEPS) -> Machine:
    """Fit on all rows of `labelled` whose label is 0 or 1; others are ignored.

    Null texts count as empty. With labels of one kind only, every text scores
    that label, and without any one half; if no term tells the labels apart,
    every text scores the share of label 1. Pairs are learnt among terms that
    also tell something by themselves.
    """
    rows = labelled.where(F.col(f"`{label}`").isin(0, 1)).select(
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), F.col(f"`{label}`").cast("double").alias("label")
    )
    rows = stored(rows)
    total, positive = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    places = np.full(1 << BUCKET_BITS, -1, np.int32)
    alone = lambda bias: Machine(places, bias, np.zeros(1), np.zeros((1, 1)))
    if positive in (0, total):
        return alone(0.0 if not total else math.copysign(CERTAIN, positive - 0.5))

    share = positive / total
    counts = stored(
        rows.select("label", F.explode(_term_lists(rows)).alias("term"))
        .groupBy("term")
        .agg(F.count("label").alias("texts"), F.sum("label").alias("positive"))
    )
    # chi-squared of one degree; its largest value among n unrelated terms is about 2 ln n
    surprise = F.pow(F.col("positive") - F.col("texts") * share, F.lit(2)) / (F.col("texts") * share * (1 - share))
    telling = counts.where(surprise > 2 * math.log(counts.count() + 1)).orderBy(F.desc(surprise), "term").limit(selected)
    terms = telling.select("term").toArrow()["term"].to_numpy()
    if not len(terms):
        return alone(math.log(share / (1 - share)))
    places[terms] = np.arange(len(terms))

    known = CountVectorizerModel.from_vocabulary([str(i) for i in range(len(terms))], inputCol="terms", outputCol="features")
    seen = stored(rows.select("label", _term_lists(rows, places).cast("array<string>").alias("terms")))
    fitted = FMClassifier(factorSize=FACTORS, maxIter=steps, stepSize=0.1, regParam=0.01, seed=1).fit(known.transform(seen))
    return Machine(places, fitted.intercept, fitted.linear.toArray(), fitted.factors.toArray())


def toxicity_score(docs: DataFrame, machine: Machine, text: str = "text") -> Column:
    """A column with the score (0 to 1, higher: label 1 likelier) of every whole text.

    Null and empty texts have no terms and get the machine's bias. Only the
    text counts; equal texts have equal scores.
    """
    sent = docs.sparkSession.sparkContext.broadcast(machine)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(sent.value.scores(texts), pa.float64())

    return score(F.col(f"`{text}`"))
