"""Document quality by the votes of labelled neighbours in a latent semantic space.

A text is described by its adjacent character pairs (letters by themselves in
lower case, capitals, digits, punctuation and other scripts by class) and by
how its words repeat. Term weights and the latent directions (the leading
singular vectors) are fitted on a bounded sample of labelled documents; the
sample's vectors are broadcast, and every document is compared with all of
them in blocks of matrix products. The nearest neighbours vote for their
label, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.shingles import blocks, text_bytes, word_hashes

#: Labelled documents that the model is fitted on; their vectors are what is broadcast.
SAMPLE = 4096
DIRECTIONS = 64
NEIGHBOURS = 15
#: Similarities are raised to this power, so close neighbours outvote distant ones.
SHARPNESS = 8
#: Texts described together: each takes a row of all terms.
ROWS = 256

# classes of bytes: a-z one each, then capitals, digits, white space, line ends, other scripts, and punctuation one each
_CLASSES = np.full(256, 30, np.int32)
_CLASSES[ord("a") : ord("z") + 1] = range(26)
_CLASSES[ord("A") : ord("Z") + 1] = 26
_CLASSES[ord("0") : ord("9") + 1] = 27
_CLASSES[:33] = 28
_CLASSES[ord("\n")] = 29
_PUNCTUATION = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASSES[_PUNCTUATION] = range(31, 31 + len(_PUNCTUATION))
_N = 31 + len(_PUNCTUATION)
#: Besides the pairs: share of words that also stood one to four words before, and text length.
_REPEATS = (1, 2, 3, 4)
TERMS = _N * _N + len(_REPEATS) + 1


def term_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of rows of damped term frequencies, one row per text, in order."""
    data, offsets = text_bytes(column)
    for first, last in blocks(offsets, ROWS):
        own = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        n = last - first
        kinds = _CLASSES[part]
        row = np.repeat(np.arange(n, dtype=np.int64), np.diff(own))
        pairs = row[1:] * (_N * _N) + kinds[:-1] * _N + kinds[1:]
        counts = np.bincount(pairs[row[1:] == row[:-1]], minlength=n * _N * _N).reshape(n, _N * _N)
        out = np.zeros((n, TERMS), np.float32)
        size = np.maximum(np.diff(own), 1)[:, None]
        out[:, : _N * _N] = np.sqrt(counts / size)
        words, starts = word_hashes(part, own)
        of = np.repeat(np.arange(n), np.diff(starts))
        for k, back in enumerate(_REPEATS):
            again = (words[back:] == words[:-back]) & (of[back:] == of[:-back])
            share = np.bincount(of[back:][again], minlength=n) / np.maximum(np.diff(starts), 1)
            out[:, _N * _N + k] = np.sqrt(share)
        out[:, -1] = 0.1 / np.sqrt(1 + np.diff(starts))
        yield out


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class Voters:
    """The fitted space and the labelled vectors in it."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, terms: np.ndarray) -> np.ndarray:
        return _unit((terms * self.weights) @ self.directions)

    def scores(self, column: pa.Array) -> np.ndarray:
        """The weighted share of neighbours labelled 1 for each text; 0.5 without labelled documents."""
        if not len(self.labels):
            return np.full(len(column), 0.5)
        k = min(NEIGHBOURS, len(self.labels))
        parts = [np.empty(0)]
        for terms in term_counts(column):
            near = self.embed(terms) @ self.vectors.T
            top = np.argpartition(near, -k, axis=1)[:, -k:]
            votes = np.maximum(np.take_along_axis(near, top, axis=1), 1e-6).astype(np.float64) ** SHARPNESS
            parts.append((votes * self.labels[top]).sum(axis=1) / votes.sum(axis=1))
        return np.concatenate(parts)


def fit_voters(labelled: DataFrame, text: str = "text", label: str = "label", sample: int = SAMPLE) -> Voters:
    """Fit on at most `sample` rows of `labelled`, those with the smallest hashes of their texts.

    Rows without a label (0 or 1) are ignored. Texts are turned into terms on
    the executors; those that occur (about 2 KB a row) reach the driver.
    """
    rows = (
        labelled.where(F.col(f"`{label}`").isin(0, 1))
        .select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"), F.col(f"`{label}`").cast("int").alias("_label"))
        .orderBy(F.xxhash64(F.lit(5), "_text"), "_label")
        .limit(sample)
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [t for block in term_counts(batch.column(0)) for t in block]
            places = [np.flatnonzero(t).astype(np.int16) for t in terms]
            counts = [t[p] for t, p in zip(terms, places)]
            columns = [pa.array(places, pa.list_(pa.int16())), pa.array(counts, pa.list_(pa.float32())), batch.column(1)]
            yield pa.RecordBatch.from_arrays(columns, names=["places", "counts", "label"])

    found = rows.mapInArrow(describe, "places array<short>, counts array<float>, label int").toArrow().combine_chunks()
    if not len(found):
        none = np.empty((0, DIRECTIONS), np.float32)
        return Voters(np.empty(0, np.float32), none, none, np.empty(0))
    labels = found["label"].to_numpy()
    terms = np.zeros((len(found), TERMS), np.float32)
    row = np.repeat(np.arange(len(found)), pc.list_value_length(found["places"]).to_numpy())
    terms[row, pc.list_flatten(found["places"]).to_numpy()] = pc.list_flatten(found["counts"]).to_numpy()
    del found, row
    weights = np.log1p(len(terms) / (1 + np.count_nonzero(terms, axis=0))).astype(np.float32)
    weights[-len(_REPEATS) - 1 :] = 2.0
    terms *= weights
    # leading right singular vectors by repeated multiplication of a random start
    directions = np.random.default_rng(0).standard_normal((TERMS, DIRECTIONS)).astype(np.float32)
    for _ in range(8):
        directions, _ = np.linalg.qr(terms.T @ (terms @ directions))
    return Voters(weights, directions, _unit(terms @ directions), labels)


def quality_score(docs: DataFrame, voters: Voters, text: str = "text") -> Column:
    """A column with the score (0 to 1, higher: label 1 likelier) of every whole text.

    Null and empty texts are scored like any other, by their neighbours among
    the shortest labelled texts. Only the text counts.
    """
    sent = docs.sparkSession.sparkContext.broadcast(voters)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(sent.value.scores(texts), pa.float64())

    return score(F.col(f"`{text}`"))
