"""Exact copies and near copies against plain comparisons of all texts."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from souk.llm import shingle_join
from souk.llm.components import components
from souk.llm.content_sort import exact_copies
from souk.llm.shingle_join import similar_documents

SCHEMA = "doc_id long, text string, kept string, node string"


def _documents(spark, texts):
    # kept and node are extra columns that share names with the operators' own
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def apart(spark):
    """Keeps small partitions apart, so that runs of equals cross their edges."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("largest", [True, False])
def test_copies_are_grouped_across_partitions(spark, apart, largest):
    texts = ["same"] * 60 + ["Same", "same ", "", None, "é" * 30_000, "é" * 30_000] + [f"text {i % 7}" for i in range(20)]
    got = exact_copies(_documents(spark, texts), F.col("text"), keep_largest=largest, carry=True).collect()
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    want = {
        i: ((max if largest else min)(ids), len(ids), hashlib.sha256(t.encode()).hexdigest())
        for t, ids in groups.items() for i in ids
    }
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["text_sha256"]) for r in got} == want
    assert sorted(r["doc_id"] for r in got if r["kept"]) == sorted({k for k, _, _ in want.values()})
    assert all(r["doc"]["text"] == texts[r["doc_id"]] for r in got)


def test_rows_that_repeat_an_identifier_keep_one(spark):
    df = spark.createDataFrame([(5, "a"), (5, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    got = exact_copies(df, F.col("text")).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in got) == [
        (0, 0, 1, True), (0, 5, 3, False), (5, 5, 3, False), (5, 5, 3, True),
    ]


def test_empty_tables_give_empty_results(spark):
    none = _documents(spark, [])
    assert exact_copies(none, F.col("text")).count() == 0
    assert similar_documents(none).count() == 0


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups(texts):
    sets, first = [_shingles(t) for t in texts], list(range(len(texts)))
    links = [set() for _ in texts]
    for a, b in itertools.combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * len(sets[a] | sets[b]):
            if sets[a] != sets[b]:
                links[a].add(frozenset(sets[b]))
                links[b].add(frozenset(sets[a]))
            low, high = sorted((first[a], first[b]))
            first = [low if f == high else f for f in first]
    return {i: (len(sets[i]), first[i], len(links[i])) for i in range(len(texts))}


def _near_copies():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "One two", "one  TWO", "one two three", "É x", "é x"]
    for family in range(12):
        base = rng.choices(words, k=rng.choice([6, 30, 90, 300]))
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts += [" ".join(copy)] * rng.choice([1, 1, 3])
    return texts


@pytest.mark.parametrize("frequent, block", [(128, 256), (3, 4)])
def test_near_copies_match_a_comparison_of_all_pairs(spark, monkeypatch, frequent, block):
    # the small limits send most shingles and families down the paths for very large groups
    monkeypatch.setattr(shingle_join, "FREQUENT", frequent)
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    texts = _near_copies()
    got = similar_documents(_documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in got} == _groups(texts)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(1000, 1000 + i) for i in range(1, 30)] + [(7000, 7000)]
    got = components(spark.createDataFrame(chain + star + star, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == {i: 0 for i in range(41)} | {1000 + i: 1000 for i in range(30)}
