"""Shards, mixtures and vector search against their definitions."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from souk.functions.lineage import stored
from souk.llm import posting_search
from souk.llm.curriculum_mix import curriculum_mix, cycled_plan, training_order
from souk.llm.hilbert_shards import hilbert_index, hilbert_shards
from souk.llm.posting_search import nearest_vectors


@pytest.mark.parametrize("n, bits", [(2, 3), (3, 2)])
def test_the_curve_visits_every_cell_in_single_steps(spark, n, bits):
    cells = list(itertools.product(range(1 << bits), repeat=n))
    df = spark.createDataFrame(cells, [f"c{k}" for k in range(n)])
    got = df.select("*", hilbert_index([F.col(f"c{k}") for k in range(n)], bits).alias("at")).orderBy("at").collect()
    assert [r["at"] for r in got] == list(range(len(cells)))
    assert all(sum(abs(a[k] - b[k]) for k in range(n)) == 1 for a, b in zip(got, got[1:]))


def test_shards_are_even_and_narrow(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"s{i % 11}" if i % 7 else None, (i * 37) % 1000, "x") for i in range(997)] + [(5, "hot", 1, "x")] * 3
    df = spark.createDataFrame(rows, "id long, source string, size long, shard string").drop("shard")
    got = hilbert_shards(df, ["source", "size"], 10, ties=["id"]).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert sorted(len(s) for s in slots.values()) == [100] * 10
    assert all(sorted(s) == list(range(100)) for s in slots.values())
    spans = [np.ptp([r["size"] for r in got if r["shard"] == s]) for s in slots]
    assert np.mean(spans) < 800  # a shard of arbitrary rows spans nearly 1000
    assert hilbert_shards(df.where("id < 0"), ["source"], 4, ties=["id"]).count() == 0


def test_a_mixture_meets_its_targets(spark):
    rows = [(i, s, 10 + i % 7) for s, n in (("a", 900), ("b", 300), (None, 40)) for i in range(n)]
    df = spark.createDataFrame([(k, s, w) for k, (_, s, w) in enumerate(rows)], "doc_id long, source string, size long")
    plan = cycled_plan(df, [(5.0, -0.5), (2.0, 0.0), (1.0, 0.5)])
    mixed = curriculum_mix(df, plan, F.col("size"))
    got = mixed.select("doc.source", "size", "source_size", "target", "taken", "positions").collect()
    taken, target, size = Counter(), {}, Counter()
    for r in got:
        taken[r["source"]] += r["taken"]
        size[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
        assert r["taken"] == len(r["positions"]) * r["size"] <= 2 * r["size"]
        assert all(0 <= p <= 1 for p in r["positions"])
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(target[s] <= 2 * size[s] + 1e-6 and abs(taken[s] - target[s]) < 20 for s in size)
    early = {s: np.mean([p for r in got if r["source"] == s for p in r["positions"]]) for s in size}
    assert early["a"] < early["b"] < early[None]  # falling, level and rising weights
    assert training_order(mixed).count() == sum(len(r["positions"]) for r in got)
    assert training_order(mixed).columns == df.columns


def test_tokens_keep_the_training_order(spark):
    # later files are larger, and larger files are read first
    rows = [(i, "a", "word " * (1 + i)) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    docs = stored(df.repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id"))
    got = corpus_pipeline.encode_tokens(spark, docs, "").select("doc_id", "position").collect()
    assert len(got) == 300 and all(r["position"] == r["doc_id"] for r in got)


def test_unmeasured_and_missing_rows_mix_to_nothing(spark):
    df = spark.createDataFrame([(1, "a", None), (None, None, None)], "doc_id long, source string, size long")
    plan = cycled_plan(df, [(1.0, 0.0)])
    assert [r["taken"] for r in curriculum_mix(df, plan, F.col("size")).collect()] == [0, 0]
    assert curriculum_mix(df.where("doc_id > 5"), plan, F.col("size")).count() == 0


def test_nearest_vectors_match_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(posting_search, "LIST", 60)
    monkeypatch.setattr(posting_search, "BLOCK", 32)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 8)) + rng.normal(size=(10, 8)).repeat(40, axis=0) * 2
    vectors[100:140] = vectors[7]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1010, [0.0] * 8), (1020, [None] + [1.0] * 7), (1030, [float("nan")] * 8), (1040, [1.0] * 3), (None, [1.0] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest_vectors(df, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 400, 10):
        cosine = unit @ unit[q]
        want = sorted((i for i in range(400) if i != q), key=lambda i: (-round(cosine[i], 12), i))[:5]
        assert len(got[q]) == 5 and all(abs(s - cosine[i]) < 1e-12 for i, s in got[q])
        hits += len({i for i, _ in got[q]} & set(want))
    assert set(got) == set(range(0, 400, 10)) and hits >= 0.9 * 200
    assert [i for i, _ in got[100]] == [7, 101, 102, 103, 104]


def test_more_lists_do_not_lose_neighbours(spark, monkeypatch):
    monkeypatch.setattr(posting_search, "LIST", 16)
    vectors = np.random.default_rng(5).normal(size=(6000, 32))  # no structure: neighbours lie in many of the 512 lists
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["vec_id"]) for r in nearest_vectors(df, F.col("vec_id") % 60 == 0).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = {(q, int(i)) for q in range(0, 6000, 60) for i in np.argsort(-(unit @ unit[q]))[1:6]}
    assert len(got & want) >= 0.98 * len(want)


def test_searches_with_few_vectors_return_all_others(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<float>")
    got = nearest_vectors(df, F.col("vec_id") == 0).collect()
    assert [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got] == [(0, 1, 1, 0.0)]
    assert nearest_vectors(df.where("vec_id > 5"), F.lit(True)).count() == 0


def test_a_search_that_asks_nothing_finds_nothing(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5]), (50, None), (100, [0.0, 0.0])], "vec_id long, embedding array<double>")
    assert nearest_vectors(df, F.col("vec_id") % 50 == 0).count() == 0
    assert nearest_vectors(df.where("false"), F.lit(True)).count() == 0
