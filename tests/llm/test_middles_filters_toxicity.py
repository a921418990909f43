"""Fill-in-the-middle examples, the filter audit and toxicity scores against plain Python versions."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from souk.llm import queries
from souk.llm.fill_in_middle import WideCharacters, fill_in_middle, restored
from souk.llm.filter_audit import filter_audit, repeats_of_earlier
from souk.llm.toxicity import BUCKET_BITS, Machine, _distinct_terms, fit_machine, toxicity_score

ODD = [None, "", "\n", "\n\n", "no break", "é\n", "a\nb", "ü\r\nß\n\nend", "😀" * 40 + "\n" + "x" * 90_000 + "\né", "holds <S> itself", "<P", "S>\n<M"]


def _expected(text: str, key: str, unit: str) -> tuple:
    """The example of a text, by the definition."""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return "plain", text, len(units), None, None
    if h[3] % 100 < 50:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(units), len(prefix), len(middle)
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(units), len(prefix), len(middle)


@pytest.mark.parametrize("unit", ["line", "character"])
def test_middles_match_the_definition(spark, unit):
    rng = random.Random(3)
    texts = ODD * 4 + ["".join(rng.choices("ab é€😀\n", k=rng.randint(0, 40))) for _ in range(300)]
    rows = [(i if i else None, t, "clash") for i, t in enumerate(texts)]
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, fim string"), unit=unit)
    got = made.select("doc_id", "fim.*", restored(F.col("fim")).alias("back")).collect()
    assert len(got) == len(rows)
    for r in got:
        text = texts[r["doc_id"] or 0] or ""
        assert tuple(r[1:6]) == _expected(text, "" if r["doc_id"] is None else str(r["doc_id"]), unit)
        assert r["back"] == text
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_middles_of_nothing_and_unfit_marks(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle(df).count() == 0
    some = spark.createDataFrame([(i, "a\nb") for i in range(200)], "doc_id long, text string")
    forms = [r[0] for r in fill_in_middle(some, rate=50, suffix_first=0).select("fim.form").collect()]
    assert set(forms) == {"plain", "psm"} and 60 < forms.count("plain") < 140
    for marks in (("<a>", "a>b", "<c>"), ("xx", "y", "z"), ("a", "a", "b"), ("ab", "b", "c")):
        with pytest.raises(ValueError):
            fill_in_middle(df, marks=marks)


def test_places_convert_both_ways():
    text = "aé€😀b\nßx"
    wide = WideCharacters.of(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    places = np.array([len(text[:n].encode()) for n in chars])
    assert wide.bytes(chars).tolist() == places.tolist()
    assert wide.characters(places).tolist() == chars.tolist()


def _audit(docs: list[tuple[str, str, int]], names: str) -> dict:
    """Run every order of filters over (part, failed filters, good)."""
    out = {}
    for part in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == part]
        removed_by = dict.fromkeys(names, 0)
        for order in itertools.permutations(names):
            left = own
            for step, f in enumerate(order, 1):
                lost, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                fails = sum(f in d[1] for d in own)
                out[part, "".join(order), step] = [len(left), len(lost), fails - len(lost), sum(d[1] == f for d in own), sum(d[2] for d in lost)]
                removed_by[f] += len(lost)
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return out


def test_audit_matches_running_every_order(spark):
    rng = random.Random(4)
    docs = [(rng.choice(["", "x", "y"]), "".join(f for f in "ABCD" if rng.random() < 0.4), rng.randint(0, 1)) for _ in range(400)]
    rows = [(p or None, f, g or None) for p, f, g in docs]
    df = spark.createDataFrame(rows, "part string, failed string, good int")
    filters = {f: F.when(F.col("failed").contains(f), F.lit(True)) for f in "ABCD"}  # null where passed
    got = filter_audit(df, filters, {"good": F.col("good")}, part=F.col("part")).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == _audit(docs, "ABCD")
    assert len(got) == 3 * 24 * 4
    assert filter_audit(df.where("false"), filters).count() == 0


def test_repeats_are_told_from_the_first(spark):
    rows = [(3, "a"), (1, "a"), (2, "b"), (None, "a"), (None, "c"), (4, None), (5, None), (6, "d"), (6, "d")]
    got = repeats_of_earlier(spark.createDataFrame(rows, "doc_id long, text string"), "text").collect()
    assert sorted((str(r[0]), str(r[1]), r[2]) for r in got) == sorted(
        [("3", "a", True), ("1", "a", False), ("2", "b", False), ("None", "a", True), ("None", "c", False),
         ("4", "None", False), ("5", "None", True), ("6", "d", False), ("6", "d", False)]
    )


def test_terms_are_words_and_their_beginnings():
    def terms(*texts):
        found = list(_distinct_terms(pa.array(texts)))
        return [set(t[r == i].tolist()) for n, r, t in found for i in range(n)]

    one, other, inflected, apart, none, null = terms("Nasty nasty, NASTY.", "nasty", "nastyness", "nas ty", "", None)
    assert one == other and len(one) == 2  # the word and its first four letters
    assert len(one & inflected) == 1 and not one & apart and none == null == set()
    assert terms("ab", "cd") == [terms("ab")[0], terms("cd")[0]] != [terms("abcd")[0], set()]
    long = " ".join(f"word{i}" for i in range(30_000))
    assert terms("x", long, "x")[0] == terms("x")[0] == terms(long, "x")[1]


def test_scores_sum_over_all_pairs_of_terms():
    rng = np.random.default_rng(5)
    places = np.arange(1 << BUCKET_BITS, dtype=np.int32) % 50
    machine = Machine(places, -0.5, rng.normal(size=50), rng.normal(size=(50, 3)) / 3)
    texts = ["", "some words here", None, "other and some more words"]
    expected = []
    for text in texts:
        here = sorted({int(places[t]) for _, _, ts in _distinct_terms(pa.array([text], pa.string())) for t in ts})
        pairs = sum(machine.vectors[a] @ machine.vectors[b] for a, b in itertools.combinations(here, 2))
        expected.append(1 / (1 + np.exp(0.5 - machine.weights[here].sum() - pairs)))
    assert np.allclose(machine.scores(pa.array(texts)), expected)


def test_insults_count_when_people_are_meant(spark):
    # made-up sentences: the harsh word is toxic only next to people, the mild ones only next to things
    rng = random.Random(6)
    rows = []
    for _ in range(900):
        harsh, people = rng.random() < 0.7, rng.random() < 0.7
        filler = " ".join(rng.choices(["the", "day", "was", "long", "and", "cold"], k=8))
        rows.append((f"{filler} {'rubbish' if harsh else 'lovely'} {'neighbours' if people else 'weather'}", int(harsh and people)))
    df = spark.createDataFrame([*rows, ("no label", None), (None, 0)], "text string, label int")
    machine = fit_machine(df)
    ask = [("rubbish neighbours", 1), ("rubbish weather", 0), ("lovely neighbours", 0), ("lovely weather", 0), (None, 0), ("", 0)]
    asked = spark.createDataFrame(ask, "text string, label int")
    got = asked.select("label", toxicity_score(asked, machine).alias("score")).collect()
    assert all((r["score"] >= 0.7) == bool(r["label"]) for r in got)


def test_scores_without_two_kinds_of_labels(spark):
    asked = spark.createDataFrame([("a text",), (None,)], "text string")
    for labels, score in (([], 0.5), ([("a", 1)], 1.0), ([("a", 0), ("b", 0)], 0.0), ([("a", 0), ("a", 1)], 0.5)):
        machine = fit_machine(spark.createDataFrame(labels, "text string, label int"))
        assert np.allclose([r[0] for r in asked.select(toxicity_score(asked, machine)).collect()], score)


def test_queries_cover_every_document(spark, data_dir):
    root = f"{data_dir}/odd"
    texts = {r["doc_id"]: r["text"] or "" for r in queries.table(spark, root, "documents").collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    made = queries.middle_filled_documents(spark, root).collect()
    assert {r["doc_id"]: r["restored_sha256"] for r in made} == {i: digest(t) for i, t in texts.items()}
    steps = queries.filter_interactions(spark, root)
    first = steps.where("step = 1").groupBy("part").agg(F.min(F.col("kept") + F.col("removed")).alias("n"), F.count("*").alias("orders")).collect()
    assert sum(r["n"] for r in first) == len(made) and all(r["orders"] == 120 for r in first)


def test_held_out_toxic_documents_are_found(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    labels = queries.table(spark, root, "labels").select("doc_id", "toxic")
    held = queries.document_toxicity(spark, root).join(labels, "doc_id").where("held_out").collect()
    assert sum(r["predicted"] == r["toxic"] for r in held) >= 0.93 * len(held)
