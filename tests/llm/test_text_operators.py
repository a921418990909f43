"""Quality votes, token ids and licence notices on small texts."""

from __future__ import annotations

import random
import re
import resource

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import sentencepiece

from souk.llm.license_scan import AGREEING, NOTICES, document_frequencies, license_scan, rarer_half
from souk.llm.merge_dropout import Pieces, encode_documents, read_model
from souk.llm.quality_vote import fit_voters, quality_score, term_counts

ODD = [None, "", " ", "\n\n", "a" * 5000, "  two  spaces ", "tab\tand\r\nline", "▁ mark", "é€😀", "x\x00y"]


def _prose(rng):
    return " ".join(rng.choice(["the", "river", "runs", "past", "old", "mills", "and", "quiet", "towns"]) for _ in range(60)) + "."


def test_votes_tell_prose_from_junk(spark):
    rng = random.Random(1)
    good = [(_prose(rng), 1) for _ in range(60)]
    # made-up junk: shouting and symbols
    bad = [(_prose(rng).upper().replace(" ", "!! "), 0) for _ in range(30)] + [(_prose(rng).replace(" ", "### "), 0) for _ in range(30)]
    voters = fit_voters(spark.createDataFrame([*good[:40], *bad[::2], ("?", None)], "text string, label int"))
    held = [*good[40:], *bad[1::2]]
    df = spark.createDataFrame(held, "text string, label int")
    got = df.select("label", quality_score(df, voters).alias("score")).collect()
    assert np.mean([(r["score"] >= 0.7) == r["label"] for r in got]) > 0.95
    odd = spark.createDataFrame([(t,) for t in ODD], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(quality_score(odd, voters)).collect())


def test_without_labels_every_text_scores_one_half(spark):
    voters = fit_voters(spark.createDataFrame([], "text string, label int"))
    df = spark.createDataFrame([("a text",), (None,)], "text string")
    assert [r[0] for r in df.select(quality_score(df, voters)).collect()] == [0.5, 0.5]


def test_short_texts_are_described_in_few_rows_at_a_time():
    sizes = [len(b) for b in term_counts(pa.array(["short"] * 1000 + [None, ""]))]
    assert sum(sizes) == 1002 and max(sizes) <= 256


@pytest.fixture(scope="module")
def model():
    return read_model()


def test_without_dropout_the_ids_are_the_models_own(model):
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [t for t in ODD if t and "▁" not in t] + ["Licensed under the MIT License.", "über  den\nFluss"]
    assert Pieces(model, 0.0, 1).encode(texts, [0] * len(texts)).to_pylist() == [own.encode(t) for t in texts]


def test_many_words_merge_as_the_agenda_says(model):
    rng = random.Random(2)
    words = list({" " + "".join(rng.choices("aeinrstlé€", k=rng.randint(1, 40))) for _ in range(300)})
    pieces = Pieces(model, 0.3, 9)
    flat, lengths = pieces.merge_words(words, 1)
    assert flat.tolist() == [p for w in words for p in pieces.merge_word(w, 1)]
    assert lengths.tolist() == [len(pieces.merge_word(w, 1)) for w in words]


def test_ids_vary_with_the_seed_and_decode_to_the_text(spark, model):
    texts = [*ODD, "the quick brown foxes are jumping over sleeping dogs " * 5]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, restored string")
    runs = [{r["doc_id"]: r for r in encode_documents(df, model, dropout=0.3, seed=s).collect()} for s in (1, 1, 2)]
    assert all(r["restored"] for run in runs for r in run.values())
    assert runs[0] == runs[1]
    last = len(texts) - 1
    assert runs[0][last]["token_ids"] != runs[2][last]["token_ids"]
    assert runs[0][0]["token_ids"] is None and runs[0][1]["token_ids"] == []


def test_every_occurrence_of_a_word_is_cut_on_its_own(spark, model):
    text = " international" * 400
    df = spark.createDataFrame([(1, 0, text), (1, 1, text), (2, 0, text)], "doc_id long, copy int, text string")
    rows = [r["token_ids"] for r in encode_documents(df, model, key=["doc_id", "copy"]).collect()]
    assert len({tuple(r) for r in rows}) == 3
    pieces = Pieces(model, 0.1, 1)
    flat, lengths = pieces.merge_words([" international"] * 400, np.arange(400))
    assert len({tuple(w) for w in np.split(flat, np.cumsum(lengths)[:-1])}) > 10


def test_long_texts_are_encoded_in_bounded_memory(spark, model):
    def growth(batches):
        peak = lambda: resource.getrusage(resource.RUSAGE_SELF).ru_maxrss / 1024
        pieces, rng = Pieces(model, 0.1, 1), random.Random(5)
        words = ["".join(rng.choices("aeinrstl", k=rng.randint(2, 12))) for _ in range(20_000)]
        texts = pa.array([" ".join(rng.choices(words, k=12_000)) for _ in range(300)])  # about 100 KB each
        before = peak()
        coded = pieces.encode_column(texts, pa.array(range(300)))
        yield pa.RecordBatch.from_pydict({"mb": [peak() - before], "same": [pc.all(coded.field("restored")).as_py()]})

    row = spark.range(1).mapInArrow(growth, "mb double, same boolean").first()
    assert row["same"] and row["mb"] < 200, row


def test_licence_phrases_are_found_by_place(spark):
    texts = [
        (1, "Released under the MIT License. MIT-license!"),
        (2, "licensed under CC BY-NC 4.0"),
        (3, "the mit has a license; Smith License"),
        (4, "GNU General\nPublic License, and the Apache License"),
        (5, None),
        (6, ""),
        (7, "\u212aelvin mit licen\u017fe"),
        (8, "All rights reserved."),
    ]
    df = spark.createDataFrame([(*t, 0) for t in texts], "doc_id long, text string, license_scan int")
    got = {r["doc_id"]: r["license_scan"] for r in license_scan(df).collect()}
    seen = {i: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for i, r in got.items()}
    assert seen == {
        1: (7, 2, 3, 5, ["mit"], ["mit"]),
        2: (7, 1, 2, 2, ["cc-by"], ["cc-by", "cc-by-nc"]),
        3: (7, 0, None, None, [], []),
        4: (8, 2, 0, 6, ["apache", "gpl"], ["apache", "gpl"]),
        5: (0, 0, None, None, [], []),
        6: (0, 0, None, None, [], []),
        7: (3, 0, None, None, [], []),
        8: (3, 0, None, None, [], ["reserved"]),
    }
    assert got[1]["score"] == 1.0 and got[3]["score"] == 0.0 and 0 < got[4]["score"] < 1
    assert license_scan(df.where("doc_id < 0")).count() == 0


def test_notices_are_found_by_their_rare_words_as_a_search_at_every_place_finds_them(spark):
    mit, bsd = NOTICES[0].notice, NOTICES[1].notice
    rng = random.Random(3)
    # made up for the test: whole and broken notices among other words
    texts = [
        (1, "Permission is hereby granted, free of charge, to any person obtaining a copy of this Software"),
        (2, f"x {bsd.upper()}\n/* {mit} */ {mit}"),
        (3, "permission was hereby granted free of charge to any person obtaining a copy"),
        (4, "hereby charge " * 500 + "free of charge"),
        (5, "of charge: redistribution and use in source and binary forms"),
        (6, None),
    ]
    for i in range(7, 60):
        words = rng.choice(NOTICES).notice.split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(["the", "x", "software"])
        start = rng.randrange(len(words))
        texts.append((i, " ".join(["so", *words[start:], *words[:start]])))
    df = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r["doc_id"]: r["license_scan"]["labels"] for r in license_scan(df, base=[], more=[]).collect()}

    seen = document_frequencies(df, "text", sorted({w for t in NOTICES for w in t.notice.split()}))
    assert seen["redistribution"] == sum("redistribution" in (t or "").lower() for _, t in texts)
    for i, text in texts:
        words, labels = re.findall("[a-z0-9]+", (text or "").lower()), set()
        for notice in NOTICES:
            rare, whole = rarer_half(notice, seen), notice.notice.split()
            for at in range(len(words)):
                pairs = [(w, at - notice.ahead + k) for k, w in enumerate(whole) if w in rare]
                agree = sum(0 <= k < len(words) and words[k] == w for w, k in pairs)
                if words[at : at + len(notice.words)] == notice.words and agree >= AGREEING:
                    labels.add(notice.label)
        assert got[i] == sorted(labels), text
    assert [got[i] for i in range(1, 7)] == [["mit"], ["bsd", "mit"], [], [], ["bsd"], []]
