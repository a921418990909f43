"""Licence notices in texts, found through a positional index of rare words.

A template is the usual wording of a notice with a mandatory key phrase in
it. All words of the templates are weighed by how few documents hold them.

Licences are named by short phrases: each is looked up by its rarest word, and
where a document has that word, the phrase's other words must stand at their
relative positions. Whole notices are found by an index of their rarer words
with their positions: each such word of a document proposes where the notice
would start, and a start counts if enough rare words agree on it and the key
phrase stands at its place. Only documents that hold the rarest word of some
key phrase are searched.

All steps are DataFrame functions over one row at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.words import PLAIN_WORD

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Template:
    """A notice: its label, its mandatory phrase and the wording around the phrase, in lower case."""

    label: str
    phrase: str
    notice: str

    @property
    def words(self) -> list[str]:
        return self.phrase.split()

    @property
    def ahead(self) -> int:
        """Number of words before the phrase."""
        notice, phrase = self.notice.split(), self.words
        return next(k for k in range(len(notice)) if notice[k : k + len(phrase)] == phrase)


#: Phrases that name a licence by themselves.
BASE_TEMPLATES = (
    Template("gpl", "gnu general public license", "this work is licensed under the gnu general public license version 3"),
    Template("apache", "apache license", "licensed under the apache license version 2 0"),
    Template("cc-by", "cc by", "licensed under cc by"),
    Template("mit", "mit license", "released under the mit license"),
)
#: More specific or further licences, and reserved rights.
MORE_TEMPLATES = (
    Template("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Template("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Template("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license"),
    Template("bsd", "bsd license", "released under the bsd license"),
    Template("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    Template("reserved", "all rights reserved", "all rights reserved"),
)


#: Texts that grant a licence, mostly without naming it. Words in them may differ, but not those of the phrase.
NOTICES = (
    Template(
        "mit",
        "permission is hereby granted free of charge",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish "
        "distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "for any purpose with or without fee is hereby granted",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that "
        "the above copyright notice and this permission notice appear in all copies",
    ),
    Template(
        "apache",
        "you may not use this file except in compliance with the license",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license "
        "you may obtain a copy of the license at",
    ),
    Template(
        "gpl",
        "it under the terms of the gnu general public license",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license "
        "as published by the free software foundation either version 3 of the license or at your option any later version",
    ),
    Template(
        "mpl",
        "subject to the terms of the mozilla public license",
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed "
        "with this file you can obtain one at",
    ),
    Template(
        "unlicense",
        "free and unencumbered software released into the public domain",
        "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use compile sell or "
        "distribute this software",
    ),
)
#: Rare words that must agree on where a notice starts.
AGREEING = 3


def _any_of(words: Sequence[str]) -> str:
    """A pattern for one of `words` standing alone, in either case of A-Z."""
    word = PLAIN_WORD[:-1]
    return f"(?i)(?<!{word})({'|'.join(sorted(words))})(?!{word})"


def _words(text: Column) -> Column:
    """The words of a text in order, A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(f"({PLAIN_WORD})"), 1)


def document_frequencies(texts: DataFrame, text: str, words: Sequence[str]) -> dict[str, int]:
    """In how many rows each of `words` occurs as a word; at most one row for each reaches the driver."""
    known = F.array(*[F.lit(w) for w in words])
    found = texts.select(F.explode(F.array_intersect(known, _words(F.col(f"`{text}`")))).alias("_word"))
    return dict.fromkeys(words, 0) | {r["_word"]: r["count"] for r in found.groupBy("_word").count().collect()}


def _places(words: Column, template: Template, rarest: str) -> Column:
    """Starts of the template's phrase in the array `words`, from 0, in order."""
    offset = template.words.index(rarest)
    phrase = F.array(*[F.lit(w) for w in template.words])
    starts = F.filter(
        F.transform(words, lambda w, i: F.when(w == rarest, i - offset)), lambda s: s.isNotNull() & (s >= 0)
    )
    return F.filter(starts, lambda s: F.slice(words, s + 1, len(template.words)) == phrase)


def _likeness(words: Column, start: Column, template: Template) -> Column:
    """Share of the notice's words that stand at their places around a phrase at `start`."""
    notice, phrase = template.notice.split(), template.words
    hits = [(F.get(words, start + (k - template.ahead)) == w).cast("int") for k, w in enumerate(notice)]
    return reduce(lambda a, b: a + b, [F.coalesce(h, F.lit(0)) for h in hits]) / float(len(notice))


def _best_likeness(words: Column, starts: Column, template: Template) -> Column:
    return F.coalesce(F.array_max(F.transform(starts, lambda s: _likeness(words, s, template))), F.lit(0.0))


def rarer_half(notice: Template, seen: dict[str, int]) -> dict[str, list[int]]:
    """The index of a notice: the half of its words that fewest documents hold, with their positions."""
    words = notice.notice.split()
    order = sorted(set(words), key=lambda w: (seen[w], w))
    return {w: [k for k, v in enumerate(words) if v == w] for w in order[: -(-len(order) // 2)]}


def _notice_places(words: Column, notice: Template, index: dict[str, list[int]]) -> Column:
    """Where the phrase stands in the array `words`, from 0, with enough rare words at their places in the notice."""
    phrase = F.array(*[F.lit(w) for w in notice.words])
    postings = F.create_map(*[c for w, at in index.items() for c in (F.lit(w), F.array(*[F.lit(notice.ahead - k) for k in at]))])
    rare = F.filter(F.transform(words, lambda w, i: F.when(w.isin(list(index)), F.struct(w.alias("w"), i.alias("i")))), lambda x: x.isNotNull())
    proposed = F.array_distinct(F.flatten(F.transform(rare, lambda x: F.transform(postings[x["w"]], lambda k: x["i"] + k))))
    agreeing = lambda s: reduce(
        lambda a, b: a + b,
        [F.coalesce((F.get(words, s + (k - notice.ahead)) == w).cast("int"), F.lit(0)) for w, at in index.items() for k in at],
    )
    inside = F.filter(proposed, lambda s: s >= 0)
    return F.filter(F.filter(inside, lambda s: F.slice(words, s + 1, len(notice.words)) == phrase), lambda s: agreeing(s) >= AGREEING)


def license_scan(
    docs: DataFrame,
    text: str = "text",
    base: Sequence[Template] = BASE_TEMPLATES,
    more: Sequence[Template] = MORE_TEMPLATES,
    notices: Sequence[Template] = NOTICES,
) -> DataFrame:
    """`docs` with a struct column `license_scan` about the whole text.

    Fields: n_words; n_base, first_word and last_word (number, smallest and
    largest start of all places of base phrases, counting words from 0);
    base_labels and labels (sorted arrays without repeats; `labels` also has
    those of further phrases and of whole notices) and score, the
    best likeness of a notice to its template, from 0 to 1. A null or empty
    text has no words, no places, empty arrays and score 0. Extra columns
    pass through; one named license_scan is replaced.
    """
    phrases, templates = [*base, *more], [*base, *more, *notices]
    known = sorted({w for t in templates for w in [*t.words, *t.notice.split()]})
    seen = document_frequencies(docs, text, known)
    rarest = {t: min(t.words, key=lambda w: (seen[w], w)) for t in templates}

    def scanned(words: Column) -> Column:
        found = F.array(*[_places(words, t, rarest[t]) for t in phrases], *[_notice_places(words, t, rarer_half(t, seen)) for t in notices])
        return F.transform(F.array(found), lambda f: summary(words, f))[0]

    def summary(words: Column, found: Column) -> Column:
        places = F.array_sort(F.flatten(F.slice(found, 1, len(base))))
        labelled = lambda some: F.array_sort(
            F.array_distinct(F.array_compact(F.array(*[F.when(F.size(found[k]) > 0, t.label) for k, t in some])))
        )
        likeness = [_best_likeness(words, found[k], t) for k, t in enumerate(templates)]
        return F.struct(
            F.size(places).cast("long").alias("n_base"),
            F.array_min(places).cast("long").alias("first_word"),
            F.array_max(places).cast("long").alias("last_word"),
            labelled(list(enumerate(base))).alias("base_labels"),
            labelled(list(enumerate(templates))).alias("labels"),
            F.greatest(*likeness).alias("score"),
        )

    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    nothing = F.struct(
        F.lit(0).cast("long").alias("n_base"),
        F.lit(None).cast("long").alias("first_word"),
        F.lit(None).cast("long").alias("last_word"),
        F.array().cast("array<string>").alias("base_labels"),
        F.array().cast("array<string>").alias("labels"),
        F.lit(0.0).alias("score"),
    )
    result = F.when(whole.rlike(_any_of(sorted(set(rarest.values())))), F.transform(F.array(_words(whole)), scanned)[0]).otherwise(nothing)
    return docs.withColumn(
        "license_scan", F.struct(F.regexp_count(whole, F.lit(PLAIN_WORD)).cast("long").alias("n_words"), result.alias("_r"))
    ).withColumn("license_scan", F.struct("license_scan.n_words", "license_scan._r.*"))
