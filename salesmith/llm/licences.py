"""Finds licence notices in texts through the rarest words of known notices.

Every notice is indexed by the rarest words of its key phrase, as counted over all texts,
each with its place in the notice.  Where such a word stands in a text, its postings say where the notice would
begin; places on which two words agree are compared with the notice's key phrase, which
must stand there word for word.  All steps are expressions within a row, so texts are
never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmith.llm.contamination import count_words, lower_word, split_words
from salesmith.llm.shared import free_name

RARE_WORDS = 3
PLACE = 1 << 40


@dataclass(frozen=True)
class Notice:
    """A licence's ``label`` and wording, and the ``key`` phrase in it that must stand in a text."""

    label: str
    text: str
    key: str

    @property
    def offset(self) -> int:
        """The word of the wording at which the key phrase begins."""
        return f" {self.text} ".index(f" {self.key} ") and f" {self.text} ".split(f" {self.key} ")[0].count(" ")


#: Short names of licences; the whole phrase counts.
NAMES = [Notice(label, text, text) for text, label in [
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
]]
#: Standard wordings that appear without the licence's name, and names of further licences.
WORDINGS = [
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge to any person obtaining"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "distribute this software for any purpose with or without fee"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("lgpl", "gnu lesser general public license", "lesser general public license"),
    Notice("agpl", "gnu affero general public license", "affero general public license"),
    Notice("cc", "this work is licensed under a creative commons attribution license", "creative commons attribution"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software released into the public domain"),
]


def lower_words(text: Column) -> Column:
    return F.transform(split_words(text), lower_word)


def word_rarity(docs: DataFrame, notices: list[Notice]) -> dict[str, float]:
    """Inverse document frequency, over all texts, of each word that occurs in a notice."""
    wanted = sorted({w for n in notices for w in n.text.split()})
    held = F.array_distinct(F.filter(lower_words(F.col("text")), lambda w: w.isin(wanted)))
    words = docs.select(F.explode(held).alias("word"))
    found = {r["word"]: r["n"] for r in words.groupBy("word").agg(F.count("*").alias("n")).collect()}
    total = docs.count()
    return {w: log((total + 1) / (found.get(w, 0) + 1)) for w in wanted}


def find_licences(docs: DataFrame, notices: list[Notice] | None = None, into: str = "licences") -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_words``, ``notices`` and ``score``.

    ``notices`` lists what was found: ``notice`` (its place in the given list), ``label``,
    ``start`` (the word of the text, from 0, at which the key phrase begins) and ``share``
    (how much of the notice's wording, weighted by rarity, stands around it).  ``score``
    is the largest share, or 0.  Words are runs of letters, digits and characters beyond
    ASCII, with A-Z lower-cased.  Null, empty and wordless texts have no notices; repeated
    rows are each searched, an empty table stays empty, and a column that is already named
    like ``into`` is kept beside the new one.
    """
    notices = notices or [*NAMES, *WORDINGS]
    rarity = word_rarity(docs, notices)
    postings: dict[str, list[int]] = {}
    for i, notice in enumerate(notices):
        words = notice.key.split()
        for rare in sorted(set(words), key=lambda w: (-rarity[w], w))[:RARE_WORDS]:
            postings.setdefault(rare, []).extend(i * PLACE - notice.offset - at for at, w in enumerate(words) if w == rare)
    index = F.create_map(*[c for w, places in postings.items() for c in (F.lit(w), F.array(*[F.lit(p) for p in places]))])

    words, first = F.col("words"), (F.element_at("words", 1) == "").cast("int")
    rare = F.array_compact(F.transform(words, lambda w, at: F.when(w.isin(list(postings)), F.struct(w.alias("word"), at.alias("at")))))
    begins = F.flatten(F.transform("rare", lambda r: F.transform(F.element_at(index, r["word"]), lambda p: p + r["at"] + PLACE // 2)))
    agreed = F.zip_with("begins", F.slice("begins", F.lit(2), F.greatest(F.size("begins"), F.lit(0))), lambda a, b: F.when(a == b, a))

    texts = F.array(*[F.array(*map(F.lit, n.text.split())) for n in notices])
    weights = F.array(*[F.array(*[F.lit(rarity[w] + 1e-9) for w in n.text.split()]) for n in notices])
    keys = F.array(*[F.array(*map(F.lit, n.key.split())) for n in notices])
    labels = F.array(*[F.lit(n.label) for n in notices])
    offsets = F.array(*[F.lit(n.offset) for n in notices])

    def place(code: Column) -> Column:
        notice = F.floor(code / PLACE).cast("int")
        begin = (code % PLACE - PLACE // 2).cast("int")
        return F.struct(notice.alias("notice"), begin.alias("begin"), (begin + F.get(offsets, notice)).alias("key"))

    def stands(p: Column) -> Column:
        key = F.get(keys, p["notice"])
        return (p["key"] >= 0) & (F.slice(words, F.greatest(p["key"], F.lit(0)) + 1, F.size(key)) == key)

    def described(p: Column) -> Column:
        weight = F.get(weights, p["notice"])
        there = F.transform(
            F.get(texts, p["notice"]),
            lambda w, i: F.when((p["begin"] + i >= 0) & (F.get(words, p["begin"] + i) == w), F.get(weight, i)).otherwise(0.0),
        )
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
        return F.struct(
            p["notice"].alias("notice"),
            F.get(labels, p["notice"]).alias("label"),
            (p["key"] - first).alias("start"),
            F.least(F.lit(1.0), total(there) / total(weight)).alias("share"),
        )

    found = F.transform(F.filter(F.transform("codes", place), stands), described)
    return (
        docs.select(F.struct("*").alias("row"), lower_words(F.col("text")).alias("words"))
        .select("row", "words", rare.alias("rare"))
        .select("row", F.when(F.size("rare") > 1, words).alias("words"), count_words(words).alias("n_words"), F.array_sort(begins).alias("begins"))
        .select("row", "words", "n_words", F.array_distinct(F.array_compact(agreed)).alias("codes"))
        .select("row", "n_words", F.when(F.size("codes") > 0, found).alias("found"))
        .select("row", "n_words", F.coalesce("found", F.array().cast("array<struct<notice:int,label:string,start:int,share:double>>")).alias("notices"))
        .select("row.*", F.struct("n_words", "notices", F.coalesce(F.array_max("notices.share"), F.lit(0.0)).alias("score")).alias(free_name(docs, into)))
    )
