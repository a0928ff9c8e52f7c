"""Licence notices against a word-by-word search, on small made-up texts."""

from __future__ import annotations

import re

from salesmith.llm import licences


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def places(text: str | None, phrase: str) -> list[int]:
    said, want = words_of(text), phrase.split()
    return [i for i in range(len(said)) if said[i : i + len(want)] == want]


def test_names_are_found_wherever_their_words_stand_together(spark):
    texts = [
        None, "", " .,", "MIT License", "(mit)\nLICENSE, mit license mit", "the Mit x License", "license mit license",
        "GNU General Public License and general public; general public license", "É mit license é", "general license public",
        "Apache License, Version 2.0. " * 300, "mit licenſe", "apache mit license apache license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "x Redistribution and use in source and binary forms, with changes", "GNU Lesser General Public License",
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(3, texts[3], 1)], "doc_id long, text string, Licences int")
    marked = licences.find_licences(docs)
    rows = marked.select("doc_id", "text", marked[marked.columns[-1]].alias("found")).collect()
    assert len(rows) == len(texts) + 1
    for doc, text, found in rows:
        for i, name in enumerate(licences.NAMES):
            assert sorted(n.start for n in found.notices if n.notice == i) == places(text, name.text), (text, name)
        assert found.n_words == len(words_of(text)) and 0 <= found.score <= 1
    labels = {r.doc_id: {n.label for n in r.found.notices} for r in rows}
    assert labels[13] == {"mit"} and labels[14] == {"bsd"} and labels[15] == {"gpl", "lgpl"}
    assert licences.find_licences(docs.limit(0)).count() == 0
