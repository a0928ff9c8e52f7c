"""Periodic runs against a search of every start and period."""

from __future__ import annotations

import numpy as np

from salesmith.llm import periodic_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            part = words[start:end]
            smaller = any(all(part[i] == part[i - q] for i in range(q, len(part))) for q in range(1, period))
            if len(part) >= max(6, 4 * period) and not smaller:
                found.append((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_a_search_of_every_period(spark):
    rng = np.random.default_rng(3)
    texts: list[str | None] = [None, "", " \n\t", "one", "a " * 5, "a " * 6, "a b c " * 4, " x " * 9]
    for i in range(150):
        said = [f"w{n}" for n in rng.integers(0, 2 + i % 4, rng.integers(1, 40))]
        unit = [f"u{n}" for n in rng.integers(0, 3, rng.integers(1, 23))]
        texts.append(" ".join(said + unit * int(rng.integers(3, 7)) + unit[: rng.integers(0, len(unit))] + said))
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(9, texts[9], "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    marked = periodic_runs.mark_runs(docs)
    assert marked.columns[:3] == docs.columns and len(set(marked.columns)) == 5
    for doc, text, other, runs, collapsed in marked.collect():
        words = [w.decode() for w in (text or "").encode().split()]
        want = all_runs(words)
        assert ([tuple(r) for r in runs], other) == (want, "kept")
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.mark_runs(docs.limit(0)).count() == 0
