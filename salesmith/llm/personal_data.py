"""Finds personal data in texts: by its usual forms, and by the words that introduce it.

Addresses and numbers of known form are the seeds.  The words before a seed are a
lexical pattern.  Patterns and the identifiers that follow them form a graph, in which
scores spread back and forth: a pattern is as good as the identifiers it introduces, an
identifier as good as its best pattern.  Identifiers of unknown form are reported where a
pattern of high confidence introduces them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmith.llm.shared import saved

KINDS = ["email", "ip", "card", "phone", "context"]
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SIGNS = re.compile(r"[0-9@]+")
LONGEST_TOKEN = 60


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (its place in ``KINDS``) and end of each address and number of known form."""
    found, free = [], 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, 0, m.end()))
            free = m.end()
    found += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def introduced(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, str, str, bool]]:
    """Start, end, pattern (the two words before), instance and whether its form is known."""

    def pattern(start: int) -> str:
        return " ".join(re.findall(r"[^\W\d_]+", text[max(0, start - 50) : start].lower())[-2:])

    found = [(a, b, pattern(a), text[a:b], True) for a, _, b in known]
    done, upcoming = 0, iter([*known, (len(text) + 1, 0, len(text) + 1)])
    now = next(upcoming)
    for m in SIGNS.finditer(text):
        while now[2] <= m.start():
            now = next(upcoming)
        if m.start() < done or m.end() > now[0]:
            continue
        start, end = m.span()
        while start > max(done, m.start() - LONGEST_TOKEN) and not text[start - 1].isspace():
            start -= 1
        while end < min(len(text), m.end() + LONGEST_TOKEN) and not text[end].isspace():
            end += 1
        done = end
        token = text[start:end].strip(".,;:!?()[]\"'")
        start += text[start:end].find(token)
        if 6 <= len(token) <= LONGEST_TOKEN and sum(c.isdigit() for c in token) >= 4 and start + len(token) <= now[0]:
            found.append((start, start + len(token), pattern(start), token, False))
    return [x for x in found if x[2]]


def confident_patterns(seen: DataFrame, rounds: int, least_seeds: int, least_score: float) -> DataFrame:
    """Patterns that nearly always introduce personal data.

    ``seen`` has ``pattern``, ``instance`` and ``known``.  Scores start from the instances
    of known form and spread over the graph for ``rounds`` rounds.
    """
    graph = saved(seen.groupBy("pattern", "instance").agg(F.max("known").alias("known")))
    scored = graph.withColumn("score", F.col("known").cast("double"))
    patterns = None
    for _ in range(rounds):
        patterns = scored.groupBy("pattern").agg(F.avg("score").alias("trust"), F.count_if("known").alias("seeds"))
        patterns = saved(patterns)
        best = graph.join(patterns, "pattern").groupBy("instance").agg(F.max("trust").alias("best"))
        score = F.when(F.col("known"), 1.0).otherwise(F.col("best"))
        scored = saved(graph.join(best, "instance").withColumn("score", score))
    return patterns.where((F.col("seeds") >= least_seeds) & (F.col("trust") >= least_score)).select("pattern")


def find_personal_data(docs: DataFrame, rounds: int = 3, least_seeds: int = 20, least_score: float = 0.9) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of the personal data in each row's ``text``.

    Positions are code points, end exclusive, sorted by start and then kind as in
    ``KINDS``.  Kind ``context`` marks identifiers known only by the words before them.
    Null texts have no spans; repeated rows are each returned.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int32()), ("order", pa.int32()), ("end", pa.int32())]))
    fields = [("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.string()), ("instance", pa.string()), ("known", pa.bool_())]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [known_forms(t.as_py() or "") for t in batch.column("text")]
            near = [introduced(t.as_py() or "", k) for t, k in zip(batch.column("text"), known)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([[dict(zip(("start", "order", "end"), s)) for s in k] for k in known], span),
                    pa.array([[dict(zip([f for f, _ in fields], s)) for s in n] for n in near], pa.list_(pa.struct(fields))),
                ],
                names=["doc_id", "base", "near"],
            )

    found = docs.select("doc_id", "text").mapInArrow(
        scan,
        f"doc_id {kind}, base array<struct<start:int,order:int,end:int>>,"
        " near array<struct<start:int,end:int,pattern:string,instance:string,known:boolean>>",
    )
    found = saved(found.withColumn("row", F.monotonically_increasing_id()))
    seen = found.select("row", F.explode("near").alias("near")).select("row", "near.*")
    good = confident_patterns(seen.select("pattern", "instance", "known"), rounds, least_seeds, least_score)
    place = F.struct("start", F.lit(KINDS.index("context")).alias("order"), "end")
    added = seen.where("not known").join(good, "pattern").groupBy("row").agg(F.collect_list(place).alias("added"))
    every = F.array_sort(F.when(F.col("added").isNull(), F.col("base")).otherwise(F.concat("base", "added")))
    kinds = F.array(*map(F.lit, KINDS))
    named = F.transform(every, lambda s: F.struct(F.get(kinds, s["order"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.join(added, "row", "left").select("doc_id", named.alias("spans"))
