"""Finds credentials in texts: by their usual forms, and by how random their characters are.

Two character Markov models are trained on labelled strings of a bounded sample:
credentials found by form, and ordinary identifiers.  A long token that the first model
explains much better than the second is reported too.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmith.llm.shared import match_spans

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_KEY = r"[0-9a-f]{24,}"
#: Long tokens with both letters and digits.
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[+/_=A-Za-z-]*[0-9])(?=[+/_=0-9-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
ORDINARY = r"[A-Za-z0-9_-]{8,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CODES = len(ALPHABET) + 1
KINDS = ["assign", "access", "hex", "random"]


def known_forms(text: Column) -> dict[str, Column]:
    """Spans (start, end, value) of each usual form of a credential."""
    value = lambda s: F.regexp_extract(s["value"], ASSIGNMENT, 2)
    return {
        "assign": F.filter(match_spans(text, ASSIGNMENT), lambda s: F.char_length(value(s)) >= 6),
        "access": match_spans(text, ACCESS_KEY),
        "hex": match_spans(text, HEX_KEY),
    }


def train_ratios(docs: DataFrame, sample_docs: int = 20_000) -> list[float]:
    """Log-likelihood ratio (random over ordinary) of each pair of neighbouring characters.

    About ``sample_docs`` documents, chosen by a hash of their text, are read.  Counts are
    smoothed, so without samples every pair is neutral.
    """
    share = max(1, -(-docs.count() // sample_docs))
    texts = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0)
    secret = F.regexp_extract_all("text", F.lit(f"{ACCESS_KEY}|{HEX_KEY}"), F.lit(0))
    assigned = F.regexp_extract_all("text", F.lit(ASSIGNMENT), F.lit(2))
    plain = F.regexp_extract_all(F.regexp_replace("text", f"{ASSIGNMENT}|{ACCESS_KEY}|{HEX_KEY}", " "), F.lit(ORDINARY), F.lit(0))
    labelled = texts.select(
        F.explode(
            F.concat(
                F.transform(F.concat(secret, assigned), lambda t: F.struct(F.lit(True).alias("random"), t.alias("token"))),
                F.transform(plain, lambda t: F.struct(F.lit(False).alias("random"), t.alias("token"))),
            )
        ).alias("sample")
    ).select("sample.*").where("length(token) >= 2")
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.char_length("token") - 1), lambda i: F.substr("token", i, F.lit(2))))
    counts = labelled.select("random", pair.alias("pair")).groupBy("random", "pair").agg(F.count("*").alias("n")).collect()
    code = {c: i + 1 for i, c in enumerate(ALPHABET)}
    table = {True: [[0.5] * CODES for _ in range(CODES)], False: [[0.5] * CODES for _ in range(CODES)]}
    for r in counts:
        table[r["random"]][code.get(r["pair"][0], 0)][code.get(r["pair"][1], 0)] += r["n"]
    rows = zip(table[True], table[False])
    return [log(a / sum(random)) - log(b / sum(plain)) for random, plain in rows for a, b in zip(random, plain)]


def randomness(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio over the neighbouring characters of a token."""
    table = F.split(F.lit(" ".join(f"{r:.4f}" for r in ratios)), " ").cast("array<double>")
    codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1), lambda a, b: a * CODES + b)
    total = F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + F.get(table, p))
    return total / F.greatest(F.lit(1), F.size(pairs))


def find_secrets(docs: DataFrame, ratios: list[float], least: float = 1.0, into: str = "secrets") -> DataFrame:
    """``docs`` with all secrets of ``text`` as column ``into``: kind, start and end of each.

    Positions are code points, end exclusive, sorted by start and then kind as in
    ``KINDS``.  Tokens with a mean ratio of at least ``least`` are added as ``random``
    unless they touch a span of a known form.  Null texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    known = known_forms(text)

    def placed(spans: Column | str, order: int) -> Column:
        return F.transform(
            spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"))
        )

    tagged = [placed(spans, i) for i, spans in enumerate(known.values())]
    random = lambda token: randomness(token, ratios) >= least
    likely = F.exists(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), random)
    tokens = F.when(likely, F.filter(match_spans(text, TOKEN), lambda s: random(s["value"])))
    row = docs.select(F.struct("*").alias("row"), F.concat(*tagged).alias("base"), tokens.alias("tokens"))
    free = F.filter(
        "tokens", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))
    )
    added = placed(free, KINDS.index("random"))
    every = F.array_sort(F.when(F.col("tokens").isNull(), F.col("base")).otherwise(F.concat("base", added)))
    kinds = F.array(*map(F.lit, KINDS))
    named = F.transform(every, lambda s: F.struct(F.get(kinds, s["order"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return row.select("row.*", named.alias(into))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans share one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def cut(acc: Column, span: Column) -> Column:
        before = F.concat(F.substr(text, acc["at"] + 1, F.greatest(F.lit(0), span["start"] - acc["at"])), F.lit(mark))
        done = F.when(span["start"] >= acc["at"], F.concat(acc["done"], before)).otherwise(acc["done"])
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"), done.alias("done"))

    rest = lambda acc: F.concat(acc["done"], F.substr(text, acc["at"] + 1))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, rest)).otherwise(text)
