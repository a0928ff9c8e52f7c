"""Predicts the language of texts from words, backing off to character n-grams.

Training counts words per language on a bounded sample of labelled documents.  A known
word scores by its log frequency in each language; an unseen word by those of its
longest known character n-grams, trying ever shorter ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmith.llm.shared import saved

WORD = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
LONGEST_GRAM = 5


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word with its borders marked; 1-grams leave the borders out."""
    if n == 1:
        return list(word)
    marked = f" {word} "
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


def count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words (size 0) and n-grams (size n) per language, counted within each batch."""
    for batch in batches:
        words: dict[str, Counter] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            words.setdefault(lang, Counter()).update(WORD.findall(text.lower()))
        for lang, counts in words.items():
            units = Counter({(0, w): n for w, n in counts.items()})
            for word, n in counts.items():
                for size in range(1, LONGEST_GRAM + 1):
                    for g in grams(word, size):
                        units[size, g] += n
            sizes, names = zip(*units) if units else ((), ())
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": pa.array([lang] * len(units), pa.string()),
                    "size": pa.array(sizes, pa.int32()),
                    "unit": pa.array(names, pa.string()),
                    "n": pa.array(list(units.values()), pa.int64()),
                }
            )


class Model:
    """Log frequencies per language: a matrix row for every known word and n-gram."""

    def __init__(self, languages: list[str], units: list[dict[str, int]], table: np.ndarray):
        self.languages, self.units, self.table = languages, units, table


class Scorer(dict):
    """Maps words to rows of ``scores``; unseen words get theirs on first use."""

    def __init__(self, model: Model, most_words: int = 100_000):
        super().__init__(model.units[0])
        self.model, self.most_words, self.known = model, most_words, len(model.table)
        self.scores = np.vstack([model.table, np.zeros((most_words, len(model.languages)))])
        self.used = self.known

    def __missing__(self, word: str) -> int:
        row = np.zeros(len(self.model.languages))
        for size in range(LONGEST_GRAM, 0, -1):
            found = [i for g in grams(word, size) if (i := self.model.units[size].get(g)) is not None]
            if found:
                row = self.model.table[found].mean(axis=0)
                break
        self.scores[self.used] = row
        self[word] = self.used
        self.used += 1
        return self[word]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its posterior probability; ``und`` and 0 without any letter."""
        words = [w for w in WORD.findall((text or "").lower()) if w.isalpha() or any(map(str.isalpha, w))]
        if not words or not self.model.languages:
            return UNDETERMINED, 0.0
        total = np.zeros(len(self.model.languages))
        for i in range(0, len(words), 100_000):
            part = words[i : i + 100_000]
            if self.used + len(part) > len(self.scores):
                super().clear()
                self.update(self.model.units[0])
                self.used = self.known
            total += self.scores[[self[w] for w in part]].sum(axis=0)
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.model.languages[best], float(odds[best] / odds.sum())


def train(labelled: DataFrame, sample_docs: int = 20_000, most_units: int = 50_000) -> Model:
    """Fits the model on the rows of ``labelled`` that have both ``text`` and ``lang``.

    At most about ``sample_docs`` documents are used, chosen by a hash of their text, and
    of each language and unit size the ``most_units`` most frequent units are kept, so
    the model has a fixed largest size.  Without labelled rows the model knows nothing.
    """
    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    share = max(1, -(-known.count() // sample_docs))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0)
    counts = (
        sample.mapInArrow(count_units, "lang string, size int, unit string, n long")
        .groupBy("lang", "size", "unit")
        .agg(F.sum("n").alias("n"))
    )
    counts = saved(counts)
    totals = {(r["lang"], r["size"]): r["n"] for r in counts.groupBy("lang", "size").agg(F.sum("n").alias("n")).collect()}
    languages = sorted({lang for lang, _ in totals})
    rank = F.row_number().over(Window.partitionBy("lang", "size").orderBy(F.desc("n"), "unit"))
    kept = counts.withColumn("rank", rank).where(F.col("rank") <= most_units).drop("rank").toArrow()
    units: list[dict[str, int]] = []
    tables = [np.empty((0, len(languages)))]
    for size in range(LONGEST_GRAM + 1):
        rows = kept.filter(pc.equal(kept["size"], size))
        names = rows["unit"].combine_chunks().dictionary_encode()
        spoken = pc.index_in(rows["lang"], pa.array(languages, pa.string())).to_numpy()
        table = np.zeros((len(names.dictionary), len(languages)))
        table[names.indices.to_numpy(), spoken] = rows["n"].to_numpy()
        whole = np.array([totals.get((lang, size), 0) for lang in languages])
        units.append({unit: i for i, unit in enumerate(names.dictionary.to_pylist(), sum(map(len, units)))})
        tables.append(np.log((table + 0.5) / (whole + 0.5 * len(table) + 1)))
    return Model(languages, units, np.concatenate(tables))


def identify(docs: DataFrame, model: Model, into: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``docs`` with the predicted language of ``text`` and its probability.

    Only the text is looked at, whole.  Null texts and texts without a letter get ``und``
    and 0, as does every text if the model knows no language.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(shipped.value)
        for texts in batches:
            langs, scores = zip(*(scorer.predict(t.as_py()) for t in texts)) if len(texts) else ((), ())
            columns = [pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
            yield pa.StructArray.from_arrays(columns, names=["lang", "score"])

    guess = F.arrow_udf(predict, "lang string, score double")("text")
    row, answer = F.struct("*").alias("row"), guess.alias("answer")
    return docs.select(row, answer).select(
        "row.*", F.col("answer.lang").alias(into[0]), F.col("answer.score").alias(into[1])
    )
