"""Finds passages of benchmark items inside documents.

An item's windows are all its runs of ``window`` words (a shorter item is one window).
Every window is looked up by the one word of it that is rarest among the documents, so
only places that hold such a word become candidates.  A candidate knows its position,
so each window has one place where it could stand in the document; there it is compared
word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmith.llm.shared import ascii_lower, broadcast_if_small

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
EMPTY_MATCHES = "array<struct<item_id:string,start:int,end:int>>"


def split_words(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII; an empty first or last one marks a border."""
    return F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS, -1)


def lower_word(word: Column) -> Column:
    """A-Z lower-cased; Spark's ``lower`` does that quickly where a word is all ASCII."""
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(ascii_lower(word))


def count_words(pieces: Column) -> Column:
    outer = (F.element_at(pieces, 1) == "").cast("int") + (F.element_at(pieces, -1) == "").cast("int")
    return F.greatest(F.lit(0), F.size(pieces) - outer)


def anchored_windows(items: DataFrame, rarity: DataFrame, window: int) -> DataFrame:
    """Where to look for each window: ``word``, its place ``at`` in the item, and window ``starts``.

    ``items`` has ``item`` (a number) and ``words``; ``rarity`` has ``word`` and ``n``.
    """
    size = F.size("words")
    placed = items.select("item", size.alias("size"), F.posexplode("words").alias("at", "word"))
    first = F.greatest(F.lit(0), F.col("at") - (window - 1))
    last = F.greatest(F.lit(0), F.least(F.col("at"), F.col("size") - window))
    return (
        placed.join(rarity, "word", "left")
        .select("item", "word", "at", F.coalesce("n", F.lit(0)).alias("n"), F.explode(F.sequence(first, last)).alias("start"))
        .groupBy("item", "start")
        .agg(F.min(F.struct("n", "word", "at")).alias("anchor"))
        .groupBy("item", "anchor.word", "anchor.at")
        .agg(F.collect_list("start").alias("starts"))
    )


def mark_contamination(docs: DataFrame, items: DataFrame, window: int = 13, into: str = "contamination") -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_words``, ``n_hit`` and ``matches``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; all other
    columns of ``docs`` are kept.  ``matches`` lists each window found: its ``item_id``
    (as text) and the document words it covers (``start``, ``end``, end exclusive).
    ``n_hit`` counts the words that any match covers.  Null and wordless texts have no
    words and no matches; repeated documents are each marked.
    """
    rows = docs.select(F.struct("*").alias("row"))
    key = [F.col("row.doc_id").alias("doc_id"), F.xxhash64("row.text").alias("text_hash")]
    wanted = F.filter(F.transform(split_words(F.col("text")), lower_word), lambda w: w != "")
    texts = items.select(F.col("item_id").cast("string"), wanted.alias("words")).where(F.size("words") > 0)
    texts = broadcast_if_small(texts.distinct().select(F.monotonically_increasing_id().alias("item"), "item_id", "words"))

    pieces = split_words(F.col("row.text"))
    vocabulary = broadcast_if_small(texts.select(F.explode("words").alias("word")).distinct())
    spoken = rows.select(F.explode(pieces).alias("piece")).select(lower_word(F.col("piece")).alias("word"))
    rarity = spoken.join(vocabulary, "word").groupBy("word").agg(F.count("*").alias("n"))
    anchors = broadcast_if_small(anchored_windows(texts, rarity, window))

    heard = rows.select(*key, F.posexplode(pieces).alias("pos", "piece"))
    places = (
        heard.select("doc_id", "text_hash", "pos", lower_word(F.col("piece")).alias("word"))
        .join(anchors, "word")
        .select("doc_id", "text_hash", "item", (F.col("pos") - F.col("at")).alias("shift"), "starts")
        .where(F.exists("starts", lambda s: F.col("shift") + s >= 0))
        .distinct()
        .join(texts, "item")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct("item_id", "words", "shift", "starts")).alias("places"))
    )

    own, first = F.col("own"), (F.element_at("own", 1) == "").cast("int")

    def found(place: Column) -> Column:
        size = F.least(F.size(place["words"]), F.lit(window))
        there = F.filter(
            place["starts"],
            lambda s: (place["shift"] + s >= 0)
            & (F.slice(own, F.greatest(F.lit(1), place["shift"] + s + 1), size) == F.slice(place["words"], s + 1, size)),
        )
        return F.transform(
            there,
            lambda s: F.struct(
                place["item_id"].alias("item_id"),
                (place["shift"] + s - first).alias("start"),
                (place["shift"] + s - first + size).alias("end"),
            ),
        )

    matches = F.when(F.col("places").isNotNull(), F.array_distinct(F.flatten(F.transform("places", found))))
    covered = F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["end"] - 1)))
    return (
        rows.select("row", *key)
        .alias("d")
        .join(
            places.alias("p"),
            F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")) & F.col("d.text_hash").eqNullSafe(F.col("p.text_hash")),
            "left",
        )
        .select("row", "places", split_words(F.col("row.text")).alias("raw"))
        .select(
            "row",
            "places",
            count_words(F.col("raw")).alias("n_words"),
            F.when(F.col("places").isNotNull(), F.transform("raw", lower_word)).alias("own"),
        )
        .select("row", "n_words", F.coalesce(matches, F.array().cast(EMPTY_MATCHES)).alias("matches"))
        .select("row.*", F.struct("n_words", F.size(F.array_distinct(covered)).alias("n_hit"), "matches").alias(into))
    )


def contaminated(found: Column) -> Column:
    """Whether matches cover at least a twentieth of a document's words."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])
