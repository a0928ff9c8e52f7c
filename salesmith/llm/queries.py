"""Whole-table runs of this package's operators, with results reduced to comparable digests.

Each function takes a session and the folder holding the Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmith.llm import (
    chat,
    contamination,
    language,
    licences,
    main_text,
    near_duplicates,
    neighbours,
    packing,
    periodic_runs,
    personal_data,
    repeated_text,
    secret_scan,
    token_alignment,
)
from salesmith.llm.shared import read_table


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as sequences of at most 1024 tokens: one row per piece with its place."""
    pieces = packing.tokenized_pieces(read_table(spark, root, "documents"), tokenizer_file(), keep_ids=False)
    return packing.pack_pieces(pieces).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    marked = contamination.mark_contamination(docs, read_table(spark, root, "benchmark"))
    found = F.col("contamination")
    items = F.array_sort(F.array_distinct(F.filter(found["matches"]["item_id"], lambda i: i.isNotNull())))
    return marked.select(
        "doc_id",
        found["n_words"].cast("long").alias("n_words"),
        found["n_hit"].cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        contamination.contaminated(found).alias("contaminated"),
    )


def chat_digest(conversations: DataFrame) -> DataFrame:
    """Formats conversations and digests what the formatted text gives back."""
    back = chat.read_back(chat.format_conversations(conversations))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by inner product."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their two-word shingles."""
    docs = near_duplicates.near_duplicates(read_table(spark, root, "documents"), words=2)
    return docs.select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document earlier documents already hold, and a digest of the rest."""
    cut = repeated_text.remove_repeated(read_table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def span_digest(spans: Column, base_kinds: list[str]) -> dict[str, Column]:
    """Counts per base kind, a digest of the base spans, and all spans as text."""
    base = F.filter(spans, lambda s: s["kind"].isin(base_kinds))
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    counts = {f"n_{kind}": count(kind) for kind in base_kinds}
    return counts | {"base_sha256": F.sha2(listed(base), 256), "spans": listed(spans)}


def documents_with_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, by form and by randomness."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.train_ratios(docs))
    digest = span_digest(F.col("secrets"), secret_scan.KINDS[:3])
    return found.select("doc_id", *(c.alias(name) for name, c in digest.items()))


def documents_with_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, by form and by context."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    digest = span_digest(F.col("spans"), personal_data.KINDS[:4])
    return found.select("doc_id", *(c.alias(name) for name, c in digest.items()))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page."""
    pages = main_text.extract_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def run_digest(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the one with most periods, and digests of all."""
    marked = periodic_runs.mark_runs(docs.select("doc_id", "text"))
    order = lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))
    best = F.array_max(F.transform("runs", order))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return marked.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        "best.length",
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def documents_with_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document: places of the short names, and the labels of all notices."""
    marked = licences.find_licences(read_table(spark, root, "documents").select("doc_id", "text"))
    found = F.col("licences.notices")
    named = F.filter(found, lambda n: n["notice"] < len(licences.NAMES))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")
    return marked.select(
        "doc_id",
        F.col("licences.n_words").cast("long").alias("n_words"),
        F.size(named).cast("long").alias("n_base"),
        F.array_min(named["start"]).cast("long").alias("first_word"),
        F.array_max(named["start"]).cast("long").alias("last_word"),
        labels(named).alias("base_labels"),
        labels(found).alias("labels"),
        "licences.score",
    )


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of the byte-level and the sentencepiece vocabulary overlap in every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_alignment.align_tokens(read_table(spark, root, "documents"), tokenizer_file(), model)
