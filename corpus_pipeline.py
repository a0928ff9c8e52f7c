"""Turns raw documents into packed training sequences, one stage after the other.

Every stage takes a session, the documents that are left and the folder holding the
tables, and returns a DataFrame that is written as Parquet and read again for the next.
All stages but the last return the columns of the documents they were given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmith.llm import contamination, language, near_duplicates, packing, secret_scan
from salesmith.llm.queries import tokenizer_file
from salesmith.llm.shared import free_name, read_table
from salesmith.session import new_folder

LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without a letter and those that fit no learned language better than the rest together."""
    guess, score = free_name(docs, "lang_pred"), free_name(docs, "lang_score")
    known = language.identify(docs, language.train(docs), into=(guess, score))
    return known.where(F.col(score) >= LEAST_LANGUAGE_SCORE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group linked by 80 percent of equal five-word shingles."""
    leaders = near_duplicates.near_duplicates(docs, words=5).where("leads").select("doc_id", "text_hash")
    key = free_name(docs, "text_hash")
    keyed = docs.withColumn(key, F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(leaders["doc_id"]) & (keyed[key] == leaders["text_hash"])
    return keyed.join(leaders, same, "left_semi").dropDuplicates(["doc_id", key]).drop(key)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which at least a twentieth repeats benchmark items."""
    mark = free_name(docs, "contamination")
    marked = contamination.mark_contamination(docs, read_table(spark, sf_dir, "benchmark"), into=mark)
    return marked.where(~contamination.contaminated(F.col(mark))).drop(mark)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps every document, with its credentials replaced by a mark."""
    found = free_name(docs, "secrets")
    scanned = secret_scan.find_secrets(docs, secret_scan.train_ratios(docs), into=found)
    text = secret_scan.redact(F.col("text"), F.col(found)).alias("text")
    cleaned = scanned.select(*(text if c == "text" else F.col(c) for c in docs.columns))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenizes the documents and places their pieces, with their token ids, in sequences of 1024 tokens."""
    return packing.pack_pieces(packing.tokenized_pieces(docs, tokenizer_file()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's output stays in a new shared folder."""
    folder = new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
