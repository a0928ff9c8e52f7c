"""Helpers that several operators of this package use."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmith.session import ensure_checkpoint_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so later steps neither redo nor lose it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def parts(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, for steps that hold much more than the text of each."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only, leaving every other letter as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a variant that no column of ``df`` has (compared without case)."""
    taken = {c.lower() for c in df.columns}
    return name if name.lower() not in taken else f"{name}_{uuid.uuid4().hex[:8]}"


def match_spans(text: Column, pattern: str) -> Column:
    """Start, end (code points, end exclusive) and text of each leftmost match of ``pattern``.

    The pattern must not match the empty string.  Splitting by the same pattern gives
    the gaps between the matches; their lengths give the positions.  Texts without a
    match are searched once only.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    step = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

    def add(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda m, g: F.struct(m.alias("value"), g.alias("gap")))
    located = F.aggregate(pairs, step, add, lambda acc: acc["spans"])
    return F.when(text.rlike(pattern), located).otherwise(step["spans"])


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """``df``, saved; marked for a broadcast join if it has at most ``max_rows`` (narrow) rows."""
    kept = saved(df)
    return F.broadcast(kept) if kept.count() <= max_rows else kept


def compressed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``size`` and the text as compressed bytes, which halves what a join has to move."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            data = pa.array([packer.compress((t.as_py() or "").encode()) for t in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], data], names=["doc_id", "text_hash", "size", "data"])

    columns = docs.select("doc_id", "text_hash", "size", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(compress, f"doc_id {kind}, text_hash long, size int, data binary")
