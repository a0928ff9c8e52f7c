"""Packs tokenized documents into fixed-length training sequences.

Documents become token ids with an end mark; only those longer than a sequence are
cut.  The pieces are then packed best-fit decreasing inside pools of bounded size.
Dual feasible functions give a lower bound on the number of sequences.  While the
packing uses more than the bound, the pieces of every sequence that still has a gap
are exchanged between pools and packed again, so gaps of different pools fill up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import BinaryType

from salesmith.llm.shared import free_name, parts, saved

END_OF_TEXT = "<|endoftext|>"


class ByteEncoder:
    """Token ids of a byte-level BPE vocabulary file in the ``tokenizers`` JSON format.

    tiktoken runs the merges, being several times as fast; texts with the vocabulary's
    own special token, or with characters outside the common scripts (where the two
    libraries may know different Unicode versions), go through ``tokenizers`` itself.
    """

    def __init__(self, vocabulary: str):
        import json

        import regex
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.plain = Tokenizer.from_str(vocabulary)
        self.unusual = regex.compile(r"[^\x00-ɏͰ-ϿЀ-џ‐-‧‰-⁞€]")
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in printable}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
        ranks = {
            bytes(byte_of[c] for c in token): rank
            for token, rank in json.loads(vocabulary)["model"]["vocab"].items()
            if token != END_OF_TEXT
        }
        pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        self.fast = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        if END_OF_TEXT in text or self.unusual.search(text):
            return np.array(self.plain.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.array(self.fast.encode_ordinary(text), dtype="<u4")


def tokenized_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 1024, end_id: int = 2, keep_ids: bool = True
) -> DataFrame:
    """Token pieces of every document, none longer than ``max_tokens``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit) and ``ids_crc32``.  A document's
    ids end with ``end_id``; a null text counts as empty and gives that id alone.  A long
    document is cut so that all pieces but the first are full.  Repeated rows give
    repeated pieces.  Without ``keep_ids`` the column ``ids`` is left out.
    """
    from zlib import crc32

    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = f.read()
    source = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = to_arrow_schema(source.select("doc_id").schema)
    for name, kind in (("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())):
        schema = schema.append(pa.field(name, kind))
    if keep_ids:
        schema = schema.append(pa.field("ids", pa.binary()))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(vocabulary)
        for batch in parts(batches):
            row, piece, start, length, crc, data = [], [], [], [], [], []
            for i, text in enumerate(batch.column("text")):
                ids = np.append(encoder.ids(text.as_py()), np.array([end_id], dtype="<u4"))
                cuts = [0, *range(len(ids) % max_tokens or max_tokens, len(ids) + 1, max_tokens)]
                if len(ids) <= max_tokens:
                    cuts = [0, len(ids)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[a:b].tobytes()
                    row.append(i), piece.append(k), start.append(a), length.append(b - a), crc.append(crc32(part))
                    if keep_ids:
                        data.append(part)
            columns = [batch.column("doc_id").take(pa.array(row, pa.int32())), piece, start, length, crc, *[data] * keep_ids]
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema
            )

    return source.mapInArrow(pieces, from_arrow_schema(schema))


@F.arrow_udf(BinaryType())
def squeezed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Token ids as compressed bytes, those of equal weight side by side since the high ones are mostly zero."""
    packer = zstandard.ZstdCompressor(level=3)
    for ids in batches:
        planes = (np.frombuffer(x.as_buffer(), np.uint8).reshape(-1, 4).T.tobytes() for x in ids)
        yield pa.array([packer.compress(p) for p in planes], pa.binary())


@F.arrow_udf(BinaryType())
def restored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The token ids that ``squeezed`` was given."""
    unpacker = zstandard.ZstdDecompressor()
    for packed in batches:
        planes = (np.frombuffer(unpacker.decompress(x.as_buffer()), np.uint8) for x in packed)
        yield pa.array([p.reshape(4, -1).T.tobytes() for p in planes], pa.binary())


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item of the descending ``lengths``, and each bin's fill.

    Bins wait in stacks by their gap, and one integer has a bit for each gap in use, so
    finding the tightest bin takes constant time.
    """
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    in_use, fill = 0, []
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, n in enumerate(lengths.tolist()):
        fitting = in_use >> n
        if fitting:
            gap = n + (fitting & -fitting).bit_length() - 1
            b = by_gap[gap].pop()
            if not by_gap[gap]:
                in_use ^= 1 << gap
        else:
            gap, b = capacity, len(fill)
            fill.append(0)
        bins[i], offsets[i] = b, fill[b]
        fill[b] += n
        if gap > n:
            by_gap[gap - n].append(b)
            in_use |= 1 << (gap - n)
    return bins, offsets, np.array(fill, np.int64)


def least_bins(counts: dict[int, int], capacity: int) -> int:
    """A lower bound on the bins for ``counts[length]`` items, from dual feasible functions.

    For each threshold t up to half the capacity, items over ``capacity - t`` count as a
    full bin, items under t as nothing and the rest by their length; items over half a
    bin always take one each.  The best threshold gives the bound.
    """
    number = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        number[length] += n
    size = np.arange(capacity + 1)
    best = 0
    for t in range(capacity // 2 + 1):
        weight = np.where(size > capacity - t, capacity, np.where(size < t, 0, size))
        best = max(best, -(-int((weight * number).sum()) // capacity))
    return max(best, int(number[size > capacity // 2].sum()))


def pack_pieces(pieces: DataFrame, capacity: int = 1024, pool_rows: int = 500_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the place of each in a sequence.

    ``length`` must be from 1 to ``capacity``.  Offsets leave no gaps, and every other
    column is kept.  Packing works on keys and lengths only, in pools of about
    ``pool_rows`` pieces; token ids in a column ``ids`` are stored and moved compressed.  A pool that meets its own lower bound passes on the pieces of
    its emptiest sequence only, any other pool those of every sequence with a gap.
    Rounds end when the bound for all pieces is met, one pool holds all that is passed
    on, or an exchange saves nothing.  An empty input gives an empty result.
    """
    key, pool = free_name(pieces, "piece_key"), free_name(pieces, "pool")
    columns, has_ids = pieces.columns, "ids" in pieces.columns
    pieces = pieces.withColumn("ids", squeezed("ids")) if has_ids else pieces
    keyed = saved(pieces.withColumn(key, F.monotonically_increasing_id()))
    by_length = {r["length"]: r["n"] for r in keyed.groupBy("length").agg(F.count("*").alias("n")).collect()}
    bound, waiting = least_bins(by_length, capacity), sum(by_length.values())
    schema = "key long, length long, sequence_id long, offset long, passed_on boolean"
    moving = keyed.select(F.col(key).alias("key"), "length")
    placed, done, last, last_used, step = [], 0, None, None, 0
    while True:
        pools = max(1, -(-waiting // pool_rows))

        def pack(group: tuple, frame: pd.DataFrame) -> pd.DataFrame:
            frame = frame.sort_values(["length", "key"], ascending=[False, True], ignore_index=True)
            bins, frame["offset"], fill = best_fit_decreasing(frame["length"].to_numpy(), capacity)
            frame["sequence_id"] = (step << 56) + (int(group[0]) << 32) + bins
            exchanged = fill < capacity
            if len(fill) == least_bins(frame["length"].value_counts().to_dict(), capacity):
                exchanged &= np.arange(len(fill)) == fill.argmin()
            frame["passed_on"] = exchanged[bins]
            return frame[["key", "length", "sequence_id", "offset", "passed_on"]]

        groups = moving.withColumn(pool, F.pmod(F.xxhash64("key", F.lit(step)), F.lit(pools))).groupBy(pool)
        packed = saved(groups.applyInPandas(pack, schema))
        first = F.col("offset") == 0
        used, open_used, waiting = packed.agg(
            F.count_if(first), F.count_if(first & F.col("passed_on")), F.count_if("passed_on")
        ).first()
        if last is not None and used >= last_used:
            placed.append(last)
            break
        if pools == 1 or done + used <= bound:
            placed.append(packed)
            break
        placed.append(packed.where("not passed_on"))
        last, last_used, done = packed.where("passed_on"), open_used, done + used - open_used
        moving, step = last.select("key", "length"), step + 1
    places = reduce(DataFrame.unionByName, placed).select(F.col("key").alias(key), "sequence_id", "offset")
    packed = keyed.join(places, key).select(*columns, "sequence_id", "offset")
    return packed.withColumn("ids", restored("ids")) if has_ids else packed
