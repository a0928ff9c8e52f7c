"""Removes passages that an earlier document already has, byte for byte.

A passage is any run of ``length`` bytes.  Comparing all suffixes would take many times
the input, so only a sample of them is sorted: in every passage, the suffix whose first
``NAME_BYTES`` bytes have the smallest hash.  That choice depends on the passage alone,
so equal passages pick equal names.  Sorting the names shows which of them several
documents share.  Neighbouring passages with one name form a run; where an earlier document
has the very same run, it goes whole.  Only the first of equal runs is merged with the other
runs of its name and compared in full.
Names that very many texts have are compared in several groups, each of which is told
the first documents of its passages in the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmith.llm.shared import broadcast_if_small, compressed, saved
from salesmith.llm.shingles import mix

NAME_BYTES = 16
#: Names are sorted by these bits; a chance match only adds a comparison in full.
NAME_BITS = np.uint64(2**40 - 1)
GROUP_RUNS = 20_000
#: Texts with the same name that are compared in one group.
PART_TEXTS = 2_000
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class Powers:
    """Powers of the rolling hash's factor and of its inverse, as far as asked for."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n + 1:
            size = 2 * n + 1
            self.up, self.down = (
                np.cumprod(np.append(np.ones(1, np.uint64), np.full(size, f, np.uint64))) for f in (FACTOR, INVERSE)
            )
        return self.up, self.down


def running_sums(data: np.ndarray, powers: Powers) -> np.ndarray:
    """Sums over the start of ``data`` from which ``span_hashes`` takes the hash of any part."""
    up, _ = powers.upto(len(data))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * up[: len(data)])])


def span_hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice, powers: Powers) -> np.ndarray:
    """Hash of the bytes between each start and end, equal wherever the bytes are."""
    return mix((sums[ends] - sums[starts]) * powers.down[: len(sums)][starts])


def window_hashes(data: np.ndarray, length: int, powers: Powers) -> np.ndarray:
    """Hash of the ``length`` bytes from each position on, equal wherever the bytes are."""
    if len(data) < length:
        return np.empty(0, np.uint64)
    return span_hashes(running_sums(data, powers), slice(None, -length), slice(length, None), powers)


def named_runs(data: np.ndarray, length: int, powers: Powers) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each run of passages that pick the same name: the name, first and last start (exclusive), hash of its bytes."""
    if len(data) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    sums, span = running_sums(data, powers), length - NAME_BYTES + 1
    names = span_hashes(sums, slice(None, -NAME_BYTES), slice(NAME_BYTES, None), powers)
    reach = 1
    while 2 * reach <= span:
        names, reach = np.minimum(names[:-reach], names[reach:]), 2 * reach
    if reach < span:
        names = np.minimum(names[: len(names) - (span - reach)], names[span - reach :])
    starts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    stops = np.append(starts[1:], len(names))
    return names[starts] & NAME_BITS, starts, stops, span_hashes(sums, starts, stops + length - 1, powers)


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``text_hash``, ``size`` and the smallest ``doc_id`` of each distinct text."""
    return saved(docs.groupBy("text_hash", "size").agg(F.min("doc_id").alias("first_id")))


def shared_names(docs: DataFrame, length: int) -> DataFrame:
    """The runs in each document that others may have too.

    ``gone`` has the hashes of runs that an earlier document has as they are.  ``names`` are
    those under which other documents have other runs, where the document's own is the first
    of its kind.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in (b.slice(i, 2_000) for b in batches for i in range(0, len(b), 2_000)):
            names, runs, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)], []
            for text in batch.column("text"):
                found, _, _, run = named_runs(np.frombuffer((text.as_py() or "").encode(), np.uint8), length, powers)
                names.append(found)
                runs.append(run)
                sizes.append(len(found))
            columns = {
                "name": np.concatenate(names).view(np.int64),
                "run": np.concatenate(runs).view(np.int64),
                "doc_id": batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
            }
            yield pa.RecordBatch.from_pydict(columns)

    named = docs.select("doc_id", "text").mapInArrow(name, "name long, run long, doc_id long").repartition("name")
    named = named.withColumn("first", F.min("doc_id").over(Window.partitionBy("name", "run")))
    same = Window.partitionBy("name")
    lows_and_highs = {f"{end}_{c}": f(c).over(same) for c in ("doc_id", "run") for end, f in (("low", F.min), ("high", F.max))}
    named = named.withColumns(lows_and_highs).where("low_doc_id < high_doc_id")
    gone, differs = F.col("first") < F.col("doc_id"), F.col("low_run") < F.col("high_run")
    lists = F.collect_set(F.when(gone, F.col("run"))), F.collect_set(F.when(~gone, F.col("name")))
    return saved(named.where(gone | differs).groupBy("doc_id").agg(lists[0].alias("gone"), lists[1].alias("names")))


def common_names(shared: DataFrame) -> DataFrame:
    """Names that more than ``PART_TEXTS`` texts have, and the number of ``parts`` to deal each into."""
    texts = shared.select(F.explode("names").alias("name")).groupBy("name").count().where(F.col("count") > PART_TEXTS)
    return broadcast_if_small(texts.select("name", F.ceil(F.col("count") / PART_TEXTS).alias("parts")))


def dealt(runs: DataFrame, common: DataFrame, groups: int) -> DataFrame:
    """``runs`` with their ``group``: one for each name, or for each part of a common name."""
    part = F.pmod(F.xxhash64("text_hash"), F.coalesce("parts", F.lit(1)))
    group = F.pmod(F.xxhash64("name", part), F.lit(groups))
    return runs.join(common, "name", "left").withColumn("group", group).drop("parts")


def first_elsewhere(docs: DataFrame, common: DataFrame, groups: int, length: int) -> DataFrame:
    """For each group, the first document of its passages that other groups have too."""
    names = docs.sparkSession.sparkContext.broadcast(common.select("name").toArrow()["name"].to_numpy().view(np.uint64))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in (b.slice(i, 500) for b in batches for i in range(0, len(b), 500)):
            rows, found, named = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
            for row, text in enumerate(batch.column("text")):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                name, first, last, _ = named_runs(data, length, powers)
                chosen = np.isin(name, names.value)
                if chosen.any():
                    counts = (last - first)[chosen]
                    at = np.arange(counts.sum()) + np.repeat(first[chosen] - np.cumsum(counts) + counts, counts)
                    passage, where = np.unique(window_hashes(data, length, powers)[at], return_index=True)
                    rows.append(np.full(len(passage), row))
                    found.append(passage)
                    named.append(np.repeat(name[chosen], counts)[where])
            row = pa.array(np.concatenate(rows))
            columns = {
                "name": np.concatenate(named).view(np.int64),
                "passage": np.concatenate(found).view(np.int64),
                "text_hash": batch.column("text_hash").take(row),
                "doc_id": batch.column("doc_id").take(row),
            }
            yield pa.RecordBatch.from_pydict(columns)

    schema = "name long, passage long, text_hash long, doc_id long"
    found = dealt(docs.select("doc_id", "text_hash", "text").mapInArrow(passages, schema), common, groups)
    firsts = found.groupBy("passage", "group").agg(F.min("doc_id").alias("doc_id"))
    spread = firsts.groupBy("passage").agg(F.min("doc_id").alias("first_id"), F.collect_list("group").alias("groups"))
    return spread.where(F.size("groups") > 1).select(F.explode("groups").alias("group"), "passage", "first_id")


def earlier_passages(docs: DataFrame, texts: DataFrame, shared: DataFrame, length: int) -> DataFrame:
    """Byte ranges of each distinct text whose passages all start in an earlier document too."""

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, unpacker = Powers(), zstandard.ZstdDecompressor()
        for batch in batches:
            rows, names, starts, around = [], [], [], []
            texts = batch.column("text_hash").to_pylist()
            for row, (packed, gone, wanted) in enumerate(zip(*(batch.column(c) for c in ("data", "gone", "names")))):
                raw = unpacker.decompress(packed.as_py())
                name, first, last, run = named_runs(np.frombuffer(raw, np.uint8), length, powers)
                known = np.isin(run, gone.values.to_numpy().view(np.uint64))
                if known.any():
                    new = np.flatnonzero(known & ~np.concatenate([[False], known[:-1]]))
                    end = np.flatnonzero(known & ~np.concatenate([known[1:], [False]]))
                    rows.append(row)
                    names.append(texts[row])
                    starts.append(np.column_stack([first[new], last[end] + length - 1]).ravel().tolist())
                    around.append(None)
                chosen = np.isin(name, wanted.values.to_numpy().view(np.uint64)) & ~known
                places: dict[tuple[int, bytes], list[int]] = {}
                for n, a, b in zip(name[chosen].view(np.int64).tolist(), first[chosen].tolist(), last[chosen].tolist()):
                    places.setdefault((n, raw[a : b + length - 1]), []).append(a)
                rows += [row] * len(places)
                names += [n for n, _ in places]
                around += [context for _, context in places]
                starts += places.values()
            rows = pa.array(rows, pa.int64())
            columns = {
                "name": pa.array(names, pa.int64()),
                "doc_id": batch.column("doc_id").take(rows),
                "text_hash": batch.column("text_hash").take(rows),
                "starts": pa.array(starts, pa.list_(pa.int32())),
                "context": pa.array(around, pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    def compare(rows: pa.Table, elsewhere: pa.Table) -> pa.Table:
        """Within a group of names: which passages start in a document with a smaller id too.

        Rows without ``context`` have starts and ends of what is known to go.
        """
        powers, whole = Powers(), rows["context"].is_null()
        known, rows = rows.filter(whole), rows.filter(pc.invert(whole))
        spans = known["starts"].combine_chunks()
        borders = spans.flatten().to_numpy().reshape(-1, 2)
        known_texts = np.repeat(known["text_hash"].to_numpy(), pc.list_value_length(spans).to_numpy() // 2)
        sizes = np.array([len(c) for c in (x.as_buffer() for chunk in rows["context"].chunks for x in chunk)], np.int64)
        data = np.frombuffer(b"".join(rows["context"].to_pylist()), np.uint8)
        ends = np.cumsum(sizes)
        row = np.repeat(np.arange(len(sizes)), sizes - length + 1)
        counts = sizes - length + 1
        within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        hashes = window_hashes(data, length, powers)[(ends - sizes)[row] + within]
        doc = rows["doc_id"].to_numpy()[row]
        order = np.lexsort((doc, hashes))
        new = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])[: len(order)]
        earliest = np.empty(len(row), np.int64)
        earliest[order] = doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        if len(elsewhere):
            passages = elsewhere["passage"].to_numpy().view(np.uint64)
            by_hash = np.argsort(passages)
            at = by_hash[np.minimum(np.searchsorted(passages, hashes, sorter=by_hash), len(passages) - 1)]
            first = elsewhere["first_id"].to_numpy()[at]
            earliest = np.where(passages[at] == hashes, np.minimum(first, earliest), earliest)
        gone = earliest < doc
        begins = gone & ~(np.concatenate([[False], gone[:-1]]) & (within > 0))
        stops = gone & ~(np.concatenate([gone[1:], [False]]) & (np.concatenate([within[1:], [0]]) > 0))
        at, to = np.flatnonzero(begins), np.flatnonzero(stops)
        places = rows["starts"].to_pylist()
        start = np.array([s for r in row[at].tolist() for s in places[r]], np.int64)
        times = [len(places[r]) for r in row[at].tolist()]
        at, to = np.repeat(at, times), np.repeat(to, times)
        return pa.table(
            {
                "text_hash": np.concatenate([rows["text_hash"].to_numpy()[row[at]], known_texts]),
                "start": np.concatenate([start + within[at], borders[:, 0]]).astype(np.int32),
                "end": np.concatenate([start + within[to] + length, borders[:, 1]]).astype(np.int32),
            }
        )

    sources = shared.join(texts.withColumnRenamed("first_id", "doc_id"), "doc_id")
    around = (
        compressed(docs)
        .join(sources, ["doc_id", "text_hash", "size"])
        .mapInArrow(contexts, "name long, doc_id long, text_hash long, starts array<int>, context binary")
    )
    total = shared.agg(F.sum(F.size("names"))).first()[0] or 0
    groups, common = max(1, -(-total // GROUP_RUNS)), common_names(shared)
    runs, schema = dealt(around, common, groups).drop("name").groupBy("group"), "text_hash long, start int, end int"
    if common.isEmpty():
        ranges = runs.applyInArrow(lambda rows: compare(rows, pa.table({})), schema)
    else:
        elsewhere = first_elsewhere(docs, common, groups, length).groupBy("group")
        ranges = runs.cogroup(elsewhere).applyInArrow(compare, schema)
    return saved(ranges.groupBy("text_hash").agg(F.collect_list(F.struct("start", "end")).alias("ranges")))


def remove_repeated(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id``, the spans to remove and the bytes that stay, for every row of ``docs``.

    ``docs`` has an integer ``doc_id`` and ``text``, taken as UTF-8 bytes.  A byte goes if
    it lies in ``length`` bytes that also start in a document with a smaller id; what is
    removed there does not matter.  Returns ``n_bytes``, ``spans`` (start and end of the
    maximal removed runs) and ``kept``.  A null text is empty.  Rows without an id are
    left whole and are no source; rows with equal ids do not count as earlier than each
    other.  Of equal texts only the first takes part in the search; all others go whole.
    """
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"),
        "text",
    )
    known = docs.where("doc_id is not null")
    texts = distinct_texts(known)
    ranges = earlier_passages(known, texts, shared_names(known, length), length)
    verdicts = texts.join(ranges, "text_hash", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            spans, kept, sizes = [], [], []
            for doc, first, packed, ranges in zip(*(batch.column(c) for c in ("doc_id", "first_id", "data", "ranges"))):
                data = unpacker.decompress(packed.as_py())
                found = [(r["start"], r["end"]) for r in ranges.as_py() or []]
                if doc.is_valid and first.is_valid and first.as_py() < doc.as_py():
                    found = [(0, len(data))] if len(data) >= length else []
                joined: list[list[int]] = []
                for a, b in sorted(found if doc.is_valid else []):
                    if joined and a <= joined[-1][1]:
                        joined[-1][1] = max(b, joined[-1][1])
                    else:
                        joined.append([a, b])
                borders = [0, *(x for span in joined for x in span), len(data)]
                sizes.append(len(data))
                spans.append([{"start": a, "end": b} for a, b in joined])
                kept.append(b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2])))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"],
            )

    return (
        compressed(docs)
        .join(verdicts, ["text_hash", "size"], "left")
        .mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
    )
