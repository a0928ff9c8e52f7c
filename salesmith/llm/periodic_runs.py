"""Finds stretches of words that repeat with a fixed period, and collapses them.

Words are numbered so that no two documents share a number, and the suffixes that start
with a repeated block are sorted by prefix doubling.  On each level, aligned blocks of
2^k words ask for their next occurrence within the neighbouring 2^k words: a range
successor query in a wavelet tree over the suffix array.  Occurrences that close together
form a progression whose step is a period, so neighbouring blocks with equal steps chain up
to one run, which then only has to grow by less than half a block at either end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmith.llm.shared import free_name

SMALLEST_BLOCK = 4
BATCH_BYTES = 4_000_000
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class WaveletTree:
    """Answers, for many ranges of an array at once, which value follows a given one."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.zeros = []
        for bit in reversed(range(self.bits)):
            one = (values >> bit) & 1 == 1
            self.zeros.append(np.concatenate([[0], np.cumsum(~one)]))
            values = np.concatenate([values[~one], values[one]])

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value of at least ``least`` in each range [low, high), or -1."""
        below, a, b = np.zeros(len(low), np.int64), low, high
        for zeros, bit in zip(self.zeros, reversed(range(self.bits))):
            one = (least >> bit) & 1 == 1
            below += np.where(one, zeros[b] - zeros[a], 0)
            a, b = (np.where(one, zeros[-1] + x - zeros[x], zeros[x]) for x in (a, b))
        found, a, b, rank = np.zeros(len(low), np.int64), low, high, below.copy()
        for zeros, bit in zip(self.zeros, reversed(range(self.bits))):
            count = zeros[b] - zeros[a]
            one = rank >= count
            rank = np.where(one, rank - count, rank)
            found += one.astype(np.int64) << bit
            a, b = (np.where(one, zeros[-1] + x - zeros[x], zeros[x]) for x in (a, b))
        return np.where((below < high - low) & (least < 1 << self.bits), found, -1)


def repeated_blocks(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of 4, 8, 16... words: suffixes sorted by their first block, and each one's range of equal blocks.

    Suffixes whose block occurs only once are left out.  Stops beyond ``longest`` words.
    """
    rank = np.zeros(2 * len(words) + 1, np.int64)
    at, key, size = np.arange(len(words)), words.astype(np.int64), 1
    while len(at) and size <= longest:
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        count = np.diff(np.append(first, len(key)))
        at, count = at[np.repeat(count > 1, count)], count[count > 1]
        low = np.repeat(np.cumsum(count) - count, count)
        if size >= SMALLEST_BLOCK:
            yield size, at, low, low + np.repeat(count, count)
        rank[:] = 0
        rank[at] = low + 1
        at = at[rank[at + size] > 0]
        key = rank[at] * (len(words) + 1) + rank[at + size]
        size *= 2


def find_runs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every maximal run of at least 6 words and 4 periods.

    ``words`` are numbers that differ between documents, none of over ``longest`` words.
    """
    found = [np.empty((3, 0), np.int64)]
    for size, suffixes, low, high in repeated_blocks(words, longest):
        half = size // 2
        aligned = suffixes % half == 0
        block = suffixes[aligned]
        step = WaveletTree(suffixes).successor(low[aligned], high[aligned], block + 1) - block
        near = (step > (half if size > SMALLEST_BLOCK else 0)) & (step <= size)
        order = np.argsort(block[near])
        block, step = block[near][order], step[near][order]
        if not len(block):
            continue
        begins = np.concatenate([[True], (np.diff(block) != half) | (np.diff(step) != 0)])
        start, period = block[begins], step[begins]
        end = block[np.append(begins[1:], True)] + size + period
        reach = np.arange(half)
        for i in range(0, len(start), max(1, 1_000_000 // half)):
            part = slice(i, i + max(1, 1_000_000 // half))
            a, b, p = start[part, None], end[part, None], period[part, None]
            before, after = a - 1 - reach, b + reach
            left = (before >= 0) & (words[np.maximum(before, 0)] == words[np.maximum(before, 0) + p])
            right = (after < len(words)) & (words[np.minimum(after, len(words) - 1)] == words[np.minimum(after, len(words) - 1) - p])
            grown = [np.cumprod(side, axis=1).sum(axis=1) for side in (left, right)]
            length = end[part] - start[part] + grown[0] + grown[1]
            runs = np.array([start[part] - grown[0], length, period[part]])
            found.append(runs[:, length >= np.maximum(6, 4 * period[part])])
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def mark_batch(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Runs of each text, and its words without the repetitions."""
    said = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, owner = pc.list_flatten(said), pc.list_parent_indices(said).to_numpy()
    real = pc.not_equal(flat, "")
    flat, owner = flat.filter(real), owner[real.to_numpy(zero_copy_only=False)]
    size = np.bincount(owner, minlength=len(texts))
    offset = np.concatenate([[0], np.cumsum(size)])
    codes = flat.dictionary_encode()
    numbers = codes.indices.to_numpy().astype(np.int64) + owner * (len(codes.dictionary) + 1)
    start, length, period = find_runs(numbers, int(size.max(initial=0)))
    dropped = np.zeros(len(flat) + 1, np.int64)
    np.add.at(dropped, start + period, 1)
    np.add.at(dropped, start + length, -1)
    kept = np.cumsum(dropped)[:-1] == 0
    left = np.concatenate([[0], np.cumsum(np.bincount(owner[kept], minlength=len(texts)))])
    words = pa.ListArray.from_arrays(pa.array(left, pa.int32()), flat.filter(pa.array(kept)))
    holder = np.searchsorted(offset, start, side="right") - 1
    rows = pa.StructArray.from_arrays([pa.array(x) for x in (start - offset[holder], length, period)], fields=list(RUN))
    borders = np.concatenate([[0], np.cumsum(np.bincount(holder, minlength=len(texts)))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(borders), rows), pc.binary_join(words, " ")


def mark_runs(docs: DataFrame, into: tuple[str, str] = ("runs", "collapsed")) -> DataFrame:
    """``docs`` with the periodic runs of ``text`` and the text without their repetitions.

    Words are separated by ASCII white space.  A run is a longest stretch with a smallest
    period ``p`` that holds at least 6 words and 4 periods; ``runs`` lists ``start`` (from
    0), ``length`` and ``period`` in words, by start and then period.  ``collapsed`` has
    the words that no run holds beyond its first period, joined by single spaces.  Null,
    empty and wordless texts have no runs and collapse to an empty text; repeated rows are
    each marked; an empty table stays empty.  Columns that already have a name of ``into``
    are not touched: the new one gets a free name.
    """
    runs, collapsed = (free_name(docs, name) for name in into)

    @F.arrow_udf("struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>")
    def mark(texts: pa.Array) -> pa.Array:
        size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(size // BATCH_BYTES, prepend=0)).tolist()
        parts = [mark_batch(texts[a:b]) for a, b in zip([0, *cuts], [*cuts, len(texts)]) if a < b]
        found = [pa.concat_arrays(column) for column in zip(*parts)] or [pa.array([], pa.list_(RUN)), pa.array([], pa.string())]
        return pa.StructArray.from_arrays(found, names=["runs", "collapsed"])

    marked = docs.select(F.struct("*").alias("row"), mark("text").alias("found"))
    return marked.select("row.*", F.col("found.runs").alias(runs), F.col("found.collapsed").alias(collapsed))
