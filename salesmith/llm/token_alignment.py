"""Aligns the tokens of two tokenizers over the same texts.

Both tokenizers end a token wherever a space follows a character that is none, so texts are
cut there and every distinct part is tokenized and aligned once for a bundle of texts.  The
byte offsets at which tokens end are merged along their merge path: binary searches on its
diagonals cut the work into pieces of equal size, each piece emits the token pairs that
overlap, and pairs at the borders of pieces are stitched together.

How often each pair is linked is summed over all texts; every bundle is then told the
counts of its own pairs only, so nothing that grows with the corpus has to fit one place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmith.llm.packing import ByteEncoder
from salesmith.llm.shared import saved

BUNDLE_BYTES = 6_000_000
PIECE_STEPS = 1 << 16
PART = re.compile(r"(?<=\S) ")
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def path_pieces(a: np.ndarray, b: np.ndarray, steps: int) -> Iterator[tuple[int, int, int, int]]:
    """Cuts the merge of two sorted arrays into pieces of ``steps`` elements: a range of each array."""
    diagonal = np.append(np.arange(0, len(a) + len(b), steps), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        mine = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - 1 - middle, 0, len(b) - 1)]
        low, high = np.where(open_ & mine, middle + 1, low), np.where(open_ & ~mine, middle, high)
    cuts = list(zip(low.tolist(), (diagonal - low).tolist()))
    for (a0, b0), (a1, b1) in zip(cuts, cuts[1:]):
        yield a0, a1, b0, b1


def overlaps(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens of two tokenizations, given where their tokens end.

    Returns the tokens' places in ``a`` and ``b``, and whether both end where they overlap last.
    """
    pairs, last = [np.empty((3, 0), np.int64)], -1
    for a0, a1, b0, b1 in path_pieces(a, b, steps):
        ends = np.union1d(a[a0:a1], b[b0:b1])
        ends = ends[ends > last]  # an end that the piece before has met from the other side
        if len(ends):
            i, j = (x0 + np.searchsorted(x[x0 : x1 + 1], ends) for x, x0, x1 in ((a, max(0, a0 - 1), a1), (b, max(0, b0 - 1), b1)))
            pairs.append(np.array([i, j, a[i] == b[j]]))
            last = ends[-1]
    i, j, both = np.concatenate(pairs, axis=1)
    return i, j, both == 1


class Aligner:
    """Tokenizes parts of texts with a byte-level BPE vocabulary (A) and a sentencepiece model (B)."""

    def __init__(self, vocabulary: str, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a = ByteEncoder(vocabulary)
        self.a.plain.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        special = self.a.fast.n_vocab
        self.a_bytes = [self.a.fast.decode_single_token_bytes(i) for i in range(special)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.space = self.b.piece_to_id("▁")
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("pieces that span words cannot be aligned part by part")

    def align(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str], np.ndarray]:
        """Counts of each part (see ``COUNTS``), its links as A id * 2^32 + B id, their owners, groups and validity."""
        fast, unusual = self.a.fast.encode_ordinary, self.a.unusual.search
        a = [self.a.ids(" " + p).tolist() if unusual(p) else fast(" " + p) for p in parts]
        b = [ids or [self.space] for ids in self.b.encode(parts, num_threads=1)]
        valid = np.empty(len(parts), bool)
        for i, (p, x, y) in enumerate(zip(parts, a, b)):
            data = b" " + p.encode()
            valid[i] = b"".join([self.a_bytes[t] for t in x]) == data == b"".join([self.b_bytes[t] for t in y])
            if not valid[i]:
                a[i] = b[i] = []
        flat_a, flat_b = ([t for ids in side for t in ids] for side in (a, b))
        n_a, n_b = (np.array([len(ids) for ids in side], np.int64) for side in (a, b))
        ends_a, ends_b = (np.cumsum([len(known[t]) for t in flat]) for known, flat in ((self.a_bytes, flat_a), (self.b_bytes, flat_b)))
        i, j, both = overlaps(ends_a.astype(np.int64), ends_b.astype(np.int64))
        owner = np.repeat(np.arange(len(parts)), n_a)[i]
        links = np.array(flat_a, np.int64)[i] << 32 | np.array(flat_b, np.int64)[j]
        said_a, said_b = list(map(str, flat_a)), list(map(str, flat_b))
        groups: list[list[str]] = [[] for _ in parts]
        i0 = j0 = 0
        for part, i1, j1 in zip(owner[both].tolist(), (i[both] + 1).tolist(), (j[both] + 1).tolist()):
            groups[part].append(f"{','.join(said_a[i0:i1])}|{','.join(said_b[j0:j1])}")
            i0, j0 = i1, j1
        counts = np.array([n_a, n_b, np.bincount(owner[both], minlength=len(parts)), np.bincount(owner, minlength=len(parts))])
        return counts, links, owner, [";".join(g) for g in groups], valid


def bundled(texts: pa.Array, aligner: Aligner) -> dict[str, object]:
    """What is known of a bundle of texts before the pairs are counted over all of them."""
    said = [PART.split(t) if t else [] for t in texts.to_pylist()]
    size = np.array([len(parts) for parts in said], np.int64)
    codes = pa.array([p for parts in said for p in parts], pa.string()).dictionary_encode()
    counts, links, owner, groups, valid = aligner.align(codes.dictionary.to_pylist())
    part, text = codes.indices.to_numpy(), np.repeat(np.arange(len(said)), size)
    whole = np.bincount(text[~valid[part]], minlength=len(said)) == 0
    part, size = part[whole[text]], np.where(whole, size, 0)
    bound = np.concatenate([[0], np.cumsum(size)])
    sums = [np.diff(np.concatenate([[0], np.cumsum(c[part])])[bound]) for c in counts]
    named = part.tolist()
    digests = [sha256(";".join([groups[p] for p in named[x:y]]).encode()).hexdigest() if y > x else "" for x, y in zip(bound, bound[1:])]
    pairs, pair = np.unique(links, return_inverse=True)
    times = np.bincount(part, minlength=len(valid))
    n = np.bincount(pair, weights=times[owner], minlength=len(pairs)).astype(np.int64)
    pack = zstandard.ZstdCompressor(level=3).compress
    packed = [pack(x.astype("<i4").tobytes()) for x in (part, size, owner, pair)]
    return {"sums": sums, "digests": digests, "pairs": pairs, "n": n, "packed": packed}


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every text.

    ``docs`` has ``doc_id`` and ``text``; other columns are dropped.  ``byte_vocabulary``
    (a ``tokenizers`` JSON file) tokenizes a space and the text, ``piece_model`` (a
    sentencepiece model, which adds that space) the text.  Returns per row ``doc_id``; the
    numbers of tokens ``n_a`` and ``n_b``, of groups between common token ends, and of
    overlapping token pairs (``n_links``); ``n_best``, the links whose pair is the most
    frequent one of its B token over all texts, ties included; ``count_sum``, the pairs'
    counts summed over the links; and ``groups_sha256``, a digest of all groups.  Texts
    that are null, empty or not given back by the tokens' bytes have zeros and an empty
    digest.  Repeated rows all count; an empty table stays empty.
    """
    with open(byte_vocabulary, encoding="utf-8") as f, open(piece_model, "rb") as g:
        vocabulary, model = f.read(), g.read()
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(vocabulary, model)
        for batch in batches:
            size = np.cumsum([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column("text")])
            cuts = np.flatnonzero(np.diff(size // BUNDLE_BYTES, prepend=0)).tolist()
            for x, y in zip([0, *cuts], [*cuts, len(batch)]):
                if x < y:
                    found = bundled(batch.column("text")[x:y], aligner)
                    row = {"doc_id": batch.column("doc_id")[x:y].to_pylist()}
                    row |= dict(zip(COUNTS, found["sums"])) | {"digests": found["digests"], "pairs": found["pairs"], "n": found["n"], "packed": found["packed"]}
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), kinds)], names=list(row))

    longs = pa.list_(pa.int64())
    kinds = [longs, *[longs] * len(COUNTS), pa.list_(pa.string()), longs, longs, pa.list_(pa.binary())]
    schema = "doc_id array<long>, " + ", ".join(f"{c} array<long>" for c in COUNTS)
    schema += ", digests array<string>, pairs array<long>, n array<long>, packed array<binary>"
    known = saved(source.mapInArrow(bundles, schema).withColumn("bundle", F.monotonically_increasing_id()))

    own = known.select("bundle", F.explode(F.arrays_zip("pairs", "n")).alias("p")).select("bundle", F.col("p.pairs").alias("pair"), F.col("p.n").alias("n"))
    total = saved(own.where("n > 0").groupBy("pair").agg(F.sum("n").alias("total")))
    b_id = F.col("pair").bitwiseAND(F.lit(2**32 - 1)).alias("b_id")
    most = total.groupBy(b_id).agg(F.max("total").alias("most"))
    judged = total.withColumn("b_id", b_id).join(most, "b_id").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    told = own.select(F.col("bundle").alias("asking"), "pair").join(judged, "pair")

    def finish(bundle: pa.Table, counts: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        columns = {c: bundle[c].combine_chunks().flatten() for c in ["doc_id", *COUNTS, "digests", "pairs"]}
        part, size, owner, pair = (np.frombuffer(unpack(x.as_py()), "<i4") for x in bundle["packed"].combine_chunks().flatten())
        pairs = columns.pop("pairs").to_numpy()
        at = np.searchsorted(pairs, counts["pair"].to_numpy())
        bound = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        for name, column in (("n_best", "best"), ("count_sum", "total")):
            value = np.zeros(len(pairs), np.int64)
            value[at] = counts[column].to_numpy()
            links = np.concatenate([[0], np.cumsum(value[pair])])
            ends = np.searchsorted(owner, np.arange(int(part.max(initial=-1)) + 2))
            columns[name] = pa.array(np.diff(np.concatenate([[0], np.cumsum(np.diff(links[ends])[part])])[bound]))
        return pa.table({("groups_sha256" if k == "digests" else k): v for k, v in columns.items()}).select(RESULT)

    kept = known.drop("n").groupBy("bundle").cogroup(told.groupBy("asking"))
    return kept.applyInArrow(finish, ", ".join(f"{c} {'string' if c == 'groups_sha256' else 'long'}" for c in RESULT))


RESULT = ["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"]
