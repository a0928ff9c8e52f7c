"""Links documents whose word-shingle sets are nearly the same.

Each set is summed up in SetSketch registers: exponentially spaced, truncated minima of
exponential variables.  Bands of equal registers bring likely pairs together, a joint
likelihood of two sketches rules out pairs that are surely too different, and the full
sets decide.  Equal sets are one node throughout.

In each bucket all nodes are first compared with one node only, the one that shares most
buckets with others: edited copies are closer to their original than to each other, and
the original has most company.  Where a bucket still holds several components, the nodes of the smaller one are compared with all
nodes of the larger one, in blocks of bounded size that report one link per node; in
buckets of many components only where their sketches are alike.  So
no link between components that share a bucket is lost, and no group is paired in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmith.llm.shared import broadcast_if_small, parts, saved
from salesmith.llm.shingles import STEP, WordHashes, mix, shingle_set
from salesmith.operators.components import connected

BANDS, BAND_ROWS = 48, 6
REGISTERS = BANDS * BAND_ROWS
BASE, RATE = 1.02, 20.0
BLOCK_NODES = 1000
DOUBT = 14
FEW_KINDS = 8
PAIRS_AT_ONCE = 20_000


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes.

    Each element has a Poisson process of points that fall on random registers; a
    register keeps its first point.  Points after the last such first one are not drawn.
    """
    first = np.full(REGISTERS, np.inf)
    alive, time, drawn = shingles, np.zeros(len(shingles)), 0
    while len(alive):
        count = 1 + int(1.5 * REGISTERS * np.log(REGISTERS) / len(alive))
        steps = np.arange(drawn + 1, drawn + count + 1, dtype=np.uint64) * STEP
        bits = mix(alive[:, None] + steps[None, :])
        times = time[:, None] - np.cumsum(np.log(((bits >> np.uint64(11)) + np.uint64(1)) * 2.0**-53), axis=1) / REGISTERS
        np.minimum.at(first, (mix(bits) % np.uint64(REGISTERS)).astype(np.int64).ravel(), times.ravel())
        going = times[:, -1] < first.max()
        alive, time, drawn = alive[going], times[going, -1], drawn + count
    return np.clip(1 - np.log(first / RATE) / np.log(BASE), 0, 32_000).astype("<i2")


def bands(sketch: np.ndarray) -> list[int]:
    """One hash per band of registers; equal bands at the same place give equal hashes."""
    return [xxhash.xxh64_intdigest(part.tobytes(), seed=i) - 2**63 for i, part in enumerate(sketch.reshape(BANDS, -1))]


def may_reach(one: np.ndarray, others: np.ndarray, size: int | np.ndarray, sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the similarity of two sets may reach ``threshold``, by the likelihood of their registers.

    False only where some lower similarity is over e^DOUBT times as likely as any that does.
    """
    more, less = (one > others).sum(axis=1), (one < others).sum(axis=1)
    u = size / (size + sizes)
    v = 1 - u

    def likelihood(j: np.ndarray) -> np.ndarray:
        chance = [-np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE) for x in (u - v * j, v - u * j)]
        same = np.clip(1 - chance[0] - chance[1], 1e-9, 1)
        return more * np.log(chance[0]) + less * np.log(chance[1]) + (REGISTERS - more - less) * np.log(same)

    limit = np.minimum(u / v, v / u)
    low = np.minimum(limit, threshold)
    under = np.max([likelihood(low * part) for part in np.linspace(0, 1, 33)], axis=0)
    over = np.max([likelihood(low + (limit - low) * part) for part in np.linspace(0, 1, 9)], axis=0)
    return (limit >= threshold - 1e-9) & (over >= under - DOUBT)


def fewest_equal(percent: int) -> float:
    """Equal registers that sets of this similarity fall below with a chance of about e^-DOUBT at most."""
    return REGISTERS * percent / 100 - np.sqrt(2 * DOUBT * REGISTERS * percent * (100 - percent)) / 100


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def sketched(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in parts(batches):
            sets = [shingle_set(t, words, hashes) for t in batch.column("text").to_pylist()]
            columns = {
                "doc_id": batch.column("doc_id"),
                "text_hash": batch.column("text_hash"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_key": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                "bands": pa.array([bands(registers(s)) if len(s) else [] for s in sets], pa.list_(pa.int64())),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return rows


def full_sets(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in parts(batches):
            sets = [shingle_set(t, words, hashes) for t in batch.column("text").to_pylist()]
            columns = {
                "node": batch.column("node"),
                "shingles": pa.array([s.tobytes() for s in sets], pa.binary()),
                "sketch": pa.array([registers(s).tobytes() for s in sets], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return rows


def decode(batch: pa.RecordBatch | pa.Table, sets: str, sketches: str) -> tuple[list[np.ndarray], np.ndarray]:
    found = [np.frombuffer(x.as_py(), np.uint64) for x in batch.column(sets)]
    data = b"".join(x.as_py() for x in batch.column(sketches))
    return found, np.frombuffer(data, "<i2").reshape(-1, REGISTERS)


def likely_components(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and the other ``component`` of its buckets that may hold a similar node, by their sketches.

    Nodes outside the component of a bucket's hub are compared with all nodes of the bucket,
    in tiles of at most about BLOCK_NODES by BLOCK_NODES.  Blocks of the hub's component have
    negative numbers and never meet each other.
    """
    main = members.where("node = hub").select("band", F.col("component").alias("main"))
    sided = members.join(main, "band").withColumn("inside", F.col("component") == F.col("main"))
    blocks = [F.ceil(F.count_if(side) / BLOCK_NODES).cast("int") for side in (F.col("inside"), ~F.col("inside"))]
    counted = sided.groupBy("band").agg(blocks[0].alias("ins"), blocks[1].alias("outs"))
    spot = F.xxhash64("node")
    homes = sided.join(counted, "band").withColumn(
        "home", F.when(F.col("inside"), -1 - F.pmod(spot, "ins")).otherwise(F.pmod(spot, "outs")).cast("int")
    )
    first = F.when(F.col("inside"), F.lit(0)).otherwise(-F.col("ins"))
    met = homes.withColumn("other", F.explode(F.sequence(first, F.col("outs") - 1)))
    met = met.select("node", "component", "band", "home", F.greatest("home", "other").alias("i"), F.least("home", "other").alias("j"))
    known = sets.select("node", (F.octet_length("shingles") / 8).cast("long").alias("n_shingles"), "sketch")

    def meet(rows: pa.Table) -> pa.Table:
        node, component, home, sizes = (rows[c].to_numpy() for c in ("node", "component", "home", "n_shingles"))
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), "<i2").reshape(-1, REGISTERS)
        there = np.flatnonzero(home == home.min())
        theirs, pairs, found = sketches[there], [np.empty((0, 2), np.int64)], set()
        for r in np.flatnonzero(home == home.max()):
            near = (component[there] != component[r]) & ((home[there] != home[r]) | (node[there] < node[r]))
            near &= 100 * np.minimum(sizes[there], sizes[r]) >= percent * np.maximum(sizes[there], sizes[r])
            near = np.flatnonzero(near)
            near = there[near[(theirs[near] == sketches[r]).sum(axis=1) >= fewest_equal(percent)]]
            pairs.append(np.column_stack([np.full(len(near), r), near]))
        one, other = np.concatenate(pairs).T
        for at in range(0, len(one), PAIRS_AT_ONCE):
            a, b = one[at : at + PAIRS_AT_ONCE], other[at : at + PAIRS_AT_ONCE]
            likely = may_reach(sketches[a], sketches[b], sizes[a], sizes[b], percent / 100)
            found.update(zip(node[a[likely]].tolist(), component[b[likely]].tolist()))
        return pa.table({"node": pa.array([n for n, _ in found], pa.int64()), "component": pa.array([c for _, c in found], pa.int64())})

    return met.join(known, "node").groupBy("band", "i", "j").applyInArrow(meet, "node long, component long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with ``n_shingles``, ``component_id`` and ``leads``.

    ``docs`` has ``doc_id`` and ``text``; its other columns are dropped.  Documents are
    linked if the common shingles are at least ``percent`` percent of all distinct ones.
    ``component_id`` is the smallest ``doc_id`` reachable over links.  ``leads`` marks one
    row of each component, one with the smallest id.  Null and wordless texts have no
    shingles and are linked with nothing.  Repeated rows are each returned.
    """
    source = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_hash long, n_shingles long, set_key binary, bands array<long>"
    rows = saved(source.mapInArrow(sketched(words), schema).withColumn("row", F.monotonically_increasing_id()))
    first = F.min(F.struct("doc_id", "text_hash")).alias("first")
    nodes = rows.where("n_shingles > 0").groupBy("set_key").agg(first, F.any_value("bands").alias("bands"))
    nodes = saved(nodes.withColumn("node", F.monotonically_increasing_id()))

    banded = nodes.select("node", F.explode("bands").alias("band"))
    crowds = banded.groupBy("band").agg(F.count("*").alias("crowd")).where("crowd > 1")
    shared = saved(banded.join(crowds, "band"))
    company = shared.groupBy("node").agg(F.sum("crowd").alias("company"))
    hubs = shared.join(company, "node").groupBy("band").agg(F.max(F.struct("company", "node")).alias("most"))
    buckets = saved(shared.join(hubs, "band").select("node", "band", F.col("most.node").alias("hub")))

    texts = nodes.join(buckets.select("node").distinct(), "node", "left_semi").select("node", "first.*")
    texts = broadcast_if_small(texts)
    same_row = source.doc_id.eqNullSafe(texts.doc_id) & source.text_hash.eqNullSafe(texts.text_hash)
    sets = source.join(texts, same_row).select("node", "text").mapInArrow(
        full_sets(words), "node long, shingles binary, sketch binary"
    )
    sets = saved(sets.dropDuplicates(["node"]))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, one = decode(batch, "shingles", "sketch")
            b, other = decode(batch, "hub_shingles", "hub_sketch")
            size, sizes = np.array([len(x) for x in a]), np.array([len(x) for x in b])
            likely = may_reach(one, other, size, sizes, percent / 100)
            linked = [bool(l) and similar(x, y, percent) for l, x, y in zip(likely, a, b)]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    stars = buckets.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    mine = sets.select(F.col("node").alias("a"), "shingles", "sketch")
    hubs = sets.select(F.col("node").alias("b"), F.col("shingles").alias("hub_shingles"), F.col("sketch").alias("hub_sketch"))
    links = saved(stars.join(mine, "a").join(hubs, "b").mapInArrow(confirm, "a long, b long"))

    labels = connected(links)
    members = buckets.join(labels, "node", "left")
    members = saved(members.select("node", "band", "hub", F.coalesce("component", "node").alias("component")))
    in_sets = members.select("node", "component").distinct()
    sizes = saved(in_sets.groupBy("component").agg(F.count("*").alias("size")))
    kinds = members.select("band", "component").distinct().groupBy("band").agg(F.count("*").alias("kinds"))
    kinds = saved(kinds.where("kinds > 1"))
    ranked = members.join(kinds.where(F.col("kinds") <= FEW_KINDS), "band").join(sizes, "component")
    ranked = ranked.select("node", "band", F.struct("size", "component").alias("own"))
    few = ranked.join(ranked.groupBy("band").agg(F.collect_set("own").alias("all")), "band")
    few = few.select("node", "own", F.explode("all").alias("target")).where("own < target").select("node", "target.component")
    many = members.join(kinds.where(F.col("kinds") > FEW_KINDS).select("band"), "band")
    asked = saved(few.union(likely_components(many, sets, percent)).distinct().join(sizes, "component"))
    place = ["component", "block"]
    blocks = F.ceil(F.col("size") / BLOCK_NODES).cast("int")
    asking = asked.select("node", "component", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    asking = asking.join(sets.toDF("node", "shingles", "sketch"), "node").toDF("node", *place, "shingles", "sketch")
    targets = in_sets.join(asked.select("component").distinct(), "component", "left_semi").join(sizes, "component")
    targets = targets.select("node", "component", F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, int]] = []
        if len(left) and len(right):
            sets, sketches = decode(left, "shingles", "sketch")
            sizes, ids = np.array([len(s) for s in sets]), left["node"].to_pylist()
            for node, own, sketch in zip(right["node"].to_pylist(), *decode(right, "shingles", "sketch")):
                fit = np.flatnonzero(100 * np.minimum(sizes, len(own)) >= percent * np.maximum(sizes, len(own)))
                equal = (sketches[fit] == sketch).sum(axis=1)
                fit, equal = fit[equal >= fewest_equal(percent)], equal[equal >= fewest_equal(percent)]
                likely = may_reach(sketch, sketches[fit], len(own), sizes[fit], percent / 100) if len(fit) else []
                nearest = fit[likely][np.argsort(-equal[likely], kind="stable")] if len(fit) else fit
                hit = next((i for i in nearest if similar(own, sets[i], percent)), None)
                if hit is not None:
                    found.append((node, ids[hit]))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    more = targets.join(sets, "node").groupBy(*place).cogroup(asking.groupBy(*place)).applyInArrow(search, "a long, b long")
    labels = connected(saved(links.union(more)))

    named = nodes.select("node", "set_key", F.col("first.doc_id").alias("first_id")).join(labels, "node", "left")
    named = saved(named.withColumn("component", F.coalesce("component", "node")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    answer = named.join(smallest, "component").select("set_key", "component", "component_id")
    result = rows.drop("bands").join(answer, "set_key", "left")
    lone = F.col("component").isNull()
    leader = Window.partitionBy(F.coalesce("component", -1 - F.col("row"))).orderBy("doc_id", "row")
    return result.select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.when(lone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        (F.row_number().over(leader) == 1).alias("leads"),
    )
