"""Approximate search for the largest inner products, with a statistical stopping test.

Vectors get one more component so that the largest inner product becomes the smallest
distance.  Random Gaussian projections (2-stable) keep distances on average: the squared
projected distance over the squared true one follows a chi-square distribution.  Each
block of vectors has a kd-tree over its few projected dimensions.  A query visits the
tree's leaves by projected distance and verifies their vectors, until the next leaf is
so far away that a nearer vector would lie there with a small probability only.
"""

from __future__ import annotations

from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmith.llm.shared import saved

PROJECTIONS = 8


def chi_square_quantile(p: float, degrees: int = PROJECTIONS) -> float:
    """Quantile for an even number of degrees of freedom, by bisection of the closed form."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        term = total = 1.0
        for i in range(1, degrees // 2):
            term *= x / 2 / i
            total += term
        low, high = (x, high) if 1 - exp(-x / 2) * total < p else (low, x)
    return low


def tree_leaves(points: np.ndarray, leaf_size: int) -> list[np.ndarray]:
    """Row numbers per leaf of a kd-tree that halves the widest dimension at its median."""
    waiting, leaves = [np.arange(len(points))], []
    while waiting:
        rows = waiting.pop()
        if len(rows) <= leaf_size:
            leaves.append(rows)
            continue
        part = points[rows]
        order = np.argpartition(part[:, np.ptp(part, axis=0).argmax()], len(rows) // 2)
        waiting += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All products, summed in the order of the components, so equal vectors score equally."""
    total = np.zeros((len(queries), len(vectors)))
    for d in range(queries.shape[1]):
        total += np.multiply.outer(queries[:, d], vectors[:, d])
    return total


class Block:
    """An index over one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, directions: np.ndarray, longest: float, leaf_size: int = 256):
        lift = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        projected = np.column_stack([vectors, lift]) @ directions
        self.longest, self.directions = longest, directions
        leaves = tree_leaves(projected, leaf_size)
        self.leaves = [(ids[rows], vectors[rows]) for rows in leaves]
        self.low = np.array([projected[rows].min(axis=0) for rows in leaves])
        self.high = np.array([projected[rows].max(axis=0) for rows in leaves])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best ids and scores found per query (-1 where there are fewer)."""
        best = np.full((len(queries), k), -np.inf)
        found = np.full((len(queries), k), -1, np.int64)
        at = np.column_stack([queries, np.zeros(len(queries))]) @ self.directions
        apart = np.zeros((len(queries), len(self.leaves)))
        for d in range(at.shape[1]):
            beside = np.maximum(self.low[:, d] - at[:, d, None], at[:, d, None] - self.high[:, d])
            apart += np.maximum(beside, 0) ** 2
        order, norms = np.argsort(apart, axis=1), (queries**2).sum(axis=1)
        active, step, taken = np.arange(len(queries)), 0, 1
        while step < len(self.leaves) and len(active):
            nearest = order[active, step]
            limit = reach * np.maximum(norms[active] + self.longest**2 - 2 * best[active, -1], 0)
            active = active[apart[active, nearest] <= limit]
            todo = order[active, step : step + taken]
            for leaf in np.unique(todo):
                rows = active[(todo == leaf).any(axis=1)]
                ids, vectors = self.leaves[leaf]
                scores = inner_products(queries[rows], vectors)
                scores[query_ids[rows, None] == ids] = -np.inf
                scores, ids = np.hstack([best[rows], scores]), np.hstack([found[rows], np.tile(ids, (len(rows), 1))])
                top = np.lexsort((ids, -scores), axis=1)[:, :k]
                best[rows], found[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(ids, top, 1)
            step, taken = step + taken, taken * 2
        found[np.isneginf(best)] = -1
        return found, best


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, certainty: float = 0.98, block_rows: int = 16_000) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, best first.

    Both inputs have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score`` in double precision; equal scores go by the smaller id.  A
    query never finds its own id.  Vectors that are null, all zero, or hold null or
    non-finite components take no part, on either side; nor do vectors of another length
    than most.  A vector that is missed lies, for each query, beyond a test passed with
    probability ``certainty``.  Of identical vectors only the ``k + 1`` smallest ids are
    searched, as no result can hold more.  Repeated rows count once.
    """
    sound = (
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>").alias("embedding")
        return rows.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), vector).distinct()

    known = usable(vectors)
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    known = saved(known.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"))
    squares = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)
    shape = known.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max(squares).alias("far"))
    row = shape.orderBy(F.desc("n"), "size").first()
    result = "query_id long, vec_id long, score double"
    if row is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, rows, longest = row["size"], row["n"], float(np.sqrt(row["far"]))
    known = known.where(F.size("embedding") == size)
    asked = usable(queries).where(F.size("embedding") == size)
    blocks = max(1, -(-rows // block_rows))
    directions = np.random.default_rng(17).standard_normal((size + 1, PROJECTIONS))
    reach = chi_square_quantile(certainty)

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)

    def search(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[pa.Table] = []
        if len(left) and len(right):
            left, right = left.combine_chunks(), right.combine_chunks()
            block = Block(left["vec_id"].to_numpy(), matrix(left["embedding"].combine_chunks()), directions, longest)
            ids = right["vec_id"].to_numpy()
            for i in range(0, len(ids), 1000):
                part = ids[i : i + 1000]
                found, score = block.search(part, matrix(right["embedding"].slice(i, 1000).combine_chunks()), k, reach)
                there = found >= 0
                out.append(
                    pa.table({"query_id": np.repeat(part, there.sum(axis=1)), "vec_id": found[there], "score": score[there]})
                )
        return pa.concat_tables(out) if out else pa.table({"query_id": [], "vec_id": [], "score": []})

    spread = known.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    everywhere = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = spread.groupBy("block").cogroup(everywhere.groupBy("block")).applyInArrow(search, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
