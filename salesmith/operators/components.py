"""Connected components of linked records.

Every node points to a smaller node of its component.  Each round nodes hook their
parent under the smallest grandparent seen across a link, and then point to their own
grandparent, so pointers double their reach and a chain of any length settles in a
logarithmic number of rounds.  All steps are joins and partially aggregated minimums:
no component is gathered in one task and no pairs within it are formed.  Each round is
checkpointed, which keeps the plan short and the result safe from lost executors.
Rounds over few pairs run in few tasks, since their many small files would outweigh the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmith.session import ensure_checkpoint_dir

PAIRS_A_TASK = 50_000


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the pairs ``a``, ``b``."""
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.where("a is not null and b is not null").select("a", "b")
    both = pairs.union(pairs.select("b", "a")).distinct().checkpoint(eager=True)
    tasks = 1 + both.count() // PAIRS_A_TASK
    both = both.coalesce(tasks)
    nodes = both.select(F.col("a").alias("node")).distinct().coalesce(tasks)
    nodes = nodes.select("node", F.col("node").alias("parent"), F.col("node").alias("top")).checkpoint(eager=True)
    while True:
        seen = both.join(nodes, both.b == nodes.node).coalesce(tasks).groupBy("a").agg(F.min("top").alias("least"))
        known = nodes.join(seen, nodes.node == seen.a).coalesce(tasks)
        offers = known.select(
            F.explode(
                F.array(
                    F.struct(F.col("parent").alias("node"), F.col("least").alias("to")),
                    F.struct("node", F.least("least", "top").alias("to")),
                )
            ).alias("offer")
        ).select("offer.node", "offer.to")
        parents = nodes.select("node", F.col("parent").alias("to")).union(offers).groupBy("node").agg(F.min("to").alias("parent"))
        parents = parents.coalesce(tasks).checkpoint(eager=True)
        tops = parents.select(F.col("node").alias("parent"), F.col("parent").alias("top"))
        before = nodes.select("node", F.col("top").alias("was"))
        updated = parents.join(tops, "parent").join(before, "node").coalesce(tasks).checkpoint(eager=True)
        nodes = updated.select("node", "parent", "top")
        if updated.where("top <> was").isEmpty():
            return nodes.select("node", F.col("top").alias("component"))


def components(links: DataFrame) -> DataFrame:
    """Smallest record id of each record's component.

    ``links`` has ``node`` (record id) and ``key`` (any link value; null links nothing);
    a record may have several keys.  Returns ``node`` and ``component`` for every node
    with a key.  Each key links its records to its smallest one.
    """
    ensure_checkpoint_dir(links.sparkSession)
    keyed = links.where("key is not null and node is not null").select("node", "key").distinct().checkpoint(eager=True)
    first = keyed.groupBy("key").agg(F.min("node").alias("b"))
    return connected(keyed.join(first, "key").select(F.col("node").alias("a"), "b"))
