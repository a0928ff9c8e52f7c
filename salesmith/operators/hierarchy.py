"""Walks up a manager hierarchy stored as an adjacency list.

Nothing stops a manager link from naming an unknown rep or from forming a
cycle, and depth is unbounded, so the walk is iterative: each round extends
every unfinished walk by one link with a join against the link table, and
stops a walk at a missing manager or at a rep already on it.  Only the
unfinished walks take part in the next round; finished walks are written
aside.  Rounds cut their lineage with a reliable checkpoint, so a long chain
neither grows the plan nor depends on a lost executor's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmith.session import ensure_checkpoint_dir

WALK_COLUMNS = ["rep_id", "cur", "chain", "on_cycle"]


def manager_walks(reps: DataFrame, rep_col: str = "sales_rep_id", manager_col: str = "manager_id") -> DataFrame:
    """One row per rep: the managers reached, in walk order, and whether a cycle stopped it.

    Columns: ``rep_id``, ``chain`` (array of rep ids after the rep itself),
    ``on_cycle``.  ``reps`` must have unique rep ids.
    """
    spark = reps.sparkSession
    ensure_checkpoint_dir(spark)
    ids = reps.select(F.col(rep_col).alias("id"))
    links = (
        reps.select(F.col(rep_col).alias("cur"), F.col(manager_col).alias("nxt"))
        .where(F.col("nxt").isNotNull())
        .join(ids.withColumnRenamed("id", "nxt"), "nxt", "left_semi")
    )
    active = reps.select(
        F.col(rep_col).alias("rep_id"),
        F.col(rep_col).alias("cur"),
        F.array().cast("array<bigint>").alias("chain"),
        F.lit(False).alias("on_cycle"),
    )
    finished: list[DataFrame] = []
    while True:
        step = active.join(links, "cur", "left")
        nxt = F.col("nxt")
        seen = (nxt == F.col("rep_id")) | F.array_contains(F.col("chain"), nxt)
        stepped = step.select(
            "rep_id",
            F.when(nxt.isNull() | seen, F.col("cur")).otherwise(nxt).alias("cur"),
            F.when(nxt.isNull() | seen, F.col("chain"))
            .otherwise(F.concat(F.col("chain"), F.array(nxt)))
            .alias("chain"),
            F.coalesce(seen, F.lit(False)).alias("on_cycle"),
            (nxt.isNull() | seen).alias("done"),
        ).checkpoint(eager=True)
        finished.append(stepped.where(F.col("done")).select(*WALK_COLUMNS))
        active = stepped.where(~F.col("done")).select(*WALK_COLUMNS)
        if active.isEmpty():
            break
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out.select("rep_id", "chain", "on_cycle")


def management_chain(sales_team: DataFrame) -> DataFrame:
    """Each rep's chain of managers to the top, with depth, top rep and cycle flag."""
    walks = manager_walks(sales_team)
    return walks.select(
        F.col("rep_id").alias("sales_rep_id"),
        "chain",
        F.size("chain").cast("int").alias("depth"),
        F.coalesce(F.try_element_at("chain", F.lit(-1)), F.col("rep_id")).alias("top_rep_id"),
        "on_cycle",
    )


def team_membership(sales_team: DataFrame) -> DataFrame:
    """(leader, member) pairs: the member reaches the leader by zero or more links."""
    walks = manager_walks(sales_team)
    return walks.select(
        F.col("rep_id").alias("member"),
        F.explode(F.concat(F.array(F.col("rep_id")), F.col("chain"))).alias("leader"),
    ).distinct()
