"""Batch key assignment and keep-one-per-key selection.

New rows get increasing keys that continue after the last key used, without a
global window (which would run on one partition):

1. checkpoint the batch, so the range sampling and the shuffle read it once
   instead of recomputing the plan that produced it;
2. range-partition on the sort columns, sort within partitions and
   checkpoint again, so partition contents stay fixed if a task is re-run;
3. number rows inside each partition: ``monotonically_increasing_id`` holds
   the partition index in its upper bits and the row's position within the
   partition in its lower 33 bits, and the checkpoint makes both stable;
4. add the cumulative size of all earlier partitions, taken from a table with
   one row per partition (its size is bounded by the partition count, so it
   is safe to broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmith.operators.ranking import partition_offsets
from salesmith.session import ensure_checkpoint_dir

ROW_BITS = 33


def assign_ids(
    rows: DataFrame,
    id_col: str,
    order_by: Sequence[str | Column],
    last_id: int | Column,
    partitions: int | None = None,
    stored: bool = False,
) -> DataFrame:
    """Add ``id_col`` = last_id + rank of the row in ``order_by`` (from 1).

    ``order_by`` must order the rows totally (end it with a unique column)
    for the numbering to be reproducible.  The result does not depend on how
    the input is split or ordered, and is cheap to read repeatedly.  ``stored``
    rows come straight from files and are not saved again before sorting.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows if stored else rows.checkpoint(eager=True)
    ranged = rows.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    numbered = ranged.withColumns(
        {"_pid": F.shiftrightunsigned(mid, ROW_BITS), "_idx": mid.bitwiseAND(F.lit((1 << ROW_BITS) - 1))}
    )
    offsets = partition_offsets(numbered.withColumn("_pid", F.col("_pid").cast("int")))
    base = last_id if isinstance(last_id, Column) else F.lit(int(last_id))
    return (
        numbered.withColumn("_pid", F.col("_pid").cast("int"))
        .join(F.broadcast(offsets), "_pid")
        .withColumn(id_col, (base + F.col("_offset") + F.col("_idx") + 1).cast("bigint"))
        .drop("_pid", "_idx", "_offset")
    )


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` values per ``keys``.

    A max over a struct (order columns first) is a hash aggregate with map-side
    partial aggregation, so a key holding a third of all rows does not end up
    buffered in one task the way a window partition would.
    """
    others = [c for c in rows.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in others])
    best = rows.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._v_{c}").alias(c) for c in others]).select(*rows.columns)


def first_flag(rows: DataFrame, key: Column | str, order: Sequence[str], flag: str) -> DataFrame:
    """Add ``flag``: true for the earliest row (by ``order``) of each non-null key.

    The earliest order values per key come from a partially aggregated min,
    then are joined back; only rows with a null key get a null flag.
    """
    k = F.col(key) if isinstance(key, str) else key
    tagged = rows.withColumn("_k", k)
    firsts = (
        tagged.where(F.col("_k").isNotNull())
        .groupBy("_k")
        .agg(F.min(F.struct(*[F.col(c) for c in order])).alias("_earliest"))
    )
    return (
        tagged.join(firsts, "_k", "left")
        .withColumn(
            flag,
            F.when(F.col("_k").isNotNull(), F.col("_earliest") == F.struct(*[F.col(c) for c in order])),
        )
        .drop("_k", "_earliest")
    )
