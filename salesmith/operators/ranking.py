"""Global ranks without a global window.

``Window.orderBy`` with no partition moves every row to one task.  Instead
the distinct values and their counts (a partially aggregated histogram) are
range-partitioned and sorted; prefix sums run inside each range partition
(a window partitioned by the partition id, so each task holds one range),
and the totals of earlier partitions — one number per partition, a table
whose size is bounded by the partition count — are added back.  Equal values
always land in the same range partition, so ties are counted correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmith.session import ensure_checkpoint_dir


def partition_offsets(df: DataFrame, weight: str | None = None) -> DataFrame:
    """(_pid, _offset): rows (or summed ``weight``) in all earlier partitions.

    Only one number per partition reaches the driver, so the table is bounded
    by the partition count and safe to broadcast.
    """
    amount = F.sum(weight) if weight else F.count(F.lit(1))
    sizes = sorted((r[0], int(r[1] or 0)) for r in df.groupBy("_pid").agg(amount).collect())
    rows, running = [], 0
    for pid, size in sizes:
        rows.append((pid, running))
        running += size
    return df.sparkSession.createDataFrame(rows, "_pid int, _offset long")


def count_below(df: DataFrame, value: str, out: str, descending: bool = False, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the number of rows whose ``value`` is strictly lower (or higher).

    Rows with a null value get a null count and take no part.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    hist = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = (
        hist.repartitionByRange(n, order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    offsets = partition_offsets(ranged, "_n")
    counts = local.join(F.broadcast(offsets), "_pid").select(
        value, (F.col("_offset") + F.col("_before")).cast("bigint").alias(out)
    )
    return df.join(counts, value, "left")
