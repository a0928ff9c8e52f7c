"""Writing the stored tables laid out for their common access paths.

The tables are written once per change, to a new folder, never over a
folder being read.  Layout stands in for indexes:

* ``order_headers`` is partitioned by order month (``order_month``, null
  dates kept in the default partition) so date filters prune folders, and
  sorted by customer within each file so min/max statistics skip row groups
  for customer lookups; rep lookups get a Parquet bloom filter;
* ``order_details`` is range-partitioned and sorted by ``order_id`` (the key
  every revenue report joins on), with a bloom filter on ``product_id``;
* ``customers`` is range-partitioned and sorted by country and province;
* ``products`` is sorted by category.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmith.sources import schemas
from salesmith.sources.tables import LAST_IDS, SalesTables, read_table, table_path

PARTITION_COLUMNS = {"order_headers": "order_month"}

SORT_KEYS = {
    "customers": ["country", "province", "customer_id"],
    "products": ["category", "product_id"],
    "order_headers": ["customer_id", "order_id"],
    "order_details": ["order_id", "order_detail_id"],
    "sales_team": ["sales_rep_id"],
    "sales_targets": ["sales_rep_id", "start_date", "target_id"],
}

BLOOM_COLUMNS = {"order_headers": ["sales_rep_id"], "order_details": ["product_id"]}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the session's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under a path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def file_count(spark: SparkSession, path: str) -> int:
    """Number of data files under a path (hidden and marker files excluded)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(p, True)
    n = 0
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            n += 1
    return n


def require_new(spark: SparkSession, path: str) -> None:
    if path_exists(spark, path):
        raise FileExistsError(f"{path} exists; tables are written to a new folder only")


def laid_out(name: str, df: DataFrame, partitions: int) -> DataFrame:
    """The table arranged for its access paths (see the module docstring)."""
    keys = SORT_KEYS[name]
    if name == "order_headers":
        return (
            df.withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
            .repartition(partitions, "order_month")
            .sortWithinPartitions(*keys)
        )
    if name in ("order_details", "customers"):
        return df.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)
    return df.sortWithinPartitions(*keys)


def write_table(name: str, df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write one stored table, laid out, to a path that must not exist yet."""
    spark = df.sparkSession
    require_new(spark, path)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = laid_out(name, df.select(*schemas.STORED_TABLES[name].fieldNames()), n).write.mode("errorifexists")
    for col in BLOOM_COLUMNS.get(name, []):
        writer = writer.option(f"parquet.bloom.filter.enabled#{col}", "true")
    if name in PARTITION_COLUMNS:
        writer = writer.partitionBy(PARTITION_COLUMNS[name])
    writer.parquet(path)


def write_tables(t: SalesTables, root: str, names: list[str] | None = None) -> None:
    """Write the bundle's tables (all six by default) under a new folder.

    The last key used per table (stored maximum or the bundle's recorded
    last id, whichever is larger) is written beside them as ``_last_ids``, so
    keys freed by deletes are not given out again.
    """
    spark = t.customers.sparkSession
    require_new(spark, root)
    written = [name for name in SalesTables.NAMES if names is None or name in names]
    ids = []
    for name in written:
        write_table(name, t.table(name), table_path(root, name))
        # The key column read back from the files, not the plan that made them.
        key = schemas.KEYS[name]
        stored = read_table(spark, root, name).agg(F.max(key)).first()[0]
        ids.append((name, max(int(stored or 0), int(t.last_ids.get(name, 0)))))
    spark.createDataFrame(ids, "table_name string, last_id long").coalesce(1).write.json(f"{root.rstrip('/')}/{LAST_IDS}")


def compact(spark: SparkSession, src: str, dst: str, target_bytes: int, partition_by: list[str] | None = None) -> int:
    """Rewrite the files under ``src`` as files of about ``target_bytes`` in ``dst``.

    Returns the number of output files requested.  Rows are unchanged,
    repeats included; the source is only read.
    """
    require_new(spark, dst)
    df = spark.read.parquet(src)
    n = max(1, math.ceil(folder_bytes(spark, src) / max(1, target_bytes)))
    writer = df.repartition(n).write.mode("errorifexists")
    if partition_by:
        writer = df.repartition(n, *partition_by).write.mode("errorifexists").partitionBy(*partition_by)
    writer.parquet(dst)
    return n


def append_table(name: str, df: DataFrame, store: str) -> None:
    """Append rows to a stored table folder as new files, laid out like the rest.

    Appending adds files and never rewrites existing ones, so readers of the
    folder see the old rows plus the new ones once the write commits.
    """
    writer = df.select(*schemas.STORED_TABLES[name].fieldNames())
    if name == "order_headers":
        writer = writer.withColumn("order_month", F.date_format("order_date", "yyyy-MM"))
    out = writer.write.mode("append")
    for col in BLOOM_COLUMNS.get(name, []):
        out = out.option(f"parquet.bloom.filter.enabled#{col}", "true")
    if name in PARTITION_COLUMNS:
        out = out.partitionBy(PARTITION_COLUMNS[name])
    out.parquet(table_path(store, name))
