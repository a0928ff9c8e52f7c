"""Exactly-once output for ``foreachBatch`` streams.

A micro-batch may run again after a failure or restart.  Each batch writes
its rows to ``<kind>/batch_id=<n>/attempt=<id>`` and only then records a
commit marker for that (batch, attempt).  Kinds that are looked up by key
are further split into hash buckets of that key, so a batch reads only the
buckets its keys fall in.  Readers take, per
batch, the committed attempt with the smallest id; a batch that already has
a commit is skipped when it runs again.  Nothing is ever deleted or
overwritten, so a crash at any point leaves either no commit (the batch is
redone) or a complete one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from salesmith.sources.layout import path_exists

COMMIT_SCHEMA = StructType([StructField("batch_id", LongType()), StructField("attempt", StringType())])


def new_attempt() -> str:
    return "a" + uuid.uuid4().hex[:16]


def _commits_path(base: str) -> str:
    return f"{base.rstrip('/')}/_commits"


def committed_batches(spark: SparkSession, base: str) -> DataFrame:
    """(batch_id, attempt) of every committed batch, the first attempt per batch."""
    path = _commits_path(base)
    if not path_exists(spark, path):
        return spark.createDataFrame([], COMMIT_SCHEMA)
    marks = spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").json(path)
    return marks.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def is_committed(spark: SparkSession, base: str, batch_id: int) -> bool:
    return committed_batches(spark, base).where(F.col("batch_id") == batch_id).limit(1).count() > 0


def bucket_of(col: str, buckets: int):
    """Stable hash bucket of a key column."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def write_part(
    df: DataFrame, base: str, kind: str, batch_id: int, attempt: str, bucket_by: str | None = None, buckets: int = 64
) -> None:
    """Write one batch's rows of ``kind``, optionally split into key buckets."""
    out = f"{base.rstrip('/')}/{kind}/batch_id={batch_id}/attempt={attempt}"
    if bucket_by:
        df.withColumn("bucket", bucket_of(bucket_by, buckets)).write.mode("errorifexists").partitionBy(
            "bucket"
        ).parquet(out)
    else:
        df.write.mode("errorifexists").parquet(out)


def commit(spark: SparkSession, base: str, batch_id: int, attempt: str) -> None:
    mark = spark.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA)
    mark.coalesce(1).write.mode("errorifexists").json(f"{_commits_path(base)}/b{batch_id}-{attempt}")


def committed_rows(
    spark: SparkSession,
    base: str,
    kind: str,
    schema: StructType,
    bucketed: bool = False,
    only_buckets: list[int] | None = None,
) -> DataFrame:
    """Rows of ``kind`` from committed attempts only, with their batch_id.

    For a bucketed kind, ``only_buckets`` restricts the read to those bucket
    folders (partition pruning).
    """
    extra = [StructField("batch_id", LongType()), StructField("attempt", StringType())]
    if bucketed:
        extra.append(StructField("bucket", IntegerType()))
    full = StructType(schema.fields + extra)
    path = f"{base.rstrip('/')}/{kind}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    rows = spark.read.schema(full).option("basePath", path).parquet(path)
    if bucketed and only_buckets is not None:
        rows = rows.where(F.col("bucket").isin(only_buckets))
    return rows.join(committed_batches(spark, base), ["batch_id", "attempt"], "left_semi")
