"""Dataset jobs: load, expose to SQL, persist, compact and publish.

Every job that writes goes to a folder that does not exist yet and reports
what it reads back from there, so a reader of the result sees exactly what
was persisted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesmith.plans import reports
from salesmith.sources import schemas
from salesmith.sources.layout import compact, require_new, write_table, write_tables
from salesmith.sources.tables import SalesTables, load_tables, read_table, stats_of


def reset_dataset(spark: SparkSession, out: str) -> SalesTables:
    """Create the six tables empty, with their declared schemas, in a new folder.

    Starting over never deletes: callers switch to the new folder, and
    running it again simply yields another empty dataset of the same shape.
    """
    require_new(spark, out)
    empty = SalesTables(*(spark.createDataFrame([], schemas.STORED_TABLES[n]) for n in SalesTables.NAMES))
    write_tables(empty, out)
    return load_tables(spark, out)


def load_report(t: SalesTables) -> DataFrame:
    """Row count and key sum per stored table, as read with declared schemas."""
    return stats_of(t.items())


STANDING_REPORTS = {
    "monthly_sales_summary": reports.monthly_sales_summary,
    "sales_team_performance": reports.sales_team_performance,
    "customer_lifetime_value": reports.customer_lifetime_value,
    "product_performance": reports.product_performance,
}


def register_report_views(t: SalesTables) -> DataFrame:
    """Register the six tables and four standing reports as temporary views.

    Returns one row per name with its kind and the row count a
    ``SELECT *`` over it returns.
    """
    spark = t.customers.sparkSession
    for name, df in t.items():
        df.createOrReplaceTempView(name)
    for name, build in STANDING_REPORTS.items():
        build(t).createOrReplaceTempView(name)
    kinds = [(name, "table") for name, _ in t.items()] + [(name, "view") for name in STANDING_REPORTS]
    counts = [
        spark.sql(f"SELECT '{name}' AS name, '{kind}' AS kind, count(*) AS row_count FROM {name}")
        for name, kind in kinds
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def write_sales_tables(t: SalesTables, out: str) -> DataFrame:
    """Persist the six tables laid out under ``out`` and report them read back."""
    spark = t.customers.sparkSession
    write_tables(t, out)
    return load_report(load_tables(spark, out))


def compact_table(spark: SparkSession, name: str, src: str, dst: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Rewrite a table stored as many small files into few files, rows unchanged."""
    compact(spark, src, dst, target_bytes)
    return read_table(spark, "", name, path=dst)


def dedupe_order_lines(t: SalesTables, out: str) -> DataFrame:
    """Order lines with each distinct stored row once, written to ``out`` and read back.

    ``distinct`` compares nulls as equal and aggregates map-side, so a line
    stored many times is collapsed before the shuffle.
    """
    spark = t.customers.sparkSession
    write_table("order_details", t.order_details.distinct(), out)
    return read_table(spark, "", "order_details", path=out)


def refresh_report_tables(t: SalesTables, base: str) -> DataFrame:
    """Recompute the standing reports into a new version folder, then publish it.

    Each refresh writes all four reports under ``base/version=<id>`` and only
    then appends a one-line record to ``base/_published``; readers take the
    newest published version (:func:`published_version`), so none sees a mix
    of old and new reports.
    """
    spark = t.customers.sparkSession
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    folder = f"{base.rstrip('/')}/version={version}"
    require_new(spark, folder)
    for name, build in STANDING_REPORTS.items():
        build(t).write.mode("errorifexists").parquet(f"{folder}/{name}")
    record = spark.createDataFrame([(version, folder)], "version string, folder string")
    record.coalesce(1).write.mode("append").json(f"{base.rstrip('/')}/_published")
    counts = [
        spark.read.parquet(f"{folder}/{name}").agg(F.lit(name).alias("report_name"), F.count(F.lit(1)).alias("row_count"))
        for name in STANDING_REPORTS
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def published_version(spark: SparkSession, base: str) -> str:
    """The folder of the newest fully written report version."""
    rows = spark.read.json(f"{base.rstrip('/')}/_published").orderBy(F.col("version").desc()).limit(1).collect()
    if not rows:
        raise FileNotFoundError(f"no published report version under {base}")
    return rows[0]["folder"]


def export_monthly_summary(t: SalesTables, out: str) -> DataFrame:
    """Write the monthly sales summary with one subfolder per year_month.

    Rows with a null month go to the default partition folder.  Returns the
    rows per month read back from ``out``.
    """
    spark = t.customers.sparkSession
    require_new(spark, out)
    summary = reports.monthly_sales_summary(t)
    summary.repartition("year_month").write.mode("errorifexists").partitionBy("year_month").parquet(out)
    back_schema = StructType(
        [f for f in summary.schema.fields if f.name != "year_month"] + [StructField("year_month", StringType())]
    )
    back = spark.read.schema(back_schema).parquet(out)
    return back.groupBy("year_month").agg(F.count(F.lit(1)).alias("row_count"))


def changed_table_stats(t: SalesTables, names: list[str], out: str) -> DataFrame:
    """Write the named tables of a changed bundle to ``out`` and report them read back."""
    spark = t.customers.sparkSession
    write_tables(t, out, names)
    return stats_of([(n, read_table(spark, out, n)) for n in names])
