"""A dataset kept as catalog tables: six stored tables and four report views.

The tables are external, each in a new folder below the session's shared root, so
dropping one takes it out of the catalog and leaves its files.  The report views belong
to the session and show the dataset that was filled or reset last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmith.plans.datasets import STANDING_REPORTS
from salesmith.session import new_folder
from salesmith.sources import schemas
from salesmith.sources.tables import SalesTables


def create_dataset(t: SalesTables, dataset: str) -> None:
    """Save the six tables under the catalog name ``dataset`` and create the report views over them."""
    spark = t.customers.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{dataset}`")
    folder = new_folder(spark, dataset)
    for name, df in t.items():
        df.write.option("path", f"{folder}/{name}").saveAsTable(f"`{dataset}`.`{name}`")
    stored = SalesTables(*(spark.table(f"`{dataset}`.`{name}`") for name in SalesTables.NAMES))
    for name, build in STANDING_REPORTS.items():
        build(stored).createOrReplaceTempView(name)


def require_external(spark: SparkSession, table: str) -> None:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Type'").first()
    if described["data_type"] != "EXTERNAL":
        raise ValueError(f"{table} owns its files, and dropping it would delete them; make it external first")


def reset_dataset(spark: SparkSession, dataset: str) -> DataFrame:
    """Drop the dataset's tables and views, whatever they hold, and create them anew without rows.

    Missing ones count as empty.  A table that owns its files is refused before anything
    is dropped.  Returns one row per table and view: ``name``, ``kind``, ``rows_before``,
    ``rows_after`` and ``columns``.
    """
    tables = {name: f"`{dataset}`.`{name}`" for name in SalesTables.NAMES}
    places = tables | {name: name for name in STANDING_REPORTS}
    there = {name for name, place in places.items() if spark.catalog.tableExists(place)}
    for name in there & tables.keys():
        require_external(spark, tables[name])
    before = {name: spark.table(place).count() if name in there else 0 for name, place in places.items()}
    for name in STANDING_REPORTS:
        spark.catalog.dropTempView(name)
    for place in tables.values():
        spark.sql(f"DROP TABLE IF EXISTS {place}")
    create_dataset(SalesTables(*(spark.createDataFrame([], schemas.STORED_TABLES[n]) for n in SalesTables.NAMES)), dataset)
    rows = [
        (name, "table" if name in tables else "view", before[name], spark.table(place).count(), spark.table(place).columns)
        for name, place in places.items()
    ]
    return spark.createDataFrame(
        rows, "name string, kind string, rows_before long, rows_after long, columns array<string>"
    ).orderBy(F.col("kind"), F.col("name"))
