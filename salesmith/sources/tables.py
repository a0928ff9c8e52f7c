"""Typed scans of the stored and intake tables.

``load_tables`` returns a :class:`SalesTables` bundle.  Every table is read with
its declared schema; a stored file whose columns or types differ fails the
load rather than being cast silently, because a silent cast turns bad values
into nulls that the reports would then count as missing data.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from salesmith.sources import schemas
from salesmith.sources.schemas import TIMESTAMP_TYPES


# Partition columns derived from a table's own columns when it is written laid out.
DERIVED_PARTITION = {"order_headers": "order_month"}


class SchemaMismatch(ValueError):
    """A stored file does not have the declared columns and types."""


class SalesTables:
    """The six stored tables as lazy DataFrames.

    Each table may be given as a DataFrame or as a function returning one;
    a function runs on first use, so a job only reads (and checks) the
    tables it touches.  ``last_ids`` holds, per table, the largest key ever
    given out, which may exceed every stored key after deletes; new keys
    continue after it so keys are never reused.
    """

    NAMES = ("customers", "sales_team", "products", "order_headers", "order_details", "sales_targets")

    def __init__(
        self, customers, sales_team, products, order_headers, order_details, sales_targets, last_ids=None
    ):
        self._frames = dict(zip(self.NAMES, (customers, sales_team, products, order_headers, order_details, sales_targets)))
        self.last_ids: dict[str, int] = dict(last_ids or {})

    def table(self, name: str) -> DataFrame:
        frame = self._frames[name]
        if callable(frame) and not isinstance(frame, DataFrame):
            frame = frame()
            self._frames[name] = frame
        return frame

    customers = property(lambda self: self.table("customers"))
    sales_team = property(lambda self: self.table("sales_team"))
    products = property(lambda self: self.table("products"))
    order_headers = property(lambda self: self.table("order_headers"))
    order_details = property(lambda self: self.table("order_details"))
    sales_targets = property(lambda self: self.table("sales_targets"))

    def with_tables(self, **changed: DataFrame) -> "SalesTables":
        unknown = set(changed) - set(self.NAMES)
        if unknown:
            raise KeyError(f"unknown tables {sorted(unknown)}")
        frames = {**self._frames, **changed}
        return SalesTables(*(frames[n] for n in self.NAMES), last_ids=self.last_ids)

    def items(self):
        return [(name, self.table(name)) for name in self.NAMES]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _same_type(found: DataType, declared: DataType) -> bool:
    if isinstance(declared, TIMESTAMP_TYPES) and isinstance(found, TIMESTAMP_TYPES):
        return True
    return found.simpleString() == declared.simpleString()


def check_schema(name: str, found: StructType, declared: StructType) -> None:
    """Raise :class:`SchemaMismatch` unless names and types match in order."""
    got = [(f.name, f.dataType) for f in found.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if [n for n, _ in got] != [n for n, _ in want] or not all(
        _same_type(g, w) for (_, g), (_, w) in zip(got, want)
    ):
        raise SchemaMismatch(
            f"{name}: stored schema {found.simpleString()} differs from declared {declared.simpleString()}"
        )


def read_table(
    spark: SparkSession, root: str, name: str, path: str | None = None, every_file: bool = False
) -> DataFrame:
    """Read one stored or intake table, checked against its declared schema.

    Only the Parquet footers are consulted for the check; the data itself is
    read lazily, so filters and column pruning still reach the scan.  By default
    one footer stands for all; with ``every_file`` Spark reads all of them in
    parallel, and any file with another type or an extra column fails the read.
    A file that lacks a column is not noticed and reads as null there.
    """
    declared = schemas.STORED_TABLES.get(name) or schemas.INTAKE_TABLES[name]
    location = path or table_path(root, name)
    try:
        df = spark.read.option("mergeSchema", every_file).parquet(location)
    except Py4JJavaError as exc:
        if "CANNOT_MERGE_SCHEMAS" not in str(exc):
            raise
        raise SchemaMismatch(f"{name}: the stored files have columns of different types") from exc
    except AnalysisException as exc:
        # An existing folder without data files holds an empty table.
        if "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.read.schema(declared).parquet(location)
    # A table laid out by order month carries the derived partition column;
    # file statistics on order_date still skip other months' files.
    derived = [c for c in df.columns if c == DERIVED_PARTITION.get(name)]
    if derived:
        df = df.drop(*derived)
    check_schema(name, df.schema, declared)
    return df


LAST_IDS = "_last_ids"


def read_last_ids(spark: SparkSession, root: str) -> dict[str, int]:
    """The last keys given out per table, if the folder records them."""
    path = f"{root.rstrip('/')}/{LAST_IDS}"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return {}
    return {r["table_name"]: int(r["last_id"]) for r in spark.read.json(path).collect()}


def load_tables(spark: SparkSession, root: str, every_file: bool = False) -> SalesTables:
    """Typed scan of the six stored tables under ``root``, each read on first use."""

    def loader(name: str):
        return lambda: read_table(spark, root, name, every_file=every_file)

    return SalesTables(*(loader(name) for name in SalesTables.NAMES), last_ids=read_last_ids(spark, root))


def last_key(t: SalesTables, name: str) -> int:
    """The largest key used so far in a table: stored keys and recorded last ids."""
    key = schemas.KEYS[name]
    stored = t.table(name).agg(F.max(key)).first()[0]
    return max(int(stored or 0), int(t.last_ids.get(name, 0)))


def load_intake(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw intake table (sign-ups, order feed or change requests)."""
    return read_table(spark, root, name)


def table_stats(name: str, df: DataFrame) -> DataFrame:
    """One row: table name, stored row count and the sum of the first column."""
    key = df.columns[0]
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.col(key).cast("decimal(38,0)")).cast("decimal(38,0)").alias("key_sum"),
    )


def stats_of(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Row count and key sum per table, one row each, as a single result."""
    out = None
    for name, df in tables:
        one = table_stats(name, df)
        out = one if out is None else out.unionByName(one)
    return out
