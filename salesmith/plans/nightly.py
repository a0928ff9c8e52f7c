"""The nightly update of a whole store, published as one new version.

A store keeps its versions in folders of their own: all six tables, the standing reports,
what was refused and why, and ledgers of the requests, feed lines and sign-ups dealt with.
A version counts only once its name stands in ``_committed``, which is written last and in
one piece.  So readers see all of a night's work or none of it, and a run that stops midway
leaves nothing behind that the next run would read: it starts again from the last version.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmith.functions.measures import month_label
from salesmith.plans import changes, intake
from salesmith.plans.datasets import STANDING_REPORTS
from salesmith.plans.publish import new_headers
from salesmith.sources import schemas
from salesmith.session import ensure_checkpoint_dir
from salesmith.sources.layout import append_table, path_exists, write_tables
from salesmith.sources.tables import SalesTables, load_tables

COMMITTED = "_committed"
TABLES = "tables"
REVENUE = {
    "monthly_sales_summary": "total_sales",
    "sales_team_performance": "total_sales",
    "customer_lifetime_value": "total_spent",
    "product_performance": "total_revenue",
}
REFERENCES = [*schemas.FOREIGN_KEYS, ("sales_team", "order_id", "order_headers", "order_id"), ("sales_team", "manager_id", "sales_team", "sales_rep_id")]


def current_version(spark: SparkSession, store: str) -> str | None:
    """Folder of the newest committed version; None before the first."""
    path = f"{store.rstrip('/')}/{COMMITTED}"
    if not path_exists(spark, path):
        return None
    newest = spark.read.schema("version string").json(path).agg(F.max("version")).first()[0]
    return newest and f"{store.rstrip('/')}/{newest}"


def with_used_keys(t: SalesTables) -> SalesTables:
    """The tables with ``last_ids`` that cover every key stored or referred to."""
    ids = {name: int(t.last_ids.get(name, 0)) for name in SalesTables.NAMES}
    for name in SalesTables.NAMES:
        named = [(schemas.KEYS[name], name), *((col, parent) for table, col, parent, _ in REFERENCES if table == name)]
        most = t.table(name).agg(*[F.max(col) for col, _ in named]).first()
        for (_, owner), key in zip(named, most):
            ids[owner] = max(ids[owner], int(key or 0))
    return SalesTables(*(t.table(name) for name in SalesTables.NAMES), last_ids=ids)


def _unseen(rows: DataFrame, ledger: DataFrame | None, keys: list[str]) -> DataFrame:
    return rows if ledger is None else rows.join(ledger.select(*keys), keys, "left_anti")


def _ledger(old: DataFrame | None, new: DataFrame) -> DataFrame:
    return new if old is None else old.unionByName(new)


def nightly_update(
    spark: SparkSession, store: str, start: SalesTables, requests: DataFrame, feed: DataFrame, signups: DataFrame, as_of
) -> DataFrame:
    """Apply admin changes, record feed sales, take in sign-ups and rebuild the standing reports.

    Works on the store's current version, or on ``start`` if it has none yet, and commits
    a new one.  Requests, feed lines and sign-ups that an earlier version has dealt with
    are skipped; if none is left, nothing is written.  Returns a row per table and report.
    """
    before = current_version(spark, store)
    ledger = lambda name: spark.read.parquet(f"{before}/_done/{name}") if before else None
    seen = {name: ledger(name) for name in ("requests", "messages", "lines", "signups")}
    queue = _unseen(requests.dropDuplicates(["request_id"]), seen["requests"], ["request_id"])
    messages = _unseen(feed.dropDuplicates(["feed_line_id"]), seen["messages"], ["feed_line_id"])
    arrived = _unseen(intake.distinct_signups(signups), seen["signups"], ["signup_id"])
    if before and queue.isEmpty() and messages.isEmpty() and arrived.isEmpty():
        return version_summary(spark, before)

    version = f"version={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    folder = f"{store.rstrip('/')}/{version}"
    t = with_used_keys(load_tables(spark, f"{before}/{TABLES}") if before else start)
    write_tables(changes.apply_change_requests(t, queue), f"{folder}/{TABLES}")
    changes.unapplied_requests(queue).withColumn("reason", F.lit("unknown entity or action")).write.parquet(
        f"{folder}/_quarantine/change_requests"
    )
    t = SalesTables(*(df for _, df in load_tables(spark, f"{folder}/{TABLES}").items()), last_ids=t.last_ids)

    # What the checks find is saved, since both the refused and the accepted rows come from it.
    ensure_checkpoint_dir(spark)
    checked = _unseen(intake.checked_feed_lines(t, feed, as_of), seen["lines"], ["order_ref", "line_no"]).checkpoint()
    checked.where((F.size("header_errors") > 0) | (F.size("line_errors") > 0)).write.parquet(f"{folder}/_quarantine/order_feed")
    lines = intake.accepted_feed_lines(t, feed, as_of, seen["lines"], checked).checkpoint()
    judged = intake.validate_signups(arrived, t.customers, as_of).checkpoint()
    judged.where(~F.col("accepted")).drop("accepted").write.parquet(f"{folder}/_quarantine/signups")
    joined = intake.ingest_customer_signups(t, arrived, as_of, judged)

    # No reader sees this version yet, so new rows can join the tables without writing those again.
    append_table("order_headers", new_headers(lines, seen["lines"]).repartition(month_label("order_date")), f"{folder}/{TABLES}")
    append_table("order_details", lines, f"{folder}/{TABLES}")
    append_table("customers", joined, f"{folder}/{TABLES}")

    after = load_tables(spark, f"{folder}/{TABLES}")
    for name, build in STANDING_REPORTS.items():
        build(after).write.parquet(f"{folder}/_reports/{name}")
    done = {
        "requests": _ledger(seen["requests"], queue.select("request_id")),
        "messages": _ledger(seen["messages"], messages.select("feed_line_id")),
        "lines": _ledger(seen["lines"], lines.select("order_ref", "line_no", "order_id")),
        "signups": _ledger(seen["signups"], judged.select("signup_id")),
    }
    for name, rows in done.items():
        rows.write.parquet(f"{folder}/_done/{name}")
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").json(f"{store.rstrip('/')}/{COMMITTED}")
    return version_summary(spark, folder)


def version_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every table and report of a version, and each report's total revenue."""
    count, none = F.count(F.lit(1)).alias("row_count"), F.lit(None).cast("decimal(38,6)").alias("revenue")
    tables = [df.agg(F.lit(name).alias("name"), count, F.max(none).alias("revenue")) for name, df in load_tables(spark, f"{folder}/{TABLES}").items()]
    reports = [
        spark.read.parquet(f"{folder}/_reports/{name}").agg(
            F.lit(name).alias("name"), count, F.sum(column).cast("decimal(38,6)").alias("revenue")
        )
        for name, column in REVENUE.items()
    ]
    return reduce(DataFrame.unionByName, [*tables, *reports])
