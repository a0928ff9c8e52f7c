"""Appending ingested rows to a store, with quarantine and re-run safety.

A store is a folder of laid-out table folders (as written by
:func:`salesmith.sources.layout.write_tables`).  Ingest jobs append accepted
rows to it as new files, write rejected rows with their broken rules to
``_quarantine/<job>/run=<id>``, and — for the order feed, whose order numbers
the tables do not keep — append the recorded (order_ref, line_no) pairs to
``_feed_recorded``, so running the same feed again adds nothing twice.
Sign-ups need no ledger: once appended, their emails are stored and a second
run rejects them as repeats.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmith.plans import intake
from salesmith.sources.layout import append_table, path_exists
from salesmith.sources.tables import load_tables

LEDGER = "_feed_recorded"


def _run_id() -> str:
    return uuid.uuid4().hex[:12]


def recorded_lines(spark: SparkSession, store: str) -> DataFrame | None:
    path = f"{store.rstrip('/')}/{LEDGER}"
    return spark.read.parquet(path) if path_exists(spark, path) else None


def ingest_signups_into(spark: SparkSession, store: str, signups: DataFrame, as_of) -> DataFrame:
    """Append accepted sign-ups to the store's customers and quarantine the rest.

    Returns the accepted rows of this run with their new customer ids.
    """
    t = load_tables(spark, store)
    run = _run_id()
    checked = intake.validate_signups(signups, t.customers, as_of)
    accepted = intake.ingest_customer_signups(t, signups, as_of).checkpoint(eager=True)
    checked.where(~F.col("accepted")).select("signup_id", "received_at", "email", "errors").write.parquet(
        f"{store.rstrip('/')}/_quarantine/signups/run={run}"
    )
    append_table("customers", accepted.drop("signup_id"), store)
    return accepted


def new_headers(accepted: DataFrame, recorded: DataFrame | None) -> DataFrame:
    """One order header for each order of ``accepted`` lines that no earlier run has recorded."""
    if recorded is not None:
        accepted = accepted.join(recorded.select("order_id").distinct(), "order_id", "left_anti")
    return accepted.select(
        "order_id",
        "customer_id",
        "sales_rep_id",
        "order_date",
        F.lit(None).cast("date").alias("required_date"),
        F.lit(None).cast("date").alias("shipped_date"),
        "order_status",
        "payment_method",
        "payment_status",
    ).dropDuplicates(["order_id"])


def record_feed_into(spark: SparkSession, store: str, feed: DataFrame, as_of) -> DataFrame:
    """Append accepted feed orders and lines to the store; quarantine the rest.

    Lines recorded by an earlier run (per the store's ledger) are skipped.
    Returns the lines recorded by this run.
    """
    t = load_tables(spark, store)
    run = _run_id()
    done = recorded_lines(spark, store)
    accepted = intake.accepted_feed_lines(t, feed, as_of, done).checkpoint(eager=True)
    checked = intake.checked_feed_lines(t, feed, as_of)
    if done is not None:
        checked = checked.join(done.select("order_ref", "line_no"), ["order_ref", "line_no"], "left_anti")
    checked.where((F.size("header_errors") > 0) | (F.size("line_errors") > 0)).select(
        "order_ref", "line_no", "feed_line_id", "header_errors", "line_errors"
    ).write.parquet(f"{store.rstrip('/')}/_quarantine/feed/run={run}")
    append_table("order_headers", new_headers(accepted, done), store)
    append_table("order_details", accepted, store)
    accepted.select(*intake.RECORDED_COLUMNS).withColumn("run", F.lit(run)).write.mode("append").parquet(
        f"{store.rstrip('/')}/{LEDGER}"
    )
    return accepted.select(*intake.RECORDED_COLUMNS)
