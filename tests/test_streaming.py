"""Streams consumed in two runs (a stop and a restart) equal the batch jobs."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from helpers import data_root, duck, norm_rows
from salesmith.plans import intake
from salesmith.plans.sql import statement
from salesmith.sources.tables import load_intake, load_tables
from salesmith.streaming import feeds


def split_into_files(src_file, out_dir, name, pieces):
    """Copy an intake table as several files in arrival order."""
    table = pq.read_table(src_file).sort_by("received_at")
    os.makedirs(out_dir, exist_ok=True)
    step = max(1, -(-table.num_rows // pieces))
    paths = []
    for i in range(0, table.num_rows, step):
        path = os.path.join(out_dir, f"{name}-{i // step:04d}.parquet")
        pq.write_table(table.slice(i, step), path)
        paths.append(path)
    return paths


def staged(scratch, root, name, pieces=4):
    """A source folder holding the first half of the files, and the rest aside."""
    parts = split_into_files(os.path.join(root, f"{name}.parquet"), os.path.join(scratch, "all"), name, pieces)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    half = len(parts) // 2
    for p in parts[:half]:
        shutil.copy(p, source)
    return source, parts[half:]


def test_order_feed_stream_survives_restart(spark, scratch):
    root = data_root("sf0.001")
    t = load_tables(spark, root)
    source, rest = staged(scratch, root, "order_feed")
    state = os.path.join(scratch, "state")
    feeds.start_order_feed(t, feeds.intake_stream(spark, source, "order_feed", 1), state, "2025-01-06").awaitTermination()
    for p in rest:
        shutil.copy(p, source)
    feeds.start_order_feed(t, feeds.intake_stream(spark, source, "order_feed", 1), state, "2025-01-06").awaitTermination()
    got = feeds.recorded_feed_lines(spark, state)
    want = intake.record_sales_from_feed(t, load_intake(spark, root, "order_feed"), "2025-01-06")
    cols = [c for c in want.columns if c not in ("order_id", "order_detail_id")]
    assert norm_rows([tuple(r) for r in got.select(*cols).collect()]) == norm_rows([tuple(r) for r in want.select(*cols).collect()])
    ids = got.select("order_ref", "order_id", "order_detail_id").collect()
    assert len({r.order_detail_id for r in ids}) == len(ids)
    assert len({(r.order_ref, r.order_id) for r in ids}) == len({r.order_ref for r in ids}) == len({r.order_id for r in ids})
    assert min(r.order_id for r in ids) > t.order_headers.agg(F.max("order_id")).first()[0]


def test_signup_stream_survives_restart(spark, scratch):
    root = data_root("sf0.001")
    t = load_tables(spark, root)
    source, rest = staged(scratch, root, "signup_batches")
    state = os.path.join(scratch, "state")
    feeds.start_signup_ingest(t, feeds.intake_stream(spark, source, "signup_batches", 1), state, "2025-01-06").awaitTermination()
    for p in rest:
        shutil.copy(p, source)
    feeds.start_signup_ingest(t, feeds.intake_stream(spark, source, "signup_batches", 1), state, "2025-01-06").awaitTermination()
    got = feeds.ingested_signups(spark, state)
    want = intake.ingest_customer_signups(t, load_intake(spark, root, "signup_batches"), "2025-01-06")
    cols = [c for c in want.columns if c != "customer_id"]
    assert norm_rows([tuple(r) for r in got.select(*cols).collect()]) == norm_rows([tuple(r) for r in want.select(*cols).collect()])
    ids = [r.customer_id for r in got.collect()]
    assert len(set(ids)) == len(ids) and min(ids) > t.customers.agg(F.max("customer_id")).first()[0]


def test_daily_feed_sales_stream_matches_statement(spark, scratch):
    root = data_root("sf0.001")
    source, rest = staged(scratch, root, "order_feed", pieces=3)
    state = os.path.join(scratch, "state")
    for q in feeds.start_daily_feed_sales(feeds.intake_stream(spark, source, "order_feed", 1), state):
        q.awaitTermination()
    for p in rest:
        shutil.copy(p, source)
    for q in feeds.start_daily_feed_sales(feeds.intake_stream(spark, source, "order_feed", 1), state):
        q.awaitTermination()
    got = norm_rows([tuple(r) for r in feeds.daily_feed_sales(spark, state).collect()])
    want = norm_rows(duck(root).execute(statement("stream_daily_feed_sales")).fetchall())
    assert got == want
    late = spark.read.parquet(os.path.join(state, "late")).count()
    assert late == intake.late_feed_lines(load_intake(spark, root, "order_feed")).count()
