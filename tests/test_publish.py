"""Ingest into a store: appended once, rejects quarantined, re-runs add nothing."""

from __future__ import annotations

import os

from helpers import data_root
from salesmith.plans import publish
from salesmith.sources.layout import write_tables
from salesmith.sources.tables import load_intake, load_tables


def test_feed_and_signups_append_once(spark, scratch):
    root = data_root("sf0.001")
    store = os.path.join(scratch, "store")
    write_tables(load_tables(spark, root), store)
    before = {n: df.count() for n, df in load_tables(spark, store).items()}

    feed = load_intake(spark, root, "order_feed")
    first = publish.record_feed_into(spark, store, feed, "2025-01-06").count()
    after = {n: df.count() for n, df in load_tables(spark, store).items()}
    assert first > 0 and after["order_details"] == before["order_details"] + first
    assert after["order_headers"] > before["order_headers"]
    assert publish.record_feed_into(spark, store, feed, "2025-01-06").count() == 0
    assert load_tables(spark, store).order_details.count() == after["order_details"]
    assert spark.read.parquet(os.path.join(store, "_quarantine", "feed")).count() > 0

    signups = load_intake(spark, root, "signup_batches")
    added = publish.ingest_signups_into(spark, store, signups, "2025-01-06").count()
    assert added > 0 and load_tables(spark, store).customers.count() == before["customers"] + added
    assert publish.ingest_signups_into(spark, store, signups, "2025-01-06").count() == 0
    assert load_tables(spark, store).customers.count() == before["customers"] + added
