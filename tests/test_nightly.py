"""The nightly update: whole versions only, nothing applied twice, changes in request order."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest

from helpers import data_root
from salesmith import jobs
from salesmith.plans import intake, nightly
from salesmith.sources import layout, schemas
from salesmith.sources.tables import load_tables

T = dt.datetime(2025, 1, 1)


def test_a_stopped_run_leaves_no_trace_and_a_repeat_changes_nothing(spark, scratch, monkeypatch):
    root, store = data_root("sf0.001"), os.path.join(scratch, "store")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setitem(nightly.STANDING_REPORTS, "product_performance", stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.nightly_update(spark, root, store=store)
    assert nightly.current_version(spark, store) is None
    first = sorted(jobs.nightly_update(spark, root, store=store).collect())
    version = nightly.current_version(spark, store)
    assert len(first) == 10 and sorted(jobs.nightly_update(spark, root, store=store).collect()) == first
    assert nightly.current_version(spark, store) == version
    t = load_tables(spark, os.path.join(version, nightly.TABLES))
    for name in ("customers", "order_headers"):
        key = schemas.KEYS[name]
        assert t.table(name).count() == t.table(name).select(key).distinct().count()


def test_a_night_checks_its_intake_once_and_writes_each_table_once(spark, edge, scratch, monkeypatch):
    """Made-up requests, feed lines and sign-ups, some repeated, refused or with missing values."""
    calls = collections.Counter()
    for module, name in ((intake, "checked_feed_lines"), (intake, "validate_signups"), (layout, "write_table")):
        def counted(*args, _name=name, _do=getattr(module, name), **kwargs):
            calls[_name] += 1
            return _do(*args, **kwargs)

        monkeypatch.setattr(module, name, counted)
    def ask(i, action):
        return (i, T, "order", action, None, None, None, 4, None, None, None)

    def line(i, ref, no, customer, product, quantity, day="2025-01-02"):
        return (i, T, ref, no, customer, None, day, None, None, None, product, quantity, "10.00", None)

    def signup(i, email):
        return (i, T, "Co", None, email, None, None, None, None, "A1A", "Canada", "SMB", "2025-01-02", "Active", [])

    requests = spark.createDataFrame([ask(1, "delete"), ask(1, "delete"), ask(2, "burn")], schemas.CHANGE_REQUESTS)
    feed = [line(1, "W1", 1, "1", "1", "2"), line(1, "W1", 1, "1", "1", "2"), line(2, "W1", 2, "1", "77", "1")]
    feed += [line(3, "W2", 1, None, "2", "1", day=""), line(4, "W3", 1, "1", "1", "0")]
    signups = [signup(1, "new@x.com"), signup(1, "new@x.com"), signup(2, "a@x.com"), signup(3, None)]
    nightly.nightly_update(
        spark, os.path.join(scratch, "store"), edge, requests, spark.createDataFrame(feed, schemas.ORDER_FEED),
        spark.createDataFrame(signups, schemas.SIGNUP_BATCHES), "2025-01-06",
    )
    assert calls == {"checked_feed_lines": 1, "validate_signups": 1, "write_table": 6}
    version = nightly.current_version(spark, os.path.join(scratch, "store"))
    t = load_tables(spark, os.path.join(version, nightly.TABLES), every_file=True)
    assert sorted(r[0] for r in t.customers.collect()) == [1, 2, 3, 4, 5]
    assert sorted((r.order_id, r.customer_id) for r in t.order_headers.where("order_id > 3").collect()) == [(5, None), (6, 1), (7, None)]
    assert sorted((r.order_detail_id, r.order_id) for r in t.order_details.where("order_detail_id > 8").collect()) == [(9, 6), (10, 7)]
    refused = {n: spark.read.parquet(f"{version}/_quarantine/{n}").count() for n in ("change_requests", "order_feed", "signups")}
    assert refused == {"change_requests": 1, "order_feed": 2, "signups": 2}
