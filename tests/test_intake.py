"""Conversions, defaults, validation and key assignment for incoming rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmith.operators.keys import assign_ids
from salesmith.plans import intake
from salesmith.sources import schemas


def feed_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDER_FEED)


def msg(fid, ref="R1", line=1, received=dt.datetime(2024, 11, 1, 10), date="2024-11-01", status="Pending", product="1",
        qty="1", price="10.00", disc="", cust="1", rep="1", method="Cash", pay=""):
    return (fid, received, ref, line, cust, rep, date, status, method, pay, product, qty, price, disc)


def test_conform_types_flags_failures_but_not_absence(spark):
    rows = [
        msg(1, qty=" 4", price="1,200.00", disc="10%", date="2024-11-31"),
        msg(2, qty="3.0", price="12.345", disc="", date="11/05/2024", cust="c7"),
        msg(3, qty="two", price="n/a", disc="100.01", date="", cust="", product="99999"),
        msg(3, qty="two", price="n/a", disc="100.01", date="", cust="", product="99999"),
    ]
    got = {r.feed_line_id: r for r in intake.conform_types(feed_rows(spark, rows)).collect()}
    assert len(got) == 3
    assert got[1].quantity == 4 and list(got[1].failed) == ["order_date", "unit_price", "discount"]
    assert list(got[2].failed) == ["customer_id", "order_date", "quantity", "unit_price"]
    assert got[3].discount == Decimal("100.01") and list(got[3].failed) == ["quantity", "unit_price"]
    assert got[3].customer_id is None and got[3].order_date is None


def test_current_lines_newest_wins_ties_to_larger_id(spark):
    t0 = dt.datetime(2024, 11, 1, 10)
    rows = [msg(1, qty="1", received=t0), msg(2, qty="2", received=t0), msg(3, qty="3", received=t0 - dt.timedelta(days=1)), msg(2, qty="2", received=t0)]
    got = intake.feed_current_lines(feed_rows(spark, rows)).collect()
    assert [(r.feed_line_id, r.quantity, r.versions) for r in got] == [(2, "2", 3)]


def test_late_lines(spark):
    rows = [
        msg(1, date="2024-11-01", received=dt.datetime(2024, 11, 8, 23, 59)),
        msg(2, date="2024-11-01", received=dt.datetime(2024, 11, 9, 0, 0)),
        msg(3, date="2024-11-01", received=dt.datetime(2024, 11, 20, 5, 0)),
        msg(4, date="bad", received=dt.datetime(2024, 12, 20)),
    ]
    got = sorted((r.feed_line_id, r.days_late) for r in intake.late_feed_lines(feed_rows(spark, rows)).collect())
    assert got == [(2, 8), (3, 19)]


def signups(spark, rows):
    return spark.createDataFrame(rows, schemas.SIGNUP_BATCHES)


def su(sid, email, received, omitted=(), company="Co", ctype="SMB", created="2024-01-02", status="Active", country="Canada", postal="A1A"):
    # Made-up sign-up rows for the test.
    return (sid, received, company, "Pat Doe", email, None, None, None, None, postal, country, ctype, created, status, list(omitted))


def test_defaults_fill_only_omitted_columns(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [su(1, "a@x.com", t0, omitted=["company_name", "status"], company="Sent", status=None), su(2, "b@x.com", t0, company=None, status=None)]
    got = {r.signup_id: r for r in intake.apply_defaults(signups(spark, rows), "2025-01-06").collect()}
    assert (got[1].company_name, got[1].status) == ("Individual", "Active")
    assert (got[2].company_name, got[2].status) == (None, None)


def test_validation_rules_and_email_uniqueness(spark, edge):
    t0 = dt.datetime(2025, 1, 1)
    rows = [
        su(1, " A@X.com ", t0),  # held by a stored customer, other case and padding
        su(2, "new@x.com", t0 + dt.timedelta(hours=1)),
        su(3, "NEW@x.com", t0 + dt.timedelta(hours=2), ctype="smb"),  # later sign-up with the same email
        su(4, "c4@x.com", t0, created="2024-02-30", status="pending", country=None),
        su(5, "c5@x.com", t0, ctype=None, status=None),
    ]
    got = {r.signup_id: (r.accepted, list(r.errors)) for r in intake.validate_batch(signups(spark, rows), edge.customers, "2025-01-06").collect()}
    assert got[1] == (False, ["unique:email"])
    assert got[2] == (True, [])
    assert got[3] == (False, ["domain:customer_type", "unique:email"])
    assert got[4] == (False, ["domain:status", "not_null:country", "type:created_date"])
    assert got[5] == (True, [])
    with pytest.raises(intake.BatchRejected):
        intake.validate_batch(signups(spark, rows), edge.customers, "2025-01-06", mode="fail")


def test_ingest_gives_ids_after_last_stored(spark, edge):
    t0 = dt.datetime(2025, 1, 1)
    rows = [su(9, "z@x.com", t0 + dt.timedelta(hours=2)), su(8, "y@x.com", t0 + dt.timedelta(hours=1)), su(7, "a@x.com", t0)]
    got = sorted((r.signup_id, r.customer_id) for r in intake.ingest_customer_signups(edge, signups(spark, rows), "2025-01-06").collect())
    assert got == [(8, 5), (9, 6)]


@settings(max_examples=8, deadline=None)
@given(n=st.integers(min_value=0, max_value=300), parts=st.integers(min_value=1, max_value=7), last=st.integers(min_value=0, max_value=10**9))
def test_assign_ids_laws(spark, n, parts, last):
    rows = spark.range(n).select(F.col("id").alias("k"), (F.col("id") % 7).alias("g")).repartition(parts)
    got = assign_ids(rows, "new_id", ["g", "k"], last, partitions=parts).select("g", "k", "new_id").collect()
    ordered = sorted(got, key=lambda r: (r.g, r.k))
    assert [r.new_id for r in ordered] == list(range(last + 1, last + n + 1))


def test_record_sales_from_feed_applies_header_of_latest_line(spark, edge):
    t1 = dt.datetime(2024, 11, 1, 10)
    rows = [
        msg(1, ref="W1", line=1, product="1", received=t1, status="Pending"),
        msg(2, ref="W1", line=2, product="2", received=t1 + dt.timedelta(minutes=1), status=" Shipped"),
        msg(3, ref="W1", line=3, product="99999", received=t1),
        msg(4, ref="W2", line=1, product="1", received=t1, cust="4242"),
        msg(5, ref="W3", line=1, product="1", qty="0", received=t1),
        msg(6, ref="W3", line=1, product="1", qty="2", received=t1 + dt.timedelta(days=1), date=""),
    ]
    got = intake.record_sales_from_feed(edge, feed_rows(spark, rows), "2025-01-06").collect()
    by = {(r.order_ref, r.line_no): r for r in got}
    assert set(by) == {("W1", 1), ("W1", 2), ("W3", 1)}
    assert by[("W1", 1)].order_status == "Shipped" and by[("W1", 1)].order_id == by[("W1", 2)].order_id
    assert by[("W3", 1)].quantity == 2 and by[("W3", 1)].order_date == dt.date(2025, 1, 6)
    assert min(r.order_id for r in got) > 5 and min(r.order_detail_id for r in got) > 8
    assert len({r.order_detail_id for r in got}) == 3
