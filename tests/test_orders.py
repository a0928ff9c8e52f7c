"""Placing orders with their lines, and merging customers, on small made-up tables."""

from __future__ import annotations

import os

from conftest import D, day
from salesmith.plans import matching
from salesmith.plans.orders import place_orders
from salesmith.sources.tables import read_table


def test_lines_follow_their_order_and_rejects_are_set_aside(spark, edge, scratch):
    orders = spark.createDataFrame(
        [
            (10, 1, 1, day("2025-02-10"), "Cash", None), (11, 99, 1, None, "Cash", "Pending"), (12, None, None, None, None, "Pending"),
            (13, 2, 2, None, "Barter", "Pending"), (14, 2, 2, None, "Cash", "Pending"),
        ],
        "source_order_id long, customer_id long, sales_rep_id long, required_date date, payment_method string, payment_status string",
    )
    lines = spark.createDataFrame(
        [
            (1, 10, 1, 3, D("9.99"), D("10.00")), (2, 10, 77, 1, D("1.00"), D("0.00")), (3, 11, 1, 1, D("1.00"), D("0.00")),
            (4, None, 1, 1, D("1.00"), D("0.00")), (5, 12, None, 1, D("0.00"), None), (6, 14, 1, 0, D("-1.00"), D("100.01")),
        ],
        "source_line_id long, source_order_id long, product_id long, quantity int, unit_price decimal(10,2), discount decimal(5,2)",
    )
    rows = place_orders(edge, orders, lines, "2025-01-06", scratch).collect()
    assert sorted((r.source_order_id, r.source_line_id or 0) for r in rows) == [(10, 1), (12, 5), (14, 0)]
    assert all(r.order_date == day("2025-01-06") and r.order_status == "Pending" and r.order_id > 5 for r in rows)
    assert {r.source_order_id: r.required_date for r in rows}[10] == day("2025-02-10")
    stored = {r.order_id: r for r in read_table(spark, scratch, "order_headers").collect()}
    assert set(stored) == {r.order_id for r in rows}
    details = read_table(spark, scratch, "order_details").collect()
    assert sorted(r.order_detail_id for r in details) == [9, 10] and {r.order_id for r in details} < set(stored)
    aside = spark.read.parquet(os.path.join(scratch, "_quarantine", "order_lines"))
    assert {r.source_line_id: r.errors for r in aside.collect()} == {
        2: ["foreign_key:product_id"], 3: ["order"], 4: ["order"], 6: ["range:quantity", "range:unit_price", "range:discount"],
    }


def test_orders_and_lines_are_each_saved_once_checked_and_once_sorted(spark, edge, scratch, monkeypatch):
    orders = spark.createDataFrame([(10, 1, 1), (11, 2, 1)], "source_order_id long, customer_id long, sales_rep_id long")
    orders = orders.selectExpr("*", "date'2025-02-10' AS required_date", "'Cash' AS payment_method", "'Pending' AS payment_status")
    lines = spark.createDataFrame([(1, 11, 1, 3, D("9.99"), D("10.00"))], "source_line_id long, source_order_id long, product_id long, quantity int, unit_price decimal(10,2), discount decimal(5,2)")
    saves, save = [], type(orders).checkpoint
    monkeypatch.setattr(type(orders), "checkpoint", lambda df, eager=True: saves.append(df) or save(df, eager))
    assert place_orders(edge, orders, lines, "2025-01-06", scratch).count() == 2
    assert len(saves) == 4


def test_merged_customers_keep_all_orders_and_merge_once(spark, edge, scratch):
    people = edge.customers.collect()
    people[1] = (*people[1][:3], " A@x.com", "555-123-4567", *people[1][5:])
    people[2] = (*people[2][:4], "(555) 123 4567", *people[2][5:])
    t = edge.with_tables(customers=spark.createDataFrame(people, edge.customers.schema))
    merged = matching.merge_duplicate_customers(t, os.path.join(scratch, "once"))
    rows = {r.customer_id: r for r in merged.collect()}
    assert {i: (r.merged_records, r.orders) for i, r in rows.items()} == {1: (3, 4), 4: (1, 0)}
    assert rows[1].email == "a@x.com" and rows[1].phone == "555-123-4567" and rows[1].contact_name == people[0][2]
    again = t.with_tables(customers=merged.select(*t.customers.columns), order_headers=read_table(spark, os.path.join(scratch, "once"), "order_headers"))
    twice = matching.merge_duplicate_customers(again, os.path.join(scratch, "twice")).select(*t.customers.columns, "orders")
    assert sorted(map(str, twice.collect())) == sorted(map(str, merged.select(*twice.columns).collect()))
