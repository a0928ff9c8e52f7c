"""Each table rule with a passing and a failing case on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesmith.plans import integrity
from salesmith.sources import schemas


def violations(df):
    return sorted((r.table_name, r.row_key, r.rule, r.column_name, r.value) for r in df.collect())


def test_not_null_lists_each_null_required_column(spark, edge):
    bad = spark.createDataFrame(
        [(7, None, "x", None, None, None, None, None, "", "Canada", None, None, None)], schemas.CUSTOMERS
    )
    t = edge.with_tables(customers=edge.customers.unionByName(bad))
    got = [v for v in violations(integrity.check_not_null(t)) if v[0] == "customers"]
    assert got == [("customers", 7, "not_null", "company_name", None), ("customers", 7, "not_null", "email", None)]


def test_unique_lists_every_copy_and_compares_exactly(spark, edge):
    dup = spark.createDataFrame(
        [
            (1, "Dup", None, "A@x.com", None, None, None, None, "1", "Canada", None, None, None),
            (8, "Other", None, "a@x.com", None, None, None, None, "1", "Canada", None, None, None),
        ],
        schemas.CUSTOMERS,
    )
    t = edge.with_tables(customers=edge.customers.unionByName(dup))
    got = [v for v in violations(integrity.check_unique(t)) if v[0] == "customers"]
    assert got == [
        ("customers", 1, "unique", "customer_id", "1"),
        ("customers", 1, "unique", "customer_id", "1"),
        ("customers", 1, "unique", "email", "a@x.com"),
        ("customers", 8, "unique", "email", "a@x.com"),
    ]


def test_domains_are_exact_and_null_passes(spark, edge):
    odd = spark.createDataFrame(
        [(9, 1, 1, dt.date(2025, 1, 1), None, None, " Shipped", "credit card", None)], schemas.ORDER_HEADERS
    )
    t = edge.with_tables(order_headers=edge.order_headers.unionByName(odd))
    got = violations(integrity.check_domains(t))
    assert got == [
        ("order_headers", 9, "domain", "order_status", " Shipped"),
        ("order_headers", 9, "domain", "payment_method", "credit card"),
    ]


def test_ranges_accept_bounds_and_reject_outside(spark, edge):
    lines = spark.createDataFrame(
        [
            (20, 1, 1, 1, Decimal("0.00"), Decimal("0.00")),
            (21, 1, 1, 1, Decimal("1.00"), Decimal("100.00")),
            (22, 1, 1, 0, Decimal("-0.01"), Decimal("100.01")),
        ],
        schemas.ORDER_DETAILS,
    )
    t = edge.with_tables(order_details=lines)
    got = [v for v in violations(integrity.check_ranges(t)) if v[0] == "order_details"]
    assert got == [
        ("order_details", 22, "range", "discount", "100.01"),
        ("order_details", 22, "range", "quantity", "0"),
        ("order_details", 22, "range", "unit_price", "-0.01"),
    ]


def test_foreign_keys_null_passes_unknown_fails(edge):
    got = violations(integrity.check_foreign_keys(edge))
    assert got == []


def test_foreign_keys_find_orphans(spark, edge):
    lines = edge.order_details.unionByName(
        spark.createDataFrame([(30, 99, 1, 1, Decimal("1.00"), Decimal("0.00"))], schemas.ORDER_DETAILS)
    )
    got = violations(integrity.check_foreign_keys(edge.with_tables(order_details=lines)))
    assert got == [("order_details", 30, "foreign_key", "order_id", "99")]


def test_contact_formats(spark, edge):
    people = spark.createDataFrame(
        [
            (1, "A", None, "good@x.com", "(416) 555-0100", None, None, None, "1", "Canada", None, None, None),
            (2, "B", None, " pad@x.com", "555-0100", None, None, None, "1", "Canada", None, None, None),
            (3, "C", None, "no-at.example.com", None, None, None, None, "1", "Canada", None, None, None),
            (4, "D", None, "a@b.", "+1 416 555 0100 x2", None, None, None, "1", "Canada", None, None, None),
        ],
        schemas.CUSTOMERS,
    )
    got = violations(integrity.audit_contact_formats(edge.with_tables(customers=people)))
    assert got == [
        ("customers", 2, "email_format", "email", " pad@x.com"),
        ("customers", 2, "phone_digits", "phone", "555-0100"),
        ("customers", 3, "email_format", "email", "no-at.example.com"),
        ("customers", 4, "email_format", "email", "a@b."),
        ("customers", 4, "phone_digits", "phone", "+1 416 555 0100 x2"),
    ]


def test_documented_rules(edge):
    got = violations(integrity.audit_documented_rules(edge))
    assert ("order_headers", 2, "order_without_lines", "order_id", "2") in got
    assert ("order_headers", 5, "order_customer_missing", "customer_id", None) in got
    assert ("order_details", 7, "line_order_missing", "order_id", None) in got
    assert ("order_details", 6, "line_product_missing", "product_id", None) in got
    assert ("order_details", 8, "line_discount_missing", "discount", None) in got
    assert not [v for v in got if v[2] in ("unknown_manager", "product_zero_price")]


def test_scorecard_counts(edge):
    card = {(r.table_name, r.rule, r.column_name): (r.violations, r.rows_affected, r.table_rows) for r in integrity.data_quality_scorecard(edge).collect()}
    assert card[("order_details", "line_order_missing", "order_id")] == (1, 1, 8)
    assert card[("order_headers", "order_without_lines", "order_id")] == (1, 1, 5)


def test_unknown_manager_and_free_product(spark, edge):
    from pyspark.sql import functions as F

    reps = edge.sales_team.withColumn("manager_id", F.when(F.col("sales_rep_id") == 3, F.lit(77)).otherwise(F.col("manager_id")))
    products = edge.products.withColumn(
        "unit_price", F.when(F.col("product_id") == 4, F.lit(Decimal("0.00"))).otherwise(F.col("unit_price"))
    )
    got = violations(integrity.audit_documented_rules(edge.with_tables(sales_team=reps, products=products)))
    assert ("sales_team", 3, "unknown_manager", "manager_id", "77") in got
    assert ("products", 4, "product_zero_price", "unit_price", "0.00") in got


def test_repeated_stored_line_gives_one_violation_per_copy(spark, edge):
    lines = edge.order_details.unionByName(edge.order_details.where("order_detail_id = 5"))
    t = edge.with_tables(order_details=lines)
    got = [v for v in violations(integrity.check_unique(t)) if v[0] == "order_details"]
    assert got == [("order_details", 5, "unique", "order_detail_id", "5")] * 2
    ranges = [v for v in violations(integrity.check_ranges(t)) if v[0] == "order_details"]
    assert ranges == []
