"""Golden results on the hand-built edge fixture (values worked out by hand)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesmith.plans import lookups, reports, targets
from salesmith.sources import schemas


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_monthly_summary_drops_cancelled_null_status_and_unknown_customer(edge):
    got = rows(reports.monthly_sales_summary(edge), "year_month", "category", "country", "province", "total_sales", "total_profit", "order_count", "customer_count")
    assert got == [
        ("2025-01", "Electronics", "Canada", "Ontario", Decimal("180"), Decimal("60"), 1, 1),
        ("2025-01", "Tools", "Canada", "Ontario", Decimal("50"), Decimal("30"), 1, 1),
    ]


def test_rep_scorecard_keeps_reps_without_orders_and_drops_only_cancelled(edge):
    df = reports.sales_team_performance(edge)
    got = {r["sales_rep_id"]: r for r in df.collect()}
    assert set(got) == {1, 2, 4}
    r1, r2, r4 = got[1], got[2], got[4]
    assert (r1.total_orders, r1.unique_customers, r1.total_sales, r1.total_profit) == (2, 1, Decimal("230"), Decimal("90"))
    assert r1.avg_order_value == Decimal("115.00") and r1.estimated_commission == Decimal("11.5")
    assert (r2.total_orders, r2.unique_customers, r2.total_sales, r2.total_profit) == (2, 1, Decimal("135"), Decimal("41"))
    assert r2.avg_order_value == Decimal("45.00") and r2.estimated_commission == Decimal("13.5")
    assert (r4.total_orders, r4.unique_customers, r4.total_sales, r4.avg_order_value) == (0, 0, None, None)
    assert r1.sales_rep_name == "Nadia Brandt"
    assert df.schema["estimated_commission"].dataType.simpleString() == "decimal(38,9)"


def test_lifetime_value_tiers(edge):
    got = rows(reports.customer_lifetime_value(edge), "customer_id", "total_orders", "total_spent", "avg_order_value", "customer_tier")
    assert got == [
        (1, 2, Decimal("230"), Decimal("115.00"), "Regular"),
        (2, 1, Decimal("100"), Decimal("100.00"), "New"),
        (4, 0, None, None, "New"),
    ]


def test_tier_boundary_counts_pending_but_not_cancelled(spark, edge):
    extra = spark.createDataFrame(
        [
            (10, 1, 1, dt.date(2025, 1, 11), None, None, "Pending", None, None),
            (11, 1, 1, dt.date(2025, 1, 12), None, None, "Pending", None, None),
            (12, 1, 1, dt.date(2025, 1, 13), None, None, "Cancelled", None, None),
        ],
        schemas.ORDER_HEADERS,
    )
    two_more = edge.with_tables(order_headers=edge.order_headers.unionByName(extra.where("order_id < 12")))
    tier = reports.customer_lifetime_value(two_more).where("customer_id = 1").first()
    assert (tier.total_orders, tier.customer_tier) == (4, "Regular")
    with_cancelled = edge.with_tables(order_headers=edge.order_headers.unionByName(extra))
    assert reports.customer_lifetime_value(with_cancelled).where("customer_id = 1").first().customer_tier == "Regular"
    third = spark.createDataFrame([(13, 1, 1, dt.date(2025, 1, 14), None, None, "Pending", None, None)], schemas.ORDER_HEADERS)
    vip = edge.with_tables(order_headers=two_more.order_headers.unionByName(third))
    assert reports.customer_lifetime_value(vip).where("customer_id = 1").first().customer_tier == "VIP"


def test_product_performance_counts_orphan_lines(edge):
    got = rows(
        reports.product_performance(edge),
        "product_id", "unit_margin", "total_units_sold", "total_revenue", "total_profit", "times_ordered", "unique_customers",
    )
    assert got == [
        (1, Decimal("40.00"), 8, Decimal("360"), Decimal("120"), 2, 2),
        (2, Decimal("6.10"), 6, Decimal("55"), Decimal("31"), 2, 1),
        (4, Decimal("-1.00"), None, None, None, 0, 0),
    ]


def test_product_performance_counts_each_order_and_customer_once(spark, edge):
    """Made-up lines: a product twice in an order, an order stored twice, no customer, no order."""
    def head(order, customer, status="Shipped"):
        return (order, customer, None, None, None, None, status, None, None)

    def line(i, order, product=1, quantity=1):
        return (i, order, product, quantity, Decimal("10.00"), Decimal("0.00"))

    heads = [head(1, 1), head(2, 1, "Cancelled"), head(3, 1), head(4, None), head(5, 2), head(5, 3, None), head(6, 4, "Cancelled")]
    lines = [line(1, 1), line(2, 1), line(3, 2), line(4, 3), line(5, 4), line(6, 5), line(7, 6), line(8, None), line(9, 99), line(10, 6, 2)]
    t = edge.with_tables(
        order_headers=spark.createDataFrame(heads, schemas.ORDER_HEADERS), order_details=spark.createDataFrame(lines, schemas.ORDER_DETAILS)
    )
    found = reports.product_performance(t)
    got = rows(found.where("product_id < 3"), "product_id", "total_units_sold", "total_revenue", "times_ordered", "unique_customers")
    assert got == [(1, 8, Decimal("80"), 5, 3)]


def test_monthly_category_sales_counts_orders_without_customer(edge):
    got = [tuple(r) for r in reports.monthly_category_sales(edge).collect()]
    assert got == [("2025-01", "Electronics", Decimal("180")), ("2025-01", "Tools", Decimal("55"))]


def test_top_reps_window_includes_its_first_day(edge):
    got = [(r.sales_rep_id, r.total_revenue) for r in reports.top_sales_reps(edge, "2025-02-09").collect()]
    assert got == [(1, Decimal("230")), (2, Decimal("35"))]
    later = [(r.sales_rep_id, r.total_revenue) for r in reports.top_sales_reps(edge, "2025-02-10").collect()]
    assert later == [(2, Decimal("35"))]


def test_customer_acquisition_newest_first(edge):
    got = [tuple(r) for r in reports.customer_acquisition(edge).collect()]
    assert got == [("2025-02", "Individual", 2), ("2025-01", "Enterprise", 1), ("2025-01", "SMB", 1)]


def test_lookups(edge):
    assert rows(lookups.customers_by_contact(edge, "OKAFOR"), "customer_id") == [(1,), (2,)]
    assert rows(lookups.customers_by_region(edge, "Canada", ["NL", "Newfoundland and Labrador"]), "customer_id") == [(2,), (3,)]
    assert rows(lookups.lines_by_product_name(edge, "Folding Lamp"), "order_detail_id") == [(1,), (3,), (7,), (8,)]
    assert rows(lookups.lines_by_product_name(edge, "folding lamp"), "order_detail_id") == []
    assert rows(lookups.lines_by_order(edge), "order_detail_id") == [(1,), (2,), (8,)]


def test_contact_search_is_literal(spark, edge):
    odd = spark.createDataFrame(
        [(9, "X", "50%_off Zoë", "z@x.com", None, None, None, None, "1", "Canada", None, None, None)], schemas.CUSTOMERS
    )
    t = edge.with_tables(customers=edge.customers.unionByName(odd))
    assert rows(lookups.customers_by_contact(t, "%_o"), "customer_id") == [(9,)]
    assert rows(lookups.customers_by_contact(t, "ZOË"), "customer_id") == [(9,)]
    assert rows(lookups.customers_by_contact(t, "ok_for"), "customer_id") == []


def _requests(spark, rows_):
    return spark.createDataFrame(rows_, schemas.CHANGE_REQUESTS)


def test_target_attainment_wildcards(edge):
    got = rows(targets.target_attainment(edge), "target_id", "actual_revenue", "attainment_pct")
    assert got == [
        (1, Decimal("230"), Decimal("115.00")),
        (2, Decimal("180"), Decimal("90.00")),
        (3, Decimal("265"), Decimal("53.00")),
        (4, Decimal("0"), None),
    ]


def test_target_ending_before_it_starts_gets_zero(spark, edge):
    bad = spark.createDataFrame(
        [(9, None, "Monthly", dt.date(2025, 1, 31), dt.date(2025, 1, 1), Decimal("10.00"), None)], schemas.SALES_TARGETS
    )
    t = edge.with_tables(sales_targets=bad)
    assert rows(targets.target_attainment(t), "target_id", "actual_revenue") == [(9, Decimal("0"))]


def test_commission_and_bonus(edge):
    got = rows(targets.commission_and_bonus(edge, "0.10"), "target_id", "commission", "bonus")
    assert got == [
        (1, Decimal("11.5"), Decimal("3")),
        (2, Decimal("9"), Decimal("0")),
        (4, Decimal("0"), Decimal("0")),
    ]


def test_team_rollup(edge):
    got = rows(targets.team_rollup(edge), "sales_rep_id", "team_size", "team_revenue")
    assert got == [(1, 4, Decimal("265")), (2, 2, Decimal("35")), (3, 1, Decimal("0")), (4, 1, Decimal("0"))]


def test_manager_cycle_and_unknown_manager(spark, edge):
    cyc = edge.sales_team.withColumn(
        "manager_id", F.when(F.col("sales_rep_id") == 1, F.lit(4)).when(F.col("sales_rep_id") == 3, F.lit(99)).otherwise(F.col("manager_id"))
    )
    t = edge.with_tables(sales_team=cyc)
    from salesmith.operators.hierarchy import management_chain

    got = {r.sales_rep_id: (list(r.chain), r.depth, r.top_rep_id, r.on_cycle) for r in management_chain(t.sales_team).collect()}
    assert got[1] == ([4, 2], 2, 2, True)
    assert got[2] == ([1, 4], 2, 4, True)
    assert got[3] == ([], 0, 3, False)
    assert got[4] == ([2, 1], 2, 1, True)
    sizes = rows(targets.team_rollup(t), "sales_rep_id", "team_size")
    assert sizes == [(1, 3), (2, 3), (3, 1), (4, 3)]


def test_orders_by_email_covers_every_holder_and_is_exact(spark, edge):
    twin = edge.customers.where("customer_id = 2").withColumn("email", F.lit("a@x.com"))
    t = edge.with_tables(customers=edge.customers.where("customer_id <> 2").unionByName(twin))
    assert rows(lookups.orders_by_customer_email(t, "a@x.com"), "order_id") == [(1,), (2,), (3,)]
    assert rows(lookups.orders_by_customer_email(t, " a@x.com"), "order_id") == []
    assert rows(lookups.orders_by_customer_email(edge, "c@x.com"), "order_id") == [(4,)]
