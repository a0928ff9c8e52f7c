"""Approximate aggregates within their bounds; clusters against union-find."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import data_root
from salesmith.functions.measures import kept_strict, line_revenue, month_label
from salesmith.plans import baskets, matching, sketches
from salesmith.sources import schemas
from salesmith.sources.tables import load_tables


def test_approx_distinct_within_five_percent(spark):
    t = load_tables(spark, data_root("sf0.01"))
    got = {r.month: r.approx_customers for r in sketches.approx_distinct_customers_by_month(t).collect()}
    exact = {
        r.month: r.n
        for r in t.order_headers.where(kept_strict() & F.col("order_date").isNotNull())
        .groupBy(month_label("order_date").alias("month"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n, (m, got[m], n)


def test_quantiles_within_rank_error(spark):
    t = load_tables(spark, data_root("sf0.01"))
    heads = t.order_headers.where(kept_strict()).select("order_id")
    facts = (
        t.order_details.join(heads, "order_id")
        .join(t.products.select("product_id", "category"), "product_id")
        .withColumn("revenue", line_revenue())
        .where(F.col("revenue").isNotNull())
    )
    values = {}
    for r in facts.select("category", F.col("revenue").cast("double").alias("v")).collect():
        values.setdefault(r.category, []).append(r.v)
    for r in sketches.approx_line_revenue_quantiles(t).collect():
        vs = values[r.category]
        assert r.n == len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(x < v for x in vs)
            at_or_below = sum(x <= v for x in vs)
            assert below <= (q + 0.01) * len(vs) and at_or_below >= (q - 0.01) * len(vs)


def test_heavy_hitters_exact_threshold(spark):
    t = load_tables(spark, data_root("sf0.01"))
    lines = t.order_details.where(F.col("product_id").isNotNull())
    n = lines.count()
    exact = {r.product_id: r["count"] for r in lines.groupBy("product_id").count().collect()}
    got = {r.product_id: r.est_lines for r in sketches.heavy_hitter_products(t).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.009 * n and abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def union_find(pairs, nodes):
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in nodes}


def test_duplicate_clusters_match_union_find(spark):
    t = load_tables(spark, data_root("sf0.01"))
    rows = t.customers.select("customer_id", "email", "phone").collect()
    by_key = {}
    for r in rows:
        if r.email is not None:
            by_key.setdefault(("e", r.email.strip().lower()), []).append(r.customer_id)
        digits = "".join(ch for ch in (r.phone or "") if "0" <= ch <= "9")
        if r.phone is not None and len(digits) == 10:
            by_key.setdefault(("p", digits), []).append(r.customer_id)
    pairs = [(ids[0], other) for ids in by_key.values() for other in ids[1:]]
    roots = union_find(pairs, [r.customer_id for r in rows])
    size = {}
    for root in roots.values():
        size[root] = size.get(root, 0) + 1
    want = sorted((c, roots[c], size[roots[c]]) for c in roots if size[roots[c]] >= 2)
    got = sorted(tuple(r) for r in matching.customer_duplicate_clusters(t).collect())
    assert got == want


def test_clusters_follow_chains(spark, edge):
    # Made-up contacts: 1-2 share an email (other case), 2-3 a phone, 4 stands alone.
    people = spark.createDataFrame(
        [
            (1, "A", None, "x@y.com", None, None, None, None, "1", "Canada", None, None, None),
            (2, "B", None, " X@Y.com", "416-555-0100", None, None, None, "1", "Canada", None, None, None),
            (3, "C", None, "z@y.com", "(416) 5550100", None, None, None, "1", "Canada", None, None, None),
            (4, "D", None, "w@y.com", "555-0100", None, None, None, "1", "Canada", None, None, None),
        ],
        schemas.CUSTOMERS,
    )
    got = sorted(tuple(r) for r in matching.customer_duplicate_clusters(edge.with_tables(customers=people)).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def test_basket_pairs_support_threshold(spark, edge):
    orders = spark.createDataFrame(
        [(i, 1, 1, dt.date(2025, 1, 1), None, None, "Pending", None, None) for i in range(1, 7)], schemas.ORDER_HEADERS
    )
    # Made-up baskets: products 1 and 2 together in 4 orders, 1 and 3 in 2.
    items = [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (3, 2), (3, 2), (4, 1), (4, 2), (5, 1), (5, 3), (6, 1), (6, 3), (6, None)]
    lines = spark.createDataFrame(
        [(i, o, p, 1, Decimal("1.00"), Decimal("0.00")) for i, (o, p) in enumerate(items)],
        "order_detail_id long, order_id long, product_id long, quantity int, unit_price decimal(10,2), discount decimal(5,2)",
    )
    t = edge.with_tables(order_headers=orders, order_details=lines)
    got = sorted(tuple(r) for r in baskets.market_basket_pairs(t, min_support=2).collect())
    assert got == [(1, 2, 4, 4 / 6, 1.0), (1, 3, 2, 2 / 6, 1.0)]
    assert baskets.market_basket_pairs(t, min_support=5).count() == 0


def test_basket_pairs_of_many_equal_long_orders(spark, edge):
    # Made-up baskets: 30 orders of the same 40 products, which share 2**40 sets but only 780 pairs.
    heads = [(o, 1, None, None, None, None, "Delivered", None, None) for o in range(1, 31)]
    lines = [(o * 100 + p, o, p, 1, Decimal("1.00"), None) for o in range(1, 31) for p in range(1, 41)]
    t = edge.with_tables(
        order_headers=spark.createDataFrame(heads, schemas.ORDER_HEADERS),
        order_details=spark.createDataFrame(lines, schemas.ORDER_DETAILS),
    )
    got = {tuple(r) for r in baskets.market_basket_pairs(t).collect()}
    assert got == {(a, b, 30, 1.0, 1.0) for a in range(1, 41) for b in range(a + 1, 41)}
