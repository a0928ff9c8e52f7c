"""Products bought together: pair support and confidence.

Each basket lists its own pairs row by row, without a join, and the pairs are
counted over all baskets.  Only pairs are formed, never larger sets, so many
orders with the same long list of products cost no more than their pairs.  A
basket is the set of distinct known products of a non-cancelled order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmith.functions.measures import kept_strict
from salesmith.sources.tables import SalesTables


def baskets(t: SalesTables) -> DataFrame:
    """One row per non-cancelled order with at least one known product: its sorted ``items``."""
    heads = t.order_headers.where(kept_strict()).select("order_id")
    lines = t.order_details.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
    return (
        lines.join(heads, "order_id")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    )


def market_basket_pairs(t: SalesTables, min_support: int = 20) -> DataFrame:
    """Product pairs in at least ``min_support`` baskets, with support and confidences."""
    b = baskets(t).select("items")
    count = F.count(F.lit(1))
    singles = b.select(F.explode("items").alias("product")).groupBy("product").agg(count.alias("n1"))
    later = F.slice("items", F.col("_at") + 2, F.size("items"))
    pairs = (
        b.select("items", F.posexplode("items").alias("_at", "product_a"))
        .select("product_a", F.explode(later).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(count.alias("support"))
        .where(F.col("support") >= min_support)
    )
    a = singles.select(F.col("product").alias("product_a"), F.col("n1").alias("n_a"))
    bb = singles.select(F.col("product").alias("product_b"), F.col("n1").alias("n_b"))
    return pairs.join(a, "product_a").join(bb, "product_b").select(
        "product_a",
        "product_b",
        F.col("support").cast("bigint"),
        (F.col("support") / F.col("n_a")).alias("confidence_a_to_b"),
        (F.col("support") / F.col("n_b")).alias("confidence_b_to_a"),
    )
