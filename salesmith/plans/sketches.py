"""Approximate and single-pass aggregates for very large order histories.

* Distinct customers per month use mergeable HyperLogLog sketches: one
  sketch per day is built in a single pass and days are unioned into months,
  so a dashboard can keep daily sketches and roll them up to any period.
* Line revenue quantiles use Spark's percentile sketch (``percentile_approx``)
  with a rank error well under the 1% allowed.
* Heavy-hitter products come from one aggregation pass over the lines: the
  per-product counts are combined map-side (the partial state per task is
  bounded by the catalogue, not by the number of lines) and the grand total
  comes out of the same pass as a roll-up row; the small per-product result
  is checkpointed before the threshold is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmith.functions.measures import kept_strict, line_revenue, month_label
from salesmith.session import ensure_checkpoint_dir
from salesmith.sources.tables import SalesTables

# log2 of the sketch's bucket count: 2^14 buckets, about 0.8% relative error.
HLL_LG_K = 14


def approx_distinct_customers_by_month(t: SalesTables) -> DataFrame:
    """Estimated distinct ordering customers per month from daily HLL sketches."""
    heads = t.order_headers.where(kept_strict() & F.col("order_date").isNotNull())
    daily = heads.groupBy("order_date").agg(F.hll_sketch_agg("customer_id", HLL_LG_K).alias("sketch"))
    monthly = daily.groupBy(month_label("order_date").alias("month")).agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return monthly.select("month", F.hll_sketch_estimate("sketch").cast("double").alias("approx_customers"))


def approx_line_revenue_quantiles(t: SalesTables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of line revenue per category.

    The rank error of ``percentile_approx`` is 1/accuracy of the count.
    """
    heads = t.order_headers.where(kept_strict()).select("order_id")
    facts = (
        t.order_details.select("order_id", "product_id", "quantity", "unit_price", "discount")
        .join(heads, "order_id")
        .join(t.products.select("product_id", "category"), "product_id")
        .withColumn("revenue", line_revenue())
        .where(F.col("revenue").isNotNull())
    )
    q = F.percentile_approx("revenue", [0.5, 0.9], accuracy)
    return facts.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "category",
        "n",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
    )


def heavy_hitter_products(t: SalesTables, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all lines with a product, in one pass.

    Counts are exact, so every product at or above the share is returned,
    none below it, and ``est_lines`` has no error.
    """
    lines = t.order_details.where(F.col("product_id").isNotNull())
    ensure_checkpoint_dir(lines.sparkSession)
    # One pass over the lines; the result has one row per product.
    counted = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines")).checkpoint(eager=True)
    total = counted.agg(F.sum("est_lines")).first()[0] or 0
    return counted.where(F.col("est_lines") >= F.lit(share) * F.lit(total))
