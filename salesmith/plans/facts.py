"""Line-level facts shared by the reports.

Each report has its own joins (inner or outer, filter before or after), so
there is no single pre-filtered fact table.  What they share is how a line is
priced and how the large tables are joined:

* order lines are joined to order headers on ``order_id`` (both shuffled once
  on that key, or the smaller side broadcast when Spark measures it as small);
* products and reps are dimension tables; only the few columns needed are
  selected before joining, and Spark's size-checked broadcast decides whether
  they are shipped whole (never forced: the catalogue grows with scale);
* customers are joined after lines are pre-aggregated to one row per order, so
  the largest account's skew touches order rows, not line rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmith.functions.measures import kept_strict, line_profit, line_revenue
from salesmith.sources.tables import SalesTables


def priced_lines(t: SalesTables, with_cost: bool = True, with_category: bool = False) -> DataFrame:
    """Order lines with revenue, and optionally profit and category.

    Products are left-joined, so a line without a known product keeps its
    revenue and gets a null cost (hence a null profit) and a null category.
    """
    lines = t.order_details.select(
        "order_detail_id", "order_id", "product_id", "quantity", "unit_price", "discount"
    )
    cols = ["product_id"]
    if with_cost:
        cols.append("cost_price")
    if with_category:
        cols.append("category")
    if len(cols) > 1:
        lines = lines.join(t.products.select(*cols), "product_id", "left")
    out = lines.withColumn("revenue", line_revenue())
    if with_cost:
        out = out.withColumn("profit", line_profit())
    return out


def strict_orders(t: SalesTables, *cols: str) -> DataFrame:
    """Order headers whose status is present and not exactly 'Cancelled'."""
    return t.order_headers.where(kept_strict()).select("order_id", *cols)


def by_order(lines: DataFrame) -> DataFrame:
    """Lines dealt by order into all shuffle partitions.

    Totals per order need many times the shuffled bytes in memory.  Adaptive execution
    merges partitions by those bytes alone, but leaves a requested number as it is.
    """
    return lines.repartition(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), "order_id")


def order_level(lines: DataFrame, keys: list[str], with_profit: bool = True) -> DataFrame:
    """Collapse line facts to one row per ``keys`` (which include order_id).

    Keeps what later levels need to stay exact: the revenue sum, the profit
    sum, the count of non-null revenues (for means of line revenue) and the
    units sold.
    """
    aggs = [
        F.sum("revenue").alias("rev_sum"),
        F.count("revenue").alias("rev_n"),
        F.sum("quantity").alias("units"),
    ]
    if with_profit:
        aggs.append(F.sum("profit").alias("profit_sum"))
    return lines.groupBy(*keys).agg(*aggs)


def order_line_totals(t: SalesTables, with_profit: bool = True) -> DataFrame:
    """One row per order id that has lines: revenue sum, count of non-null
    revenues, units and (optionally) profit sum.

    Lines are reduced map-side before the shuffle on ``order_id``, so an order
    holding a large share of all lines never reaches a join as many rows; the
    order headers can then be outer-joined to these totals without skew.
    """
    lines = priced_lines(t, with_cost=with_profit)
    return order_level(lines, ["order_id"], with_profit=with_profit)
