"""Standing sales reports.

The four standing reports (monthly summary, rep scorecard, customer lifetime
value, product performance) and the period, region, category and top-k
reports built from the same line facts.

Distinct counts are computed in two levels: lines are first collapsed to one
row per group and order, so the order count becomes a plain count and only one
distinct count (customers) is left, which Spark plans without an ``Expand``
that would multiply the fact rows.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmith.functions.measures import (
    kept_lenient,
    kept_strict,
    line_profit,
    line_revenue,
    mean_cents,
    month_label,
    money_sum,
    money_sum_or_zero,
    times_rate,
)
from salesmith.plans.facts import by_order, order_level, order_line_totals, priced_lines, strict_orders
from salesmith.sources.tables import SalesTables

SUMMARY_KEYS = ["year_month", "category", "country", "province"]


def _group_measures(order_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Sales, profit, order and customer counts per ``keys`` from order-level rows."""
    return order_rows.groupBy(*keys).agg(
        money_sum(F.col("rev_sum")).alias("total_sales"),
        money_sum(F.col("profit_sum")).alias("total_profit"),
        F.count("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )


def monthly_sales_summary(t: SalesTables, orders: DataFrame | None = None) -> DataFrame:
    """Sales, profit, orders and customers per month, category, country and province.

    Inner joins throughout: lines without a known order or product, and orders
    without a known customer, drop out.  Cancelled orders and orders without a
    status are excluded.  ``orders`` may narrow the order headers first (one
    month, say), so the filter reaches the scan.
    """
    heads = (orders if orders is not None else t.order_headers).where(kept_strict())
    heads = heads.select("order_id", "customer_id", month_label("order_date").alias("year_month"))
    heads = heads.join(t.customers.select("customer_id", "country", "province"), "customer_id")
    lines = t.order_details.select("order_id", "product_id", "quantity", "unit_price", "discount")
    sold = lines.join(t.products.select("product_id", "category", "cost_price"), "product_id")
    facts = (
        by_order(sold)
        .join(heads, "order_id")
        .withColumn("revenue", line_revenue())
        .withColumn("profit", line_profit())
    )
    per_order = order_level(facts, SUMMARY_KEYS + ["order_id", "customer_id"])
    return _group_measures(per_order, SUMMARY_KEYS).select(
        *SUMMARY_KEYS, "total_sales", "total_profit", "order_count", "customer_count"
    )


def _keep_entity(has_rows: str, kept_rows: str):
    """An outer-joined entity stays when it has no rows at all or some kept rows."""
    return F.col(has_rows).isNull() | (F.col(kept_rows) > 0)


def sales_team_performance(t: SalesTables) -> DataFrame:
    """Scorecard per rep: orders, customers, sales, profit, mean line value, commission.

    Reps are outer-joined to their orders, lines and products, and the
    cancellation filter applies after the joins: a rep without orders stays
    with zero counts and null sums, a rep whose orders are all cancelled drops
    out.  ``avg_order_value`` is the mean *line* revenue, as the standing
    report has always defined it.
    """
    heads = t.order_headers.where(F.col("sales_rep_id").isNotNull()).select(
        "order_id", "sales_rep_id", "customer_id", kept_lenient().alias("kept")
    )
    per_order = heads.join(order_line_totals(t), "order_id", "left")
    kept = F.col("kept")
    per_rep = per_order.groupBy("sales_rep_id").agg(
        F.count(F.lit(1)).alias("_all"),
        F.count(F.when(kept, F.col("order_id"))).alias("total_orders"),
        F.count_distinct(F.when(kept, F.col("customer_id"))).alias("unique_customers"),
        F.sum(F.when(kept, F.col("rev_sum"))).alias("_rev"),
        F.sum(F.when(kept, F.col("profit_sum"))).alias("_profit"),
        F.sum(F.when(kept, F.col("rev_n"))).alias("_n"),
    )
    reps = t.sales_team.select(
        "sales_rep_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("sales_rep_name"),
        "province",
        "commission_rate",
    )
    joined = reps.join(per_rep, "sales_rep_id", "left").where(_keep_entity("_all", "total_orders"))
    total_sales = F.col("_rev").cast("decimal(38,6)")
    return joined.select(
        "sales_rep_id",
        "sales_rep_name",
        "province",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("unique_customers", F.lit(0)).cast("bigint").alias("unique_customers"),
        total_sales.alias("total_sales"),
        F.col("_profit").cast("decimal(38,6)").alias("total_profit"),
        mean_cents(F.col("_rev"), F.col("_n")).alias("avg_order_value"),
        "commission_rate",
        times_rate(total_sales, F.col("commission_rate"), 9).alias("estimated_commission"),
    )


def customer_lifetime_value(t: SalesTables) -> DataFrame:
    """Per customer: orders, spend, mean line value, first and last order, tier.

    Customers are outer-joined to orders and lines with the cancellation
    filter after the joins (a customer with only cancelled orders drops out,
    one without orders stays as 'New').  Orders and lines are aggregated per
    customer before meeting the customer table, so the largest account's
    orders never concentrate line rows in one task.
    """
    heads = t.order_headers.where(F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id", "order_date", kept_lenient().alias("kept")
    )
    per_order = heads.join(order_line_totals(t, with_profit=False), "order_id", "left")
    kept = F.col("kept")
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_all"),
        F.count(F.when(kept, F.col("order_id"))).alias("total_orders"),
        F.sum(F.when(kept, F.col("rev_sum"))).alias("_rev"),
        F.sum(F.when(kept, F.col("rev_n"))).alias("_n"),
        F.min(F.when(kept, F.col("order_date"))).alias("first_order_date"),
        F.max(F.when(kept, F.col("order_date"))).alias("last_order_date"),
    )
    customers = t.customers.select(
        "customer_id", "company_name", "contact_name", "customer_type", "country", "province"
    )
    joined = customers.join(per_customer, "customer_id", "left").where(
        _keep_entity("_all", "total_orders")
    )
    n_orders = F.coalesce("total_orders", F.lit(0)).cast("bigint")
    return joined.select(
        "customer_id",
        "company_name",
        "contact_name",
        "customer_type",
        "country",
        "province",
        n_orders.alias("total_orders"),
        F.col("_rev").cast("decimal(38,6)").alias("total_spent"),
        mean_cents(F.col("_rev"), F.col("_n")).alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        F.when(n_orders >= 5, "VIP").when(n_orders >= 2, "Regular").otherwise("New").alias("customer_tier"),
    )


def product_performance(t: SalesTables) -> DataFrame:
    """Per product: list margin, units, revenue, profit, orders and customers.

    Products are outer-joined to lines and their orders, filter after the
    joins: a line whose order is unknown still counts (its status is null),
    a product sold only in cancelled orders drops out and an unsold product
    stays with null sums.  Lines are sorted once by product and customer, kept
    ones first and then by order, so that the first line of each customer and
    order can be counted.  The best seller's lines are spread by customer.
    """
    lines = t.order_details.where(F.col("product_id").isNotNull()).select(
        "order_id", "product_id", "quantity", "unit_price", "discount"
    )
    heads = t.order_headers.select(
        F.col("order_id").alias("m_order_id"), "customer_id", "order_status"
    )
    facts = lines.join(heads, lines.order_id == heads.m_order_id, "left").withColumn(
        "kept", kept_lenient()
    )
    cost = t.products.select("product_id", "cost_price")
    sales = Window.partitionBy("product_id", "customer_id").orderBy(F.col("kept").desc(), "m_order_id")
    facts = facts.join(cost, "product_id", "left").withColumns(
        {
            "new_customer": F.row_number().over(sales) == 1,
            "new_order": ~F.col("m_order_id").eqNullSafe(F.lag("m_order_id").over(sales)),
        }
    )
    facts = facts.withColumn("revenue", line_revenue()).withColumn("profit", line_profit())
    kept = F.col("kept")
    per_product = facts.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_all"),
        F.sum(F.when(kept, 1).otherwise(0)).alias("_kept"),
        F.sum(F.when(kept, F.col("quantity"))).alias("total_units_sold"),
        F.sum(F.when(kept, F.col("revenue"))).alias("_rev"),
        F.sum(F.when(kept, F.col("profit"))).alias("_profit"),
        F.count(F.when(kept & F.col("new_order"), F.col("m_order_id"))).alias("times_ordered"),
        F.count(F.when(kept & F.col("new_customer"), F.col("customer_id"))).alias("unique_customers"),
    )
    products = t.products.select(
        "product_id", "product_name", "category", "subcategory", "unit_price", "cost_price"
    )
    joined = products.join(per_product, "product_id", "left").where(_keep_entity("_all", "_kept"))
    return joined.select(
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "unit_price",
        "cost_price",
        (F.col("unit_price") - F.col("cost_price")).cast("decimal(11,2)").alias("unit_margin"),
        F.col("total_units_sold").cast("bigint").alias("total_units_sold"),
        F.col("_rev").cast("decimal(38,6)").alias("total_revenue"),
        F.col("_profit").cast("decimal(38,6)").alias("total_profit"),
        F.coalesce("times_ordered", F.lit(0)).cast("bigint").alias("times_ordered"),
        F.coalesce("unique_customers", F.lit(0)).cast("bigint").alias("unique_customers"),
    )


def monthly_category_sales(t: SalesTables) -> DataFrame:
    """Revenue per month and category, sorted by month then category.

    Orders without a customer count here (unlike the monthly summary).
    """
    heads = strict_orders(t, month_label("order_date").alias("month"))
    lines = t.order_details.select("order_id", "product_id", "quantity", "unit_price", "discount")
    facts = (
        lines.join(heads, "order_id")
        .join(t.products.select("product_id", "category"), "product_id")
        .withColumn("revenue", line_revenue())
    )
    return (
        facts.groupBy("month", "category")
        .agg(money_sum(F.col("revenue")).alias("total_sales"))
        .orderBy(F.col("month").asc_nulls_first(), F.col("category").asc_nulls_first())
    )


def top_sales_reps(t: SalesTables, as_of: str | dt.date, days: int = 30, n: int = 10) -> DataFrame:
    """The ``n`` reps with the most revenue from orders dated on or after as_of − days.

    Later order dates count too.  Ties are broken by rep id.  The date filter
    is a plain comparison on ``order_date`` so it reaches the Parquet scan (and
    prunes order-month partitions when the table is laid out that way).
    """
    since = F.date_sub(F.lit(as_of).cast("date"), days)
    heads = t.order_headers.where(kept_strict() & (F.col("order_date") >= since)).select(
        "order_id", "sales_rep_id"
    )
    lines = t.order_details.select("order_id", "quantity", "unit_price", "discount")
    per_rep = (
        lines.join(heads, "order_id")
        .withColumn("revenue", line_revenue())
        .groupBy("sales_rep_id")
        .agg(money_sum(F.col("revenue")).alias("total_revenue"))
    )
    reps = t.sales_team.select("sales_rep_id", "first_name", "last_name")
    return (
        reps.join(per_rep, "sales_rep_id")
        .select("sales_rep_id", "first_name", "last_name", "total_revenue")
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("sales_rep_id").asc())
        .limit(n)
    )


def customer_acquisition(t: SalesTables) -> DataFrame:
    """New customers per sign-up month and customer type, newest month first."""
    return (
        t.customers.groupBy(month_label("created_date").alias("signup_month"), "customer_type")
        .agg(F.count(F.lit(1)).alias("new_customers"))
        .orderBy(F.col("signup_month").desc_nulls_last(), F.col("customer_type").asc_nulls_first())
    )


GRAINS = {"day", "month", "quarter", "year"}


def sales_by_period(t: SalesTables, grain: str = "month") -> DataFrame:
    """Sales, profit, order and customer counts per day, month, quarter or year."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {sorted(GRAINS)}, not {grain!r}")
    heads = strict_orders(
        t, "customer_id", F.date_trunc(grain, "order_date").cast("date").alias("period_start")
    )
    facts = priced_lines(t).join(heads, "order_id")
    per_order = order_level(facts, ["period_start", "order_id", "customer_id"])
    return _group_measures(per_order, ["period_start"])


def sales_by_region(t: SalesTables) -> DataFrame:
    """Sales, profit, order and customer counts per customer country and province.

    Orders of unknown customers fall in the group where both are null.
    Lines are collapsed per order before the customer join.
    """
    heads = strict_orders(t, "customer_id")
    per_order = order_level(priced_lines(t).join(heads, "order_id"), ["order_id", "customer_id"])
    located = per_order.join(
        t.customers.select("customer_id", "country", "province"), "customer_id", "left"
    )
    return _group_measures(located, ["country", "province"]).select(
        "country", "province", "total_sales", "total_profit", "order_count", "customer_count"
    )


MEASURES = {"revenue": "total_revenue", "profit": "total_profit", "units": "total_units"}


def _measure(by: str) -> str:
    if by not in MEASURES:
        raise ValueError(f"by must be one of {sorted(MEASURES)}, not {by!r}")
    return MEASURES[by]


def top_products(t: SalesTables, n: int = 10, by: str = "revenue") -> DataFrame:
    """Best-selling products by revenue, profit or units over non-cancelled orders."""
    measure = _measure(by)
    heads = strict_orders(t)
    lines = t.order_details.where(F.col("product_id").isNotNull()).select(
        "order_id", "product_id", "quantity", "unit_price", "discount"
    )
    facts = (
        lines.join(heads, "order_id")
        .join(t.products.select("product_id", "cost_price"), "product_id", "left")
        .withColumn("revenue", line_revenue())
        .withColumn("profit", line_profit())
    )
    per_product = facts.groupBy("product_id").agg(
        money_sum(F.col("revenue")).alias("total_revenue"),
        money_sum(F.col("profit")).alias("total_profit"),
        F.sum("quantity").cast("bigint").alias("total_units"),
    )
    top = per_product.orderBy(F.col(measure).desc_nulls_last(), F.col("product_id").asc()).limit(n)
    named = top.join(t.products.select("product_id", "product_name"), "product_id", "left")
    return named.select(
        "product_id", "product_name", "total_revenue", "total_profit", "total_units"
    ).orderBy(F.col(measure).desc_nulls_last(), F.col("product_id").asc())


def top_categories(t: SalesTables, n: int = 10, by: str = "revenue") -> DataFrame:
    """Best-selling categories by revenue, profit or units; unknown products drop out."""
    measure = _measure(by)
    heads = strict_orders(t)
    lines = t.order_details.select("order_id", "product_id", "quantity", "unit_price", "discount")
    facts = (
        lines.join(heads, "order_id")
        .join(t.products.select("product_id", "category", "cost_price"), "product_id")
        .withColumn("revenue", line_revenue())
        .withColumn("profit", line_profit())
    )
    return (
        facts.groupBy("category")
        .agg(
            money_sum(F.col("revenue")).alias("total_revenue"),
            money_sum(F.col("profit")).alias("total_profit"),
            F.sum("quantity").cast("bigint").alias("total_units"),
        )
        .orderBy(F.col(measure).desc_nulls_last(), F.col("category").asc_nulls_first())
        .limit(n)
    )


def summary_for_month(t: SalesTables, year_month: str) -> DataFrame:
    """One month of the monthly sales summary.

    The month is turned into a half-open date range on ``order_date`` so the
    filter is pushed to the Parquet scan; a filter on the formatted label
    would not be.
    """
    start = dt.date.fromisoformat(f"{year_month}-01")
    end = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    orders = t.order_headers.where(
        (F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end))
    )
    return monthly_sales_summary(t, orders=orders)


def region_rollup(t: SalesTables) -> DataFrame:
    """Sales per province, per country and overall, with the level of each row.

    Lines are collapsed per order first; an order has one customer, hence one
    country and province, so counting order rows at any level counts distinct
    orders without a distinct aggregate.
    """
    heads = strict_orders(t, "customer_id")
    lines = t.order_details.select("order_id", "quantity", "unit_price", "discount").withColumn(
        "revenue", line_revenue()
    )
    per_order = by_order(lines).join(heads, "order_id").groupBy("order_id", "customer_id").agg(
        F.sum("revenue").alias("rev_sum")
    )
    located = per_order.join(
        t.customers.select("customer_id", "country", "province"), "customer_id", "left"
    )
    rolled = located.rollup("country", "province").agg(
        money_sum(F.col("rev_sum")).alias("total_sales"),
        F.count(F.lit(1)).alias("order_count"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "province").when(F.col("_gid") == 1, "country").otherwise("all")
    )
    named = rolled.select(level.alias("level"), "country", "province", "total_sales", "order_count")
    # Without any order the roll-up is empty; the overall row is reported all the same.
    overall = named.sparkSession.createDataFrame([("all", None, None, None, 0)], named.schema)
    return named.union(overall).groupBy("level", "country", "province").agg(
        F.max("total_sales").alias("total_sales"), F.max("order_count").alias("order_count")
    )


# The twelve catalogue categories reported as columns, in report order.
PIVOT_CATEGORIES = [
    "Electronics",
    "Office Supplies",
    "Furniture",
    "Tools",
    "Software",
    "Networking",
    "Peripherals",
    "Storage",
    "Services",
    "Accessories",
    "Cleaning",
    "Safety",
]


def _column_name(category: str) -> str:
    return category.lower().replace(" ", "_")


def rep_category_pivot(t: SalesTables) -> DataFrame:
    """Revenue per rep spread across the twelve categories, plus other and no product.

    A fixed list of categories becomes conditional sums in one aggregation,
    so no pivot value discovery job runs and the output schema is stable.
    """
    heads = t.order_headers.where(kept_strict() & F.col("sales_rep_id").isNotNull()).select(
        "order_id", "sales_rep_id"
    )
    lines = t.order_details.select("order_id", "product_id", "quantity", "unit_price", "discount")
    products = t.products.select("product_id", "category", F.lit(True).alias("_known"))
    facts = (
        lines.join(heads, "order_id")
        .join(products, "product_id", "left")
        .withColumn("revenue", line_revenue())
    )
    cat = F.col("category")
    known = F.col("_known").isNotNull()
    cells = [
        money_sum_or_zero(F.when(known & (cat == c), F.col("revenue"))).alias(_column_name(c))
        for c in PIVOT_CATEGORIES
    ]
    other = known & (cat.isNull() | ~cat.isin(PIVOT_CATEGORIES))
    cells.append(money_sum_or_zero(F.when(other, F.col("revenue"))).alias("other_categories"))
    cells.append(money_sum_or_zero(F.when(~known, F.col("revenue"))).alias("no_product"))
    return facts.groupBy("sales_rep_id").agg(*cells)



def monthly_commission_statement(t: SalesTables) -> DataFrame:
    """Per rep and month: revenue from non-cancelled orders and the commission on it.

    The payroll view of commissions: one row per known rep and order month
    with sales, the rep's rate and revenue × rate.  Lines are summed per rep
    and month before the (small) rep table joins.
    """
    heads = t.order_headers.where(
        kept_strict() & F.col("sales_rep_id").isNotNull() & F.col("order_date").isNotNull()
    ).select("order_id", "sales_rep_id", month_label("order_date").alias("month"))
    lines = t.order_details.select("order_id", "quantity", "unit_price", "discount")
    per_month = (
        lines.join(heads, "order_id")
        .groupBy("sales_rep_id", "month")
        .agg(money_sum_or_zero(line_revenue()).alias("revenue"))
    )
    reps = t.sales_team.select("sales_rep_id", "commission_rate")
    return per_month.join(reps, "sales_rep_id").select(
        "sales_rep_id",
        "month",
        "revenue",
        "commission_rate",
        times_rate(F.col("revenue"), F.col("commission_rate"), 9).alias("commission"),
    )


def customer_segment_sales(t: SalesTables, grain: str = "quarter") -> DataFrame:
    """Sales, orders and ordering customers per customer type and period.

    Customer types are taken as stored; orders of unknown customers fall in
    the null type.  Lines are collapsed per order before the customer join.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {sorted(GRAINS)}, not {grain!r}")
    heads = strict_orders(
        t, "customer_id", F.date_trunc(grain, "order_date").cast("date").alias("period_start")
    )
    per_order = order_level(
        t.order_details.select("order_id", "quantity", "unit_price", "discount")
        .withColumn("revenue", line_revenue())
        .join(heads, "order_id"),
        ["period_start", "order_id", "customer_id"],
        with_profit=False,
    )
    typed = per_order.join(t.customers.select("customer_id", "customer_type"), "customer_id", "left")
    return typed.groupBy("customer_type", "period_start").agg(
        money_sum(F.col("rev_sum")).alias("total_sales"),
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )
