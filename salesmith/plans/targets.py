"""Revenue targets, commissions and team roll-ups.

A target names a date range and optionally a rep and a category; a null rep
or category matches everything (including orders without a rep and lines
without a known product).  Matching "equal or wildcard" in one join condition
would force a nested-loop join, so daily revenue is aggregated once over four
grouping sets — (rep, category), (rep), (category), () — and each target is
joined to the set that matches its wildcards, with null-safe keys.  To keep
that join an equi-join, targets and daily rows also share a month bucket: a
target is expanded to the months it spans and the exact day range is a
residual filter.  The join fan-out is then bounded by the days in range.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmith.functions.measures import kept_strict, line_revenue, money_sum_or_zero, percent_of, times_rate
from salesmith.operators.hierarchy import team_membership
from salesmith.sources.tables import SalesTables


def daily_revenue_sets(t: SalesTables) -> DataFrame:
    """Revenue per day over the four (rep, category) grouping sets.

    Columns: ``_set`` (0 rep and category, 1 rep, 2 category, 3 neither),
    ``sales_rep_id``, ``category``, ``day``, ``month_start``, ``revenue``.
    Lines are first collapsed per day, rep and category, so the grouping sets
    expand the small daily table rather than the line facts.
    """
    heads = t.order_headers.where(kept_strict() & F.col("order_date").isNotNull()).select(
        "order_id", "sales_rep_id", F.col("order_date").alias("day")
    )
    lines = t.order_details.select("order_id", "product_id", "quantity", "unit_price", "discount")
    daily = (
        lines.join(heads, "order_id")
        .join(t.products.select("product_id", "category"), "product_id", "left")
        .groupBy("day", "sales_rep_id", "category")
        .agg(F.sum(line_revenue()).alias("revenue"))
    )
    sets = daily.groupingSets(
        [["day", "sales_rep_id", "category"], ["day", "sales_rep_id"], ["day", "category"], ["day"]],
        "day",
        "sales_rep_id",
        "category",
    ).agg(F.sum("revenue").alias("revenue"), F.grouping_id("day", "sales_rep_id", "category").alias("_set"))
    return sets.withColumn("month_start", F.trunc("day", "month"))


def _target_set(rep: str, category: str):
    return F.when(F.col(rep).isNotNull() & F.col(category).isNotNull(), 0).when(
        F.col(rep).isNotNull(), 1
    ).when(F.col(category).isNotNull(), 2).otherwise(3)


def revenue_in_ranges(t: SalesTables, ranges: DataFrame) -> DataFrame:
    """Actual revenue per range row.

    ``ranges`` has ``range_id``, ``sales_rep_id``, ``product_category``,
    ``range_start`` and ``range_end`` (inclusive).  Returns ``range_id`` and
    ``actual_revenue`` (0 when nothing qualifies or the range is empty).
    """
    buckets = ranges.select(
        "range_id",
        F.col("sales_rep_id").alias("t_rep"),
        F.col("product_category").alias("t_cat"),
        "range_start",
        "range_end",
        _target_set("sales_rep_id", "product_category").alias("_set"),
        F.explode(
            F.when(
                F.col("range_end") >= F.col("range_start"),
                F.sequence(
                    F.trunc("range_start", "month"), F.trunc("range_end", "month"), F.expr("INTERVAL 1 MONTH")
                ),
            ).otherwise(F.array().cast("array<date>"))
        ).alias("month_start"),
    )
    sets = daily_revenue_sets(t)
    cond = (
        (buckets._set == sets._set)
        & (buckets.month_start == sets.month_start)
        & buckets.t_rep.eqNullSafe(sets.sales_rep_id)
        & buckets.t_cat.eqNullSafe(sets.category)
        & sets.day.between(buckets.range_start, buckets.range_end)
    )
    matched = buckets.join(sets, cond).groupBy("range_id").agg(F.sum("revenue").alias("revenue"))
    return (
        ranges.select("range_id")
        .join(matched, "range_id", "left")
        .select(
            "range_id",
            F.coalesce(F.col("revenue"), F.lit(Decimal("0"))).cast("decimal(38,6)").alias("actual_revenue"),
        )
    )


def target_attainment(t: SalesTables) -> DataFrame:
    """Actual revenue against every target over its range, rep and category."""
    targets = t.sales_targets
    ranges = targets.select(
        F.col("target_id").alias("range_id"),
        "sales_rep_id",
        "product_category",
        F.col("start_date").alias("range_start"),
        F.col("end_date").alias("range_end"),
    )
    actual = revenue_in_ranges(t, ranges).withColumnRenamed("range_id", "target_id")
    joined = targets.join(actual, "target_id", "left")
    return joined.select(
        "target_id",
        "sales_rep_id",
        "target_period",
        "start_date",
        "end_date",
        "product_category",
        "revenue_target",
        "actual_revenue",
        percent_of(F.col("actual_revenue"), F.col("revenue_target")).alias("attainment_pct"),
    )


def commission_and_bonus(t: SalesTables, bonus_rate: Decimal | str = Decimal("0.10")) -> DataFrame:
    """Commission and over-target bonus per rep-level target of a known rep.

    Targets may overlap, so a rep can have several rows; they are not summed.
    """
    rate = F.lit(Decimal(str(bonus_rate)))
    attained = target_attainment(t).where(F.col("sales_rep_id").isNotNull())
    reps = t.sales_team.select("sales_rep_id", "commission_rate")
    joined = attained.join(reps, "sales_rep_id")
    over = F.greatest(
        F.col("actual_revenue").cast("decimal(28,6)") - F.col("revenue_target"), F.lit(Decimal("0"))
    )
    return joined.select(
        "target_id",
        "sales_rep_id",
        "revenue_target",
        "actual_revenue",
        "commission_rate",
        times_rate(F.col("actual_revenue"), F.col("commission_rate"), 9).alias("commission"),
        (over * rate).cast("decimal(38,8)").alias("bonus"),
    )


def target_pacing(t: SalesTables, as_of: str | dt.date) -> DataFrame:
    """Targets running on ``as_of``: revenue so far against the pro-rata target."""
    day = F.lit(as_of).cast("date")
    running = t.sales_targets.where((F.col("start_date") <= day) & (day <= F.col("end_date")))
    ranges = running.select(
        F.col("target_id").alias("range_id"),
        "sales_rep_id",
        "product_category",
        F.col("start_date").alias("range_start"),
        day.alias("range_end"),
    )
    actual = revenue_in_ranges(t, ranges).withColumnRenamed("range_id", "target_id")
    elapsed = (F.datediff(day, F.col("start_date")) + 1).cast("int")
    period = (F.datediff(F.col("end_date"), F.col("start_date")) + 1).cast("int")
    expected = F.col("revenue_target").cast("double") * elapsed / period
    out = running.join(actual, "target_id", "left").select(
        "target_id",
        F.col("actual_revenue").alias("actual_to_date"),
        elapsed.alias("elapsed_days"),
        period.alias("period_days"),
        expected.alias("expected_to_date"),
    )
    return out.withColumn(
        "pace_pct",
        F.when(
            F.col("expected_to_date") != 0,
            F.lit(100.0) * F.col("actual_to_date").cast("double") / F.col("expected_to_date"),
        ),
    )


def team_rollup(t: SalesTables) -> DataFrame:
    """Head count and revenue of each rep plus everyone reporting to them.

    Revenue is aggregated to one row per rep before it meets the
    (leader, member) pairs, so the pair join never sees line rows.
    """
    pairs = team_membership(t.sales_team)
    heads = t.order_headers.where(kept_strict()).select("order_id", "sales_rep_id")
    lines = t.order_details.select("order_id", "quantity", "unit_price", "discount")
    per_rep = (
        lines.join(heads, "order_id")
        .groupBy(F.col("sales_rep_id").alias("member"))
        .agg(F.sum(line_revenue()).alias("revenue"))
    )
    rolled = (
        pairs.join(per_rep, "member", "left")
        .groupBy(F.col("leader").alias("sales_rep_id"))
        .agg(
            F.count(F.lit(1)).alias("team_size"),
            money_sum_or_zero(F.col("revenue")).alias("team_revenue"),
        )
    )
    return rolled.select("sales_rep_id", F.col("team_size").cast("bigint"), "team_revenue")


def target_coverage_gaps(t: SalesTables, first_day: str | dt.date, last_day: str | dt.date) -> DataFrame:
    """Stretches of days within a span on which an active rep has no target of its own.

    Targets are first reduced to the latest end per rep and start day, so a rep has no more
    rows than the span has days.  A gap is what lies between the latest end so far and the
    next start; a mark after the last day closes the final one.
    """
    first, last = F.lit(str(first_day)).cast("date"), F.lit(str(last_day)).cast("date")
    active = t.sales_team.where("is_active").select("sales_rep_id")
    targets = t.sales_targets.where((F.col("start_date") <= F.col("end_date")) & (F.col("start_date") <= last) & (F.col("end_date") >= first))
    covered = (
        targets.groupBy("sales_rep_id", F.greatest("start_date", first).alias("start"))
        .agg(F.max("end_date").alias("end"))
        .join(active, "sales_rep_id", "left_semi")
    )
    marks = active.select("sales_rep_id", F.date_add(last, 1).alias("start"), F.date_add(last, 1).alias("end"))
    earlier = Window.partitionBy("sales_rep_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("end").over(earlier), F.date_sub(first, 1))
    return (
        covered.unionByName(marks)
        .select("sales_rep_id", F.date_add(reached, 1).alias("gap_start"), F.date_sub("start", 1).alias("gap_end"))
        .where("gap_start <= gap_end")
        .withColumn("gap_days", (F.datediff("gap_end", "gap_start") + 1).cast("int"))
    )
