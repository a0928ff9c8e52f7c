"""Physical plans: built-in expressions only, equi-joins, pushed filters."""

from __future__ import annotations

import re

import pytest

from helpers import data_root
from salesmith import jobs

REPORTS = [
    "monthly_sales_summary",
    "sales_team_performance",
    "customer_lifetime_value",
    "product_performance",
    "monthly_category_sales",
    "sales_by_period",
    "sales_by_region",
    "region_rollup",
    "rep_category_pivot",
    "target_attainment",
    "commission_and_bonus",
    "check_unique",
    "check_foreign_keys",
    "data_quality_scorecard",
    "rep_monthly_ranking",
    "running_daily_revenue",
    "cohort_retention",
    "customer_order_intervals",
    "feed_current_lines",
    "conform_types",
    "validate_batch",
    "approx_distinct_customers_by_month",
    "heavy_hitter_products",
    "monthly_commission_statement",
    "customer_segment_sales",
    "customer_rfm_scores",
    "market_basket_pairs",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def gathers_rows_in_one_task(text: str) -> bool:
    """A single-partition exchange of anything but per-partition partial aggregates."""
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            feeding = lines[i + 1] if i + 1 < len(lines) else ""
            if "HashAggregate(keys=[]" not in feeding:
                return True
    return False


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_no_cartesian_no_single_partition(spark, name):
    text = plan(getattr(jobs, name)(spark, data_root("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES), name
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name
    assert not gathers_rows_in_one_task(text), name


def test_month_lookup_pushes_date_range_to_scan(spark):
    text = plan(jobs.summary_for_month(spark, data_root("sf0.001"), "2024-11"))
    scan = [line for line in text.splitlines() if "order_headers.parquet" in line][0]
    assert "GreaterThanOrEqual(order_date,2024-11-01)" in scan.split("PushedFilters:")[1]


def test_recent_window_pushes_date_to_scan(spark):
    df = jobs.top_sales_reps(spark, data_root("sf0.001"))
    scan = [line for line in plan(df).splitlines() if "order_headers.parquet" in line][0]
    assert "GreaterTha" in scan.split("PushedFilters:")[1]
    assert "order_date#" in df._jdf.queryExecution().optimizedPlan().toString()
    assert ">= 2024-12-01" in df._jdf.queryExecution().optimizedPlan().toString()


def test_scans_read_only_needed_columns(spark):
    text = plan(jobs.monthly_category_sales(spark, data_root("sf0.001")))
    assert "description" not in text and "payment_method" not in text


@pytest.mark.parametrize(
    ("name", "key", "table", "column"),
    [
        ("lines_by_order", 1000000, "order_details", "order_id"),
        ("lines_by_order", None, "order_details", "order_id"),
        ("lines_by_product_name", "Vantor Notebook 14", "order_details", "product_id"),
        ("performance_for_rep", 3, "order_headers", "sales_rep_id"),
        ("lifetime_value_for_customer", 1000000, "order_headers", "customer_id"),
    ],
)
def test_lookups_push_their_key_to_the_scan(spark, name, key, table, column):
    text = plan(getattr(jobs, name)(spark, data_root("sf0.001"), key))
    scans = [line.split("PushedFilters:")[1] for line in text.splitlines() if f"{table}.parquet" in line]
    assert scans and all(f"EqualTo({column}," in pushed for pushed in scans)


def test_one_reps_lines_are_picked_before_they_are_summed(spark):
    optimized = jobs.performance_for_rep(spark, data_root("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    lines = optimized.splitlines()
    semi = next(i for i, line in enumerate(lines) if "Join LeftSemi" in line)
    assert any("Aggregate [order_id" in line for line in lines[:semi])


def test_product_performance_moves_lines_once_for_orders_and_customers(spark):
    text = plan(jobs.product_performance(spark, data_root("sf0.001")))
    assert len(re.findall(r"Exchange hashpartitioning\(product_id#\w+, [^0-9]", text)) == 1
