"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import pytest

from helpers import data_root, norm_rows
from salesmith import jobs
from salesmith.plans.facts import by_order

JOBS = ["monthly_sales_summary", "target_attainment", "customer_rfm_scores", "assign_ids", "team_rollup", "region_rollup"]


@pytest.mark.parametrize("name", JOBS)
def test_same_result_with_other_partition_counts(spark, name):
    root = data_root("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(norm_rows([tuple(r) for r in getattr(jobs, name)(spark, root).collect()]))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_lines_for_totals_per_order_stay_in_all_partitions(spark, edge):
    dealt = by_order(edge.order_details)
    assert dealt.groupBy("order_id").count().rdd.getNumPartitions() == 8
