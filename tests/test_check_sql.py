"""Each job against the DuckDB statement that states its result."""

from __future__ import annotations

import pytest

from helpers import assert_same, data_root, duck
from salesmith import jobs
from salesmith.plans.sql import names, statement

ORDERED = {"monthly_category_sales", "customer_acquisition", "top_sales_reps", "top_products", "top_categories"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", names())
def test_job_matches_statement(spark, data_dir, scale, name):
    root = data_root(scale) if scale != "odd" else f"{data_dir}/odd"
    job = getattr(jobs, name)
    assert_same(job(spark, root), duck(root), statement(name), ordered=name in ORDERED)
