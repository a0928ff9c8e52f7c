"""Province names, accounts of reps who left, and the revenue bridge on small made-up tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import day
from salesmith.plans import upkeep
from salesmith.sources.tables import read_table


def stored(spark, t, folder, *names):
    """``t`` with the named tables as written to ``folder``."""
    return t.with_tables(**{name: read_table(spark, folder, name) for name in names})


def test_provinces_get_one_name_and_keep_it(spark, edge, scratch):
    written = {1: " oNtario\t", 2: "QUÉBEC", 3: "", 4: "Ontario West"}
    people = [(*r[:7], written[r[0]], *r[8:]) for r in edge.customers.collect()]
    t = edge.with_tables(customers=spark.createDataFrame(people, edge.customers.schema))
    changed = upkeep.standardise_provinces(t, os.path.join(scratch, "once")).collect()
    assert sorted(changed) == [("customers", 1, " oNtario\t", "Ontario"), ("customers", 2, "QUÉBEC", "Quebec")]
    again = stored(spark, t, os.path.join(scratch, "once"), "customers", "sales_team")
    assert {r.customer_id: r.province for r in again.customers.collect()} == {1: "Ontario", 2: "Quebec", 3: "", 4: "Ontario West"}
    assert upkeep.standardise_provinces(again, os.path.join(scratch, "twice")).isEmpty()


def test_open_orders_and_team_go_to_the_next_active_manager(spark, edge, scratch):
    # Rep 4 reports to 2 and 2 to 1; 1 reports to 2 as well, which closes a cycle.
    manager = F.when(F.col("sales_rep_id") == 1, 2).otherwise(F.col("manager_id")).cast("long")
    reps = edge.sales_team.withColumn("manager_id", manager).withColumn("is_active", ~F.col("sales_rep_id").isin(2, 4))
    heads = edge.order_headers.withColumn("sales_rep_id", F.when(F.col("order_id") == 2, 4).otherwise(F.col("sales_rep_id")).cast("long"))
    t = edge.with_tables(sales_team=reps, order_headers=heads)
    changed = upkeep.hand_over_rep_accounts(t, os.path.join(scratch, "once")).collect()
    assert sorted(changed, key=str) == [("order_headers", 2, 4, 1), ("sales_team", 1, 2, None), ("sales_team", 4, 2, 1)]
    again = stored(spark, t, os.path.join(scratch, "once"), "order_headers", "sales_team")
    assert {r.order_id: r.sales_rep_id for r in again.order_headers.collect()} == {1: 1, 2: 1, 3: 2, 4: 3, 5: 2}
    assert upkeep.hand_over_rep_accounts(again, os.path.join(scratch, "twice")).isEmpty()
