from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from salesmith.plans import catalog
from salesmith.plans.datasets import STANDING_REPORTS
from salesmith.sources import schemas
from salesmith.sources.tables import SchemaMismatch, read_table


def test_reset_empties_tables_and_views_and_can_be_repeated(spark, edge):
    dataset = f"sales_{uuid.uuid4().hex[:8]}"
    catalog.create_dataset(edge, dataset)
    want = {name: df.count() for name, df in edge.items()}
    want |= {name: build(edge).count() for name, build in STANDING_REPORTS.items()}
    spark.sql(f"DROP TABLE {dataset}.sales_targets")
    spark.range(7).write.option("path", catalog.new_folder(spark, "odd")).saveAsTable(f"{dataset}.sales_targets")

    first = {r.name: r for r in catalog.reset_dataset(spark, dataset).collect()}
    assert {n: r.rows_before for n, r in first.items()} == want | {"sales_targets": 7}
    assert {r.rows_after for r in first.values()} == {0}
    assert first["customers"].columns == schemas.STORED_TABLES["customers"].fieldNames()
    for name, df in edge.items():
        declared = [(f.name, f.dataType) for f in schemas.STORED_TABLES[name]]
        assert [(f.name, f.dataType) for f in spark.table(f"{dataset}.{name}").schema] == declared
        assert df.count() == want[name]

    again = catalog.reset_dataset(spark, dataset).collect()
    assert len(again) == 10 and {r.rows_before for r in again} == {0}
    assert {r.name: r.columns for r in again} == {n: r.columns for n, r in first.items()}


def test_reset_refuses_a_table_that_owns_its_files(spark):
    dataset = f"sales_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {dataset}")
    spark.range(3).write.saveAsTable(f"{dataset}.customers")
    with pytest.raises(ValueError, match="owns its files"):
        catalog.reset_dataset(spark, dataset)
    assert spark.table(f"{dataset}.customers").count() == 3


@pytest.mark.parametrize("column, value", [("sales_rep_id", "string(sales_rep_id)"), ("extra", "1")])
def test_one_differing_file_fails_a_full_check(spark, edge, scratch, column, value):
    path = f"{scratch}/sales_team.parquet"
    edge.sales_team.coalesce(1).write.parquet(f"{path}/first")
    edge.sales_team.withColumn(column, F.expr(value)).coalesce(1).write.parquet(f"{path}/second")
    files = [f"{path}/first", f"{path}/second"]
    assert read_table(spark, "", "sales_team", path=files[0], every_file=True).count() == edge.sales_team.count()
    with pytest.raises(SchemaMismatch):
        read_table(spark, "", "sales_team", path=f"{path}/*", every_file=True)
