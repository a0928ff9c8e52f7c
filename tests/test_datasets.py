"""Dataset jobs: checked loads, laid-out writes, compaction, publishing, export."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import data_root, norm_rows
from salesmith.plans import datasets, reports
from salesmith.sources.layout import file_count, write_tables
from salesmith.sources.tables import SchemaMismatch, load_tables, read_table


def test_schema_mismatch_fails_the_load(spark, scratch):
    root = os.path.join(scratch, "bad")
    t = load_tables(spark, data_root("sf0.001"))
    t.products.withColumn("unit_price", F.col("unit_price").cast("double")).write.parquet(os.path.join(root, "products.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, root, "products")


def test_write_lays_out_and_reads_back_equal(spark, scratch):
    src = load_tables(spark, data_root("sf0.001"))
    out = os.path.join(scratch, "tables")
    back = datasets.write_sales_tables(src, out)
    assert {r.table_name: r.row_count for r in back.collect()} == {n: df.count() for n, df in src.items()}
    months = [d for d in os.listdir(os.path.join(out, "order_headers.parquet")) if d.startswith("order_month=")]
    assert "order_month=__HIVE_DEFAULT_PARTITION__" in months or src.order_headers.where("order_date IS NULL").count() == 0
    assert len(months) > 12
    again = load_tables(spark, out)
    assert norm_rows([tuple(r) for r in again.order_details.collect()]) == norm_rows([tuple(r) for r in src.order_details.collect()])
    assert again.order_headers.columns == src.order_headers.columns
    # Each file of order_details holds one sorted range of order ids.
    files = spark.read.parquet(os.path.join(out, "order_details.parquet")).select(
        F.input_file_name().alias("f"), "order_id"
    )
    ranges = sorted(
        (r.lo, r.hi) for r in files.where("order_id IS NOT NULL").groupBy("f").agg(F.min("order_id").alias("lo"), F.max("order_id").alias("hi")).collect()
    )
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_compaction_makes_few_files_and_keeps_rows(spark, scratch):
    src = os.path.join(scratch, "small")
    lines = load_tables(spark, data_root("sf0.01")).order_details
    lines.repartition(40).write.parquet(src)
    dst = os.path.join(scratch, "big")
    back = datasets.compact_table(spark, "order_details", src, dst, target_bytes=1024 * 1024)
    assert file_count(spark, dst) <= 2
    assert back.count() == lines.count()
    assert norm_rows([tuple(r) for r in back.collect()]) == norm_rows([tuple(r) for r in lines.collect()])


def test_refresh_publishes_after_all_reports(spark, scratch):
    t = load_tables(spark, data_root("sf0.001"))
    base = os.path.join(scratch, "reports")
    counts = {r.report_name: r.row_count for r in datasets.refresh_report_tables(t, base).collect()}
    folder = datasets.published_version(spark, base)
    assert set(os.listdir(folder)) >= set(datasets.STANDING_REPORTS)
    assert counts["monthly_sales_summary"] == reports.monthly_sales_summary(t).count()
    datasets.refresh_report_tables(t, base)
    assert datasets.published_version(spark, base) != folder


def test_export_reads_back_equal_to_report(spark, scratch):
    t = load_tables(spark, data_root("sf0.001"))
    out = os.path.join(scratch, "export")
    datasets.export_monthly_summary(t, out)
    back = spark.read.parquet(out).select(*reports.SUMMARY_KEYS, "total_sales", "total_profit", "order_count", "customer_count")
    want = reports.monthly_sales_summary(t)
    assert norm_rows([tuple(r) for r in back.collect()]) == norm_rows([tuple(r) for r in want.collect()])
