"""Grouping customer records that are likely the same party.

Two customers are linked when their email keys (trimmed, lower-cased by full
Unicode rules) are equal or their phone keys (the digits of the phone, used
only when there are exactly ten) are equal.  Clusters are the connected
components of those links, found without forming record pairs (see
:mod:`salesmith.operators.components`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmith.functions.parsing import email_key
from salesmith.operators.components import components
from salesmith.sources.layout import require_new, write_table
from salesmith.sources.tables import SalesTables, read_table, table_path


def customer_link_keys(customers: DataFrame) -> DataFrame:
    """(node, key) link rows: one per customer and usable email or phone key."""
    digits = F.regexp_replace("phone", "[^0-9]", "")
    email = customers.select(
        F.col("customer_id").alias("node"), F.concat(F.lit("e:"), email_key("email")).alias("key")
    )
    phone = customers.select(
        F.col("customer_id").alias("node"),
        F.when(F.length(digits) == 10, F.concat(F.lit("p:"), digits)).alias("key"),
    )
    return email.unionByName(phone).where(F.col("key").isNotNull())


def customer_duplicate_clusters(t: SalesTables) -> DataFrame:
    """Customers in clusters of two or more, with the cluster's smallest id and size."""
    comp = components(customer_link_keys(t.customers))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        comp.join(sizes, "component")
        .where(F.col("cluster_size") >= 2)
        .select(F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size")
    )


def merge_duplicate_customers(t: SalesTables, out: str) -> DataFrame:
    """One customer per cluster of duplicates, holding the orders of all its members.

    A merged customer has the cluster's smallest id, and in every other column the value of
    the member with the lowest id that has one.  Writes the changed customers and order
    headers and the ``customer_map`` from old to new ids to the new folder ``out``.
    Returns the customers with the number of records and of orders each now stands for.
    """
    spark = t.customers.sparkSession
    require_new(spark, out)
    clusters = customer_duplicate_clusters(t).select("customer_id", F.col("cluster_id").alias("new_id"))
    clusters.write.parquet(f"{out}/customer_map.parquet")
    moved = spark.read.parquet(f"{out}/customer_map.parquet")
    new_id = F.coalesce("new_id", "customer_id").alias("customer_id")

    columns = [c for c in t.customers.columns if c != "customer_id"]
    first = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct("customer_id", c)))[c].alias(c)
    merged = t.customers.join(moved, "customer_id", "left").withColumn("new_id", new_id)
    merged = merged.groupBy("new_id").agg(*[first(c) for c in columns], F.count("*").alias("merged_records"))
    merged = merged.withColumnRenamed("new_id", "customer_id").checkpoint(eager=True)
    write_table("customers", merged, table_path(out, "customers"))
    heads = t.order_headers.join(moved, "customer_id", "left").withColumn("customer_id", new_id)
    write_table("order_headers", heads, table_path(out, "order_headers"))

    orders = read_table(spark, out, "order_headers").groupBy("customer_id").agg(F.count("*").alias("orders"))
    counted = merged.join(orders, "customer_id", "left").withColumn("orders", F.coalesce("orders", F.lit(0)))
    return counted.select(*t.customers.columns, "merged_records", "orders")
