"""Placing a batch of new orders together with their lines."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmith.functions.parsing import names_of_failures
from salesmith.operators.keys import assign_ids
from salesmith.session import ensure_checkpoint_dir
from salesmith.sources import schemas
from salesmith.sources.layout import append_table
from salesmith.sources.tables import SalesTables, last_key

HEADER_DEFAULTS = {"order_status": "Pending", "payment_status": "Pending"}
LINE_COLUMNS = ["order_detail_id", "product_id", "quantity", "unit_price", "discount"]


def _known(rows: DataFrame, col: str, parent: DataFrame, flag: str) -> DataFrame:
    keys = parent.select(col).where(F.col(col).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return rows.join(keys, col, "left")


def checked_orders(t: SalesTables, orders: DataFrame, as_of) -> DataFrame:
    """The batch's orders with defaults for omitted columns and the ``errors`` of each (nulls pass)."""
    types = {f.name: f.dataType for f in schemas.ORDER_HEADERS.fields}
    defaults = {"order_date": F.lit(str(as_of))} | {c: F.lit(v) for c, v in HEADER_DEFAULTS.items()}
    rows = orders.withColumns({c: v.cast(types[c]) for c, v in defaults.items() if c not in orders.columns})
    rows = _known(_known(rows, "customer_id", t.customers, "_customer"), "sales_rep_id", t.sales_team, "_rep")
    rules = [
        ("foreign_key:customer_id", F.col("customer_id").isNotNull() & F.col("_customer").isNull()),
        ("foreign_key:sales_rep_id", F.col("sales_rep_id").isNotNull() & F.col("_rep").isNull()),
    ]
    rules += [(f"domain:{c}", ~F.col(c).isin(allowed)) for (table, c), allowed in schemas.DOMAINS.items() if table == "order_headers"]
    return rows.withColumn("errors", names_of_failures(rules)).drop("_customer", "_rep")


def checked_lines(t: SalesTables, lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """The batch's lines with the new ``order_id`` of their accepted order and the ``errors`` of each."""
    rows = _known(lines, "product_id", t.products, "_product")
    rows = rows.join(accepted.select("source_order_id", "order_id"), "source_order_id", "left")
    rules = [
        ("order", F.col("order_id").isNull()),
        ("foreign_key:product_id", F.col("product_id").isNotNull() & F.col("_product").isNull()),
        ("range:quantity", F.col("quantity") <= 0),
        ("range:unit_price", F.col("unit_price") < 0),
        ("range:discount", ~F.col("discount").between(Decimal(0), Decimal(100))),
    ]
    return rows.withColumn("errors", names_of_failures(rules)).drop("_product")


def place_orders(t: SalesTables, orders: DataFrame, lines: DataFrame, as_of, store: str) -> DataFrame:
    """Append the batch's sound orders and lines to ``store`` and set the others aside with their rules.

    ``orders`` has the caller's unique ``source_order_id`` and header columns; an omitted
    order date is ``as_of``, an omitted status 'Pending'.  ``lines`` has ``source_line_id``,
    the ``source_order_id`` it belongs to, and line columns.  Orders and lines get new keys
    above every stored one, and a line follows its order: it is refused with it, or named
    by its new key.  Returns one row per accepted line, and one for each accepted order
    without any.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    checked = checked_orders(t, orders, as_of).checkpoint(eager=True)
    sound = checked.where(F.size("errors") == 0).drop("errors")
    placed = assign_ids(sound, "order_id", ["source_order_id"], last_key(t, "order_headers"), stored=True)
    judged = checked_lines(t, lines, placed).checkpoint(eager=True)
    kept = judged.where(F.size("errors") == 0).drop("errors")
    kept = assign_ids(kept, "order_detail_id", ["source_line_id", "source_order_id"], last_key(t, "order_details"), stored=True)

    for name, rows in (("orders", checked), ("order_lines", judged)):
        rows.where(F.size("errors") > 0).write.mode("append").parquet(f"{store.rstrip('/')}/_quarantine/{name}")
    append_table("order_headers", placed.withColumn("shipped_date", F.lit(None).cast("date")), store)
    append_table("order_details", kept, store)
    own = kept.select("order_id", "source_line_id", *LINE_COLUMNS)
    heads = ["customer_id", "sales_rep_id", "order_date", "required_date", "order_status", "payment_method", "payment_status"]
    return placed.join(own, "order_id", "left").select("source_order_id", "source_line_id", "order_id", *heads, *LINE_COLUMNS)
