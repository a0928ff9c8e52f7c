"""Table rules that Parquet cannot enforce, checked in bulk.

Every check returns violations in one shape — ``table_name``, ``row_key``
(the row's first column), ``rule``, ``column_name``, ``value`` (as text) — so
checks and audits can be combined into a scorecard.  Each check scans each
table once: per-column conditions are evaluated in one projection and the
failures are exploded into rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmith.sources import schemas
from salesmith.sources.tables import SalesTables

VIOLATION_COLUMNS = ["table_name", "row_key", "rule", "column_name", "value"]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts).select(*VIOLATION_COLUMNS)


def _as_text(c: Column) -> Column:
    return c.cast("string")


def _explode_failures(df: DataFrame, table: str, rule: str, checks: list[tuple[str, Column, Column]]) -> DataFrame:
    """One violation row per (row, failing check); checks are (column, failed, value)."""
    key = df.columns[0]
    arr = F.array(
        *[
            F.when(bad, F.struct(F.lit(col).alias("column_name"), _as_text(val).alias("value")))
            for col, bad, val in checks
        ]
    )
    hits = df.select(
        F.col(key).cast("bigint").alias("row_key"),
        F.explode(F.filter(arr, lambda x: x.isNotNull())).alias("_hit"),
    )
    return hits.select(
        F.lit(table).alias("table_name"),
        "row_key",
        F.lit(rule).alias("rule"),
        F.col("_hit.column_name").alias("column_name"),
        F.col("_hit.value").alias("value"),
    )


def check_not_null(t: SalesTables) -> DataFrame:
    """Nulls in the 19 required columns; empty strings are not null."""
    parts = []
    for table, cols in schemas.REQUIRED.items():
        checks = [(c, F.col(c).isNull(), F.lit(None).cast("string")) for c in cols]
        parts.append(_explode_failures(t.table(table), table, "not_null", checks))
    return _union(parts)


def check_unique(t: SalesTables) -> DataFrame:
    """Every row whose key or email value occurs in more than one row of its table.

    Repeated values are found with a partially aggregated count per value,
    then rows holding them are picked out with a semi join; a value held by a
    third of a table never gathers its rows in one task.
    """
    checked = [(name, schemas.KEYS[name]) for name in schemas.STORED_TABLES] + schemas.UNIQUE_EMAILS
    parts = []
    for table, col in checked:
        df = t.table(table)
        key = df.columns[0]
        repeated = (
            df.where(F.col(col).isNotNull())
            .groupBy(col)
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1)
            .select(col)
        )
        rows = df.select(F.col(key).alias("_rk"), F.col(col))
        hits = rows.join(repeated, col, "left_semi")
        parts.append(
            hits.select(
                F.lit(table).alias("table_name"),
                F.col("_rk").cast("bigint").alias("row_key"),
                F.lit("unique").alias("rule"),
                F.lit(col).alias("column_name"),
                _as_text(F.col(col)).alias("value"),
            )
        )
    return _union(parts)


def check_domains(t: SalesTables) -> DataFrame:
    """Non-null values outside the six enumerated domains; matching is exact."""
    by_table: dict[str, list] = {}
    for (table, col), allowed in schemas.DOMAINS.items():
        bad = F.col(col).isNotNull() & ~F.col(col).isin(allowed)
        by_table.setdefault(table, []).append((col, bad, F.col(col)))
    return _union([_explode_failures(t.table(tb), tb, "domain", checks) for tb, checks in by_table.items()])


def check_ranges(t: SalesTables) -> DataFrame:
    """Negative prices or costs, quantities not above 0, discounts outside 0-100."""
    zero = F.lit(0)
    products = [
        ("unit_price", F.col("unit_price") < zero, F.col("unit_price")),
        ("cost_price", F.col("cost_price") < zero, F.col("cost_price")),
    ]
    lines = [
        ("quantity", F.col("quantity") <= zero, F.col("quantity")),
        ("unit_price", F.col("unit_price") < zero, F.col("unit_price")),
        ("discount", ~F.col("discount").between(0, 100), F.col("discount")),
    ]
    return _explode_failures(t.products, "products", "range", products).unionByName(
        _explode_failures(t.order_details, "order_details", "range", lines)
    )


def check_foreign_keys(t: SalesTables) -> DataFrame:
    """Child rows whose non-null reference names no parent row."""
    parts = []
    for child, col, parent, pkey in schemas.FOREIGN_KEYS:
        cdf = t.table(child)
        key = cdf.columns[0]
        parents = t.table(parent).select(F.col(pkey).alias(col))
        orphans = cdf.where(F.col(col).isNotNull()).select(F.col(key).alias("_rk"), col).join(
            parents, col, "left_anti"
        )
        parts.append(
            orphans.select(
                F.lit(child).alias("table_name"),
                F.col("_rk").cast("bigint").alias("row_key"),
                F.lit("foreign_key").alias("rule"),
                F.lit(col).alias("column_name"),
                _as_text(F.col(col)).alias("value"),
            )
        )
    return _union(parts)


# Well-formed email: one '@', no white space, a dot in the domain with text on both sides.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s.]+\z"


def audit_contact_formats(t: SalesTables) -> DataFrame:
    """Malformed customer emails and phones without exactly ten digits; nulls pass."""
    email, phone = F.col("email"), F.col("phone")
    checks_email = [("email", email.isNotNull() & ~email.rlike(EMAIL_PATTERN), email)]
    digits = F.length(F.regexp_replace(phone, "[^0-9]", ""))
    checks_phone = [("phone", phone.isNotNull() & (digits != 10), phone)]
    return _explode_failures(t.customers, "customers", "email_format", checks_email).unionByName(
        _explode_failures(t.customers, "customers", "phone_digits", checks_phone)
    )


def _rule_rows(df: DataFrame, table: str, rule: str, col: str) -> DataFrame:
    key = df.columns[0]
    return df.select(
        F.lit(table).alias("table_name"),
        F.col(key).cast("bigint").alias("row_key"),
        F.lit(rule).alias("rule"),
        F.lit(col).alias("column_name"),
        _as_text(F.col(col)).alias("value"),
    )


def audit_documented_rules(t: SalesTables) -> DataFrame:
    """Rows breaking the stricter documented rules (empty orders, missing parties, ...)."""
    heads, lines = t.order_headers, t.order_details
    empty = heads.join(lines.select("order_id"), "order_id", "left_anti").select(*heads.columns)
    head_checks = [
        ("order_customer_missing", "customer_id", F.col("customer_id").isNull()),
        ("order_date_missing", "order_date", F.col("order_date").isNull()),
    ]
    line_checks = [
        ("line_order_missing", "order_id", F.col("order_id").isNull()),
        ("line_product_missing", "product_id", F.col("product_id").isNull()),
        ("line_discount_missing", "discount", F.col("discount").isNull()),
    ]
    parts = [_rule_rows(empty, "order_headers", "order_without_lines", "order_id")]
    parts += [_rule_rows(heads.where(c), "order_headers", r, col) for r, col, c in head_checks]
    parts += [_rule_rows(lines.where(c), "order_details", r, col) for r, col, c in line_checks]
    parts.append(
        _rule_rows(t.products.where(F.col("unit_price") == 0), "products", "product_zero_price", "unit_price")
    )
    reps = t.sales_team
    known = reps.select(F.col("sales_rep_id").alias("manager_id"))
    unknown = reps.where(F.col("manager_id").isNotNull()).join(known, "manager_id", "left_anti")
    parts.append(_rule_rows(unknown.select(*reps.columns), "sales_team", "unknown_manager", "manager_id"))
    return _union(parts)


def all_violations(t: SalesTables) -> DataFrame:
    """Every violation row of the stored-table checks and audits."""
    return _union(
        [
            check_not_null(t),
            check_unique(t),
            check_domains(t),
            check_ranges(t),
            check_foreign_keys(t),
            audit_contact_formats(t),
            audit_documented_rules(t),
        ]
    )


def data_quality_scorecard(t: SalesTables) -> DataFrame:
    """Violations, distinct rows affected and table size per table, rule and column."""
    counts = reduce(
        lambda a, b: a.unionByName(b),
        [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("table_rows")) for name, df in t.items()],
    )
    scored = all_violations(t).groupBy("table_name", "rule", "column_name").agg(
        F.count(F.lit(1)).alias("violations"),
        F.count_distinct("row_key").alias("rows_affected"),
    )
    # One row per stored table: bounded by six, so broadcasting it is safe.
    return scored.join(F.broadcast(counts), "table_name").select(
        "table_name", "rule", "column_name", "violations", "rows_affected", "table_rows"
    )
