"""Intake: raw sign-ups and web-shop order lines into validated table rows.

Batches go through one pipeline — conform text to types, fill defaults for
omitted columns, validate against the table rules, give new keys, append —
and rejected rows are kept with the names of the rules they broke, so they
can be quarantined instead of failing the whole load.

Resends are collapsed by their message id, and among versions of the same
order line the newest message wins; both use partially aggregated max/min
selections rather than window partitions, so one busy key cannot pile its
rows into a single task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmith.functions import parsing as P
from salesmith.functions.measures import month_label
from salesmith.operators.keys import assign_ids, first_flag, latest_per_key
from salesmith.sources import schemas
from salesmith.session import ensure_checkpoint_dir
from salesmith.sources.tables import SalesTables, last_key

FEED_HEADER_FIELDS = [
    "customer_id",
    "sales_rep_id",
    "order_date",
    "order_status",
    "payment_method",
    "payment_status",
]
FEED_LINE_FIELDS = ["product_id", "quantity", "unit_price", "discount"]
FEED_FIELDS = FEED_HEADER_FIELDS + FEED_LINE_FIELDS


def _date(as_of: str | dt.date) -> Column:
    return F.lit(str(as_of)).cast("date")


def _errors(flags: list[tuple[str, Column]]) -> Column:
    return F.array_sort(P.names_of_failures(flags))


# ----------------------------------------------------------------- order feed


def distinct_messages(feed: DataFrame) -> DataFrame:
    """The feed with resends (same feed_line_id) counted once."""
    return feed.dropDuplicates(["feed_line_id"])


def feed_current_lines(feed: DataFrame) -> DataFrame:
    """One current version per (order_ref, line_no), raw text unchanged.

    The newest received_at wins, ties going to the larger feed_line_id;
    ``versions`` counts the distinct messages for the line.  The result does
    not depend on arrival order.
    """
    msgs = distinct_messages(feed)
    packed = F.struct("received_at", "feed_line_id", *FEED_FIELDS)
    best = msgs.groupBy("order_ref", "line_no").agg(
        F.max(packed).alias("_v"), F.count(F.lit(1)).alias("versions")
    )
    return best.select(
        "order_ref",
        "line_no",
        F.col("_v.feed_line_id").alias("feed_line_id"),
        F.col("_v.received_at").alias("received_at"),
        "versions",
        *[F.col(f"_v.{c}").alias(c) for c in FEED_FIELDS],
    )


def conform_types(feed: DataFrame) -> DataFrame:
    """The feed's text fields as typed values, with the names of failed fields.

    Fields are trimmed; empty means absent (null, not a failure).  A failure
    is a present value that does not convert exactly (see
    :mod:`salesmith.functions.parsing`).
    """
    msgs = distinct_messages(feed)
    typed = {
        "customer_id": P.to_id("customer_id"),
        "sales_rep_id": P.to_id("sales_rep_id"),
        "order_date": P.to_date("order_date"),
        "product_id": P.to_id("product_id"),
        "quantity": P.to_int("quantity"),
        "unit_price": P.to_money("unit_price", 10),
        "discount": P.to_money("discount", 5),
    }
    fails = P.names_of_failures([(c, P.failed(c, conv)) for c, conv in typed.items()])
    return msgs.select("feed_line_id", *[conv.alias(c) for c, conv in typed.items()], fails.alias("failed"))


def late_feed_lines(feed: DataFrame, grace_days: int = 8) -> DataFrame:
    """Messages received ``grace_days`` or more days after their order day began."""
    msgs = distinct_messages(feed).withColumn("_od", P.to_date("order_date")).where(F.col("_od").isNotNull())
    cutoff = F.date_add("_od", grace_days).cast("timestamp_ntz")
    start = F.col("_od").cast("timestamp_ntz")
    return msgs.where(F.col("received_at") >= cutoff).select(
        "feed_line_id",
        "order_ref",
        "line_no",
        F.col("_od").alias("order_date"),
        "received_at",
        F.expr("timestampdiff(DAY, CAST(_od AS TIMESTAMP_NTZ), received_at)").cast("int").alias("days_late"),
    )


def late_order_lines_by_rep(feed: DataFrame, grace_days: int = 8) -> DataFrame:
    """Per rep and order month: all feed lines, those that :func:`late_feed_lines` lists, and the longest delay.

    Lines without a valid order date are left out; those without a valid rep form one group.
    """
    late = late_feed_lines(feed, grace_days).select("feed_line_id", "days_late")
    lines = distinct_messages(feed).select(
        "feed_line_id", P.to_id("sales_rep_id").alias("sales_rep_id"), month_label(P.to_date("order_date")).alias("month")
    )
    marked = lines.where(F.col("month").isNotNull()).join(late, "feed_line_id", "left")
    return marked.groupBy("sales_rep_id", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("days_late").alias("late_lines"),
        (F.count("days_late") / F.count(F.lit(1))).alias("late_share"),
        F.max("days_late").alias("max_days_late"),
    )


def _with_order_header(current: DataFrame) -> DataFrame:
    """Current lines with the header fields of their order's newest current line."""
    head = latest_per_key(
        current.select("order_ref", "received_at", "feed_line_id", *FEED_HEADER_FIELDS),
        ["order_ref"],
        ["received_at", "feed_line_id"],
    ).select("order_ref", *[F.col(c).alias(f"h_{c}") for c in FEED_HEADER_FIELDS])
    return current.join(head, "order_ref")


def _exists(df: DataFrame, col: str, parent: DataFrame, pkey: str, flag: str) -> DataFrame:
    keys = parent.select(F.col(pkey).alias(col), F.lit(True).alias(flag)).dropDuplicates([col])
    return df.join(keys, col, "left")


def _header_checks(lines: DataFrame, t: SalesTables, as_of) -> DataFrame:
    """Typed header fields and the header rule flags (prefix h_)."""
    typed = lines.select(
        "*",
        P.to_id("h_customer_id").alias("customer_id"),
        P.to_id("h_sales_rep_id").alias("sales_rep_id"),
        P.to_date("h_order_date").alias("_order_date"),
        P.clean("h_order_status").alias("_order_status"),
        P.clean("h_payment_method").alias("payment_method"),
        P.clean("h_payment_status").alias("_payment_status"),
    )
    typed = _exists(typed, "customer_id", t.customers, "customer_id", "_cust_ok")
    typed = _exists(typed, "sales_rep_id", t.sales_team, "sales_rep_id", "_rep_ok")
    return typed.select(
        "*",
        F.coalesce("_order_date", _date(as_of)).alias("order_date"),
        F.coalesce("_order_status", F.lit("Pending")).alias("order_status"),
        F.coalesce("_payment_status", F.lit("Pending")).alias("payment_status"),
    )


def present(raw: str) -> Column:
    """A raw field holds a value once trimmed."""
    return P.clean(raw).isNotNull()


def _header_flags() -> list[tuple[str, Column]]:
    return [
        ("customer_id", present("h_customer_id") & F.col("_cust_ok").isNull()),
        ("sales_rep_id", present("h_sales_rep_id") & F.col("_rep_ok").isNull()),
        ("order_date", present("h_order_date") & F.col("_order_date").isNull()),
        ("order_status", ~F.col("order_status").isin(schemas.ORDER_STATUSES)),
        (
            "payment_method",
            F.col("payment_method").isNotNull() & ~F.col("payment_method").isin(schemas.PAYMENT_METHODS),
        ),
        ("payment_status", ~F.col("payment_status").isin(schemas.PAYMENT_STATUSES)),
    ]


def _line_checks(lines: DataFrame, t: SalesTables) -> DataFrame:
    typed = lines.select(
        "*",
        P.to_id("l_product_id").alias("product_id"),
        P.to_int("l_quantity").alias("quantity"),
        P.to_money("l_unit_price", 10).alias("unit_price"),
        P.to_money("l_discount", 5).alias("_discount"),
    )
    typed = _exists(typed, "product_id", t.products, "product_id", "_prod_ok")
    return typed.withColumn("discount", F.coalesce("_discount", F.lit(Decimal("0")).cast("decimal(5,2)")))


def _line_flags() -> list[tuple[str, Column]]:
    return [
        ("product_id", F.col("_prod_ok").isNull()),
        ("quantity", F.col("quantity").isNull() | (F.col("quantity") <= 0)),
        ("unit_price", F.col("unit_price").isNull() | (F.col("unit_price") < 0)),
        (
            "discount",
            (P.clean("l_discount").isNotNull() & F.col("_discount").isNull())
            | ~F.col("discount").between(0, 100),
        ),
    ]


def checked_feed_lines(t: SalesTables, feed: DataFrame, as_of) -> DataFrame:
    """Every current feed line with typed values and its broken rules.

    Columns: order_ref, line_no, typed header and line fields, ``header_errors``
    and ``line_errors`` (arrays of rule names, ascending).
    """
    current = feed_current_lines(feed)
    lines = _with_order_header(current).select(
        "order_ref",
        "line_no",
        "feed_line_id",
        "received_at",
        *[F.col(f"h_{c}") for c in FEED_HEADER_FIELDS],
        *[F.col(c).alias(f"l_{c}") for c in FEED_LINE_FIELDS],
    )
    typed = _line_checks(_header_checks(lines, t, as_of), t)
    return typed.select(
        "order_ref",
        "line_no",
        "feed_line_id",
        "customer_id",
        "sales_rep_id",
        "order_date",
        "order_status",
        "payment_method",
        "payment_status",
        "product_id",
        "quantity",
        "unit_price",
        "discount",
        _errors(_header_flags()).alias("header_errors"),
        _errors(_line_flags()).alias("line_errors"),
    )


def _order_ids(accepted_refs: DataFrame, t: SalesTables) -> DataFrame:
    return assign_ids(accepted_refs, "order_id", ["order_ref"], last_key(t, "order_headers"))


RECORDED_COLUMNS = [
    "order_ref",
    "line_no",
    "order_id",
    "order_detail_id",
    "customer_id",
    "sales_rep_id",
    "order_date",
    "order_status",
    "product_id",
    "quantity",
    "unit_price",
    "discount",
]


def record_sales_from_feed(t: SalesTables, feed: DataFrame, as_of, recorded: DataFrame | None = None) -> DataFrame:
    """Accepted current feed lines with new order and line ids.

    ``recorded`` (order_ref, line_no, order_id) lists lines already recorded by
    an earlier run; they are skipped, so re-running on the same feed adds
    nothing twice, and a later line of a recorded order joins that order.  Rejected lines are available from
    :func:`checked_feed_lines` with their rule names.
    """
    return accepted_feed_lines(t, feed, as_of, recorded).select(*RECORDED_COLUMNS)


def accepted_feed_lines(
    t: SalesTables, feed: DataFrame, as_of, recorded: DataFrame | None = None, checked: DataFrame | None = None
) -> DataFrame:
    """As :func:`record_sales_from_feed`, with the payment fields the headers need.

    A caller that has saved the :func:`checked_feed_lines` not yet recorded can pass them as
    ``checked``, so that the feed is not checked again.
    """
    accepted = (F.size("header_errors") == 0) & (F.size("line_errors") == 0)
    if checked is not None:
        ok = checked.where(accepted)
    else:
        checked = checked_feed_lines(t, feed, as_of)
        if recorded is not None:
            checked = checked.join(recorded.select("order_ref", "line_no"), ["order_ref", "line_no"], "left_anti")
        ensure_checkpoint_dir(checked.sparkSession)
        ok = checked.where(accepted).checkpoint(eager=True)
    refs = ok.select("order_ref").distinct()
    if recorded is None:
        orders = _order_ids(refs, t)
    else:
        known = recorded.groupBy("order_ref").agg(F.min("order_id").alias("order_id"))
        orders = _order_ids(refs.join(known, "order_ref", "left_anti"), t).unionByName(known)
    lines = ok.join(orders.select("order_ref", "order_id"), "order_ref")
    with_ids = assign_ids(
        lines, "order_detail_id", ["order_ref", "line_no"], last_key(t, "order_details")
    )
    return with_ids.select(*RECORDED_COLUMNS, "payment_method", "payment_status")


def insert_orders(t: SalesTables, feed: DataFrame, as_of) -> DataFrame:
    """Order headers created from the feed, one per order_ref with a valid header."""
    checked = checked_feed_lines(t, feed, as_of).where(F.size("header_errors") == 0)
    heads = checked.select(
        "order_ref", "customer_id", "sales_rep_id", "order_date", "order_status", "payment_method", "payment_status"
    ).dropDuplicates(["order_ref"])
    with_ids = _order_ids(heads, t)
    return with_ids.select(
        "order_ref",
        "order_id",
        "customer_id",
        "sales_rep_id",
        "order_date",
        F.lit(None).cast("date").alias("required_date"),
        F.lit(None).cast("date").alias("shipped_date"),
        "order_status",
        "payment_method",
        "payment_status",
    )


def insert_order_lines(t: SalesTables, feed: DataFrame, as_of, orders: DataFrame | None = None) -> DataFrame:
    """Valid current lines of the orders created from the feed, with new line ids."""
    orders = orders if orders is not None else insert_orders(t, feed, as_of)
    ensure_checkpoint_dir(feed.sparkSession)
    checked = checked_feed_lines(t, feed, as_of).where(F.size("line_errors") == 0).checkpoint(eager=True)
    lines = checked.join(orders.select("order_ref", "order_id"), "order_ref")
    with_ids = assign_ids(
        lines, "order_detail_id", ["order_ref", "line_no"], last_key(t, "order_details")
    )
    return with_ids.select(
        "order_ref", "line_no", "order_id", "order_detail_id", "product_id", "quantity", "unit_price", "discount"
    )


# ----------------------------------------------------------------- sign-ups

CUSTOMER_TEXT = [c for c in schemas.CUSTOMERS.fieldNames() if c not in ("customer_id",)]


def distinct_signups(signups: DataFrame) -> DataFrame:
    return signups.dropDuplicates(["signup_id"])


def apply_defaults(signups: DataFrame, as_of) -> DataFrame:
    """Sign-ups with defaults in the columns listed as omitted.

    Only omitted columns are filled (a listed column is filled even if a
    value was sent); an explicit null stays null.
    """
    rows = distinct_signups(signups)
    defaults = {
        "company_name": F.lit("Individual"),
        "customer_type": F.lit("Individual"),
        "created_date": F.lit(str(as_of)),
        "status": F.lit("Active"),
    }
    return rows.withColumns(
        {
            c: F.when(F.array_contains(F.coalesce("omitted", F.array()), c), v).otherwise(F.col(c))
            for c, v in defaults.items()
        }
    )


def validate_signups(signups: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """Sign-ups after defaults, with ``errors`` (rule names, ascending) and ``accepted``.

    Emails compare trimmed and case-insensitively against stored customers
    and against every earlier sign-up (by received_at, then signup_id),
    accepted or not.
    """
    rows = apply_defaults(signups, as_of).withColumn("_ek", P.email_key("email"))
    rows = first_flag(rows, "_ek", ["received_at", "signup_id"], "_first")
    stored = customers.select(P.email_key("email").alias("_ek")).where(F.col("_ek").isNotNull()).distinct()
    rows = rows.join(stored.withColumn("_stored", F.lit(True)), "_ek", "left")
    flags = [(f"not_null:{c}", F.col(c).isNull()) for c in ("company_name", "email", "postal_code", "country")]
    flags += [
        ("domain:customer_type", F.col("customer_type").isNotNull() & ~F.col("customer_type").isin(schemas.CUSTOMER_TYPES)),
        ("domain:status", F.col("status").isNotNull() & ~F.col("status").isin(schemas.CUSTOMER_STATUSES)),
        ("type:created_date", F.col("created_date").isNotNull() & P.to_date_exact("created_date").isNull()),
        ("unique:email", F.col("_ek").isNotNull() & (F.col("_stored").isNotNull() | ~F.col("_first"))),
    ]
    errors = _errors(flags)
    return rows.select(*[c for c in signups.columns], errors.alias("errors")).withColumn(
        "accepted", F.size("errors") == 0
    )


class BatchRejected(ValueError):
    """A batch validated in 'fail' mode had at least one broken rule."""


def validate_batch(signups: DataFrame, customers: DataFrame, as_of, mode: str = "quarantine") -> DataFrame:
    """Accepted flag and broken rules per sign-up; 'fail' mode raises on any error."""
    checked = validate_signups(signups, customers, as_of).select("signup_id", "accepted", "errors")
    if mode == "fail":
        bad = checked.where(~F.col("accepted")).limit(1).collect()
        if bad:
            raise BatchRejected(f"sign-up {bad[0]['signup_id']} breaks {list(bad[0]['errors'])}")
    elif mode != "quarantine":
        raise ValueError("mode must be 'quarantine' or 'fail'")
    return checked


def ingest_customer_signups(t: SalesTables, signups: DataFrame, as_of, checked: DataFrame | None = None) -> DataFrame:
    """Accepted sign-ups as new customers: new ids after the last stored id, values as sent.

    A caller that has saved the sign-ups' :func:`validate_signups` can pass it as ``checked``.
    """
    stored = checked is not None
    rows = checked if stored else validate_signups(signups, t.customers, as_of)
    with_ids = assign_ids(
        rows.where(F.col("accepted")), "customer_id", ["received_at", "signup_id"], last_key(t, "customers"), stored=stored
    )
    return with_ids.select(
        "signup_id",
        "customer_id",
        *[P.to_date_exact("created_date").alias(c) if c == "created_date" else F.col(c) for c in CUSTOMER_TEXT],
    )


def assign_signup_ids(signups: DataFrame, last_id: int) -> DataFrame:
    """Distinct sign-ups numbered after ``last_id`` by (received_at, signup_id)."""
    rows = distinct_signups(signups).select("signup_id", "received_at")
    return assign_ids(rows, "customer_id", ["received_at", "signup_id"], last_id).select("signup_id", "customer_id")


# ----------------------------------------------------------------- appends to stored tables


def _table_flags(t: SalesTables, table: str, rows: DataFrame) -> DataFrame:
    """Rows with ``errors`` for the stored table's own rules (null passes checks)."""
    flags = [(f"not_null:{c}", F.col(c).isNull()) for c in schemas.REQUIRED.get(table, [])]
    for (tb, col), allowed in schemas.DOMAINS.items():
        if tb == table:
            flags.append((f"domain:{col}", F.col(col).isNotNull() & ~F.col(col).isin(allowed)))
    if table == "products":
        flags += [("range:unit_price", F.col("unit_price") < 0), ("range:cost_price", F.col("cost_price") < 0)]
    for child, col, parent, pkey in schemas.FOREIGN_KEYS:
        if child == table:
            rows = _exists(rows, col, t.table(parent), pkey, f"_fk_{col}")
            flags.append((f"foreign_key:{col}", F.col(col).isNotNull() & F.col(f"_fk_{col}").isNull()))
    if table == "sales_team":
        stored = t.sales_team.select("email").where(F.col("email").isNotNull()).distinct()
        rows = rows.join(stored.withColumn("_stored", F.lit(True)), "email", "left")
        rows = first_flag(rows, "email", ["_order"], "_first")
        flags.append(("unique:email", F.col("email").isNotNull() & (F.col("_stored").isNotNull() | ~F.col("_first"))))
    return rows.withColumn("errors", _errors(flags))


def append_rows(t: SalesTables, table: str, rows: DataFrame, order_by: list[str]) -> tuple[DataFrame, DataFrame]:
    """Validate a batch for ``table``, give accepted rows new keys and append them.

    ``rows`` has the table's columns except the key.  Returns the table
    afterwards and the rejected rows with their ``errors``.
    """
    key = schemas.KEYS[table]
    ordered = rows.withColumn("_order", F.struct(*order_by))
    checked = _table_flags(t, table, ordered)
    accepted = checked.where(F.size("errors") == 0)
    rejected = checked.where(F.size("errors") > 0).select(*rows.columns, "errors")
    with_ids = assign_ids(accepted, key, ["_order"], last_key(t, table))
    stored = t.table(table)
    return stored.unionByName(with_ids.select(*stored.columns)), rejected


def insert_customers(t: SalesTables, signups: DataFrame, as_of) -> DataFrame:
    """The customer table after appending the accepted sign-ups."""
    new = ingest_customer_signups(t, signups, as_of).drop("signup_id")
    return t.customers.unionByName(new.select(*t.customers.columns))


def new_rep_batch(t: SalesTables, as_of) -> DataFrame:
    """One new rep per province already covered, for seeding new territories' teams."""
    provinces = t.sales_team.where(F.col("province").isNotNull()).select("province").distinct()
    return provinces.select(
        F.lit("New").alias("first_name"),
        F.col("province").alias("last_name"),
        F.concat(F.lit("new."), F.col("province"), F.lit("@example.com")).alias("email"),
        F.lit(None).cast("string").alias("phone"),
        _date(as_of).alias("hire_date"),
        "province",
        F.lit(None).cast("bigint").alias("manager_id"),
        F.lit(None).cast("bigint").alias("order_id"),
        F.array(F.lit("base_salary"), F.lit("commission_rate"), F.lit("is_active")).alias("omitted"),
    )


def fill_omitted(rows: DataFrame, table: str, as_of=None) -> DataFrame:
    """Add the table's defaults for the columns listed in ``omitted``."""
    schema = schemas.STORED_TABLES[table]
    types = {f.name: f.dataType for f in schema.fields}
    out = rows
    for col, default in schemas.DEFAULTS.get(table, {}).items():
        value = _date(as_of) if default == "as_of" else F.lit(default).cast(types[col])
        listed = F.array_contains(F.coalesce("omitted", F.array()), col)
        current = F.col(col) if col in rows.columns else F.lit(None).cast(types[col])
        out = out.withColumn(col, F.when(listed, value).otherwise(current))
    return out.drop("omitted")


def insert_sales_reps(t: SalesTables, rows: DataFrame, as_of) -> DataFrame:
    """The rep table after appending a batch (omitted pay columns get defaults)."""
    filled = fill_omitted(rows, "sales_team", as_of)
    after, _ = append_rows(t, "sales_team", filled, ["province", "email"])
    return after


def new_gift_card_batch(t: SalesTables) -> DataFrame:
    """One zero-priced gift card per catalogue category."""
    cats = t.products.select("category").distinct()
    return cats.select(
        F.concat(F.lit("Gift Card "), F.col("category")).alias("product_name"),
        "category",
        F.lit(None).cast("string").alias("subcategory"),
        F.lit(Decimal("0.00")).cast("decimal(10,2)").alias("unit_price"),
        F.lit(Decimal("0.00")).cast("decimal(10,2)").alias("cost_price"),
        F.lit(None).cast("string").alias("description"),
        F.array(F.lit("is_active")).alias("omitted"),
    )


def insert_products(t: SalesTables, rows: DataFrame) -> DataFrame:
    """The catalogue after appending a batch of items (active unless stated)."""
    filled = fill_omitted(rows, "products")
    after, _ = append_rows(t, "products", filled, ["category", "product_name"])
    return after


def new_monthly_target_batch(
    t: SalesTables,
    start: str = "2025-01-01",
    end: str = "2025-01-31",
    rep_target: str = "10000.00",
    company_target: str = "1000000.00",
) -> DataFrame:
    """A monthly target for every active rep plus one company-wide target."""
    reps = t.sales_team.where(F.col("is_active")).select("sales_rep_id", F.lit(rep_target).alias("_amt"))
    company = reps.sparkSession.range(1).select(
        F.lit(None).cast("bigint").alias("sales_rep_id"), F.lit(company_target).alias("_amt")
    )
    return reps.unionByName(company).select(
        "sales_rep_id",
        F.lit("Monthly").alias("target_period"),
        F.lit(start).cast("date").alias("start_date"),
        F.lit(end).cast("date").alias("end_date"),
        F.col("_amt").cast("decimal(12,2)").alias("revenue_target"),
        F.lit(None).cast("string").alias("product_category"),
    )


def insert_sales_targets(t: SalesTables, rows: DataFrame) -> DataFrame:
    """The target table after appending a batch of targets."""
    after, _ = append_rows(t, "sales_targets", rows, ["sales_rep_id", "start_date"])
    return after
