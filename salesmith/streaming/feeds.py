"""Continuous ingest of the web-shop order feed and customer sign-ups.

Sources are Structured Streaming file sources over the intake folders; new
files are picked up as they land, and progress lives in a checkpoint folder,
so a stopped job resumes where it left off.

* :func:`start_daily_feed_sales` keeps the valid, in-time feed lines (resends
  dropped with watermark-bounded state) in a file sink, whose commit log
  makes the output exactly-once, and sends late lines to a side output.  The
  daily totals are read from the sink (:func:`daily_feed_sales`): the newest
  in-time version of each line counts, and a day is final once a week of
  lateness has passed, because later lines are never admitted.
* :func:`start_order_feed` and :func:`start_signup_ingest` validate each
  micro-batch against the stored tables and everything accepted or seen in
  earlier batches, using the ledger in :mod:`salesmith.streaming.ledger` for
  exactly-once output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from salesmith.functions import parsing as P
from salesmith.functions.measures import line_revenue, money_sum_or_zero
from salesmith.operators.keys import assign_ids, latest_per_key
from salesmith.plans import intake
from salesmith.session import ensure_checkpoint_dir
from salesmith.sources import schemas
from salesmith.sources.layout import path_exists
from salesmith.sources.tables import SalesTables, last_key
from salesmith.streaming import ledger

GRACE_DAYS = 8


def intake_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of one intake table's Parquet files under ``folder``.

    Files whose names start with the table name and end in ``.parquet`` are
    read as they arrive, with the declared schema.
    """
    reader = spark.readStream.schema(schemas.INTAKE_TABLES[name]).option("pathGlobFilter", f"{name}*.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _typed_feed(feed: DataFrame) -> DataFrame:
    return feed.select(
        "feed_line_id",
        "received_at",
        F.col("received_at").cast("timestamp").alias("_arrived"),
        "order_ref",
        "line_no",
        P.clean("order_status").alias("status"),
        P.to_date("order_date").alias("order_date"),
        P.failed("order_date", P.to_date("order_date")).alias("_date_failed"),
        P.to_id("product_id").alias("product_id"),
        P.to_int("quantity").alias("quantity"),
        P.to_money("unit_price", 10).alias("unit_price"),
        P.to_money("discount", 5).alias("_discount"),
        P.failed("discount", P.to_money("discount", 5)).alias("_discount_failed"),
    )


# In-time feed lines as kept by the daily sales stream.
LINE_SCHEMA = StructType(
    [
        StructField("feed_line_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("order_ref", StringType()),
        StructField("line_no", IntegerType()),
        StructField("status", StringType()),
        StructField("order_date", DateType()),
        StructField("product_id", LongType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", DecimalType(10, 2)),
        StructField("discount", DecimalType(5, 2)),
    ]
)


def start_daily_feed_sales(feed: DataFrame, state: str) -> list[StreamingQuery]:
    """Start the in-time line sink and the late-line side output (availableNow)."""
    typed = _typed_feed(feed)
    usable = (
        F.col("order_date").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("quantity").isNotNull()
        & F.col("unit_price").isNotNull()
        & ~F.col("_discount_failed")
    )
    cutoff = F.date_add("order_date", GRACE_DAYS).cast("timestamp_ntz")
    in_time = F.col("received_at") < cutoff
    deduped = typed.withWatermark("_arrived", f"{GRACE_DAYS} days").dropDuplicates(["feed_line_id", "_arrived"])
    lines = deduped.where(usable & in_time).select(
        "feed_line_id",
        "received_at",
        "order_ref",
        "line_no",
        "status",
        "order_date",
        "product_id",
        "quantity",
        "unit_price",
        F.coalesce("_discount", F.lit(0).cast("decimal(5,2)")).alias("discount"),
    )
    late = deduped.where(F.col("order_date").isNotNull() & ~in_time).select(
        "feed_line_id", "order_ref", "line_no", "order_date", "received_at"
    )
    base = state.rstrip("/")
    q1 = (
        lines.writeStream.format("parquet")
        .option("checkpointLocation", f"{base}/_checkpoints/lines")
        .trigger(availableNow=True)
        .start(f"{base}/lines")
    )
    q2 = (
        late.writeStream.format("parquet")
        .option("checkpointLocation", f"{base}/_checkpoints/late")
        .trigger(availableNow=True)
        .start(f"{base}/late")
    )
    return [q1, q2]


def daily_feed_sales(spark: SparkSession, state: str) -> DataFrame:
    """Daily orders, current lines and revenue from the in-time line sink."""
    lines = spark.read.schema(LINE_SCHEMA).parquet(f"{state.rstrip('/')}/lines")
    current = latest_per_key(
        lines.dropDuplicates(["feed_line_id"]), ["order_ref", "line_no"], ["received_at", "feed_line_id"]
    )
    kept = current.where(F.col("status").isNull() | (F.col("status") != "Cancelled"))
    return kept.groupBy("order_date").agg(
        F.count_distinct("order_ref").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        money_sum_or_zero(line_revenue()).alias("revenue"),
    )


# ----------------------------------------------------------------- sign-ups

SIGNUP_OUT = [
    "signup_id",
    "customer_id",
    "company_name",
    "contact_name",
    "email",
    "phone",
    "address",
    "city",
    "province",
    "postal_code",
    "country",
    "customer_type",
    "created_date",
    "status",
]


def _accepted_schema() -> StructType:
    return StructType(
        [schemas.SIGNUP_BATCHES["signup_id"], schemas.CUSTOMERS["customer_id"]]
        + [f for f in schemas.CUSTOMERS.fields if f.name != "customer_id"]
        + [schemas.SIGNUP_BATCHES["received_at"]]
    )


def _seen_schema() -> StructType:
    return StructType(
        [schemas.SIGNUP_BATCHES["signup_id"], schemas.SIGNUP_BATCHES["email"], StructField("email_key", StringType())]
    )


def _id_mark_schema() -> StructType:
    return StructType([StructField("last_customer_id", LongType())])


SIGNUP_BUCKETS = 64


def signup_batch_handler(t: SalesTables, state: str, as_of):
    """The ``foreachBatch`` function for sign-up ingest.

    Sign-ups seen in earlier batches (accepted or not) are kept bucketed by
    email key; a batch reads only the buckets of its own emails, both to drop
    resent sign-ups and to reject emails used before.  New ids continue after
    the largest stored id and the high-water mark of earlier batches.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if ledger.is_committed(spark, state, batch_id):
            return
        ensure_checkpoint_dir(spark)
        attempt = ledger.new_attempt()
        incoming = intake.distinct_signups(batch).withColumn("email_key", P.email_key("email")).checkpoint(eager=True)
        # At most SIGNUP_BUCKETS numbers come back to the driver.
        buckets = [
            r[0] for r in incoming.select(ledger.bucket_of("email_key", SIGNUP_BUCKETS)).distinct().collect()
        ]
        seen = ledger.committed_rows(spark, state, "seen", _seen_schema(), True, buckets)
        fresh = incoming.join(seen.select("signup_id"), "signup_id", "left_anti").drop("email_key")
        # Earlier emails, accepted or not, block later sign-ups like stored ones do.
        stored = stored_email_keys(spark, state).where(F.col("bucket").isin(buckets))
        known = stored.select(F.col("email_key").alias("email")).unionByName(seen.select("email"))
        checked = intake.validate_signups(fresh, known, as_of)
        ok = checked.where(F.col("accepted"))
        mark = ledger.committed_rows(spark, state, "marks", _id_mark_schema()).agg(F.max("last_customer_id")).first()[0]
        last = max(last_key(t, "customers"), mark or 0)
        with_ids = assign_ids(ok, "customer_id", ["received_at", "signup_id"], last)
        out = with_ids.select(
            *[
                P.to_date_exact("created_date").alias(c) if c == "created_date" else F.col(c)
                for c in SIGNUP_OUT
            ],
            "received_at",
        ).checkpoint(eager=True)
        high = out.agg(F.max("customer_id")).first()[0]
        ledger.write_part(out, state, "accepted", batch_id, attempt)
        ledger.write_part(
            checked.where(~F.col("accepted")).select("signup_id", "received_at", "email", "errors"),
            state,
            "quarantine",
            batch_id,
            attempt,
        )
        ledger.write_part(
            fresh.select("signup_id", "email", P.email_key("email").alias("email_key")),
            state,
            "seen",
            batch_id,
            attempt,
            "email_key",
            SIGNUP_BUCKETS,
        )
        ledger.write_part(
            spark.createDataFrame([(max(last, high or 0),)], _id_mark_schema()), state, "marks", batch_id, attempt
        )
        ledger.commit(spark, state, batch_id, attempt)

    return handle


def stored_email_keys(spark: SparkSession, state: str) -> DataFrame:
    """The stored customers' email keys, bucketed like the sign-up log."""
    return spark.read.parquet(f"{state.rstrip('/')}/stored_email_keys")


def index_stored_emails(t: SalesTables, state: str) -> None:
    """Write the stored customers' distinct email keys once, bucketed by key.

    Each micro-batch then reads only the buckets of its own emails instead of
    the whole customer table.  The index is built when the stream state is
    new and kept with it.
    """
    spark = t.customers.sparkSession
    path = f"{state.rstrip('/')}/stored_email_keys"
    if path_exists(spark, path):
        return
    keys = t.customers.select(P.email_key("email").alias("email_key")).where(F.col("email_key").isNotNull()).distinct()
    keys.withColumn("bucket", ledger.bucket_of("email_key", SIGNUP_BUCKETS)).write.partitionBy("bucket").parquet(path)


def start_signup_ingest(t: SalesTables, signups: DataFrame, state: str, as_of) -> StreamingQuery:
    """Start continuous sign-up ingest into the ledger under ``state`` (availableNow)."""
    index_stored_emails(t, state)
    return (
        signups.writeStream.foreachBatch(signup_batch_handler(t, state, as_of))
        .option("checkpointLocation", f"{state.rstrip('/')}/_checkpoints/signups")
        .trigger(availableNow=True)
        .start()
    )


def ingested_signups(spark: SparkSession, state: str) -> DataFrame:
    """Accepted sign-ups so far, with their new customer ids."""
    return ledger.committed_rows(spark, state, "accepted", _accepted_schema()).select(*SIGNUP_OUT)


# ----------------------------------------------------------------- order feed

RECORDED_OUT = [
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


def _recorded_schema() -> StructType:
    types = {
        "order_ref": StringType(),
        "line_no": IntegerType(),
        "order_id": LongType(),
        "order_detail_id": LongType(),
        "customer_id": LongType(),
        "sales_rep_id": LongType(),
        "order_date": DateType(),
        "order_status": StringType(),
        "product_id": LongType(),
        "quantity": IntegerType(),
        "unit_price": DecimalType(10, 2),
        "discount": DecimalType(5, 2),
    }
    return StructType([StructField(c, types[c]) for c in RECORDED_OUT])


def _touched_schema() -> StructType:
    return StructType([schemas.ORDER_FEED["order_ref"]])


FEED_BUCKETS = 64


def _marks_schema() -> StructType:
    return StructType([StructField("last_order_id", LongType()), StructField("last_detail_id", LongType())])


def _latest_touch(spark: SparkSession, state: str) -> DataFrame:
    touched = ledger.committed_rows(spark, state, "touched", _touched_schema(), bucketed=True)
    return touched.groupBy("order_ref").agg(F.max("batch_id").alias("batch_id"))


KEY_INDEXES = {"customers": "customer_id", "sales_team": "sales_rep_id", "products": "product_id"}


def index_parent_keys(t: SalesTables, state: str) -> None:
    """Write the keys of customers, reps and products once, bucketed by key.

    Feed lines are checked against these parents; each micro-batch reads only
    the buckets of the ids it names.
    """
    spark = t.customers.sparkSession
    for table, key in KEY_INDEXES.items():
        path = f"{state.rstrip('/')}/keys_{table}"
        if not path_exists(spark, path):
            keys = t.table(table).select(key).where(F.col(key).isNotNull()).distinct()
            keys.withColumn("bucket", ledger.bucket_of(key, FEED_BUCKETS)).write.partitionBy("bucket").parquet(path)


def _parents_for(spark: SparkSession, t: SalesTables, state: str, messages: DataFrame) -> SalesTables:
    """The bundle with parent tables narrowed to the key buckets the messages name."""
    narrowed = {}
    for table, key in KEY_INDEXES.items():
        ids = messages.select(P.to_id(key).alias(key)).where(F.col(key).isNotNull())
        # At most FEED_BUCKETS numbers come back to the driver.
        buckets = [r[0] for r in ids.select(ledger.bucket_of(key, FEED_BUCKETS)).distinct().collect()]
        index = spark.read.parquet(f"{state.rstrip('/')}/keys_{table}")
        narrowed[table] = index.where(F.col("bucket").isin(buckets)).select(key)
    return t.with_tables(**narrowed)


def order_feed_handler(t: SalesTables, state: str, as_of):
    """The ``foreachBatch`` function for order feed ingest.

    New messages are logged; every order they touch is re-validated over all
    of its logged messages, so a correction replaces the line it corrects.
    Order and line ids, once given, are kept; new ones continue after the
    largest id stored or given (kept per batch as high-water marks).  Logs
    are bucketed by order_ref and a batch reads only its orders' buckets.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if ledger.is_committed(spark, state, batch_id):
            return
        ensure_checkpoint_dir(spark)
        attempt = ledger.new_attempt()
        incoming = intake.distinct_messages(batch).checkpoint(eager=True)
        # At most FEED_BUCKETS numbers come back to the driver.
        buckets = [r[0] for r in incoming.select(ledger.bucket_of("order_ref", FEED_BUCKETS)).distinct().collect()]
        log = ledger.committed_rows(spark, state, "messages", schemas.ORDER_FEED, True, buckets).drop(
            "batch_id", "attempt", "bucket"
        )
        fresh = incoming.join(log.select("feed_line_id"), "feed_line_id", "left_anti").checkpoint(eager=True)
        refs = fresh.select("order_ref").distinct()
        messages = log.join(refs, "order_ref", "left_semi").unionByName(fresh).checkpoint(eager=True)
        checked = intake.checked_feed_lines(_parents_for(spark, t, state, messages), messages, as_of)
        ok = checked.where((F.size("header_errors") == 0) & (F.size("line_errors") == 0))

        recorded = ledger.committed_rows(spark, state, "recorded", _recorded_schema(), True, buckets)
        known = recorded.join(refs, "order_ref", "left_semi")
        known_orders = known.select("order_ref", "order_id").dropDuplicates(["order_ref"])
        known_lines = known.select("order_ref", "line_no", "order_detail_id").dropDuplicates(["order_ref", "line_no"])
        marks = ledger.committed_rows(spark, state, "marks", _marks_schema()).agg(
            F.max("last_order_id"), F.max("last_detail_id")
        ).first()
        last_order = max(last_key(t, "order_headers"), marks[0] or 0)
        last_line = max(last_key(t, "order_details"), marks[1] or 0)

        ok_refs = ok.select("order_ref").distinct()
        have = ok_refs.join(known_orders, "order_ref")
        unseen = ok_refs.join(have.select("order_ref"), "order_ref", "left_anti")
        new_refs = assign_ids(unseen, "order_id", ["order_ref"], last_order)
        order_ids = have.unionByName(new_refs)
        lines = ok.join(order_ids, "order_ref")
        have_lines = lines.join(known_lines, ["order_ref", "line_no"])
        new_lines = assign_ids(
            lines.join(have_lines.select("order_ref", "line_no"), ["order_ref", "line_no"], "left_anti"),
            "order_detail_id",
            ["order_ref", "line_no"],
            last_line,
        )
        out = have_lines.select(*RECORDED_OUT).unionByName(new_lines.select(*RECORDED_OUT)).checkpoint(eager=True)
        high = out.agg(F.max("order_id"), F.max("order_detail_id")).first()
        mark = spark.createDataFrame(
            [(max(last_order, high[0] or 0), max(last_line, high[1] or 0))], _marks_schema()
        )
        ledger.write_part(fresh, state, "messages", batch_id, attempt, "order_ref", FEED_BUCKETS)
        ledger.write_part(out, state, "recorded", batch_id, attempt, "order_ref", FEED_BUCKETS)
        ledger.write_part(
            checked.where((F.size("header_errors") > 0) | (F.size("line_errors") > 0)).select(
                "order_ref", "line_no", "feed_line_id", "header_errors", "line_errors"
            ),
            state,
            "quarantine",
            batch_id,
            attempt,
        )
        ledger.write_part(refs, state, "touched", batch_id, attempt, "order_ref", FEED_BUCKETS)
        ledger.write_part(mark, state, "marks", batch_id, attempt)
        ledger.commit(spark, state, batch_id, attempt)

    return handle


def start_order_feed(t: SalesTables, feed: DataFrame, state: str, as_of) -> StreamingQuery:
    """Start continuous order feed ingest into the ledger under ``state`` (availableNow)."""
    index_parent_keys(t, state)
    return (
        feed.writeStream.foreachBatch(order_feed_handler(t, state, as_of))
        .option("checkpointLocation", f"{state.rstrip('/')}/_checkpoints/feed")
        .trigger(availableNow=True)
        .start()
    )


def recorded_feed_lines(spark: SparkSession, state: str) -> DataFrame:
    """Accepted current feed lines so far: each order as of its latest re-validation."""
    recorded = ledger.committed_rows(spark, state, "recorded", _recorded_schema(), bucketed=True)
    return recorded.join(_latest_touch(spark, state), ["order_ref", "batch_id"], "left_semi").select(*RECORDED_OUT)
