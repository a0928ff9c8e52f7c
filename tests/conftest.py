from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from salesmith.sources import schemas
from salesmith.sources.tables import SalesTables


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("salesmith-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(spark):
    """A new folder below the session's checkpoint root, for jobs that write."""
    return tempfile.mkdtemp(prefix="out-", dir=os.path.dirname(spark.conf.get("spark.checkpoint.dir")))


def D(x):
    return Decimal(x) if x is not None else None


def day(s):
    return dt.date.fromisoformat(s) if s else None


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


@pytest.fixture()
def edge(spark) -> SalesTables:
    """A small made-up store exercising the cancellation and null rules.

    Customers 1-4, reps 1-4, products 1-4, orders 1-5, lines 1-8 and four
    January targets: orders without lines, customers and products with only
    cancelled orders, a null status, a line without an order, a line without
    a product and a line without a discount.
    """
    customers = frame(
        spark,
        schemas.CUSTOMERS,
        [
            (1, "Fenwick Tools", "Ira Okafor", "a@x.com", None, None, None, "Ontario", "M4B", "Canada", "Enterprise", day("2025-01-05"), "Active"),
            (2, "Bold Ltd", "lotte okafor", "b@x.com", None, None, None, "NL", "A1A", "Canada", "SMB", day("2025-01-20"), "Active"),
            (3, "Cove Inc", None, "c@x.com", None, None, None, "Newfoundland and Labrador", "A1B", "Canada", "Individual", day("2025-02-01"), "Active"),
            (4, "Individual", "Wei Lee", "d@x.com", None, None, None, None, "10001", "USA", "Individual", day("2025-02-02"), "Active"),
        ],
    )
    reps = frame(
        spark,
        schemas.SALES_TEAM,
        [
            (1, "Nadia", "Brandt", "s1@x.com", None, day("2020-01-01"), "Ontario", None, None, D("50000.00"), D("0.050"), True),
            (2, "Tom", "Reed", "s2@x.com", None, day("2020-01-01"), "Ontario", 1, None, D("50000.00"), D("0.100"), True),
            (3, "Uma", "Shah", "s3@x.com", None, day("2020-01-01"), "Quebec", 1, None, D("50000.00"), D("0.050"), True),
            (4, "Vic", "Tran", "s4@x.com", None, day("2020-01-01"), "Quebec", 2, None, D("50000.00"), D("0.050"), True),
        ],
    )
    products = frame(
        spark,
        schemas.PRODUCTS,
        [
            (1, "Folding Lamp", "Electronics", None, D("100.00"), D("60.00"), None, True),
            (2, "Folding Lamp", "Tools", None, D("10.10"), D("4.00"), None, True),
            (3, "Gadget", "Tools", None, D("50.00"), D("20.00"), None, True),
            (4, "Spare", "Tools", None, D("5.00"), D("6.00"), None, True),
        ],
    )
    orders = frame(
        spark,
        schemas.ORDER_HEADERS,
        [
            (1, 1, 1, day("2025-01-10"), None, None, "Delivered", "Cash", "Completed"),
            (2, 1, 1, day("2025-01-31"), None, None, "Pending", "Cash", "Pending"),
            (3, 2, 2, day("2025-02-01"), None, None, None, "Cash", "Pending"),
            (4, 3, 3, day("2025-01-15"), None, None, "Cancelled", "Cash", "Refunded"),
            (5, None, 2, day("2025-01-20"), None, None, "Shipped", "Cash", "Completed"),
        ],
    )
    lines = frame(
        spark,
        schemas.ORDER_DETAILS,
        [
            (1, 1, 1, 2, D("100.00"), D("10.00")),
            (2, 1, 2, 5, D("10.00"), D("0.00")),
            (3, 3, 1, 1, D("100.00"), D("0.00")),
            (4, 4, 3, 1, D("50.00"), D("0.00")),
            (5, 5, 2, 1, D("10.00"), D("50.00")),
            (6, 5, None, 1, D("30.00"), D("0.00")),
            (7, None, 1, 1, D("80.00"), D("0.00")),
            (8, 1, 1, 4, D("100.00"), None),
        ],
    )
    targets = frame(
        spark,
        schemas.SALES_TARGETS,
        [
            (1, 1, "Monthly", day("2025-01-01"), day("2025-01-31"), D("200.00"), None),
            (2, 1, "Monthly", day("2025-01-01"), day("2025-01-31"), D("200.00"), "Electronics"),
            (3, None, "Monthly", day("2025-01-01"), day("2025-01-31"), D("500.00"), None),
            (4, 4, "Monthly", day("2025-01-01"), day("2025-01-31"), D("0.00"), None),
        ],
    )
    return SalesTables(customers, reps, products, orders, lines, targets)
