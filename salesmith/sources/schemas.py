"""Declared schemas and table rules.

The six stored tables have fixed column names and types; nothing is inferred.
The rules below (required columns, enumerated domains, defaults, references)
are the table constraints that Parquet cannot enforce, so the integrity jobs
check them instead.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("company_name", StringType()),
    ("contact_name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("address", StringType()),
    ("city", StringType()),
    ("province", StringType()),
    ("postal_code", StringType()),
    ("country", StringType()),
    ("customer_type", StringType()),
    ("created_date", DateType()),
    ("status", StringType()),
)

SALES_TEAM = _schema(
    ("sales_rep_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("hire_date", DateType()),
    ("province", StringType()),
    ("manager_id", LongType()),
    ("order_id", LongType()),
    ("base_salary", DecimalType(10, 2)),
    ("commission_rate", DecimalType(5, 3)),
    ("is_active", BooleanType()),
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("subcategory", StringType()),
    ("unit_price", DecimalType(10, 2)),
    ("cost_price", DecimalType(10, 2)),
    ("description", StringType()),
    ("is_active", BooleanType()),
)

ORDER_HEADERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("sales_rep_id", LongType()),
    ("order_date", DateType()),
    ("required_date", DateType()),
    ("shipped_date", DateType()),
    ("order_status", StringType()),
    ("payment_method", StringType()),
    ("payment_status", StringType()),
)

ORDER_DETAILS = _schema(
    ("order_detail_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", DecimalType(10, 2)),
    ("discount", DecimalType(5, 2)),
)

SALES_TARGETS = _schema(
    ("target_id", LongType()),
    ("sales_rep_id", LongType()),
    ("target_period", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("revenue_target", DecimalType(12, 2)),
    ("product_category", StringType()),
)

# Raw intake tables: everything arrives as text except ids and arrival times.
SIGNUP_BATCHES = _schema(
    ("signup_id", LongType()),
    ("received_at", TimestampNTZType()),
    ("company_name", StringType()),
    ("contact_name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("address", StringType()),
    ("city", StringType()),
    ("province", StringType()),
    ("postal_code", StringType()),
    ("country", StringType()),
    ("customer_type", StringType()),
    ("created_date", StringType()),
    ("status", StringType()),
    ("omitted", ArrayType(StringType())),
)

ORDER_FEED = _schema(
    ("feed_line_id", LongType()),
    ("received_at", TimestampNTZType()),
    ("order_ref", StringType()),
    ("line_no", IntegerType()),
    ("customer_id", StringType()),
    ("sales_rep_id", StringType()),
    ("order_date", StringType()),
    ("order_status", StringType()),
    ("payment_method", StringType()),
    ("payment_status", StringType()),
    ("product_id", StringType()),
    ("quantity", StringType()),
    ("unit_price", StringType()),
    ("discount", StringType()),
)

CHANGE_REQUESTS = _schema(
    ("request_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("entity", StringType()),
    ("action", StringType()),
    ("customer_id", LongType()),
    ("sales_rep_id", LongType()),
    ("product_id", LongType()),
    ("order_id", LongType()),
    ("match_text", StringType()),
    ("field", StringType()),
    ("new_value", StringType()),
)

STATUS_CHANGES = _schema(
    ("change_id", LongType()),
    ("customer_id", LongType()),
    ("changed_at", TimestampNTZType()),
    ("old_status", StringType()),
    ("new_status", StringType()),
)

STORED_TABLES: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "sales_team": SALES_TEAM,
    "products": PRODUCTS,
    "order_headers": ORDER_HEADERS,
    "order_details": ORDER_DETAILS,
    "sales_targets": SALES_TARGETS,
}

INTAKE_TABLES: dict[str, StructType] = {
    "signup_batches": SIGNUP_BATCHES,
    "order_feed": ORDER_FEED,
    "change_requests": CHANGE_REQUESTS,
    "customer_status_changes": STATUS_CHANGES,
}

# Each stored table's key is its first column.
KEYS = {name: schema.fields[0].name for name, schema in STORED_TABLES.items()}

# Columns that may not be null (19 in all).
REQUIRED = {
    "customers": ["company_name", "email", "postal_code", "country"],
    "sales_team": ["first_name", "last_name", "email", "hire_date", "province"],
    "products": ["product_name", "category", "unit_price", "cost_price"],
    "order_details": ["quantity", "unit_price"],
    "sales_targets": ["target_period", "start_date", "end_date", "revenue_target"],
}

# Enumerated domains: allowed values, compared exactly; null passes.
CUSTOMER_TYPES = ["Enterprise", "SMB", "Individual"]
CUSTOMER_STATUSES = ["Active", "Inactive"]
ORDER_STATUSES = ["Pending", "Processing", "Shipped", "Delivered", "Cancelled"]
PAYMENT_METHODS = ["Credit Card", "Bank Transfer", "Cash", "Other"]
PAYMENT_STATUSES = ["Pending", "Completed", "Failed", "Refunded"]
TARGET_PERIODS = ["Daily", "Monthly", "Quarterly", "Annual"]

DOMAINS = {
    ("customers", "customer_type"): CUSTOMER_TYPES,
    ("customers", "status"): CUSTOMER_STATUSES,
    ("order_headers", "order_status"): ORDER_STATUSES,
    ("order_headers", "payment_method"): PAYMENT_METHODS,
    ("order_headers", "payment_status"): PAYMENT_STATUSES,
    ("sales_targets", "target_period"): TARGET_PERIODS,
}

# Unique columns besides the keys.
UNIQUE_EMAILS = [("customers", "email"), ("sales_team", "email")]

# References (child table, column) -> (parent table, key); all cascade on delete.
FOREIGN_KEYS = [
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_headers", "sales_rep_id", "sales_team", "sales_rep_id"),
    ("order_details", "order_id", "order_headers", "order_id"),
    ("order_details", "product_id", "products", "product_id"),
    ("sales_targets", "sales_rep_id", "sales_team", "sales_rep_id"),
]

# Defaults for omitted columns.  "as_of" stands for the day of the load.
DEFAULTS = {
    "customers": {
        "company_name": "Individual",
        "customer_type": "Individual",
        "created_date": "as_of",
        "status": "Active",
    },
    "sales_team": {"base_salary": "0", "commission_rate": "0", "is_active": True},
    "products": {"is_active": True},
    "order_headers": {
        "order_date": "as_of",
        "order_status": "Pending",
        "payment_status": "Pending",
    },
    "order_details": {"discount": "0"},
}

# Types accepted for timestamps when checking a stored file against a schema.
TIMESTAMP_TYPES = (TimestampNTZType, TimestampType)
