"""Point lookups over the stored tables and the standing reports.

Each returns every column of the table or report it filters.  Filters are
plain column predicates so they reach the Parquet scan.  A lookup that ends at a
single key finds that key first, so the large tables are scanned for it alone;
lookups that may match several keys use a semi join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmith.plans import reports
from salesmith.sources.tables import SalesTables


def customers_by_contact(t: SalesTables, text: str) -> DataFrame:
    """Customers whose contact name contains ``text``, ignoring case.

    Both sides are lower-cased by full Unicode rules ('ZOË' finds 'Zoë'), and
    the text is matched literally: % and _ are ordinary characters.
    """
    needle = F.lower(F.lit(text))
    return t.customers.where(F.lower(F.col("contact_name")).contains(needle))


def customers_by_region(t: SalesTables, country: str, provinces: list[str]) -> DataFrame:
    """Customers of one country whose province is one of the given spellings, exactly."""
    return t.customers.where((F.col("country") == country) & F.col("province").isin(list(provinces)))


def orders_by_customer_email(t: SalesTables, email: str) -> DataFrame:
    """Every order, cancelled ones included, of the customers holding ``email`` exactly."""
    holders = t.customers.where(F.col("email") == email).select("customer_id")
    return t.order_headers.join(holders, "customer_id", "left_semi").select(*t.order_headers.columns)


def lines_by_order(t: SalesTables, order_id: int | None = None) -> DataFrame:
    """The stored lines of one order (the smallest order id when none is given)."""
    if order_id is not None:
        return t.order_details.where(F.col("order_id") == order_id)
    first = t.order_headers.agg(F.min("order_id")).first()[0]
    return t.order_details.where(F.col("order_id") == F.lit(first))


def products_by_category(t: SalesTables, category: str) -> DataFrame:
    """Catalogue items in one category (exact match), active or not."""
    return t.products.where(F.col("category") == category)


def lines_by_product_name(t: SalesTables, name: str) -> DataFrame:
    """Lines of the product with the lowest id among those named ``name`` exactly; none if there is no such product."""
    first = t.products.where(F.col("product_name") == name).agg(F.min("product_id")).first()[0]
    return t.order_details.where(F.col("product_id") == F.lit(first))


def with_orders_of(t: SalesTables, column: str, key: int) -> SalesTables:
    """``t`` with only the orders that have ``key`` in ``column``, and their lines."""
    heads = t.order_headers.where(F.col(column) == key)
    lines = t.order_details.join(heads.select("order_id"), "order_id", "left_semi")
    return t.with_tables(order_headers=heads, order_details=lines)


def performance_for_rep(t: SalesTables, sales_rep_id: int) -> DataFrame:
    """One rep's row of the rep scorecard, from that rep's orders and their lines alone."""
    own = with_orders_of(t, "sales_rep_id", sales_rep_id)
    return reports.sales_team_performance(own).where(F.col("sales_rep_id") == sales_rep_id)


def lifetime_value_for_customer(t: SalesTables, customer_id: int) -> DataFrame:
    """One customer's row of the customer lifetime value report, from that customer's orders and their lines alone."""
    own = with_orders_of(t, "customer_id", customer_id)
    return reports.customer_lifetime_value(own).where(F.col("customer_id") == customer_id)
