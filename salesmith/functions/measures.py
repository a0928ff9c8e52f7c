"""Shared measures and order filters.

Money stays exact: the discount is a percentage, scaled by the decimal 0.01 so
no double enters the arithmetic.  With a decimal(10,2) price and decimal(5,2)
discount, line revenue is decimal(31,6) and its sum decimal(38,6).

Two order filters exist because the reports treat cancelled and unknown
statuses differently:

* ``kept_strict`` keeps orders whose status is not exactly ``Cancelled`` and
  drops a null status (the inner-join reports);
* ``kept_lenient`` also keeps a null status; applied after outer joins it also
  keeps the rows of reps, customers or products without any order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

CANCELLED = "Cancelled"


def net_factor(discount: Column | str = "discount") -> Column:
    """1 − discount/100 as an exact decimal."""
    d = F.col(discount) if isinstance(discount, str) else discount
    return F.lit(Decimal("1")) - d * F.lit(Decimal("0.01"))


def line_revenue(quantity="quantity", price="unit_price", discount="discount") -> Column:
    """quantity × line price × (1 − discount/100); null when any input is null."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q.cast("decimal(10,0)") * p * net_factor(discount)


def line_profit(quantity="quantity", price="unit_price", discount="discount", cost="cost_price") -> Column:
    """quantity × (line price × (1 − discount/100) − product cost)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    c = F.col(cost) if isinstance(cost, str) else cost
    return q.cast("decimal(10,0)") * (p * net_factor(discount) - c)


def kept_strict(status: str = "order_status") -> Column:
    """Status present and not exactly 'Cancelled'."""
    return F.col(status) != F.lit(CANCELLED)


def kept_lenient(status: str = "order_status") -> Column:
    """Status null or not exactly 'Cancelled'."""
    return F.col(status).isNull() | (F.col(status) != F.lit(CANCELLED))


def month_label(date_col: str | Column) -> Column:
    """yyyy-MM of a date; null stays null."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(c, "yyyy-MM")


def money_sum(c: Column) -> Column:
    """Sum of exact amounts as decimal(38,6); null when no value is present."""
    return F.sum(c).cast("decimal(38,6)")


def money_sum_or_zero(c: Column) -> Column:
    """Sum of exact amounts as decimal(38,6); 0 when no value is present."""
    return F.coalesce(F.sum(c), F.lit(Decimal("0"))).cast("decimal(38,6)")


def mean_to_cents(c: Column) -> Column:
    """Mean of non-null values rounded half away from zero to 2 places."""
    return F.round(F.avg(c), 2).cast("decimal(38,2)")


def times_rate(amount: Column, rate: Column, scale: int) -> Column:
    """Exact product of a decimal(38,6) amount and a small decimal rate.

    The amount is narrowed to decimal(28,6) first, so Spark does not give up
    scale to fit precision 38 (sums of line revenue never need 22 integer
    digits).
    """
    return (amount.cast("decimal(28,6)") * rate).cast(f"decimal(38,{scale})")


def percent_of(part: Column, whole: Column) -> Column:
    """100 × part ÷ whole rounded half away from zero to 2 places; null for 0."""
    ratio = F.try_divide(part.cast("decimal(28,6)") * F.lit(Decimal("100")), whole)
    return F.round(ratio, 2).cast("decimal(38,2)")


def mean_cents(total: Column, n: Column) -> Column:
    """total ÷ n rounded half away from zero to 2 places; null when n is 0.

    Used to combine pre-aggregated sums and counts of line revenue into the
    mean line value, keeping 16 fractional digits before the final rounding.
    """
    ratio = F.try_divide(total.cast("decimal(28,6)"), n.cast("decimal(18,0)"))
    return F.round(ratio, 2).cast("decimal(38,2)")
