"""Strict conversions of raw text fields into typed values.

Intake feeds send every field as text.  These helpers convert with built-in
expressions only (regular expressions plus ``try_cast``), so conversion stays
inside whole-stage code generation.  Each converter returns the typed value
or null; :func:`failed` tells a failed conversion apart from an absent value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+\z"
SIGNED_INT = r"^-?[0-9]+\z"
MONEY = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """Trim surrounding white space; an empty result means absent (null)."""
    trimmed = F.regexp_replace(_c(c), r"^\s+|\s+$", "")
    return F.when(trimmed != "", trimmed)


def to_id(c: Column | str) -> Column:
    """Plain ASCII digits to bigint; anything else is null."""
    v = clean(c)
    return F.when(v.rlike(DIGITS), v.try_cast("bigint"))


def to_int(c: Column | str) -> Column:
    """Digits with an optional leading minus, fitting an int ('3.0' fails)."""
    v = clean(c)
    return F.when(v.rlike(SIGNED_INT), v.try_cast("int"))


def to_money(c: Column | str, precision: int) -> Column:
    """A decimal with at most two places that fits decimal(precision, 2).

    Thousands separators, '%', letters or a third decimal place fail; a
    third place would be a lossy conversion.
    """
    v = clean(c)
    return F.when(v.rlike(MONEY), v.try_cast(f"decimal({precision},2)"))


def to_date(c: Column | str) -> Column:
    """A real calendar date written yyyy-MM-dd ('2024-11-31' fails)."""
    v = clean(c)
    return F.when(v.rlike(ISO_DATE), F.try_to_date(v, "yyyy-MM-dd"))


def to_date_exact(c: Column | str) -> Column:
    """As :func:`to_date` but without trimming: the text must be exactly a date."""
    v = _c(c)
    return F.when(v.rlike(ISO_DATE), F.try_to_date(v, "yyyy-MM-dd"))


def failed(raw: Column | str, converted: Column) -> Column:
    """True when a present (non-empty after trimming) value did not convert."""
    return clean(raw).isNotNull() & converted.isNull()


def email_key(c: Column | str) -> Column:
    """An email compared trimmed and case-insensitively (full Unicode lower case)."""
    return F.lower(F.regexp_replace(_c(c), r"^\s+|\s+$", ""))


def names_of_failures(flags: list[tuple[str, Column]]) -> Column:
    """Array of the names whose flag is true, in the given order."""
    arr = F.array(*[F.when(flag, F.lit(name)) for name, flag in flags])
    return F.filter(arr, lambda x: x.isNotNull())
