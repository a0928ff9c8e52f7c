"""Keeping the store's master data in order: province names and the accounts of reps who left.

Both jobs write the changed tables to a new folder and return one row per changed row.
A second run over the written tables changes nothing.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmith.functions.parsing import clean
from salesmith.operators.hierarchy import management_chain
from salesmith.session import ensure_checkpoint_dir
from salesmith.sources.layout import require_new, write_table
from salesmith.sources.tables import SalesTables, table_path

# Each province's name and its other spellings.
PROVINCES = {
    "Ontario": ["ON"],
    "Quebec": ["Québec", "QC"],
    "Newfoundland and Labrador": ["NL", "Newfoundland"],
    "British Columbia": ["BC"],
    "Alberta": ["AB"],
    "New York": ["NY"],
    "California": ["CA"],
    "Texas": ["TX"],
    "Jalisco": ["JAL"],
    "Bayern": ["Bavaria"],
}
OPEN_STATUSES = ["Pending", "Processing"]


def standardise_provinces(t: SalesTables, out: str, spellings: dict[str, list[str]] = PROVINCES) -> DataFrame:
    """Give every province of customers and reps the one name that ``spellings`` lists for it.

    Case, surrounding white space and the way an accent is stored do not matter.  Values
    that are not listed stay as they are.
    """
    require_new(t.customers.sparkSession, out)
    known = {
        unicodedata.normalize(form, text.lower()): name
        for name, others in spellings.items()
        for text in [name, *others]
        for form in ("NFC", "NFD")
    }
    names = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    named = F.coalesce(F.try_element_at(names, F.lower(clean("province"))), "province")
    changes = []
    for table in ("customers", "sales_team"):
        rows = t.table(table)
        write_table(table, rows.withColumn("province", named), table_path(out, table))
        changed = rows.select(
            F.lit(table).alias("table_name"),
            F.col(rows.columns[0]).alias("row_key"),
            F.col("province").alias("old_province"),
            named.alias("new_province"),
        )
        changes.append(changed.where("old_province <> new_province"))
    return changes[0].unionByName(changes[1])


def successors(sales_team: DataFrame) -> DataFrame:
    """``left_id`` and ``successor`` of each inactive rep with an active manager above: the nearest one."""
    reps = sales_team.select("sales_rep_id", "is_active")
    gone = reps.where(~F.col("is_active")).select("sales_rep_id")
    above = management_chain(sales_team).join(gone, "sales_rep_id", "left_semi")
    above = above.select(F.col("sales_rep_id").alias("left_id"), F.posexplode("chain").alias("place", "manager"))
    active = reps.where("is_active").select(F.col("sales_rep_id").alias("manager"))
    return above.join(active, "manager").groupBy("left_id").agg(F.min_by("manager", "place").alias("successor"))


def hand_over_rep_accounts(t: SalesTables, out: str) -> DataFrame:
    """Pass open orders and team members of reps who left to their successors.

    Closed orders keep their rep.  A successor that reported to the rep who left has no
    manager afterwards.  Reps without an active manager above them keep everything.
    """
    spark = t.sales_team.sparkSession
    require_new(spark, out)
    ensure_checkpoint_dir(spark)
    heirs = successors(t.sales_team).checkpoint(eager=True)
    is_open = F.col("order_status").isin(OPEN_STATUSES)
    own_manager = F.col("successor") == F.col("sales_rep_id")
    moves = {
        "order_headers": ("sales_rep_id", is_open, F.col("successor")),
        "sales_team": ("manager_id", F.lit(True), F.when(~own_manager, F.col("successor"))),
    }
    changes = []
    for table, (column, concerned, new) in moves.items():
        rows = t.table(table)
        met = rows.join(heirs, (F.col(column) == F.col("left_id")) & concerned, "left")
        passed = F.col("left_id").isNotNull()
        write_table(table, met.withColumn(column, F.when(passed, new).otherwise(F.col(column))), table_path(out, table))
        changes.append(
            met.where(passed).select(
                F.lit(table).alias("table_name"),
                F.col(rows.columns[0]).alias("row_key"),
                F.col(column).alias("old_rep_id"),
                new.alias("new_rep_id"),
            )
        )
    return changes[0].unionByName(changes[1])
