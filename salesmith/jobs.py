"""Runnable jobs: each takes a session and the folder holding the tables.

Every job reads the stored tables (and intake feeds) under ``root`` and
returns a lazy DataFrame; the caller chooses the action (show, write, count).
Parameters default to everyday values and can be overridden by keyword.
Jobs that publish files write below the session's shared folder (see
:mod:`salesmith.session`) unless an explicit folder is given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from salesmith.operators import hierarchy
from salesmith.plans import (
    analytics,
    baskets,
    catalog,
    changes,
    datasets,
    intake,
    integrity,
    lookups,
    matching,
    models,
    nightly,
    publish,
    reports,
    sketches,
    targets,
    upkeep,
)
from salesmith.session import new_folder
from salesmith.streaming import feeds
from salesmith.sources import layout
from salesmith.sources.tables import last_key, load_intake, load_tables

# ----------------------------------------------------------------- reports


def monthly_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_sales_summary(load_tables(spark, root))


def sales_team_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_team_performance(load_tables(spark, root))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_lifetime_value(load_tables(spark, root))


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_performance(load_tables(spark, root))


def monthly_category_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_category_sales(load_tables(spark, root))


def top_sales_reps(
    spark: SparkSession, root: str, as_of: str = "2024-12-31", days: int = 30, n: int = 10
) -> DataFrame:
    return reports.top_sales_reps(load_tables(spark, root), as_of, days, n)


def customer_acquisition(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_acquisition(load_tables(spark, root))


def sales_by_period(spark: SparkSession, root: str, grain: str = "quarter") -> DataFrame:
    return reports.sales_by_period(load_tables(spark, root), grain)


def sales_by_region(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_by_region(load_tables(spark, root))


def top_products(spark: SparkSession, root: str, n: int = 10, by: str = "revenue") -> DataFrame:
    return reports.top_products(load_tables(spark, root), n, by)


def top_categories(spark: SparkSession, root: str, n: int = 10, by: str = "revenue") -> DataFrame:
    return reports.top_categories(load_tables(spark, root), n, by)


def summary_for_month(spark: SparkSession, root: str, year_month: str = "2024-11") -> DataFrame:
    return reports.summary_for_month(load_tables(spark, root), year_month)


def region_rollup(spark: SparkSession, root: str) -> DataFrame:
    return reports.region_rollup(load_tables(spark, root))


def rep_category_pivot(spark: SparkSession, root: str) -> DataFrame:
    return reports.rep_category_pivot(load_tables(spark, root))


# ----------------------------------------------------------------- lookups


def customers_by_contact(spark: SparkSession, root: str, text: str = "ZOË") -> DataFrame:
    return lookups.customers_by_contact(load_tables(spark, root), text)


def customers_by_region(
    spark: SparkSession,
    root: str,
    country: str = "Canada",
    provinces: tuple[str, ...] = ("NL", "Newfoundland and Labrador"),
) -> DataFrame:
    return lookups.customers_by_region(load_tables(spark, root), country, list(provinces))


def orders_by_customer_email(
    spark: SparkSession, root: str, email: str = "procurement@brenlow-supply.example.com"
) -> DataFrame:
    return lookups.orders_by_customer_email(load_tables(spark, root), email)


def lines_by_order(spark: SparkSession, root: str, order_id: int | None = None) -> DataFrame:
    return lookups.lines_by_order(load_tables(spark, root), order_id)


def products_by_category(spark: SparkSession, root: str, category: str = "Electronics") -> DataFrame:
    return lookups.products_by_category(load_tables(spark, root), category)


def lines_by_product_name(spark: SparkSession, root: str, name: str = "Vantor Notebook 14") -> DataFrame:
    return lookups.lines_by_product_name(load_tables(spark, root), name)


def performance_for_rep(spark: SparkSession, root: str, sales_rep_id: int = 3) -> DataFrame:
    return lookups.performance_for_rep(load_tables(spark, root), sales_rep_id)


def lifetime_value_for_customer(spark: SparkSession, root: str, customer_id: int = 1000000) -> DataFrame:
    return lookups.lifetime_value_for_customer(load_tables(spark, root), customer_id)


# ----------------------------------------------------------------- targets and teams


def target_attainment(spark: SparkSession, root: str) -> DataFrame:
    return targets.target_attainment(load_tables(spark, root))


def commission_and_bonus(spark: SparkSession, root: str, bonus_rate: str = "0.10") -> DataFrame:
    return targets.commission_and_bonus(load_tables(spark, root), bonus_rate)


def target_pacing(spark: SparkSession, root: str, as_of: str = "2024-11-15") -> DataFrame:
    return targets.target_pacing(load_tables(spark, root), as_of)


def team_rollup(spark: SparkSession, root: str) -> DataFrame:
    return targets.team_rollup(load_tables(spark, root))


def management_chain(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.management_chain(load_tables(spark, root).sales_team)


# ----------------------------------------------------------------- integrity


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_not_null(load_tables(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_unique(load_tables(spark, root))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_domains(load_tables(spark, root))


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_ranges(load_tables(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_foreign_keys(load_tables(spark, root))


def audit_contact_formats(spark: SparkSession, root: str) -> DataFrame:
    return integrity.audit_contact_formats(load_tables(spark, root))


def audit_documented_rules(spark: SparkSession, root: str) -> DataFrame:
    return integrity.audit_documented_rules(load_tables(spark, root))


def data_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return integrity.data_quality_scorecard(load_tables(spark, root))


# ----------------------------------------------------------------- intake


def feed_current_lines(spark: SparkSession, root: str) -> DataFrame:
    return intake.feed_current_lines(load_intake(spark, root, "order_feed"))


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    return intake.conform_types(load_intake(spark, root, "order_feed"))


def late_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return intake.late_feed_lines(load_intake(spark, root, "order_feed"))


def apply_defaults(spark: SparkSession, root: str, as_of: str = "2025-01-06") -> DataFrame:
    rows = intake.apply_defaults(load_intake(spark, root, "signup_batches"), as_of)
    return rows.select("signup_id", "company_name", "customer_type", "created_date", "status")


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return intake.assign_signup_ids(
        load_intake(spark, root, "signup_batches"), last_key(t, "customers")
    )


def validate_batch(spark: SparkSession, root: str, as_of: str = "2025-01-06", mode: str = "quarantine") -> DataFrame:
    t = load_tables(spark, root)
    return intake.validate_batch(load_intake(spark, root, "signup_batches"), t.customers, as_of, mode)


def _store(spark: SparkSession, root: str, store: str | None) -> str:
    """The store to append to: a laid-out copy of the tables under ``root`` unless given."""
    if store is None:
        store = new_folder(spark, "store")
        layout.write_tables(load_tables(spark, root), store)
    return store


def ingest_customer_signups(
    spark: SparkSession, root: str, as_of: str = "2025-01-06", store: str | None = None
) -> DataFrame:
    """Validate sign-ups, append accepted ones to the store's customers, quarantine the rest."""
    signups = load_intake(spark, root, "signup_batches")
    return publish.ingest_signups_into(spark, _store(spark, root, store), signups, as_of)


def insert_customers(spark: SparkSession, root: str, as_of: str = "2025-01-06") -> DataFrame:
    t = load_tables(spark, root)
    return intake.insert_customers(t, load_intake(spark, root, "signup_batches"), as_of)


def insert_sales_reps(spark: SparkSession, root: str, as_of: str = "2025-01-06") -> DataFrame:
    t = load_tables(spark, root)
    return intake.insert_sales_reps(t, intake.new_rep_batch(t, as_of), as_of)


def insert_products(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return intake.insert_products(t, intake.new_gift_card_batch(t))


def insert_sales_targets(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return intake.insert_sales_targets(t, intake.new_monthly_target_batch(t))


def insert_orders(spark: SparkSession, root: str, as_of: str = "2025-01-06") -> DataFrame:
    t = load_tables(spark, root)
    return intake.insert_orders(t, load_intake(spark, root, "order_feed"), as_of)


def insert_order_lines(spark: SparkSession, root: str, as_of: str = "2025-01-06") -> DataFrame:
    t = load_tables(spark, root)
    return intake.insert_order_lines(t, load_intake(spark, root, "order_feed"), as_of)


def record_sales_from_feed(
    spark: SparkSession, root: str, as_of: str = "2025-01-06", store: str | None = None
) -> DataFrame:
    """Record accepted feed lines as orders and lines in the store, quarantine the rest."""
    feed = load_intake(spark, root, "order_feed")
    return publish.record_feed_into(spark, _store(spark, root, store), feed, as_of)


# ----------------------------------------------------------------- changes


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return load_intake(spark, root, "change_requests")


def deactivate_products(spark: SparkSession, root: str) -> DataFrame:
    return changes.deactivate_products(load_tables(spark, root), _changes(spark, root))


def deactivate_customers(spark: SparkSession, root: str) -> DataFrame:
    return changes.deactivate_customers(load_tables(spark, root), _changes(spark, root))


def reprice_products(spark: SparkSession, root: str, factor: str = "1.05") -> DataFrame:
    return changes.reprice_products(load_tables(spark, root), _changes(spark, root), factor)


def update_customers(spark: SparkSession, root: str) -> DataFrame:
    return changes.update_customers(load_tables(spark, root), _changes(spark, root))


def update_sales_reps(spark: SparkSession, root: str) -> DataFrame:
    return changes.update_sales_reps(load_tables(spark, root), _changes(spark, root))


def _write_changed(spark: SparkSession, after, names: list[str], out: str | None) -> DataFrame:
    return datasets.changed_table_stats(after, names, out or new_folder(spark, "tables"))


def delete_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    after = changes.delete_customers(load_tables(spark, root), _changes(spark, root))
    return _write_changed(spark, after, ["customers", "order_headers", "order_details"], out)


def delete_sales_reps(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    after = changes.delete_sales_reps(load_tables(spark, root), _changes(spark, root))
    return _write_changed(spark, after, ["sales_team", "sales_targets", "order_headers", "order_details"], out)


def delete_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    after = changes.delete_orders(load_tables(spark, root), _changes(spark, root))
    return _write_changed(spark, after, ["order_headers", "order_details"], out)


def delete_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    after = changes.delete_products(load_tables(spark, root), _changes(spark, root))
    return _write_changed(spark, after, ["products", "order_details"], out)


def apply_change_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the whole change queue, write the six tables, keep unknown requests aside."""
    queue = _changes(spark, root)
    after = changes.apply_change_requests(load_tables(spark, root), queue)
    out = out or new_folder(spark, "tables")
    stats = _write_changed(spark, after, [name for name, _ in after.items()], out)
    changes.unapplied_requests(queue).write.parquet(f"{out}/_quarantine/change_requests")
    return stats


# ----------------------------------------------------------------- datasets


def load_sales_tables(spark: SparkSession, root: str) -> DataFrame:
    return datasets.load_report(load_tables(spark, root, every_file=True))


def reset_dataset(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """Reset a catalog dataset; without a name, a new one filled with the tables under ``root``."""
    if dataset is None:
        dataset = f"sales_{uuid.uuid4().hex[:12]}"
        catalog.create_dataset(load_tables(spark, root), dataset)
    return catalog.reset_dataset(spark, dataset)


def register_report_views(spark: SparkSession, root: str) -> DataFrame:
    return datasets.register_report_views(load_tables(spark, root))


def write_sales_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return datasets.write_sales_tables(load_tables(spark, root), out or new_folder(spark, "tables"))


def compact_table(
    spark: SparkSession,
    root: str,
    name: str = "order_details",
    out: str | None = None,
    target_bytes: int = 128 * 1024 * 1024,
) -> DataFrame:
    src = f"{root.rstrip('/')}/{name}.parquet"
    return datasets.compact_table(spark, name, src, out or new_folder(spark, f"{name}-compact"), target_bytes)


def dedupe_order_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return datasets.dedupe_order_lines(load_tables(spark, root), out or new_folder(spark, "order_details-dedupe"))


def refresh_report_tables(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    return datasets.refresh_report_tables(load_tables(spark, root), base or new_folder(spark, "reports"))


def export_monthly_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return datasets.export_monthly_summary(load_tables(spark, root), out or new_folder(spark, "monthly-summary"))


# ----------------------------------------------------------------- analytics


def customer_rfm_scores(spark: SparkSession, root: str, as_of: str = "2024-12-31") -> DataFrame:
    return analytics.customer_rfm_scores(load_tables(spark, root), as_of)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cohort_retention(load_tables(spark, root))


def rep_monthly_ranking(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rep_monthly_ranking(load_tables(spark, root))


def category_growth_mom(spark: SparkSession, root: str) -> DataFrame:
    return analytics.category_growth_mom(load_tables(spark, root))


def running_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return analytics.running_daily_revenue(load_tables(spark, root))


def fulfilment_performance(spark: SparkSession, root: str) -> DataFrame:
    return analytics.fulfilment_performance(load_tables(spark, root))


def payment_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return analytics.payment_status_breakdown(load_tables(spark, root))


def discount_impact_by_category(spark: SparkSession, root: str) -> DataFrame:
    return analytics.discount_impact_by_category(load_tables(spark, root))


def customer_order_intervals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_order_intervals(load_tables(spark, root))


def order_status_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.order_status_by_month(load_tables(spark, root))


def off_list_price_lines(spark: SparkSession, root: str) -> DataFrame:
    return analytics.off_list_price_lines(load_tables(spark, root))


def sales_on_inactive_records(spark: SparkSession, root: str, as_of: str = "2024-12-31", days: int = 90) -> DataFrame:
    return analytics.sales_on_inactive_records(load_tables(spark, root), as_of, days)


# ----------------------------------------------------------------- sketches, baskets, matching


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_customers_by_month(load_tables(spark, root))


def approx_line_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_line_revenue_quantiles(load_tables(spark, root))


def heavy_hitter_products(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    return sketches.heavy_hitter_products(load_tables(spark, root), share)


def market_basket_pairs(spark: SparkSession, root: str, min_support: int = 20) -> DataFrame:
    return baskets.market_basket_pairs(load_tables(spark, root), min_support)


def customer_duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    return matching.customer_duplicate_clusters(load_tables(spark, root))


# ----------------------------------------------------------------- streams


def stream_daily_feed_sales(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Run the feed stream over everything available, then read the daily totals."""
    state = state or new_folder(spark, "feed-sales")
    for query in feeds.start_daily_feed_sales(feeds.intake_stream(spark, root, "order_feed"), state):
        query.awaitTermination()
    return feeds.daily_feed_sales(spark, state)


def stream_signup_ingest(
    spark: SparkSession, root: str, as_of: str = "2025-01-06", state: str | None = None
) -> DataFrame:
    state = state or new_folder(spark, "signup-ingest")
    stream = feeds.intake_stream(spark, root, "signup_batches")
    feeds.start_signup_ingest(load_tables(spark, root), stream, state, as_of).awaitTermination()
    return feeds.ingested_signups(spark, state)


def stream_order_feed(spark: SparkSession, root: str, as_of: str = "2025-01-06", state: str | None = None) -> DataFrame:
    state = state or new_folder(spark, "order-feed")
    stream = feeds.intake_stream(spark, root, "order_feed")
    feeds.start_order_feed(load_tables(spark, root), stream, state, as_of).awaitTermination()
    return feeds.recorded_feed_lines(spark, state)


# ----------------------------------------------------------------- models


def monthly_revenue_forecast(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    return models.monthly_revenue_forecast(load_tables(spark, root), horizon)


def customer_churn_scores(spark: SparkSession, root: str, as_of: str = "2024-12-31") -> DataFrame:
    return models.customer_churn_scores(load_tables(spark, root), as_of)


def product_recommendations(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return models.product_recommendations(load_tables(spark, root), k)


# ----------------------------------------------------------------- further reports


def monthly_commission_statement(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_commission_statement(load_tables(spark, root))


def customer_segment_sales(spark: SparkSession, root: str, grain: str = "quarter") -> DataFrame:
    return reports.customer_segment_sales(load_tables(spark, root), grain)


# ----------------------------------------------------------------- the whole store


def nightly_update(spark: SparkSession, root: str, as_of: str = "2025-01-06", store: str | None = None) -> DataFrame:
    """Apply a night's changes, sales and sign-ups to the store as one version, reports included."""
    intakes = (load_intake(spark, root, name) for name in ("change_requests", "order_feed", "signup_batches"))
    return nightly.nightly_update(spark, store or new_folder(spark, "nightly"), load_tables(spark, root), *intakes, as_of)


def merge_duplicate_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return matching.merge_duplicate_customers(load_tables(spark, root), out or new_folder(spark, "merged-customers"))


def target_coverage_gaps(
    spark: SparkSession, root: str, first_day: str = "2023-01-01", last_day: str = "2025-03-31"
) -> DataFrame:
    return targets.target_coverage_gaps(load_tables(spark, root), first_day, last_day)


def customer_base_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_base_by_month(load_intake(spark, root, "customer_status_changes"))


def revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    return analytics.revenue_bridge(load_tables(spark, root))


def late_order_lines_by_rep(spark: SparkSession, root: str) -> DataFrame:
    return intake.late_order_lines_by_rep(load_intake(spark, root, "order_feed"))


def standardise_provinces(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return upkeep.standardise_provinces(load_tables(spark, root), out or new_folder(spark, "provinces"))


def hand_over_rep_accounts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return upkeep.hand_over_rep_accounts(load_tables(spark, root), out or new_folder(spark, "handed-over"))
