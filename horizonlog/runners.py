"""Run each job over a folder of tables (``<folder>/<table>.parquet``).

Every function takes ``(spark, tables_dir)`` plus keyword parameters with
defaults, reads the tables it needs with explicit schemas and returns a lazy
DataFrame; nothing is collected here. Jobs that write (snapshot tables,
stream state) create fresh folders under the session's checkpoint folder.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from horizonlog.config import DEFAULT_RUN_DATE
from horizonlog.operators import (analytics, approx, cohorts, forecast, metrics, models, prepare,
                                  quality, recommend, returns, snapshots)
from horizonlog.plans import backfill, daily_job, erasure, history, ledger, pseudonyms, snapshot_table
from horizonlog.session import fresh_name, fresh_work_dir
from horizonlog.sources.tables import (read_line_items, read_log_file_lines, read_run_requests,
                                      table_path)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_items(spark, tables_dir)


# --- typing ---------------------------------------------------------------

def typed_line_items(spark, tables_dir) -> DataFrame:
    return prepare.typed_line_items(_lines(spark, tables_dir))


def line_item_validation(spark, tables_dir, strict=False) -> DataFrame:
    """Write rejected rows to a new quarantine folder and read them back; fail if strict."""
    return prepare.validate_line_items(_lines(spark, tables_dir),
                                       fresh_work_dir(spark, "quarantine"), strict)


def normalize_order_date(spark, tables_dir) -> DataFrame:
    return prepare.normalize_order_date(_lines(spark, tables_dir))


def order_week(spark, tables_dir) -> DataFrame:
    return prepare.order_week(_lines(spark, tables_dir))


def cast_measures(spark, tables_dir) -> DataFrame:
    return prepare.cast_measures(_lines(spark, tables_dir))


def line_revenue(spark, tables_dir) -> DataFrame:
    return prepare.line_revenue(_lines(spark, tables_dir))


def drop_blank_customers(spark, tables_dir) -> DataFrame:
    return prepare.drop_blank_customers(_lines(spark, tables_dir)) \
        .select("line_item_id", "email", "order_id", "order_date")


# --- customer log -------------------------------------------------------------

def customer_log(spark, tables_dir, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    return metrics.customer_log(_lines(spark, tables_dir), as_of)


def customer_log_legacy_layout(spark, tables_dir, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    return metrics.customer_log_legacy_layout(_lines(spark, tables_dir), as_of)


def customer_log_sorted(spark, tables_dir, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    return metrics.customer_log_sorted(_lines(spark, tables_dir), as_of)


def lifetime_stats(spark, tables_dir) -> DataFrame:
    return metrics.lifetime_stats(_lines(spark, tables_dir))


def lifetime_aov(spark, tables_dir) -> DataFrame:
    return metrics.lifetime_aov(_lines(spark, tables_dir))


def horizon_spend_freq(spark, tables_dir, n=60, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    return metrics.horizon_spend_freq(_lines(spark, tables_dir), n, as_of)


def horizon_aov(spark, tables_dir, n=60, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    return metrics.horizon_aov(_lines(spark, tables_dir), n, as_of)


def attach_horizon_metrics(spark, tables_dir, n=30, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    return metrics.attach_horizon_metrics(_lines(spark, tables_dir), n, as_of)


def output_row_count(spark, tables_dir) -> DataFrame:
    return metrics.output_row_count(_lines(spark, tables_dir))


# --- cohorts --------------------------------------------------------------------

def first_order_date(spark, tables_dir) -> DataFrame:
    return cohorts.first_order_dates(_lines(spark, tables_dir))


def attach_first_order(spark, tables_dir) -> DataFrame:
    return cohorts.attach_first_order(_lines(spark, tables_dir))


def customer_age_days(spark, tables_dir) -> DataFrame:
    return cohorts.customer_age_days(_lines(spark, tables_dir))


def cutoff_date(spark, tables_dir, n=60) -> DataFrame:
    return cohorts.cutoff_date(_lines(spark, tables_dir), n)


def first_order_month(spark, tables_dir) -> DataFrame:
    return cohorts.first_order_month(_lines(spark, tables_dir))


def horizon_filter(spark, tables_dir, n=60) -> DataFrame:
    return cohorts.horizon_filter(_lines(spark, tables_dir), n)


def maturity_filter(spark, tables_dir, n=60, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    return cohorts.maturity_filter(_lines(spark, tables_dir), n, as_of)


def order_totals(spark, tables_dir) -> DataFrame:
    return cohorts.order_totals(_lines(spark, tables_dir))


# --- quality ----------------------------------------------------------------------

def null_order_date_count(spark, tables_dir) -> DataFrame:
    return quality.null_order_date_count(_lines(spark, tables_dir))


def order_date_range(spark, tables_dir) -> DataFrame:
    return quality.order_date_range(_lines(spark, tables_dir))


def column_profile(spark, tables_dir) -> DataFrame:
    return quality.column_profile(_lines(spark, tables_dir))


def preview_rows(spark, tables_dir, n=3) -> DataFrame:
    return quality.preview_rows(_lines(spark, tables_dir), n)


def duplicate_line_report(spark, tables_dir) -> DataFrame:
    return quality.duplicate_line_report(_lines(spark, tables_dir))


def late_arrival_report(spark, tables_dir) -> DataFrame:
    return quality.late_arrival_report(_lines(spark, tables_dir))


def email_variant_report(spark, tables_dir) -> DataFrame:
    return quality.email_variant_report(_lines(spark, tables_dir))


def invalid_value_report(spark, tables_dir) -> DataFrame:
    return quality.invalid_value_report(_lines(spark, tables_dir))


def incomplete_export_days(spark, tables_dir) -> DataFrame:
    return quality.incomplete_export_days(_lines(spark, tables_dir))


def customer_log_checks(spark, tables_dir, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    return quality.customer_log_checks(_lines(spark, tables_dir), as_of)


# --- reports ------------------------------------------------------------------------

def customer_value_deciles(spark, tables_dir, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    return analytics.customer_value_deciles(_lines(spark, tables_dir), as_of)


def top_customers_by_lifetime_spend(spark, tables_dir, k=100) -> DataFrame:
    return analytics.top_customers_by_lifetime_spend(_lines(spark, tables_dir), k)


def rfm_scores(spark, tables_dir, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    return analytics.rfm_scores(_lines(spark, tables_dir), as_of)


def order_gap_stats(spark, tables_dir) -> DataFrame:
    return analytics.order_gap_stats(_lines(spark, tables_dir))


def lifetime_spend_histogram(spark, tables_dir) -> DataFrame:
    return analytics.lifetime_spend_histogram(_lines(spark, tables_dir))


def acquisition_sku_value(spark, tables_dir, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    return analytics.acquisition_sku_value(_lines(spark, tables_dir), as_of)


def products_bought_together(spark, tables_dir) -> DataFrame:
    return analytics.products_bought_together(_lines(spark, tables_dir))


def new_vs_returning_weekly(spark, tables_dir) -> DataFrame:
    return analytics.new_vs_returning_weekly(_lines(spark, tables_dir))


def weekly_revenue(spark, tables_dir) -> DataFrame:
    return analytics.weekly_revenue(_lines(spark, tables_dir))


def daily_sales_summary(spark, tables_dir) -> DataFrame:
    return analytics.daily_sales_summary(_lines(spark, tables_dir))


def sku_units_last_120_days(spark, tables_dir, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    return analytics.sku_units_last_120_days(_lines(spark, tables_dir), as_of)


def monthly_cohort_summary(spark, tables_dir, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    return analytics.monthly_cohort_summary(_lines(spark, tables_dir), as_of)


def discount_customer_value(spark, tables_dir, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    return analytics.discount_customer_value(_lines(spark, tables_dir), as_of)


def cohort_retention_matrix(spark, tables_dir) -> DataFrame:
    return analytics.cohort_retention_matrix(_lines(spark, tables_dir))


def repeat_purchase_rate(spark, tables_dir, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    return analytics.repeat_purchase_rate(_lines(spark, tables_dir), as_of)


def horizon_maturity_counts(spark, tables_dir, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    return analytics.horizon_maturity_counts(_lines(spark, tables_dir), as_of)


# --- published snapshots ------------------------------------------------------------

def _log_lines(spark, tables_dir) -> DataFrame:
    return read_log_file_lines(spark, tables_dir)


def snapshot_typed_read(spark, tables_dir, day=None) -> DataFrame:
    return snapshots.snapshot_typed_read(_log_lines(spark, tables_dir), day)


def snapshot_file_quarantine(spark, tables_dir) -> DataFrame:
    return snapshots.snapshot_file_quarantine(_log_lines(spark, tables_dir))


def snapshot_partition_inventory(spark, tables_dir) -> DataFrame:
    return snapshots.snapshot_partition_inventory(_log_lines(spark, tables_dir))


def snapshot_day_over_day(spark, tables_dir, day_before=snapshots.DEFAULT_DAY_BEFORE,
                          day_after=snapshots.DEFAULT_DAY_AFTER) -> DataFrame:
    return snapshots.snapshot_day_over_day(_log_lines(spark, tables_dir), day_before, day_after)


def snapshot_latest_per_customer(spark, tables_dir) -> DataFrame:
    return snapshots.snapshot_latest_per_customer(_log_lines(spark, tables_dir))


def legacy_snapshot_normalize(spark, tables_dir) -> DataFrame:
    return snapshots.legacy_snapshot_normalize(_log_lines(spark, tables_dir))


def snapshot_reconciliation(spark, tables_dir, day=snapshots.DEFAULT_DAY_AFTER) -> DataFrame:
    return snapshots.snapshot_reconciliation(_log_lines(spark, tables_dir),
                                             _lines(spark, tables_dir), day)


def snapshot_partition_date(spark, tables_dir) -> DataFrame:
    return snapshots.snapshot_partition_date(read_run_requests(spark, tables_dir))


def pending_snapshot_runs(spark, tables_dir) -> DataFrame:
    return snapshots.pending_snapshot_runs(read_run_requests(spark, tables_dir),
                                           _log_lines(spark, tables_dir))


# --- publishing ------------------------------------------------------------------------

def point_in_time_customer_log(spark, tables_dir,
                               as_of=metrics.POINT_IN_TIME_RUN_DATE) -> DataFrame:
    return metrics.point_in_time_customer_log(_lines(spark, tables_dir), as_of)


def snapshot_csv_write(spark, tables_dir, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Write one day's log as CSV files in a fresh folder and read them back."""
    folder = fresh_work_dir(spark, "snapshot-files")
    log = metrics.customer_log(_lines(spark, tables_dir), as_of)
    snapshot_table.write_day_files(log, folder, snapshot_table.day_label(as_of))
    return snapshot_table.read_day_files(spark, folder)


def snapshot_overwrite(spark, tables_dir, as_of1=DEFAULT_RUN_DATE,
                       as_of2="2024-07-01") -> DataFrame:
    """Publish as_of1, as_of2, then as_of1 again into a fresh table; read it all."""
    table = fresh_name("customer_log_snapshot")
    location = fresh_work_dir(spark, "snapshot-table")
    snapshot_table.create_snapshot_table(spark, table, location)
    raw = _lines(spark, tables_dir)
    for as_of in (as_of1, as_of2, as_of1):
        snapshot_table.publish_partition(spark, table, metrics.customer_log(raw, as_of),
                                         snapshot_table.day_label(as_of))
    return snapshot_table.read_partition(spark, table).select(
        "email", "lifetime_spend", "lifetime_order_cnt", "freq_365_days", "partition_date")


def snapshot_add_partition(spark, tables_dir, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Files written by path become visible once their day is added (twice is fine)."""
    table = fresh_name("customer_log_snapshot")
    location = fresh_work_dir(spark, "snapshot-table")
    snapshot_table.create_snapshot_table(spark, table, location)
    day = snapshot_table.day_label(as_of)
    snapshot_table.write_day_files(metrics.customer_log(_lines(spark, tables_dir), as_of),
                                   location, day)
    if not snapshot_table.read_partition(spark, table, day).isEmpty():
        raise AssertionError(f"partition {day} visible before it was added")
    snapshot_table.add_partition(spark, table, day)
    snapshot_table.add_partition(spark, table, day)
    return snapshot_table.read_partition(spark, table, day).select(
        "email", "lifetime_spend", "lifetime_order_cnt", "partition_date")


def daily_snapshot_job(spark, tables_dir, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """The whole daily run into a fresh table; the published day read back."""
    table = fresh_name("customer_log_snapshot")
    location = fresh_work_dir(spark, "snapshot-table")
    return daily_job.daily_snapshot_job(spark, table_path(tables_dir, "line_items"), table,
                                        location, as_of)


def snapshot_backfill(spark, tables_dir, batch_days=31) -> DataFrame:
    """Replay every requested run into a fresh table, stopping once and resuming."""
    table = fresh_name("customer_log_snapshot")
    location = fresh_work_dir(spark, "snapshot-table")
    requests = read_run_requests(spark, tables_dir)
    raw = _lines(spark, tables_dir)
    backfill.run_backfill(spark, requests, raw, table, location, batch_days=batch_days,
                          max_batches=1)
    return backfill.run_backfill(spark, requests, raw, table, location, batch_days=batch_days)


# --- approximate and sampled --------------------------------------------------------------

def approx_weekly_customers(spark, tables_dir) -> DataFrame:
    return approx.approx_weekly_customers(_lines(spark, tables_dir))


def approx_lifetime_spend_quantiles(spark, tables_dir, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    return approx.approx_lifetime_spend_quantiles(_lines(spark, tables_dir), as_of)


def approx_top_skus(spark, tables_dir) -> DataFrame:
    return approx.approx_top_skus(_lines(spark, tables_dir))


def customer_sample_log(spark, tables_dir, as_of=DEFAULT_RUN_DATE, fraction=0.01,
                        seed=17) -> DataFrame:
    return approx.customer_sample_log(_lines(spark, tables_dir), as_of, fraction, seed)


# --- models -------------------------------------------------------------------------------

def bgnbd_expected_purchases(spark, tables_dir, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    return models.bgnbd_expected_purchases(_lines(spark, tables_dir), as_of)


def clv_365_prediction(spark, tables_dir, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    return models.clv_365_prediction(_lines(spark, tables_dir), as_of)


def churn_prediction(spark, tables_dir, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    return models.churn_prediction(_lines(spark, tables_dir), _log_lines(spark, tables_dir), as_of)


def rfm_kmeans_segments(spark, tables_dir, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    return models.rfm_kmeans_segments(_lines(spark, tables_dir), as_of)


def sku_demand_forecast(spark, tables_dir, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    return forecast.sku_demand_forecast(_lines(spark, tables_dir), as_of)


def sku_forecast_errors(spark, tables_dir, as_of="2024-12-01") -> DataFrame:
    return forecast.sku_forecast_errors(_lines(spark, tables_dir), as_of)


def product_recommendations(spark, tables_dir, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    return recommend.product_recommendations(_lines(spark, tables_dir), as_of)


def recommendation_hits(spark, tables_dir, as_of="2024-10-01") -> DataFrame:
    return recommend.recommendation_hits(_lines(spark, tables_dir), as_of)


# --- published history --------------------------------------------------------

def snapshot_history_load(spark, tables_dir) -> DataFrame:
    """Load all published lines into a new table; unreadable ones go to a folder of their own."""
    table = history.load_snapshot_history(
        spark, read_log_file_lines(spark, tables_dir), fresh_name("customer_log_history"),
        fresh_work_dir(spark, "history"), fresh_work_dir(spark, "quarantine"))
    return table.select(*(c for c in table.columns if c != "legacy"), "legacy")


def customer_history_versions(spark, tables_dir) -> DataFrame:
    return history.history_versions(snapshot_history_load(spark, tables_dir))


def customer_data_erasure(spark, tables_dir, emails=(erasure.ERASED_EMAIL,)) -> DataFrame:
    """Write the tables to a new folder without the customers, and report what went."""
    return erasure.erase_customers(spark, tables_dir, fresh_work_dir(spark, "erased"), list(emails))


def pseudonymised_share(spark, tables_dir, secret=None) -> DataFrame:
    """Write a copy of the tables with pseudonyms to a new folder; its line items.

    Without a ``secret``, a random one makes pseudonyms that hold for this copy alone.
    """
    if secret is None:
        secret = secrets.token_hex(32)
    return pseudonyms.share_tables(spark, tables_dir, fresh_work_dir(spark, "shared"), secret)


# --- returns and books --------------------------------------------------------

def returns_matched_to_purchases(spark, tables_dir) -> DataFrame:
    return returns.returns_matched_to_purchases(_lines(spark, tables_dir))


def monthly_revenue_ledger(spark, tables_dir, as_of=DEFAULT_RUN_DATE,
                           close_day=ledger.CLOSE_DAY) -> DataFrame:
    """A new ledger with everything that arrived before the run date."""
    return ledger.update_ledger(spark, _lines(spark, tables_dir), fresh_work_dir(spark, "ledger"),
                                as_of, close_day)
