"""Runnable jobs over a folder of landed tables.

Each function takes a session and the folder holding ``sale_records.parquet``,
``return_records.parquet``, ``stock_snapshots.parquet``, ``stores.parquet`` and
``batch_files.parquet``, and returns a lazy DataFrame. Jobs that publish tables write
them under the session's checkpoint folder (see :mod:`shelfwise.runtime`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import two_decimals_text
from shelfwise.operators import approx, cleaning, inventory, merging, modeling, quality, refunds, returns_metrics, sales_metrics, stock_accounts
from shelfwise.plans import batches, orders, refresh, report
from shelfwise.runtime import job_folder
from shelfwise.sources import uploads
from shelfwise.sources.tables import RETURNS, SALES, STOCK, STORES, UPLOADS, read_table


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_sales(read_table(spark, data_dir, SALES))


def _merged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales with re-sent and repeated lines once, at their first upload."""
    return cleaning.clean_sales(merging.merged_sales(read_table(spark, data_dir, SALES)))


def _imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.impute_refunds(_sales(spark, data_dir), read_table(spark, data_dir, RETURNS))


def _capped(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.preprocess(
        read_table(spark, data_dir, SALES), read_table(spark, data_dir, RETURNS), read_table(spark, data_dir, STOCK)
    )[1]


def _returned_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped return quantities as totals; refunds are not filled in."""
    returns = cleaning.valid_returns(read_table(spark, data_dir, RETURNS))
    linked = cleaning.sales_linked_to_returns(_sales(spark, data_dir), returns)
    return cleaning.capped_return_totals(linked, returns)


def _stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_stock(read_table(spark, data_dir, STOCK))


# Cleaning


def clean_sale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sales(spark, data_dir)


def impute_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _imputed(spark, data_dir)


def cap_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _capped(spark, data_dir)


def clean_stock_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stock(spark, data_dir)


def refund_imputation_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns_metrics.refund_imputation_tiers(_sales(spark, data_dir), read_table(spark, data_dir, RETURNS))


def first_price_per_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.first_price_per_sale(_sales(spark, data_dir))


def daily_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.daily_avg_price(_sales(spark, data_dir))


def global_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.global_avg_price(_sales(spark, data_dir))


def excess_return_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = _sales(spark, data_dir)
    returns = read_table(spark, data_dir, RETURNS)
    linked = cleaning.sales_linked_to_returns(cleaned, cleaning.valid_returns(returns))
    return cleaning.excess_return_lines(linked, cleaning.impute_refunds(cleaned, returns, linked))


# Sales metrics


def daily_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_metrics.daily_net_sales(_sales(spark, data_dir))


def store_product_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_metrics.store_product_units(_sales(spark, data_dir))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_metrics.revenue_by_product(_sales(spark, data_dir))


def promotion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_metrics.promotion_effect(_sales(spark, data_dir), "store_id")


def promotion_effect_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_metrics.promotion_effect(_sales(spark, data_dir), "product_id")


def abc_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_metrics.abc_classification(_sales(spark, data_dir))


def abc_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_metrics.abc_classification(_sales(spark, data_dir), group_by=("store_id",))


def cumulative_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_metrics.cumulative_revenue_share(_sales(spark, data_dir)).drop("group_total")


def store_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_metrics.store_daily_kpis(_sales(spark, data_dir))


def product_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_metrics.product_monthly_sales(_sales(spark, data_dir))


def store_week_over_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_metrics.store_week_over_week_sales(_sales(spark, data_dir))


def smoothed_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_metrics.smoothed_daily_sales(sales_metrics.daily_net_sales(_sales(spark, data_dir)))


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_metrics.month_close_restatement(_merged_sales(spark, data_dir))


def promotion_lift_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_metrics.promotion_lift_by_code(_sales(spark, data_dir))


# Return metrics


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns_metrics.product_return_rates(_sales(spark, data_dir), _returned_units(spark, data_dir))


def product_return_rate_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns_metrics.top_return_rates(product_return_rates(spark, data_dir), 5)


def return_date_anomaly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    returns = cleaning.valid_returns(read_table(spark, data_dir, RETURNS))
    return returns_metrics.return_date_anomaly_count(_sales(spark, data_dir), returns)


def return_date_anomaly_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    returns = cleaning.valid_returns(read_table(spark, data_dir, RETURNS))
    return returns_metrics.return_date_anomaly_pairs(_sales(spark, data_dir), returns)


def return_rate_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns_metrics.return_rate_by_store(_sales(spark, data_dir), _imputed(spark, data_dir))


def net_revenue_after_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = _sales(spark, data_dir)
    returns = read_table(spark, data_dir, RETURNS)
    linked = cleaning.sales_linked_to_returns(cleaned, cleaning.valid_returns(returns))
    totals = cleaning.capped_return_totals(linked, cleaning.impute_refunds(cleaned, returns, linked))
    return returns_metrics.net_revenue_after_refunds(cleaned, totals)


def returns_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns_metrics.returns_by_reason(_imputed(spark, data_dir))


def return_reason_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns_metrics.return_reason_by_product(_imputed(spark, data_dir))


def refund_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns_metrics.refund_leakage(_sales(spark, data_dir), _imputed(spark, data_dir))


def over_returned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns_metrics.over_returned_sales(read_table(spark, data_dir, SALES), read_table(spark, data_dir, RETURNS))


def link_orphan_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return refunds.link_orphan_returns(read_table(spark, data_dir, SALES), _sales(spark, data_dir), read_table(spark, data_dir, RETURNS))


def refund_provision(spark: SparkSession, data_dir: str) -> DataFrame:
    return refunds.refund_provision(_sales(spark, data_dir), read_table(spark, data_dir, RETURNS))


# Stock


def month_end_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.month_end_stock(_stock(spark, data_dir))


def monthly_stock_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.monthly_stock_series(inventory.month_end_stock(_stock(spark, data_dir)))


def average_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.average_inventory(inventory.month_end_stock(_stock(spark, data_dir)))


def inventory_turnover_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.inventory_turnover(_sales(spark, data_dir), _stock(spark, data_dir))


def slowest_turnover_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.slowest_turnover(inventory_turnover_all(spark, data_dir), 10)


def slowest_turnover_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.slowest_turnover_by_store(inventory_turnover_all(spark, data_dir), 10)


def interpolate_daily_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.interpolate_daily_stock(_stock(spark, data_dir))


def daily_stock_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.daily_stock_grid(_stock(spark, data_dir))


def stockout_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.stockout_days(_stock(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.first_daily_rows(_stock(spark, data_dir), 10)


def latest_stock_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.latest_stock_per_pair(_stock(spark, data_dir))


def unsold_stocked_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.unsold_stocked_pairs(_sales(spark, data_dir), _stock(spark, data_dir))


def month_end_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_accounts.month_end_stock_value(_sales(spark, data_dir), _stock(spark, data_dir))


def stock_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_accounts.stock_roll_forward(_merged_sales(spark, data_dir), _stock(spark, data_dir))


def relocate_unsold_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_accounts.relocate_unsold_stock(_sales(spark, data_dir), _stock(spark, data_dir), read_table(spark, data_dir, STORES))


def lost_sales_out_of_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_accounts.lost_sales(_merged_sales(spark, data_dir), _stock(spark, data_dir))


# Raw upload files


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UPLOADS)


def load_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = job_folder(spark, "load_sales_files", data_dir)
    return batches.load_kind(spark, _lines(spark, data_dir), uploads.SALES_KIND, folder)


def load_returns_files(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = job_folder(spark, "load_returns_files", data_dir)
    return batches.load_kind(spark, _lines(spark, data_dir), uploads.RETURNS_KIND, folder)


def load_inventory_files(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = job_folder(spark, "load_inventory_files", data_dir)
    return batches.load_kind(spark, _lines(spark, data_dir), uploads.STOCK_KIND, folder)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.quarantine(_lines(spark, data_dir))


def recover_rejected_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.recover_dates(_lines(spark, data_dir))


def batch_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.manifest(_lines(spark, data_dir))


def load_dated_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = job_folder(spark, "load_dated_batch", data_dir)
    return batches.load_dated_batch(spark, _lines(spark, data_dir), folder)


# Data quality


def orphan_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_returns(read_table(spark, data_dir, SALES), read_table(spark, data_dir, RETURNS))


def reused_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reused_sale_ids(read_table(spark, data_dir, SALES))


def unknown_store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_store_rows(read_table(spark, data_dir, SALES), read_table(spark, data_dir, STORES))


def product_mismatch_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.product_mismatch_returns(read_table(spark, data_dir, SALES), read_table(spark, data_dir, RETURNS))


def sales_after_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sales_after_closure(read_table(spark, data_dir, SALES), read_table(spark, data_dir, STORES))


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality_summary(
        read_table(spark, data_dir, SALES), read_table(spark, data_dir, RETURNS), read_table(spark, data_dir, STOCK)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_profile(
        read_table(spark, data_dir, SALES), read_table(spark, data_dir, RETURNS), read_table(spark, data_dir, STOCK)
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_profile({name: read_table(spark, data_dir, name) for name in (SALES, RETURNS, STOCK)})


def column_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = _sales(spark, data_dir)
    tables = report.report_tables(cleaned, _returned_units(spark, data_dir), _stock(spark, data_dir))
    return quality.column_width_profile(tables)


# Approximate summaries and sampling


def approx_distinct_products_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_products_by_store(_sales(spark, data_dir))


def approx_daily_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_distinct_products(_sales(spark, data_dir))


def approx_unit_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_unit_price_quantiles(_sales(spark, data_dir))


def approx_revenue_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_revenue_cut_points(sales_metrics.revenue_by_product(_sales(spark, data_dir)))


def heavy_returned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_returned_products(_returned_units(spark, data_dir))


def sample_returns_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sample_rows(_capped(spark, data_dir), rate=0.01, seed=17)


# Batch merges and incremental tables


def merge_sale_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = job_folder(spark, "merge_sale_batches", data_dir)
    return batches.merge_batches(spark, read_table(spark, data_dir, SALES), folder, merging.sale_merge())


def merge_return_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = job_folder(spark, "merge_return_batches", data_dir)
    return batches.merge_batches(spark, read_table(spark, data_dir, RETURNS), folder, merging.return_merge())


def merge_stock_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = job_folder(spark, "merge_stock_corrections", data_dir)
    return batches.merge_batches(spark, read_table(spark, data_dir, STOCK), folder, merging.stock_merge())


def incremental_daily_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = job_folder(spark, "incremental_daily_net_sales", data_dir)
    return batches.add_sale_batches(spark, read_table(spark, data_dir, SALES), folder)


# Whole jobs


def preprocess_all(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = job_folder(spark, "preprocess_all", data_dir)
    landed = [read_table(spark, data_dir, t) for t in (SALES, RETURNS, STOCK)]
    return report.cleaned_summary(report.write_cleaned(spark, *landed, folder))


def retail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = job_folder(spark, "retail_report", data_dir)
    landed = [read_table(spark, data_dir, t) for t in (SALES, RETURNS, STOCK)]
    return report.run_report(spark, *landed, folder)


def refresh_current_report(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = job_folder(spark, "refresh_current_report", data_dir)
    return refresh.refresh_report(spark, *[read_table(spark, data_dir, t) for t in (SALES, RETURNS, STOCK)], folder)


def compare_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = job_folder(spark, "compare_reports", data_dir)
    return refresh.compare_reports(spark, *[read_table(spark, data_dir, t) for t in (SALES, RETURNS, STOCK)], folder)


def plan_replenishment(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = job_folder(spark, "plan_replenishment", data_dir)
    return orders.plan_replenishment(spark, _merged_sales(spark, data_dir), _stock(spark, data_dir), read_table(spark, data_dir, STORES), folder)


def ingest_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = job_folder(spark, "ingest_and_report", data_dir)
    split = batches.stored_rows(uploads.split_lines(_lines(spark, data_dir)), f"{folder}/_lines")
    typed = [uploads.load_split(split, k) for k in (uploads.SALES_KIND, uploads.RETURNS_KIND, uploads.STOCK_KIND)]
    rejected = uploads.reject_split(split).select("file_name", "line_no", "line", "reason")
    return report.run_report(spark, *typed, folder, extra={"quarantine": rejected})


def format_report_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = sales_metrics.daily_net_sales(_sales(spark, data_dir))
    return daily.select("store_id", "sale_date", two_decimals_text(F.col("daily_net_sales")).alias("daily_net_sales_text"))


# Models


def price_elasticity_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.price_elasticity_by_product(_sales(spark, data_dir))


def product_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    features = modeling.product_features(_sales(spark, data_dir), _returned_units(spark, data_dir))
    return modeling.kmeans_segments(features, k=4, max_rounds=50)


def return_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = modeling.return_propensity(_sales(spark, data_dir), _imputed(spark, data_dir))
    return scored.drop("label")


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.demand_forecast(_sales(spark, data_dir))


def backtest_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast for the four weeks after November 2022, set against what was sold then."""
    return modeling.backtest_forecast(_merged_sales(spark, data_dir), dt.date(2022, 11, 30))


def stock_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.stock_count_anomalies(_sales(spark, data_dir), _stock(spark, data_dir))
