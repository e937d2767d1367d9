"""Every job with a reference query returns the same rows as that query, on the
regular small tables and on the copy with nulls, repeats and reused keys."""

from __future__ import annotations

import pytest

from shelfwise.operators import reference_sql as ref
from shelfwise.plans import jobs

from .compare import assert_same_rows, duckdb_result

CASES = {
    "clean_sale_records": ref.CLEAN_SALE_RECORDS,
    "impute_refunds": ref.IMPUTED_REFUNDS,
    "cap_returns": ref.CAPPED_RETURNS,
    "clean_stock_snapshots": ref.CLEAN_STOCK_SNAPSHOTS,
    "refund_imputation_tiers": ref.REFUND_IMPUTATION_TIERS,
    "first_price_per_sale": ref.FIRST_PRICE_PER_SALE,
    "daily_avg_price": ref.DAILY_AVG_PRICE,
    "global_avg_price": ref.GLOBAL_AVG_PRICE,
    "excess_return_lines": ref.EXCESS_RETURN_LINES,
    "daily_net_sales": ref.DAILY_NET_SALES,
    "store_product_units": ref.STORE_PRODUCT_UNITS,
    "revenue_by_product": ref.REVENUE_BY_PRODUCT,
    "promotion_effect": ref.PROMOTION_EFFECT,
    "promotion_effect_by_product": ref.PROMOTION_EFFECT_BY_PRODUCT,
    "cumulative_revenue_share": ref.CUMULATIVE_REVENUE_SHARE,
    "abc_classification": ref.ABC_CLASSIFICATION,
    "abc_by_store": ref.ABC_BY_STORE,
    "store_daily_kpis": ref.STORE_DAILY_KPIS,
    "product_monthly_sales": ref.PRODUCT_MONTHLY_SALES,
    "smoothed_daily_sales": ref.SMOOTHED_DAILY_SALES,
    "product_return_rates": ref.PRODUCT_RETURN_RATES,
    "product_return_rate_top": ref.PRODUCT_RETURN_RATE_TOP,
    "return_date_anomaly_pairs": ref.RETURN_DATE_ANOMALY_PAIRS,
    "return_date_anomaly_count": ref.RETURN_DATE_ANOMALY_COUNT,
    "return_rate_by_store": ref.RETURN_RATE_BY_STORE,
    "net_revenue_after_refunds": ref.NET_REVENUE_AFTER_REFUNDS,
    "month_end_stock": ref.MONTH_END_STOCK,
    "monthly_stock_series": ref.MONTHLY_STOCK_SERIES,
    "average_inventory": ref.AVERAGE_INVENTORY,
    "inventory_turnover_all": ref.INVENTORY_TURNOVER_ALL,
    "slowest_turnover_top": ref.SLOWEST_TURNOVER_TOP,
    "slowest_turnover_by_store": ref.SLOWEST_TURNOVER_BY_STORE,
    "latest_stock_per_pair": ref.LATEST_STOCK_PER_PAIR,
    "unsold_stocked_pairs": ref.UNSOLD_STOCKED_PAIRS,
    "interpolate_daily_stock": ref.INTERPOLATE_DAILY_STOCK,
    "daily_stock_grid": ref.DAILY_STOCK_GRID,
    "stockout_days": ref.STOCKOUT_DAYS,
    "preview_rows": ref.PREVIEW_ROWS,
    "orphan_returns": ref.ORPHAN_RETURNS,
    "reused_sale_ids": ref.REUSED_SALE_IDS,
    "unknown_store_rows": ref.UNKNOWN_STORE_ROWS,
    "product_mismatch_returns": ref.PRODUCT_MISMATCH_RETURNS,
    "sales_after_closure": ref.SALES_AFTER_CLOSURE,
    "data_quality_summary": ref.DATA_QUALITY_SUMMARY,
    "late_arrival_profile": ref.LATE_ARRIVAL_PROFILE,
    "merge_sale_batches": ref.MERGE_SALE_BATCHES,
    "merge_return_batches": ref.MERGE_RETURN_BATCHES,
    "merge_stock_corrections": ref.MERGE_STOCK_CORRECTIONS,
    "incremental_daily_net_sales": ref.INCREMENTAL_DAILY_NET_SALES,
    "preprocess_all": ref.PREPROCESS_ALL,
    "batch_file_manifest": ref.BATCH_FILE_MANIFEST,
    "store_week_over_week_sales": ref.STORE_WEEK_OVER_WEEK_SALES,
    "refresh_current_report": ref.REFRESH_CURRENT_REPORT,
    "month_end_stock_value": ref.MONTH_END_STOCK_VALUE,
    "backtest_demand_forecast": ref.BACKTEST_DEMAND_FORECAST,
    "month_close_restatement": ref.MONTH_CLOSE_RESTATEMENT,
    "stock_roll_forward": ref.STOCK_ROLL_FORWARD,
    "promotion_lift_by_code": ref.PROMOTION_LIFT_BY_CODE,
    "refund_leakage": ref.REFUND_LEAKAGE,
    "relocate_unsold_stock": ref.RELOCATE_UNSOLD_STOCK,
    "over_returned_sales": ref.OVER_RETURNED_SALES,
    "lost_sales_out_of_stock": ref.LOST_SALES_OUT_OF_STOCK,
    "plan_replenishment": ref.PLAN_REPLENISHMENT,
    "link_orphan_returns": ref.LINK_ORPHAN_RETURNS,
    "refund_provision": ref.REFUND_PROVISION,
    "compare_reports": ref.COMPARE_REPORTS,
}


GROUPED = {"return_date_anomaly_pairs"}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, name, tables):
    data_dir = f"{data_root}/{tables}"
    result = getattr(jobs, name)(spark, data_dir)
    sql = CASES[name]
    if name in GROUPED:
        # NULL ids match each other, so pairs number in the tens of millions on the odd
        # tables; compare each distinct row with its multiplicity instead.
        result = result.groupBy(*result.columns).count()
        sql = f"SELECT *, count(*) AS count FROM ({sql}) GROUP BY ALL"
    assert_same_rows(result.toPandas(), duckdb_result(data_dir, sql))
