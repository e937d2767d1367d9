"""What a job shuffles and holds must follow its input: checks on the plans of jobs over large tables."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfwise.operators import modeling, quality, sales_metrics
from shelfwise.plans import jobs, refresh, report
from shelfwise.sources.tables import RETURNS, SALES, STOCK, read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_for_training_and_scoring_shuffle_no_lines_again(spark, small_dir):
    rows = modeling.return_features(jobs.clean_sale_records(spark, small_dir), jobs.impute_refunds(spark, small_dir), dt.date(2022, 11, 1))
    plan = plan_of(rows)
    assert "SortMergeJoin" not in plan and "hashpartitioning(sale_id" not in plan
    assert "return_records" not in plan


def test_batch_defects_are_counted_after_the_shuffle(spark, small_dir):
    assert "REPARTITION_BY_COL" in plan_of(jobs.data_quality_summary(spark, small_dir))


def test_lines_of_an_id_are_compared_after_the_shuffle(spark, small_dir):
    assert "REPARTITION_BY_COL" in plan_of(jobs.reused_sale_ids(spark, small_dir))


def test_orphans_are_found_without_collecting_all_sale_ids(spark, small_dir):
    assert "Aggregate(keys=[sale_id" not in plan_of(jobs.orphan_returns(spark, small_dir))


def test_offers_are_grouped_after_the_shuffle(spark, small_dir):
    plan = plan_of(jobs.link_orphan_returns(spark, small_dir))
    assert "REPARTITION_BY_COL" in plan and "Aggregate(keys=[sale_id" not in plan


def test_known_lines_are_grouped_after_one_shuffle(spark, small_dir):
    assert "REPARTITION_BY_COL" in plan_of(jobs.month_close_restatement(spark, small_dir))


def test_backtest_merges_lines_after_one_shuffle(spark, small_dir):
    assert "REPARTITION_BY_COL" in plan_of(jobs.backtest_demand_forecast(spark, small_dir))


def test_only_returns_and_turnover_read_the_lines_after_they_were_summed(spark, odd_dir, scratch):
    made = report.clean_and_report(spark, *[read_table(spark, odd_dir, name) for name in (SALES, RETURNS, STOCK)], scratch)
    assert [name for name, df in made.items() if any(f"{scratch}/sales/" in path for path in df.inputFiles())] == ["product_return_rate_top", "slowest_turnover_top"]


def test_sales_are_summed_once_for_each_compared_report(spark, odd_dir, scratch, monkeypatch):
    summed, calls = sales_metrics.summed_sales, []
    monkeypatch.setattr(sales_metrics, "summed_sales", lambda lines: calls.append(1) or summed(lines))
    refresh.compare_reports(spark, *[read_table(spark, odd_dir, name) for name in (SALES, RETURNS, STOCK)], scratch)
    assert len(calls) == 2


@pytest.mark.parametrize("job", [jobs.month_close_restatement, jobs.backtest_demand_forecast])
def test_more_lines_are_grouped_in_more_tasks(spark, small_dir, monkeypatch, job):
    monkeypatch.setattr(quality, "LINES_PER_TASK", read_table(spark, small_dir, SALES).count() / 40, raising=False)
    assert ", 40), REPARTITION_BY_NUM" in plan_of(job(spark, small_dir))


@pytest.mark.parametrize("job", [jobs.month_close_restatement, jobs.backtest_demand_forecast])
def test_lines_are_written_to_their_tasks_without_holding_them(spark, small_dir, monkeypatch, job):
    monkeypatch.setattr(quality, "LINES_PER_TASK", read_table(spark, small_dir, SALES).count() / 1000)
    assert ", 200), REPARTITION_BY_NUM" in plan_of(job(spark, small_dir))
