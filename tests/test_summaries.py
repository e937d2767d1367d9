"""Approximate summaries stay within their error bounds, sampling is reproducible, and
the profile, reason and formatting helpers give the documented values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import inventory, quality, returns_metrics, sales_metrics
from shelfwise.plans import jobs

from .compare import duckdb_result


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _exact(data_dir, sql):
    from shelfwise.operators.reference_sql import _CTE

    return duckdb_result(data_dir, _CTE + sql)


def test_distinct_products_within_five_percent(spark, data_dir):
    got = {r.store_id: r.approx_products for r in jobs.approx_distinct_products_by_store(spark, data_dir).collect()}
    exact = _exact(data_dir, "SELECT store_id, count(DISTINCT product_id) AS n FROM clean "
                             "WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1")
    assert len(got) == len(exact)
    for store, n in zip(exact.store_id, exact.n):
        assert math.floor(0.95 * n) <= got[store] <= math.ceil(1.05 * n)
    daily = {r.sale_date: r.approx_products for r in jobs.approx_daily_distinct_products(spark, data_dir).collect()}
    exact = _exact(data_dir, "SELECT sale_date, count(DISTINCT product_id) AS n FROM clean "
                             "WHERE product_id IS NOT NULL GROUP BY 1")
    assert len(daily) == len(exact)
    for day, n in zip(exact.sale_date, exact.n):
        assert math.floor(0.95 * n) <= daily[day.date()] <= math.ceil(1.05 * n)


def test_price_quantiles_rank_within_bounds(spark, data_dir):
    got = jobs.approx_unit_price_quantiles(spark, data_dir).toPandas().set_index("product_id")
    prices = _exact(data_dir, "SELECT product_id, unit_price FROM clean WHERE product_id IS NOT NULL")
    for pid, grp in prices.groupby("product_id"):
        values = sorted(grp.unit_price)
        n = len(values)
        row = got.loc[pid]
        assert row.lines == n
        tol = max(1, 0.01 * n)
        for q, col in ((0.5, "p50_unit_price"), (0.9, "p90_unit_price")):
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - q * n) for r in ranks) <= tol + 1


def test_revenue_cut_points(spark, data_dir):
    cuts = {r.decile: r.cut_point for r in jobs.approx_revenue_cut_points(spark, data_dir).collect()}
    revenue = sorted(_exact(data_dir, "SELECT sum(net_sales) AS r FROM clean WHERE product_id IS NOT NULL "
                                      "GROUP BY product_id").r)
    n = len(revenue)
    assert sorted(cuts) == list(range(1, 10))
    for d, cut in cuts.items():
        ranks = [i + 1 for i, v in enumerate(revenue) if math.isclose(v, cut, rel_tol=1e-12)]
        assert ranks and min(abs(r - d / 10 * n) for r in ranks) <= max(1, 0.01 * n) + 1


def test_heavy_returned_products(spark, data_dir):
    got = {r.product_id: r.approx_units for r in jobs.heavy_returned_products(spark, data_dir).collect()}
    exact = _exact(data_dir, "SELECT product_id, sum(return_quantity) AS u FROM capped "
                             "WHERE product_id IS NOT NULL GROUP BY 1")
    total = exact.u.sum()
    for pid, units in zip(exact.product_id, exact.u):
        if units >= 0.001 * total:
            assert pid in got
        if units < 0.0005 * total:
            assert pid not in got
        if pid in got:
            assert abs(got[pid] - units) <= 0.0005 * total


def test_stockout_days_match_the_daily_series(spark, data_dir):
    stock = jobs.clean_stock_snapshots(spark, data_dir)
    daily = inventory.interpolate_daily_stock(stock)
    brute = daily.where(F.col("stock_on_hand") == 0).groupBy("store_id", "product_id").agg(
        F.count(F.lit(1)).cast("int").alias("zero_days"), F.min("date").alias("first_zero_date")
    )
    fast = inventory.stockout_days(stock)
    assert brute.exceptAll(fast).count() == 0 and fast.exceptAll(brute).count() == 0


def test_returns_by_reason(spark, data_dir):
    got = {r.reason_key: (r.lines, r.units) for r in jobs.returns_by_reason(spark, data_dir).collect()}
    assert "damaged" in got and "unknown" in got
    assert not any(k != k.strip().lower() or "  " in k for k in got)
    total = jobs.impute_refunds(spark, data_dir).count()
    assert sum(v[0] for v in got.values()) == total


def test_reason_normalization():
    assert returns_metrics.normalize_reason("ＤＡＭＡＧＥＤ") == "damaged"
    assert returns_metrics.normalize_reason(" Wrong  item ") == "wrong item"
    assert returns_metrics.normalize_reason("   ") == "unknown"
    assert returns_metrics.normalize_reason(None) == "unknown"
    assert returns_metrics.normalize_reason("beschädigt") != returns_metrics.normalize_reason("damaged")


def test_table_profile(spark, data_dir):
    prof = {(r.table_name, r.column_name): r for r in jobs.table_profile(spark, data_dir).collect()}
    exact = duckdb_result(data_dir, "SELECT count(*) AS n, count(*) FILTER (WHERE quantity IS NOT NULL AND "
                                    "NOT isnan(quantity)) AS q, count(sale_id) AS s FROM sale_records")
    q = prof[("sale_records", "quantity")]
    assert (q.data_type, q.non_null, q.row_count) == ("double", exact.q[0], exact.n[0])
    assert prof[("sale_records", "sale_id")].non_null == exact.s[0]
    assert prof[("sale_records", "sale_date")].data_type == "date"
    assert prof[("return_records", "return_id")].data_type == "bigint"


def test_column_widths(spark):
    df = spark.createDataFrame([("abc", 1.5), ("x" * 40, None)], "name string, value double")
    widths = {r.column_name: r.width for r in quality.column_width_profile({"t": df}).collect()}
    assert widths == {"name": 30, "value": 7}


def test_two_decimal_text(spark, data_dir):
    text = jobs.format_report_numbers(spark, data_dir)
    rows = text.join(jobs.daily_net_sales(spark, data_dir), ["store_id", "sale_date"]).collect()
    for r in rows:
        assert abs(float(r.daily_net_sales_text) - r.daily_net_sales) <= 0.005 + 1e-9
        assert r.daily_net_sales_text.split(".")[1].__len__() == 2


def test_smoothing_recurrence(spark):
    import datetime as dt

    daily = spark.createDataFrame(
        [("S1", dt.date(2022, 1, 1), 10.0), ("S1", dt.date(2022, 1, 3), 20.0)],
        "store_id string, sale_date date, daily_net_sales double",
    )
    rows = sorted(sales_metrics.smoothed_daily_sales(daily).collect(), key=lambda r: r.sale_date)
    assert [r.daily_net_sales for r in rows] == [10.0, 0.0, 20.0]
    assert [round(r.smoothed, 9) for r in rows] == [10.0, 7.0, round(0.3 * 20 + 0.7 * 7.0, 9)]
