"""Properties that hold for any input: results do not depend on partitioning, totals
reconcile, capped returns never exceed their sale, interpolation stays between its
anchors, and the plans contain no row-at-a-time Python or Cartesian products."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.operators import cleaning, inventory, sales_metrics
from shelfwise.plans import jobs

SALES_SCHEMA = (
    "sale_id string, store_id string, product_id string, sale_date date, quantity double, unit_price double, "
    "discount double, batch_date date"
)

# Generated sale lines: few ids, stores and products so that keys repeat, with NULL,
# NaN, zero and negative values mixed in.
sale_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", None]),
        st.sampled_from(["S1", "S2", "s1", None]),
        st.sampled_from(["P1", "P2", "P3", None]),
        st.integers(0, 20).map(lambda d: dt.date(2022, 1, 1) + dt.timedelta(days=d)),
        st.sampled_from([1.0, 2.0, 0.0, -1.0, None, float("nan"), 1000.0]),
        st.sampled_from([0.5, 2.0, 10.0, 0.0, None, float("nan")]),
        st.sampled_from([0.0, 0.1, 0.5, None, 1.5, -0.25]),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=sale_rows)
def test_daily_and_abc_totals_reconcile(spark, rows):
    sales = spark.createDataFrame([r + (dt.date(2022, 2, 1),) for r in rows], SALES_SCHEMA)
    cleaned = cleaning.clean_sales(sales)
    with_store = cleaned.where("store_id IS NOT NULL").agg(F.sum("net_sales")).first()[0] or 0.0
    with_product = cleaned.where("product_id IS NOT NULL").agg(F.sum("net_sales")).first()[0] or 0.0
    daily = sales_metrics.daily_net_sales(cleaned).agg(F.sum("daily_net_sales")).first()[0] or 0.0
    abc = sales_metrics.abc_classification(cleaned).agg(F.sum("revenue")).first()[0] or 0.0
    assert daily == pytest.approx(with_store, abs=1e-6)
    assert abc == pytest.approx(with_product, abs=1e-6)
    shares = sales_metrics.cumulative_revenue_share(cleaned).collect()
    ranks = sorted(r["rank"] for r in shares)
    assert ranks == list(range(1, len(shares) + 1))


@pytest.mark.parametrize("job", ["daily_net_sales", "abc_classification", "promotion_effect", "cap_returns"])
def test_results_do_not_depend_on_partitioning(spark, small_dir, job):
    a = getattr(jobs, job)(spark, small_dir)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = getattr(jobs, job)(spark, small_dir)
        numeric = [f.name for f in a.schema.fields if f.dataType.simpleString() == "double"]
        rounded = [F.round(F.col(c), 6).alias(c) if c in numeric else F.col(c) for c in a.columns]
        assert a.select(*rounded).exceptAll(b.select(*rounded)).count() == 0
        assert b.select(*rounded).exceptAll(a.select(*rounded)).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_no_matched_return_exceeds_its_sale(spark, odd_dir):
    cleaned = jobs.clean_sale_records(spark, odd_dir)
    capped = jobs.cap_returns(spark, odd_dir)
    most = cleaned.groupBy("sale_id").agg(F.max("quantity").alias("_most"))
    joined = capped.join(most, capped["sale_id"].eqNullSafe(most["sale_id"]), "inner")
    assert joined.where(F.col("return_quantity") > F.col("_most")).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_return_totals_equal_sums_over_pairs(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    cleaned = jobs.clean_sale_records(spark, data_dir)
    imputed = jobs.impute_refunds(spark, data_dir)
    by_day = []
    for rows in (jobs.cap_returns(spark, data_dir), cleaning.capped_return_totals(cleaned, imputed)):
        sums = rows.groupBy("product_id", "return_date").agg(F.sum("return_quantity"), F.sum("refund_amount"))
        by_day.append({r[:2]: r[2:] for r in sums.collect()})
    pairs, totals = by_day
    assert pairs.keys() == totals.keys()
    for key, sums in pairs.items():
        assert totals[key] == pytest.approx(sums, rel=1e-9, abs=1e-6)


def test_interpolation_keeps_counts_and_stays_between_anchors(spark, small_dir):
    stock = jobs.clean_stock_snapshots(spark, small_dir)
    daily = inventory.interpolate_daily_stock(stock)
    pairs = stock.select("store_id", "product_id").distinct().count()
    assert daily.count() == pairs * 365
    latest = stock.where(F.year("date") == 2022).groupBy("store_id", "product_id", "date").agg(
        F.max_by("stock_on_hand", "batch_date").alias("v")
    )
    kept = latest.join(daily, ["store_id", "product_id", "date"]).where(F.col("v") != F.col("stock_on_hand"))
    assert kept.count() == 0
    bounds = latest.groupBy("store_id", "product_id").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    outside = daily.join(bounds, ["store_id", "product_id"]).where(
        (F.col("stock_on_hand") < F.col("lo") - 1e-9) | (F.col("stock_on_hand") > F.col("hi") + 1e-9)
    )
    assert outside.count() == 0


PYTHON_ALLOWED = {"returns_by_reason", "smoothed_daily_sales"}
PLANNED = [
    "clean_sale_records", "cap_returns", "daily_net_sales", "product_return_rate_top", "inventory_turnover_all",
    "promotion_effect", "return_date_anomaly_count", "return_date_anomaly_pairs", "interpolate_daily_stock",
    "daily_stock_grid", "stockout_days", "data_quality_summary", "quarantine_bad_lines", "returns_by_reason",
    "smoothed_daily_sales", "store_daily_kpis", "net_revenue_after_refunds", "product_mismatch_returns",
]


@pytest.mark.parametrize("job", PLANNED)
def test_plans_have_no_row_python_or_cartesian_product(spark, small_dir, job):
    plan = getattr(jobs, job)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    if job not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
