"""The hot NULL sale id: its return-to-sale pairs are produced by many tasks, not one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.operators import cleaning, returns_metrics


def test_null_id_pairs_spread_over_tasks(spark):
    # made-up rows: a third of all sale lines and many returns carry no sale id
    day = dt.date(2022, 3, 1)
    sales = spark.createDataFrame(
        [(None if i % 3 == 0 else f"TX{i}", "S1", f"P{i % 7}", day, float(1 + i % 5), 2.0, 0.0, day) for i in range(3000)],
        "sale_id string, store_id string, product_id string, sale_date date, quantity double, unit_price double, "
        "discount double, batch_date date",
    )
    returns = spark.createDataFrame(
        [(i, None if i % 2 == 0 else f"TX{i}", f"P{i % 7}", day, 1.0, 1.0, None, day) for i in range(200)],
        "return_id bigint, sale_id string, product_id string, return_date date, return_quantity double, "
        "refund_amount double, reason string, batch_date date",
    )
    cleaned = cleaning.clean_sales(sales)
    imputed = cleaning.impute_refunds(cleaned, returns)
    capped = cleaning.cap_returns(cleaned, imputed)
    null_pairs = capped.where(F.col("sale_id").isNull())
    # tiny shuffle partitions would be merged into one by adaptive execution; keep them
    # apart to see where the pairs are produced
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert null_pairs.count() == 100 * 1000
        per_task = null_pairs.groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(per_task) >= 4
    assert max(r["count"] for r in per_task) <= 0.5 * 100 * 1000


def test_early_return_pairs_of_one_id_are_expanded_by_many_tasks(spark):
    # made-up rows: lines without a sale id on 60 days, and returns dated before all of them
    first = dt.date(2022, 3, 1)
    sales = spark.createDataFrame(
        [(None, first + dt.timedelta(days=i), 1.0, 2.0) for i in range(60)],
        "sale_id string, sale_date date, quantity double, unit_price double",
    )
    returns = spark.createDataFrame(
        [(i, None, first - dt.timedelta(days=1)) for i in range(20)], "return_id bigint, sale_id string, return_date date"
    )
    pairs = returns_metrics.return_date_anomaly_pairs(sales, returns)
    per_task = [r["count"] for r in pairs.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(per_task) == 20 * 60 * 60
    assert len(per_task) >= 8 and max(per_task) <= sum(per_task) / 4


def test_sales_are_not_sorted_to_find_the_returned_ones(spark):
    sales = spark.createDataFrame([("TX1", dt.date(2022, 3, 1), 1.0, 2.0)], "sale_id string, sale_date date, quantity double, unit_price double")
    linked = cleaning.sales_linked_to_returns(sales, sales.select("sale_id"))
    assert "ShuffledHashJoin" in linked._jdf.queryExecution().executedPlan().toString()
    assert linked.count() == 1
