"""Undated rows, large rates, short stock histories and job folders."""

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import functions as F

from shelfwise.functions.columns import percent_text
from shelfwise.operators import inventory, modeling, sales_metrics
from shelfwise.runtime import job_folder

DAY = dt.date(2022, 3, 1)


def test_large_rates_are_written_out(spark):
    rates = spark.createDataFrame([(12345678.5,), (150.0,), (15.62,), (20000000.0,), (None,)], "rate double")
    assert [r[0] for r in rates.select(percent_text(F.col("rate"))).collect()] == ["12345678.5%", "150.0%", "15.62%", "20000000.0%", None]


def test_undated_rows_form_no_group(spark):
    sales = spark.createDataFrame([("S1", DAY, 5.0, 0.0), ("S1", None, 7.0, 0.0)], "store_id string, sale_date date, net_sales double, discount double")
    assert [tuple(r) for r in sales_metrics.daily_net_sales(sales).collect()] == [("S1", DAY, 5.0)]
    counts = [("S1", "P1", DAY, 10.0, DAY), ("S1", "P1", None, 0.0, DAY)]
    stock = spark.createDataFrame(counts, "store_id string, product_id string, date date, stock_on_hand double, batch_date date")
    assert inventory.average_inventory(inventory.month_end_stock(stock)).first()["avg_inventory"] == 10.0


def test_short_histories_are_judged_by_the_product(spark):
    counts = [(f"S{s}", "P1", DAY + dt.timedelta(days=7 * w), 100.0 + (s + w) % 3, DAY) for s in range(8) for w in range(3)]
    counts[2] = ("S0", "P1", counts[2][2], 10.0, DAY)
    stock = spark.createDataFrame(counts, "store_id string, product_id string, date date, stock_on_hand double, batch_date date")
    sales = spark.createDataFrame([], "store_id string, product_id string, sale_date date, quantity double")
    flagged = modeling.stock_count_anomalies(sales, stock).where("is_anomaly").collect()
    assert [(r.store_id, r.date) for r in flagged] == [("S0", counts[2][2])]


def test_every_sold_pair_is_forecast_from_full_days(spark):
    sales = [("S1", "P1", DAY + dt.timedelta(days=d), 2.0) for d in range(70) for _ in range(4)]
    sales += [("S1", "P2", DAY, 1.0), ("S1", "P1", DAY + dt.timedelta(days=90), 5000.0)]
    found = modeling.demand_forecast(spark.createDataFrame(sales, "store_id string, product_id string, sale_date date, quantity double"))
    totals = {r.product_id: r.units for r in found.groupBy("product_id").agg(F.sum("forecast_units").alias("units")).collect()}
    assert abs(totals["P1"] - 28 * 8) < 1 and 0 < totals["P2"] < 1
    assert found.agg(F.min("forecast_date")).first()[0] == DAY + dt.timedelta(days=91)


def test_job_folders_outlive_the_session():
    session = SimpleNamespace(conf={"spark.checkpoint.dir": "hdfs://shared/checkpoints/"})
    assert job_folder(session, "report", "/data").startswith("hdfs://shared/checkpoints/shelfwise/report/")
