"""CSV files: columns bound by header name, quoting, missing tokens, strict dates, and
the two-decimal text bundle."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shelfwise.plans import report
from shelfwise.sources import csv_files

# Made-up upload files for the tests.
SALES = (
    "﻿store_id,sale_id,product_id,sale_date,quantity,unit_price,discount,note\n"
    'ST1 ,"TX,1",P1,2022-01-02,3,1.5,NA,"say ""hi"""\n'
    "ST2,TX2,P2,2022-01-03,N/A,2,0,\n"
)
RETURNS = "sale_id,product_id,return_date,return_quantity,refund_amount\nTX2,P2,2022-01-05,1,null\n"
STOCK = "product_id,store_id,date,stock_on_hand\nP1,ST1,2022-01-02,5\n"


@pytest.fixture()
def folder(scratch):
    for name, text in (("sales", SALES), ("returns", RETURNS), ("inventory", STOCK)):
        with open(os.path.join(scratch, f"20220101{name}.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
    return scratch


def test_batch_bound_by_name(spark, folder):
    sales, returns, stock = csv_files.load_batch(spark, folder, "20220101")
    rows = {r.sale_id: r for r in sales.collect()}
    assert rows["TX,1"].store_id == "ST1 " and rows["TX,1"].discount is None and rows["TX,1"].note == 'say "hi"'
    assert rows["TX2"].quantity is None and rows["TX2"].sale_date == dt.date(2022, 1, 3)
    assert returns.first().refund_amount is None
    assert (stock.first().store_id, stock.first().stock_on_hand) == ("ST1", 5.0)


def test_bad_date_fails_in_strict_mode(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as fh:
        fh.write("sale_id,store_id,product_id,sale_date,quantity,unit_price,discount\nTX,S,P,2022-02-30,1,1,0\n")
    with pytest.raises(Exception, match="invalid sale_date"):
        csv_files.load_sales(spark, path).collect()
    assert csv_files.load_sales(spark, path, strict=False).first().sale_date is None


def test_missing_column_is_reported(spark, scratch):
    path = os.path.join(scratch, "short.csv")
    with open(path, "w") as fh:
        fh.write("sale_id,product_id\nTX,P\n")
    with pytest.raises(ValueError, match="missing columns"):
        csv_files.load_sales(spark, path)


def test_csv_bundle_has_two_decimals(spark, small_dir, scratch):
    landed = [spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("sale_records", "return_records", "stock_snapshots")]
    report.run_report(spark, *landed, scratch, run_date=dt.date(2030, 1, 3), file_format="csv")
    daily = spark.read.option("header", True).csv(f"{scratch}/retail_report_20300103/daily_net_sales")
    values = [r.daily_net_sales for r in daily.limit(50).collect()]
    assert values and all(len(v.split(".")[1]) == 2 for v in values)
