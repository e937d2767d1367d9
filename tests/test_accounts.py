"""Stock, sales and return accounts on small made-up rows, and what must hold for any data."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators import cleaning, refunds, returns_metrics, sales_metrics, stock_accounts
from shelfwise.plans import jobs, orders, refresh, report

D = dt.date.fromisoformat
SALES = (
    "sale_id string, store_id string, product_id string, sale_date date, quantity double, unit_price double, discount double, "
    "promo_code string, cashier_note string, batch_date date"
)
RETURNS = "return_id long, sale_id string, product_id string, return_date date, return_quantity double, refund_amount double, reason string, batch_date date"
STOCK = "store_id string, product_id string, date date, stock_on_hand double, batch_date date"


def sales(spark, *rows):
    """Made-up sale lines: id, store, product, date, quantity, price, discount, code, batch date."""
    return spark.createDataFrame([(*r[:3], D(r[3]), *map(float, r[4:7]), r[7], None, D(r[8])) for r in rows], SALES)


def stock(spark, *rows):
    return spark.createDataFrame([(s, p, D(d), float(n), D(d)) for s, p, d, n in rows], STOCK)


def returns(spark, *rows):
    return spark.createDataFrame([(i, s, "P1", D(d), float(q), r, None, D(b)) for i, s, d, q, r, b in rows], RETURNS)


def test_value_carries_stock_and_price_forward(spark):
    sold = sales(spark, ("a", "S9", "P1", "2022-02-10", 1, 2, 0, None, "2022-02-10"), ("b", "S9", "P1", "2022-04-10", 1, 3, 0, None, "2022-04-10"))
    counts = stock(spark, ("S1", "P1", "2022-01-05", 10), ("S1", "P1", "2022-04-20", 4), ("S1", "P2", "2022-03-01", 7), ("S2", "P2", "2022-05-01", 1))
    found = stock_accounts.month_end_stock_value(cleaning.clean_sales(sold), counts).orderBy("store_id", "month").collect()
    assert [(r.store_id, r.month.month, r.stock_value, r.priced_pairs, r.unpriced_pairs) for r in found] == [
        ("S1", 1, 0, 0, 1), ("S1", 2, 20, 1, 0), ("S1", 3, 20, 1, 1), ("S1", 4, 12, 1, 1), ("S1", 5, 12, 1, 1), ("S2", 5, 0, 0, 1),
    ]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_counted_pairs_never_fall(spark, data_root, tables):
    value = jobs.month_end_stock_value(spark, f"{data_root}/{tables}").withColumn("pairs", F.col("priced_pairs") + F.col("unpriced_pairs"))
    before = F.lag("pairs").over(Window.partitionBy("store_id").orderBy("month"))
    assert value.withColumn("before", before).where("pairs < before").count() == 0


def test_sales_of_a_count_day_come_before_the_count(spark):
    sold = sales(spark, *[(f"t{d}", "S1", "P1", f"2022-01-{d:02}", d, 1, 0, None, "2022-02-01") for d in (1, 5, 6, 10, 11)])
    counts = stock(spark, ("S1", "P1", "2022-01-05", 30), ("S1", "P1", "2022-01-10", 14), ("S1", "P1", "2022-01-20", 8), ("S1", "P2", "2022-01-20", 8))
    found = stock_accounts.stock_roll_forward(cleaning.clean_sales(sold), counts).orderBy("from_date").collect()
    assert [tuple(r)[4:] for r in found] == [(30, 16, 14, 0), (14, 11, 8, 5)]


def test_closing_stock_is_the_next_opening_stock(spark, odd_dir):
    rolled = jobs.stock_roll_forward(spark, odd_dir)
    pair = Window.partitionBy("store_id", "product_id").orderBy("from_date")
    following = rolled.withColumn("next", F.lead("opening_stock").over(pair)).withColumn("next_from", F.lead("from_date").over(pair))
    assert following.where("next <> closing_stock or next_from <> to_date").count() == 0 < rolled.count()


def test_lift_counts_each_product_once_a_day(spark):
    plain = [("a", "S1", "P1", "2022-01-01", 1, 10, 0, None, "2022-01-01"), ("b", "S2", "P1", "2022-01-01", 1, 10, 0, "X", "2022-01-01")]
    promoted = [(str(i), "S1", p, "2022-01-02", 1, 20, 0.5, "X", "2022-01-02") for i, p in enumerate(["P1", "P1", "P1", "P2"])]
    found = sales_metrics.promotion_lift_by_code(cleaning.clean_sales(sales(spark, *plain, *promoted))).collect()
    assert [tuple(r) for r in found] == [("X", 1, 40.0, 20.0, 2.0)]


def test_refunds_below_the_paid_value_offset_nothing(spark):
    cleaned = cleaning.clean_sales(sales(spark, ("a", "S1", "P1", "2022-01-01", 2, 10, 0.5, None, "2022-01-01"), (None, "S1", "P1", "2022-01-01", 2, 10, 0, None, "2022-01-01")))
    back = returns(spark, (1, "a", "2022-02-01", 1, 9.0, "2022-02-01"), (2, "a", "2022-02-02", 1, 1.0, "2022-02-02"),
                   (3, "a", "2022-02-03", 5, 0.0, "2022-02-03"), (4, None, "2022-02-03", 1, 99.0, "2022-02-03"), (5, "gone", "2022-02-03", 1, 99.0, "2022-02-03"))
    found = returns_metrics.refund_leakage(cleaned, cleaning.impute_refunds(cleaned, back)).collect()
    assert [tuple(r) for r in found] == [("S1", D("2022-02-01"), 3, 30.0, 20.0, 14.0)]


def test_unsold_stock_goes_to_the_best_open_store(spark):
    stores = spark.createDataFrame([("S1", None), ("S2", None), ("S3", None), ("S4", D("2022-06-01"))], "store_id string, closed_on date")
    sold = [("P1", "S3", 5), ("P1", "S2", 5), ("P1", "S4", 99), ("P1", "s007", 99), ("P2", "S4", 9)]
    cleaned = cleaning.clean_sales(sales(spark, *[(p + s, s, p, "2022-01-01", n, 1, 0, None, "2022-01-01") for p, s, n in sold]))
    counts = stock(spark, ("S1", "P1", "2022-01-05", 10), ("S1", "P2", "2022-01-05", 3), ("S2", "P1", "2022-01-05", 8), ("S1", "P3", "2022-01-05", 0))
    found = stock_accounts.relocate_unsold_stock(cleaned, counts, stores).orderBy("product_id").collect()
    assert [tuple(r) for r in found] == [("S1", "P1", 10.0, "S2", 5.0, 730.0), ("S1", "P2", 3.0, None, None, None)]


def test_split_and_resent_returns_add_up(spark):
    sold = sales(spark, *[("a", "S1", "P1", "2022-01-01", 3, 10, 0, None, b) for b in ("2022-01-01", "2022-01-09")], ("b", "S1", "P1", "2022-01-01", 3, 10, 0, None, "2022-01-01"))
    back = returns(spark, (1, "a", "2022-02-01", 2, 1.0, "2022-02-01"), (1, "a", "2022-02-01", 2, 1.0, "2022-02-05"), (2, "a", "2022-02-01", 2, 1.0, "2022-02-01"), (3, "b", "2022-02-01", 3, 1.0, "2022-02-01"))
    assert [tuple(r) for r in returns_metrics.over_returned_sales(sold, back).collect()] == [("a", 3.0, 4.0, 1.0, 2)]


def test_an_empty_shelf_loses_the_usual_revenue(spark):
    """Empty from 11 to 20 January, but for a sale on the 15th, and on one day in March."""
    sold = sales(spark, ("a", "S1", "P1", "2022-01-05", 1, 355, 0, None, "2022-01-05"), ("b", "S1", "P1", "2022-01-15", 1, 355, 0, None, "2022-01-15"))
    counts = stock(spark, ("S1", "P1", "2022-01-11", 0), ("S1", "P1", "2022-01-20", 0), ("S1", "P1", "2022-01-21", 5), ("S1", "P1", "2022-03-01", 0), ("S1", "P1", "2022-03-02", 1),
                   ("S2", "P1", "2022-12-31", 0), ("S3", "P1", "2022-12-31", 3))
    found = stock_accounts.lost_sales(cleaning.clean_sales(sold), counts).orderBy("store_id").collect()
    assert [tuple(r) for r in found] == [("S1", "P1", 10, 2.0, 20.0), ("S2", "P1", 1, 0.0, 0.0)]


def test_an_orphan_return_names_a_sale_with_its_refund_first(spark):
    sold = sales(spark, ("c", "S1", "P1", "2022-01-05", 2, 10, 0.5, None, "2022-01-05"), ("b", "S1", "P1", "2022-01-05", 3, 10, 0.5, None, "2022-01-05"),
                 ("a", "S1", "P1", "2022-01-05", 1, 10, 0.5, None, "2022-01-05"), ("d", "S1", "P1", "2022-01-08", 9, 20, 0, None, "2022-01-08"),
                 ("e", "S1", "P1", "2022-02-08", 9, 20, 0, None, "2022-02-08"), (None, "S1", "P1", "2022-01-09", 9, 5, 0, None, "2022-01-09"))
    back = returns(spark, (1, None, "2022-02-01", 2, 10.0, "2022-02-01"), (2, "gone", "2022-02-01", 2, None, "2022-02-01"), (3, None, "2022-02-01", 10, 1.0, "2022-02-01"),
                   (4, "a", "2022-02-01", 1, 5.0, "2022-02-01"), (5, None, "2022-01-06", 1, 5.004, "2022-02-01"), (5, None, "2022-01-06", 1, 5.004, "2022-02-03"))
    found = refunds.link_orphan_returns(sold, cleaning.clean_sales(sold), back).orderBy("return_id").collect()
    assert [(r.return_id, r.likely_sale_id, r.basis) for r in found] == [(1, "b", "refund"), (2, "d", "date"), (3, None, None), (5, "a", "refund")]


def test_order_lists_are_replaced_as_a_whole(spark, scratch):
    stores = spark.createDataFrame([("S1", None), ("S2", None), ("S3", D("2022-06-01"))], "store_id string, closed_on date")
    cleaned = cleaning.clean_sales(sales(spark, *[(s, s, "P1", "2022-01-10", 365, 1, 0, None, "2022-01-10") for s in ("S1", "S2", "S3")]))
    full, low = (stock(spark, ("S1", "P1", "2022-01-10", n), ("S2", "P1", "2022-01-05", 370)) for n in (50, 8))
    for counts, listed in ((low, [("S1", 20.0), ("S2", 23.0)]), (full, [("S2", 23.0)])):
        plan = orders.plan_replenishment(spark, cleaned, counts, stores, scratch)
        assert sorted(r.store_id for r in plan.collect()) == ["S1", "S2"]
        written = spark.read.parquet(f"{scratch}/{orders.ORDER_LISTS}")
        assert sorted((r.store_id, r.order_units) for r in written.collect()) == listed


def test_report_tables_are_the_same_from_sums_as_from_lines(spark):
    twice = ("a", "S1", "P1", "2022-01-05", 2, 10, 0.5, None, "2022-01-05")
    sold = cleaning.clean_sales(sales(
        spark, twice, twice, ("b", "S1", "P1", "2022-01-05", 1, 10, 0, None, "2022-01-05"), ("c", "S1", "P2", "2022-01-06", 1, 10, -0.5, None, "2022-01-06"),
        (None, None, "P1", "2022-01-05", 4, 1, 0, None, "2022-01-05"), ("d", "S2", None, "2022-01-05", 8, 1, 0.25, None, "2022-01-05"), ("e", "S2", "P2", "2022-01-07", 1, 3, 0, None, "2022-01-07"),
    ))
    counts = cleaning.clean_stock(stock(spark, ("S1", "P1", "2022-01-05", 10), ("S2", "P2", "2022-01-05", 0)))
    back = returns(spark, (1, "a", "2022-01-09", 1, None, "2022-01-09"))
    for lines in (sold, sold.limit(0)):
        plain, summed = report.report_tables(lines, back, counts), report.report_tables(lines, back, counts, sales_metrics.summed_sales(lines))
        for name in report.REPORT_TABLES:
            assert sorted(map(str, summed[name].collect())) == sorted(map(str, plain[name].collect())), name
    assert len(plain) == 5


def test_comparing_reports_is_symmetric(spark, odd_dir, scratch):
    tables = [spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("sale_records", "return_records", "stock_snapshots")]
    early, late = D("2022-11-30"), D("2022-12-31")
    assert refresh.compare_reports(spark, *tables, scratch, late, late).count() == 0
    there, back = (refresh.compare_reports(spark, *tables, scratch, *days).toPandas().astype(object) for days in ((early, late), (late, early)))
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    keys = ["table_name", "store_id", "product_id", "sale_date"]
    def rows(df, change, old, new):
        return sorted(map(str, zip(*[df[k] for k in keys], df["change"].map(change), df[old], df[new])))
    assert rows(there, lambda c: c, "old_value", "new_value") == rows(back, swap.get, "new_value", "old_value") != []
