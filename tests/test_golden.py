"""Hand-checked results of every cleaning and metric rule on the small fixture."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from shelfwise.operators import cleaning, inventory, returns_metrics, sales_metrics

from .fixtures import D, frames


@pytest.fixture(scope="module")
def tables(spark):
    sales, returns, stock = frames(spark)
    cleaned, capped, cleaned_stock = cleaning.preprocess(sales, returns, stock)
    return {"sales": sales, "returns": returns, "stock": stock, "cleaned": cleaned, "capped": capped,
            "cleaned_stock": cleaned_stock}


def test_clean_sales(tables):
    rows = {r.sale_id: r.net_sales for r in tables["cleaned"].collect()}
    assert rows == {"1": 100.0, "2": 300.0, "3": 200.0, "4": 300.0, "5": 60.0, "6": 40.0}
    mean = cleaning.global_avg_price(tables["cleaned"]).first()
    assert mean.avg_unit_price == 62.0 and mean.lines == 6


def test_clean_stock_drops_negative_and_missing(tables):
    assert tables["cleaned_stock"].count() == 7


def test_capped_returns(tables):
    rows = sorted((r.return_id, r.return_quantity, r.refund_amount, r.return_value) for r in tables["capped"].collect())
    assert rows == [
        (1, 1.0, 20.0, 20.0),
        (2, 2.0, 30.0, 30.0),
        (3, 1.0, 62.0, 62.0),
        (4, 8.0, 200.0, 200.0),
        (5, 3.0, 7.0, 7.0),
        (6, 3.0, 0.0, 0.0),
        (9, 2.0, 20.0, 20.0),
    ]


def test_refund_sources(tables):
    tiers = {r.source: r.returns for r in returns_metrics.refund_imputation_tiers(tables["cleaned"], tables["returns"]).collect()}
    assert tiers == {"supplied": 3, "sale_price": 2, "day_mean": 1, "overall_mean": 1}


def test_daily_net_sales(tables):
    rows = {(r.store_id, str(r.sale_date)): r.daily_net_sales for r in sales_metrics.daily_net_sales(tables["cleaned"]).collect()}
    assert rows == {("S1", "2022-01-01"): 400.0, ("S1", "2022-01-02"): 200.0, ("S2", "2022-01-02"): 300.0,
                    ("S3", "2022-01-03"): 100.0}


def test_return_rate_top(tables):
    rates = returns_metrics.product_return_rates(tables["cleaned"], tables["capped"])
    top = [(r.product_id, r.total_sales_qty, r.total_return_qty, r.return_rate)
           for r in returns_metrics.top_return_rates(rates, 5).collect()]
    assert top == [("P3", 4.0, 6.0, "150.0%"), ("P2", 8.0, 9.0, "112.5%"), ("P1", 32.0, 5.0, "15.62%")]


def test_turnover(tables):
    t = inventory.inventory_turnover(tables["cleaned"], tables["cleaned_stock"])
    rows = {(r.store_id, r.product_id): (r.avg_inventory, r.annual_sales_qty, r.turnover_ratio, r.turnover_days)
            for r in t.collect()}
    assert rows[("S1", "P1")] == (60.0, 30.0, 0.5, 730.0)
    assert rows[("S2", "P1")] == (4.0, 2.0, 0.5, 730.0)
    assert rows[("S1", "P2")][0] == 0.0 and math.isinf(rows[("S1", "P2")][2]) and rows[("S1", "P2")][3] == 0.0
    assert ("S2", "P9") not in rows
    slow = [(r.store_id, r.product_id) for r in inventory.slowest_turnover(t, 10).collect()]
    assert slow == [("S1", "P1"), ("S2", "P1"), ("S1", "P2")]


def test_promotion(tables):
    rows = {r.store_id: (r.promo_avg_daily_sales, r.non_promo_avg_daily_sales, r.verdict)
            for r in sales_metrics.promotion_effect(tables["cleaned"]).collect()}
    assert rows == {"S1": (300.0, 150.0, "effective"), "S2": (300.0, 0.0, "effective"), "S3": (0.0, 60.0, "ineffective")}


def test_abc(tables):
    rows = {r.product_id: (r.revenue, r.abc_class) for r in sales_metrics.abc_classification(tables["cleaned"]).collect()}
    assert rows == {"P1": (700.0, "A"), "P2": (200.0, "B"), "P3": (60.0, "C"), "P4": (40.0, "C")}


def test_return_date_anomalies(tables):
    valid = cleaning.valid_returns(tables["returns"])
    assert returns_metrics.return_date_anomaly_count(tables["cleaned"], valid).first().anomaly_count == 1
    pairs = returns_metrics.return_date_anomaly_pairs(tables["cleaned"], valid).collect()
    assert [(p.sale_id, p.return_id, p.days_early) for p in pairs] == [("3", 4, 1)]


def test_interpolation(tables):
    daily = inventory.interpolate_daily_stock(tables["cleaned_stock"], dt.date(2022, 1, 1), dt.date(2022, 1, 6))
    got = {}
    for r in daily.collect():
        got.setdefault((r.store_id, r.product_id), {})[r.date.day] = r.stock_on_hand
    assert daily.count() == 24
    assert got[("S1", "P1")] == {1: None, 2: 10.0, 3: 20.0, 4: 30.0, 5: 40.0, 6: 40.0}
    assert got[("S1", "P2")] == {1: None, 2: None, 3: 0.0, 4: 0.0, 5: 0.0, 6: 0.0}
    assert got[("S2", "P1")] == {1: None, 2: None, 3: None, 4: 2.0, 5: 2.0, 6: 2.0}
    assert got[("S2", "P9")] == {d: None for d in range(1, 7)}


def test_interpolation_rejects_reversed_range(tables):
    with pytest.raises(ValueError):
        inventory.interpolate_daily_stock(tables["cleaned_stock"], dt.date(2022, 2, 1), dt.date(2022, 1, 1))


def test_duplicate_sale_id_multiplies_capping_and_pairs(spark):
    sales, returns, _ = frames(spark)
    extra = spark.createDataFrame([("3", "S9", "P2", D("2022-01-02"), 5.0, 30.0, 0.0, D("2022-03-31"))], sales.schema)
    cleaned = cleaning.clean_sales(sales.unionByName(extra))
    imputed = cleaning.impute_refunds(cleaned, returns)
    capped = cleaning.cap_returns(cleaned, imputed)
    assert capped.where("return_id = 4").count() == 2
    valid = cleaning.valid_returns(returns)
    # two sale lines share id 3: 2 sale lines x 2 capped copies of return 4
    assert returns_metrics.return_date_anomaly_count(cleaned, valid).first().anomaly_count == 4


def test_null_sale_ids_match_each_other(spark):
    sales, returns, _ = frames(spark)
    s = spark.createDataFrame([(None, "S1", "P7", D("2022-01-05"), 1.0, 4.0, 0.0, D("2022-03-31"))], sales.schema)
    r = spark.createDataFrame([(50, None, "P7", D("2022-01-04"), 1.0, None, None, D("2022-03-31"))], returns.schema)
    cleaned = cleaning.clean_sales(sales.unionByName(s))
    imputed = cleaning.impute_refunds(cleaned, returns.unionByName(r))
    assert imputed.where("return_id = 50").first().refund_amount == 4.0
    valid = cleaning.valid_returns(returns.unionByName(r))
    assert returns_metrics.return_date_anomaly_count(cleaned, valid).first().anomaly_count == 2


def test_null_store_counts_for_products_only(spark):
    sales, _, _ = frames(spark)
    s = spark.createDataFrame([("10", None, "P1", D("2022-01-01"), 1.0, 10.0, 0.0, D("2022-03-31"))], sales.schema)
    cleaned = cleaning.clean_sales(sales.unionByName(s))
    stores = {r.store_id for r in sales_metrics.daily_net_sales(cleaned).collect()}
    assert None not in stores
    revenue = {r.product_id: r.revenue for r in sales_metrics.revenue_by_product(cleaned).collect()}
    assert revenue["P1"] == 710.0


def test_refund_is_zero_without_valid_sales(spark):
    sales, returns, _ = frames(spark)
    cleaned = cleaning.clean_sales(sales.where("false"))
    refunds = {r.return_id: r.refund_amount for r in cleaning.impute_refunds(cleaned, returns).collect()}
    assert refunds[1] == 0.0 and refunds[4] == 5.0


@pytest.mark.parametrize(
    "revenues, expected",
    [([("P1", 10.0)], {"P1": "C"}), ([("P1", 80.0), ("P2", 20.0)], {"P1": "B", "P2": "C"}),
     ([("P1", 0.0), ("P2", 0.0)], {"P1": "B", "P2": "B"})],
)
def test_abc_edges(spark, revenues, expected):
    rows = [(f"s{i}", "S1", p, D("2022-01-01"), 1.0, v if v else 1.0, 0.0 if v else 1.0, D("2022-01-01"))
            for i, (p, v) in enumerate(revenues)]
    sales = spark.createDataFrame(rows, "sale_id string, store_id string, product_id string, sale_date date, "
                                        "quantity double, unit_price double, discount double, batch_date date")
    got = {r.product_id: r.abc_class for r in sales_metrics.abc_classification(cleaning.clean_sales(sales)).collect()}
    assert got == expected


def test_duplicate_count_date_takes_latest_batch(spark):
    stock = spark.createDataFrame(
        [("S1", "P1", D("2022-01-02"), 5.0, D("2022-01-02")), ("S1", "P1", D("2022-01-02"), 9.0, D("2022-01-05"))],
        "store_id string, product_id string, date date, stock_on_hand double, batch_date date",
    )
    daily = inventory.interpolate_daily_stock(stock, dt.date(2022, 1, 1), dt.date(2022, 1, 3))
    assert sorted((r.date.day, r.stock_on_hand) for r in daily.collect()) == [(1, None), (2, 9.0), (3, 9.0)]


def test_nan_counts_as_missing(spark):
    sales = spark.createDataFrame(
        [("a", "S1", "P1", D("2022-01-01"), float("nan"), 1.0, 0.0, D("2022-01-01")),
         ("b", "S1", "P1", D("2022-01-01"), 1.0, 1.0, float("nan"), D("2022-01-01"))],
        "sale_id string, store_id string, product_id string, sale_date date, quantity double, unit_price double, "
        "discount double, batch_date date",
    )
    rows = cleaning.clean_sales(sales).collect()
    assert [(r.sale_id, r.discount, r.net_sales) for r in rows] == [("b", 0.0, 1.0)]
