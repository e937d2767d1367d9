"""Models: least-squares elasticities match SQL, k-means matches a direct NumPy run,
the return model ranks held-out lines, the forecast beats a zero forecast on held-out
weeks, and planted stock anomalies are flagged."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import modeling
from shelfwise.operators import reference_sql as ref
from shelfwise.plans import jobs

from .compare import assert_same_rows, duckdb_result


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_elasticity_matches_sql(spark, data_root, tables):
    data_dir = f"{data_root}/{tables}"
    actual = jobs.price_elasticity_by_product(spark, data_dir).toPandas()
    expected = duckdb_result(data_dir, ref.PRICE_ELASTICITY_BY_PRODUCT)
    assert_same_rows(actual, expected, rel=1e-6)


def _kmeans_numpy(ids, x, k=4, rounds=50):
    order = np.argsort(ids, kind="stable")
    centres = x[order[:k]].copy()
    previous = None
    for _ in range(rounds):
        d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        if previous is not None and (assign == previous).all():
            break
        previous = assign
        for j in range(k):
            if (assign == j).any():
                centres[j] = x[assign == j].mean(axis=0)
    return assign


def test_kmeans_matches_numpy(spark, small_dir):
    feats = modeling.product_features(jobs.clean_sale_records(spark, small_dir), jobs.cap_returns(spark, small_dir))
    pdf = feats.toPandas()
    expected = _kmeans_numpy(pdf.product_id.to_numpy(), pdf[["x1", "x2", "x3"]].to_numpy())
    got = modeling.kmeans_segments(feats).toPandas().set_index("product_id").segment
    assert (got.loc[pdf.product_id].to_numpy() == expected).mean() > 0.99


def test_return_model_ranks_held_out_lines(spark, small_dir):
    scored = modeling.return_propensity(jobs.clean_sale_records(spark, small_dir), jobs.impute_refunds(spark, small_dir))
    probs = scored.agg(F.min("p_return"), F.max("p_return")).first()
    assert 0 <= probs[0] <= probs[1] <= 1
    held_out = scored.where(F.col("sale_date") >= F.lit(dt.date(2022, 11, 1)))
    assert modeling.auc(held_out) >= 0.65
    assert scored.count() == jobs.clean_sale_records(spark, small_dir).where("sale_id IS NOT NULL").count()


def test_a_return_changes_no_feature_of_its_id(spark):
    # made-up lines: ids 0 to 9 are each shared by several lines, of the same and of other products
    day = dt.date(2022, 3, 1)
    lines = [(f"TX{i % 10}", f"S{i % 3}", f"P{i % 4}", day + dt.timedelta(days=300 * (i % 7 == 0)), 1.0, 2.0, 0.0) for i in range(60)]
    sales = spark.createDataFrame(lines, "sale_id string, store_id string, product_id string, sale_date date, quantity double, unit_price double, discount double")
    found = []
    for returned in (["TX3"], ["TX3", "TX5"]):
        ids = spark.createDataFrame([(r,) for r in returned], "sale_id string")
        rows = modeling.return_features(sales, ids, dt.date(2022, 11, 1)).select("sale_id", "label", "store_id", "product_id", "sale_date", *modeling.RETURN_FEATURES)
        found.append(sorted(map(tuple, rows.collect())))
    own = [[(r[0], *r[2:]) for r in rows if r[0] == "TX5"] for rows in found]
    assert own[0] == own[1] and {r[1] for r in found[1] if r[0] == "TX5"} == {1.0}
    assert [r for r in found[0] if r[0] != "TX5"] != [r for r in found[1] if r[0] != "TX5"]


def test_pairs_that_sold_last_only_get_a_forecast(spark, small_dir):
    sales = jobs.clean_sale_records(spark, small_dir)
    assert modeling.demand_forecast(sales).where("forecast_units <= 0 or forecast_units is null").count() == 0


def test_forecast_beats_naive_on_held_out_weeks(spark, small_dir):
    sales = jobs.clean_sale_records(spark, small_dir).where("store_id IS NOT NULL AND product_id IS NOT NULL")
    # the business year ends in December; January holds only a few late lines
    for cut in (dt.date(2022, 10, 31), dt.date(2022, 11, 30)):
        history = sales.where(F.col("sale_date") <= F.lit(cut))
        forecast = modeling.demand_forecast(history, as_of=cut)
        assert forecast.agg(F.min("forecast_date"), F.max("forecast_date")).first() == (
            cut + dt.timedelta(days=1), cut + dt.timedelta(days=28))
        window = F.col("sale_date").between(F.lit(cut + dt.timedelta(days=1)), F.lit(cut + dt.timedelta(days=28)))
        actual = modeling.capped_quantity(sales.where(window)).groupBy("store_id", "product_id").agg(
            F.sum("quantity").alias("actual"))
        # naive baseline: the pair's mean daily units over all history, times 28
        naive = modeling.capped_quantity(history).groupBy("store_id", "product_id").agg(
            (F.sum("quantity") / F.countDistinct("sale_date") * 28).alias("naive"))
        predicted = forecast.groupBy("store_id", "product_id").agg(F.sum("forecast_units").alias("predicted"))
        both = actual.join(predicted, ["store_id", "product_id"], "full").join(naive, ["store_id", "product_id"], "left")
        err = both.fillna(0.0).agg(
            F.sum(F.abs(F.col("predicted") - F.col("actual"))),
            F.sum(F.abs(F.col("naive") - F.col("actual"))),
            F.sum("actual"),
        ).first()
        assert err[0] < err[1] and err[0] < err[2]


def test_planted_stock_anomaly(spark):
    # made-up counts: a steady pair that loses 40 units once without sales
    D = dt.date(2022, 1, 1)
    counts, sales = [], []
    stock = 100.0
    for week in range(10):
        day = D + dt.timedelta(days=7 * week)
        if week == 6:
            stock -= 40
        counts.append(("S1", "P1", day, stock, day))
        for d in range(1, 7):
            sales.append((f"t{week}{d}", "S1", "P1", day + dt.timedelta(days=d), 1.0, 1.0, 0.0, day, 1.0))
        stock = stock - 6 + 6
    stock_df = spark.createDataFrame(counts, "store_id string, product_id string, date date, stock_on_hand double, batch_date date")
    sales_df = spark.createDataFrame(sales, "sale_id string, store_id string, product_id string, sale_date date, "
                                            "quantity double, unit_price double, discount double, batch_date date, net_sales double")
    out = modeling.stock_count_anomalies(sales_df, stock_df).collect()
    flagged = [r.date for r in out if r.is_anomaly]
    assert flagged == [D + dt.timedelta(days=42)]
    assert all(r.units_sold_between == 6.0 or r.units_sold_between == 7.0 for r in out)
