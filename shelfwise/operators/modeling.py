"""Models over the cleaned tables: price elasticity, product segments, return
propensity, demand forecasts and stock-count anomalies.

Training data is assembled with DataFrame aggregations; fitting uses closed forms
(least squares via covariance aggregates), Spark ML (logistic regression), or short
iterative loops whose driver-side state is a handful of numbers (k-means centres).
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import not_null_keys
from shelfwise.operators.ranking import running_totals
from shelfwise.runtime import checkpoint_root
from shelfwise.operators.returns_metrics import product_return_rates
from shelfwise.operators.sales_metrics import revenue_by_product
from shelfwise.sources.storage import stored_rows

# Price elasticity


def price_elasticity_by_product(cleaned_sales: DataFrame, min_days: int = 10) -> DataFrame:
    """Per product, the least-squares fit ln(units) = a + b ln(price) over its days.

    A day's units are its summed quantity and its price is revenue over units; days
    with a non-positive price are left out. Products need ``min_days`` days and some
    price variation. The slope is cov(x, y) / var(x), from one aggregation.
    """
    daily = (
        cleaned_sales.where(not_null_keys("product_id"))
        .groupBy("product_id", "sale_date")
        .agg(F.sum("quantity").alias("_units"), F.sum("net_sales").alias("_revenue"))
        .withColumn("_price", F.col("_revenue") / F.col("_units"))
        .where(F.col("_price") > 0)
        .select("product_id", F.ln("_price").alias("x"), F.ln("_units").alias("y"))
    )
    fit = daily.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.covar_pop("x", "y").alias("_cov"),
        F.var_pop("x").alias("_var"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
    )
    slope = F.col("_cov") / F.col("_var")
    return fit.where((F.col("days") >= min_days) & (F.col("_var") > 0)).select(
        "product_id",
        slope.alias("elasticity"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.col("days").cast("int").alias("days"),
    )


# Product segments


def product_features(cleaned_sales: DataFrame, capped_returns: DataFrame) -> DataFrame:
    """Per product: revenue size, return rate and reliance on promotions."""
    revenue = revenue_by_product(cleaned_sales).select("product_id", "revenue")
    rates = product_return_rates(cleaned_sales, capped_returns).select("product_id", "return_rate_pct")
    promo = (
        cleaned_sales.where(not_null_keys("product_id"))
        .groupBy("product_id")
        .agg(F.sum(F.when(F.col("discount") > 0, F.col("net_sales")).otherwise(0.0)).alias("_promo"))
    )
    joined = revenue.join(rates, "product_id", "left").join(promo, "product_id", "left")
    return joined.select(
        "product_id",
        F.log10(1 + F.greatest(F.col("revenue"), F.lit(0.0))).alias("x1"),
        (F.coalesce(F.col("return_rate_pct"), F.lit(0.0)) / 100).alias("x2"),
        F.when(F.col("revenue") == 0, F.lit(0.0)).otherwise(F.col("_promo") / F.col("revenue")).alias("x3"),
    )


def _nearest(centres: list[tuple[float, float, float]]):
    """Column: index of the nearest centre (ties to the lower index)."""
    dist = [
        (F.col("x1") - c[0]) ** 2 + (F.col("x2") - c[1]) ** 2 + (F.col("x3") - c[2]) ** 2 for c in centres
    ]
    best = F.lit(0)
    best_d = dist[0]
    for i in range(1, len(centres)):
        closer = dist[i] < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, dist[i]).otherwise(best_d)
    return best


def kmeans_segments(features: DataFrame, k: int = 4, max_rounds: int = 50) -> DataFrame:
    """Lloyd's k-means on (x1, x2, x3), starting from the ``k`` smallest product ids.

    Each round is one distributed aggregation: assign every product to its nearest
    centre and sum the members per centre; only the ``k`` centres return to the driver.
    An empty segment keeps its centre. Stops when no assignment changes.
    """
    checkpoint_root(features.sparkSession)
    feats = features.checkpoint(eager=True)
    centres = [(r.x1, r.x2, r.x3) for r in feats.orderBy("product_id").limit(k).collect()]
    previous = None
    for _ in range(max_rounds):
        assigned = _nearest(centres)
        moved = F.lit(0) if previous is None else (assigned != _nearest(previous)).cast("int")
        stats = (
            feats.select(assigned.alias("seg"), "x1", "x2", "x3", moved.alias("_moved"))
            .groupBy("seg")
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.sum("x1").alias("s1"),
                F.sum("x2").alias("s2"),
                F.sum("x3").alias("s3"),
                F.sum("_moved").alias("moved"),
            )
            .collect()
        )
        last_used = centres
        if previous is not None and sum(r.moved for r in stats) == 0:
            break
        updated = list(centres)
        for r in stats:
            updated[r.seg] = (r.s1 / r.n, r.s2 / r.n, r.s3 / r.n)
        previous, centres = centres, updated
    return feats.select("product_id", _nearest(last_used).cast("int").alias("segment"))


# Return propensity


def _logit(p):
    return F.log(p / (1 - p))


RETURN_FEATURES = ["f_product_id", "f_store_id", "f_price", "f_qty", "f_discount"]


def return_features(cleaned_sales: DataFrame, imputed_returns: DataFrame, train_before: dt.date, smoothing: float = 20.0) -> DataFrame:
    """Each sale line with an id, its ``label`` and :data:`RETURN_FEATURES`, none of which depends on its own label.

    The lines are shuffled once, by sale id, and stored with their labels, since training reads
    them many times. The rates have one row for each product or store and are broadcast.
    """
    returned = imputed_returns.where(not_null_keys("sale_id")).select(F.col("sale_id").alias("_rid")).distinct()
    lines = cleaned_sales.where(not_null_keys("sale_id"))
    labeled = lines.join(returned.hint("merge"), lines["sale_id"] == returned["_rid"], "left").select(
        "sale_id", "store_id", "product_id", "sale_date", "quantity", "unit_price", "discount",
        F.col("_rid").isNotNull().cast("double").alias("label"),
        (F.col("sale_date") < F.lit(train_before)).alias("_train"),
    )
    keys = ("product_id", "store_id")
    for key in keys:
        # Lines that share an id share its label, so all of them stay out of each other's rates.
        labeled = labeled.withColumn(f"_own_{key}", F.count_if("_train").over(Window.partitionBy("sale_id", key)).cast("int"))
    labeled = stored_rows(labeled, f"{checkpoint_root(cleaned_sales.sparkSession)}/shelfwise/return_features")
    prior, scored = 0.02, labeled
    for key in keys:
        stats = labeled.where("_train").groupBy(F.col(key).alias("_key")).agg(F.sum("label").alias("_pos"), F.count(F.lit(1)).alias("_n"))
        scored = scored.join(F.broadcast(stats), scored[key].eqNullSafe(stats["_key"]), "left")
        own = F.col(f"_own_{key}")
        pos = F.coalesce(F.col("_pos"), F.lit(0.0)) - own * F.col("label")
        n = F.coalesce(F.col("_n"), F.lit(0)) - own
        scored = scored.withColumn(f"f_{key}", _logit((pos + prior * smoothing) / (n + smoothing))).drop(*stats.columns, f"_own_{key}")
    return scored.withColumn("f_price", F.log1p("unit_price")).withColumn("f_qty", F.log1p("quantity")).withColumn(
        "f_discount", F.col("discount")
    )


def return_propensity(
    cleaned_sales: DataFrame, imputed_returns: DataFrame, train_before: dt.date = dt.date(2022, 11, 1), smoothing: float = 20.0
) -> DataFrame:
    """Probability that a sale line will be returned, by logistic regression.

    A line's label is whether any cleaned return carries its sale id. Features are the
    smoothed return rates of its product and store over the training lines (leaving out
    all lines with its sale id), the log price, the log quantity and the discount. The model
    trains on lines dated before ``train_before`` and scores every line with an id.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    scored = return_features(cleaned_sales, imputed_returns, train_before, smoothing)
    data = VectorAssembler(inputCols=RETURN_FEATURES, outputCol="features").transform(scored)
    model = LogisticRegression(maxIter=50, regParam=0.001, labelCol="label").fit(data.where("_train"))
    out = model.transform(data)
    return out.select(
        "sale_id", "store_id", "product_id", "sale_date",
        vector_to_array("probability")[1].alias("p_return"),
        "label",
    )


def auc(scored: DataFrame, score: str = "p_return", label: str = "label") -> float:
    """Area under the ROC curve, from rank sums (ties share their mean rank).

    Lines are first counted per distinct score; the running line count in score order
    comes from range-partitioned running totals, not a single-task window.
    """
    per_score = scored.groupBy(score).agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("pos"))
    ranked = running_totals(per_score, "n", [F.col(score).asc()])
    before = F.col("running_total") - F.col("n")
    stats = ranked.agg(
        F.sum(F.col("pos") * (before + (F.col("n") + 1) / 2)).alias("rank_sum"),
        F.sum("pos").alias("p"),
        F.sum("n").alias("total"),
    ).first()
    p, n = stats.p, stats.total - stats.p
    if not p or not n:
        return math.nan
    return (stats.rank_sum - p * (p + 1) / 2) / (p * n)


# Demand forecast


def capped_quantity(cleaned_sales: DataFrame, factor: float = 20.0) -> DataFrame:
    """Sale lines with implausible quantities capped, for demand estimation.

    A line counts at most ``factor`` times its product's median line quantity, and never
    less than the chain-wide 99.9th percentile, so keying errors of thousands of units
    do not turn into forecast demand. Both percentiles are one-pass approximations.
    """
    sales = cleaned_sales.where(not_null_keys("store_id", "product_id"))
    floor = sales.agg(F.percentile_approx("quantity", 0.999, 10_000).alias("_floor"))
    medians = sales.groupBy("product_id").agg(F.percentile_approx("quantity", 0.5, 10_000).alias("_median"))
    cap = F.greatest(F.col("_median") * factor, F.col("_floor"))
    return (
        sales.join(medians, "product_id", "left")
        .crossJoin(F.broadcast(floor))
        .withColumn("quantity", F.least(F.col("quantity"), cap))
        .drop("_median", "_floor")
    )


def last_full_day(sales: DataFrame) -> dt.date:
    """The last day with at least half the usual number of lines.

    Lines arrive late, so the last days of a table are nearly empty.
    """
    daily = sales.where(F.col("sale_date").isNotNull()).groupBy("sale_date").agg(F.count(F.lit(1)).alias("lines"))
    usual = daily.agg(F.percentile_approx("lines", 0.5).alias("usual"))
    return daily.crossJoin(F.broadcast(usual)).where("2 * lines >= usual").agg(F.max("sale_date")).first()[0]


def demand_forecast(cleaned_sales: DataFrame, horizon: int = 28, as_of: dt.date | None = None) -> DataFrame:
    """Daily units per store and product for the ``horizon`` days after ``as_of`` (the last sale date).

    Every pair that ever sold gets a forecast, from its whole history up to the last full day.
    A day's forecast is the mean number of lines on that weekday, halfway towards the pair's
    mean over all days, times the product's median line quantity. A pair that sold only after the
    last full day counts with these lines. The median keeps keying
    errors of thousands of units out without changing any line.
    """
    sales = cleaned_sales.where(not_null_keys("store_id", "product_id", "sale_date"))
    first, last = sales.agg(F.min("sale_date"), F.max("sale_date")).first()
    end = as_of or last
    if end is None:
        end = first = dt.date(1970, 1, 1)
    full = min(end, last_full_day(sales) or end)
    weeks = max(((full - first).days + 1) / 7, 1.0)
    counted = F.when(F.col("sale_date") <= F.lit(full), 1).otherwise(0)
    weekday = sales.where(F.col("sale_date") <= F.lit(end)).groupBy("store_id", "product_id", F.dayofweek("sale_date").alias("dow"))
    profile = weekday.agg((F.sum(counted) / weeks).alias("lines"), (F.count(F.lit(1)) / weeks).alias("all")).groupBy("store_id", "product_id").agg(
        F.map_from_entries(F.collect_list(F.struct("dow", "lines"))).alias("by_day"),
        (F.coalesce(F.nullif(F.sum("lines"), F.lit(0.0)), F.sum("all")) / 7).alias("mean"),
    )
    typical = sales.groupBy("product_id").agg(F.percentile_approx("quantity", 0.5, 10_000).alias("units"))
    days = F.sequence(F.lit(end + dt.timedelta(days=1)), F.lit(end + dt.timedelta(days=horizon)))
    future = profile.join(typical, "product_id").withColumn("forecast_date", F.explode(days))
    lines = 0.5 * F.coalesce(F.try_element_at("by_day", F.dayofweek("forecast_date")), F.lit(0.0)) + 0.5 * F.col("mean")
    return future.select("store_id", "product_id", "forecast_date", (lines * F.col("units")).alias("forecast_units"))


def backtest_forecast(sales: DataFrame, as_of: dt.date, days: int = 28, history: int = 308, bulk: float = 50.0) -> DataFrame:
    """Units forecast per store and product for the ``days`` after ``as_of``, beside those really sold.

    ``sales`` are cleaned lines, each once with the first ``batch_date`` it came in, over at least
    ``history`` days before ``as_of``. The forecast sees only lines dated and uploaded by
    ``as_of``; every pair with such a line gets a row. The pair's number of lines to expect is its
    mean over ``history``, less a third: that is about the median of a count, which errs least,
    and 0 where most periods have no sale. A line counts as the product's mean quantity, in which
    lines above ``bulk`` units have that size. ``last_units`` are the units known of
    the ``days`` up to ``as_of``, the forecast that expects no change.
    """
    age = F.datediff(F.lit(as_of), "sale_date")
    known = (age >= 0) & (F.col("batch_date") <= F.lit(as_of))
    recent = known & (age < history)

    def units(of: Column, quantity: Column = F.col("quantity")) -> Column:
        return F.coalesce(F.sum(F.when(of, quantity)), F.lit(0.0))

    pairs = sales.where(not_null_keys("store_id", "product_id") & F.col("sale_date").isNotNull()).groupBy("store_id", "product_id").agg(
        F.count_if(known).alias("known"), F.count_if(recent).alias("lines"), units(recent, F.least("quantity", F.lit(bulk))).alias("units"),
        units(age.between(-days, -1)).alias("actual_units"), units(known & (age < days)).alias("last_units"),
    ).where("known > 0")
    # A product has one row for each store here, so its window stays small.
    product = Window.partitionBy("product_id")
    quantity = F.coalesce(F.try_divide(F.sum("units").over(product), F.sum("lines").over(product)), F.lit(0.0))
    lines = F.greatest(F.lit(0.0), F.col("lines") * days / history - 1 / 3)
    return pairs.select("store_id", "product_id", (lines * quantity).alias("forecast_units"), "actual_units", "last_units")


# Stock-count anomalies


def stock_count_anomalies(
    cleaned_sales: DataFrame, cleaned_stock: DataFrame, threshold: float = 3.5, min_intervals: int = 4
) -> DataFrame:
    """Flag counts whose change since the previous count is not explained by sales.

    Between consecutive counts (d0, v0) and (d1, v1) of a pair, expected stock is v0
    minus the units sold in (d0, d1]; the unexplained change is v1 minus that (deliveries
    are positive, shrinkage negative). Each pair's history gives a robust centre and
    spread (median and median absolute deviation); a count is anomalous when its robust
    z-score exceeds ``threshold``. A pair with fewer than ``min_intervals`` intervals is judged
    by the median and interquartile range of its product, or of the whole chain if the product
    has few intervals too. Units sold between counts come from a running sum of daily units
    per pair, so no range join is needed.
    """
    pair = ["store_id", "product_id"]
    counts = cleaned_stock.groupBy(*pair, "date").agg(
        F.max_by("stock_on_hand", "batch_date").alias("stock_on_hand")
    )
    daily = (
        cleaned_sales.where(not_null_keys(*pair))
        .groupBy(*pair, F.col("sale_date").alias("date"))
        .agg(F.sum("quantity").alias("_units"))
    )
    events = daily.select(*pair, "date", "_units", F.lit(None).cast("double").alias("stock_on_hand")).unionByName(
        counts.select(*pair, "date", F.lit(0.0).alias("_units"), "stock_on_hand")
    )
    upto = Window.partitionBy(*pair).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = events.groupBy(*pair, "date").agg(F.sum("_units").alias("_units"), F.max("stock_on_hand").alias("stock_on_hand"))
    cumulative = cumulative.withColumn("_cum", F.sum("_units").over(upto)).where(F.col("stock_on_hand").isNotNull())
    ordered = Window.partitionBy(*pair).orderBy("date")
    steps = cumulative.select(
        *pair,
        "date",
        "stock_on_hand",
        F.lag("date").over(ordered).alias("previous_count_date"),
        F.lag("stock_on_hand").over(ordered).alias("previous_stock"),
        (F.col("_cum") - F.lag("_cum").over(ordered)).alias("units_sold_between"),
    ).where(F.col("previous_count_date").isNotNull())
    steps = steps.withColumn(
        "unexplained_change", F.col("stock_on_hand") - (F.col("previous_stock") - F.col("units_sold_between"))
    )
    whole = Window.partitionBy(*pair)
    centre = F.percentile_approx("unexplained_change", 0.5, 10_000).over(whole)
    with_centre = steps.withColumn("_centre", centre).withColumn("_n", F.count(F.lit(1)).over(whole))
    deviation = F.abs(F.col("unexplained_change") - F.col("_centre"))
    scored = with_centre.withColumn("_mad", F.percentile_approx(deviation, 0.5, 10_000).over(whole)).withColumn(
        "_meanad", F.avg(deviation).over(whole)
    )
    # Modified z-score; with a zero median deviation (a very regular history) the mean
    # absolute deviation, scaled to the same units, takes its place.
    scale = F.when(F.col("_mad") > 0, F.col("_mad") / 0.6745).when(F.col("_meanad") > 0, F.col("_meanad") * 1.253314)
    quartiles = F.percentile_approx("unexplained_change", [0.25, 0.5, 0.75], 10_000)
    products = steps.groupBy("product_id").agg(quartiles.alias("_product"), F.count(F.lit(1)).alias("_product_n"))
    scored = scored.join(products, "product_id", "left").crossJoin(F.broadcast(steps.agg(quartiles.alias("_chain"))))
    steady = F.col("_product")[2] > F.col("_product")[0]
    wider = F.when((F.col("_product_n") >= min_intervals) & steady, F.col("_product")).otherwise(F.col("_chain"))
    short = F.col("_n") < min_intervals
    centre = F.when(short, wider[1]).otherwise(F.col("_centre"))
    scale = F.when(short, F.nullif(wider[2] - wider[0], F.lit(0.0)) / 1.349).otherwise(scale)
    z = (F.col("unexplained_change") - centre) / scale
    return scored.select(
        *pair,
        "date",
        "stock_on_hand",
        "previous_count_date",
        "previous_stock",
        "units_sold_between",
        "unexplained_change",
        z.alias("robust_z"),
        F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("is_anomaly"),
    )
