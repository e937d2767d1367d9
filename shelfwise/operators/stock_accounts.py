"""Stock against sales and prices: its value, what moved it between counts, and where it would sell."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import month_start, not_null_keys
from shelfwise.operators.inventory import DAYS_PER_YEAR, PAIR, YEAR_END, YEAR_START, empty_spans, latest_stock_per_pair, month_end_stock
from shelfwise.operators.sales_metrics import store_product_units

ROUNDING = 0.000001


def _until_next(steps: DataFrame, key: list[str], name: str) -> DataFrame:
    """A value that holds from ``month`` on, with the month that ends it (NULL: none) as ``name``."""
    return steps.withColumn(name, F.lead("month").over(Window.partitionBy(*key).orderBy("month")))


def month_end_stock_value(cleaned_sales: DataFrame, cleaned_stock: DataFrame) -> DataFrame:
    """Value of each store's stock at every month end, at the products' current selling prices.

    A pair's stock is its latest count up to the month's end, and a product's price the mean
    unit price of the latest month with sales up to then, over all stores. Both stay until
    they change, so they are joined as spans of months. The months of a joined span are only
    listed within the task that sums them up by store. Months run from the first to the last
    one with a count anywhere; pairs not yet counted are left out.
    """
    last = cleaned_stock.agg(F.add_months(F.max(month_start(F.col("date"))), 1).alias("_end"))
    stock = _until_next(month_end_stock(cleaned_stock.where(not_null_keys(*PAIR))), PAIR, "_stock_until")
    stock = stock.crossJoin(F.broadcast(last)).select(
        *PAIR, "stock_on_hand", F.col("month").alias("_stock_from"), F.coalesce("_stock_until", "_end").alias("_stock_until")
    )
    monthly = (
        cleaned_sales.where(not_null_keys("product_id", "sale_date"))
        .groupBy("product_id", month_start(F.col("sale_date")).alias("month"))
        .agg(F.avg("unit_price").alias("price"))
    )
    # The time before a product's first price is a span as well, so that spans cover every month.
    first = monthly.groupBy("product_id").agg(F.min("month").alias("_until")).select(
        "product_id", F.lit("0001-01-01").cast("date").alias("_from"), "_until", F.lit(None).cast("double").alias("price")
    )
    prices = _until_next(monthly, ["product_id"], "_until").select("product_id", F.col("month").alias("_from"), "_until", "price").unionByName(first)
    overlap = (F.col("_from") < F.col("_stock_until")) & (F.col("_until").isNull() | (F.col("_until") > F.col("_stock_from")))
    joined = stock.join(prices.withColumnRenamed("product_id", "_priced").hint("merge"), (F.col("product_id") == F.col("_priced")) & overlap, "left")
    begin = F.greatest("_stock_from", "_from")
    end = F.add_months(F.least("_stock_until", "_until"), -1)
    months = joined.select("store_id", "stock_on_hand", "price", F.explode(F.sequence(begin, end, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.groupBy("store_id", "month").agg(
        F.coalesce(F.sum(F.col("stock_on_hand") * F.col("price")), F.lit(0.0)).alias("stock_value"),
        F.count("price").alias("priced_pairs"),
        F.count_if(F.col("price").isNull()).alias("unpriced_pairs"),
    )


def stock_roll_forward(cleaned_sales: DataFrame, cleaned_stock: DataFrame) -> DataFrame:
    """Each stock count against the pair's count before it: what was sold between, and what that leaves open.

    ``cleaned_sales`` should hold each line once. A count holds at the close of its day, so sales on
    its date come before it. ``unexplained_units`` is positive where goods came in and negative where
    they are missing. Daily sales and counts of a pair are ordered together, and a day's
    sales belong to the next count; a pair has at most two such rows a day.
    """
    counts = cleaned_stock.where(not_null_keys(*PAIR, "date")).groupBy(*PAIR, "date").agg(F.max_by("stock_on_hand", "batch_date").alias("stock"))
    sold = cleaned_sales.where(not_null_keys(*PAIR, "sale_date")).groupBy(*PAIR, F.col("sale_date").alias("date")).agg(F.sum("quantity").alias("units"))
    both = counts.withColumn("units", F.lit(None).cast("double")).unionByName(sold.withColumn("stock", F.lit(None).cast("double")))
    backwards = Window.partitionBy(*PAIR).orderBy(F.desc("date"), F.desc_nulls_last("stock"))
    next_count = F.last(F.when(F.col("stock").isNotNull(), F.col("date")), ignorenulls=True).over(backwards)
    spans = both.withColumn("to_date", next_count).where("to_date is not null").groupBy(*PAIR, "to_date").agg(
        F.coalesce(F.sum("units"), F.lit(0.0)).alias("units_sold"), F.max("stock").alias("closing_stock")
    )
    forwards = Window.partitionBy(*PAIR).orderBy("to_date")
    spans = spans.withColumn("from_date", F.lag("to_date").over(forwards)).withColumn("opening_stock", F.lag("closing_stock").over(forwards))
    open_units = F.col("closing_stock") + F.col("units_sold") - F.col("opening_stock")
    return spans.where("from_date is not null").select(
        *PAIR, "from_date", "to_date", "opening_stock", "units_sold", "closing_stock",
        F.when(F.abs(open_units) < ROUNDING, 0.0).otherwise(open_units).alias("unexplained_units"),
    )


def relocate_unsold_stock(cleaned_sales: DataFrame, cleaned_stock: DataFrame, stores: DataFrame) -> DataFrame:
    """Stock of products that its store never sells, with the open store that sells most of them.

    The best store is found once for each product, ties going to the smallest id, and joined to the
    stock. ``days_to_sell`` counts as the turnover report does: units sold stand for a year.
    """
    sold = store_product_units(cleaned_sales).select(*PAIR, "units")
    idle = latest_stock_per_pair(cleaned_stock).where("stock_on_hand > 0").select(*PAIR, "stock_on_hand").join(sold, PAIR, "left_anti")
    is_open = stores.where("closed_on is null").select("store_id").distinct()
    best = F.min(F.struct((-F.col("units")).alias("less"), F.col("store_id").alias("to_store_id")))
    best = sold.join(is_open, "store_id").groupBy("product_id").agg(best.alias("best")).select(
        "product_id", "best.to_store_id", (-F.col("best.less")).alias("to_store_units")
    )
    return idle.join(best, "product_id", "left").select(
        *PAIR, "stock_on_hand", "to_store_id", "to_store_units", (DAYS_PER_YEAR * F.col("stock_on_hand") / F.col("to_store_units")).alias("days_to_sell")
    )


def lost_sales(cleaned_sales: DataFrame, cleaned_stock: DataFrame, start: dt.date = YEAR_START, end: dt.date = YEAR_END) -> DataFrame:
    """Revenue that each store and product lost on days of [start, end] with an empty shelf.

    ``cleaned_sales`` should hold each line once. A day is out if the interpolated stock is exactly zero
    and nothing was sold, since a sale shows that goods were there. Each such day counts with the
    pair's mean revenue over its other days. Days with sales are matched to the runs of empty
    days, of which a pair has fewer than counts; no daily grid is built.
    """
    empty = empty_spans(cleaned_stock, start, end)
    sold = cleaned_sales.where(not_null_keys(*PAIR) & F.col("sale_date").between(F.lit(start), F.lit(end)))
    daily = sold.groupBy(*PAIR, "sale_date").agg(F.sum("net_sales").alias("revenue"))
    inside = (F.col("sale_date") >= F.col("first_day")) & (F.col("sale_date") < F.date_add("first_day", F.col("days")))
    spans = empty.select(*[F.col(c).alias(f"_{c}") for c in PAIR], "first_day", "days")
    same = (F.col("store_id") == F.col("_store_id")) & (F.col("product_id") == F.col("_product_id"))
    revenue = daily.join(spans, same & inside, "left").groupBy(*PAIR).agg(F.sum("revenue").alias("revenue"), F.count("first_day").alias("sold_days"))
    out_days = F.col("zero_days") - F.coalesce("sold_days", F.lit(0))
    out = empty.groupBy(*PAIR).agg(F.sum("days").alias("zero_days")).join(revenue, PAIR, "left").withColumn("out_days", out_days).where("out_days > 0")
    usual = F.coalesce(F.try_divide("revenue", F.lit((end - start).days + 1) - F.col("out_days")), F.lit(0.0))
    return out.select(*PAIR, "out_days", usual.alias("usual_daily_sales"), (F.col("out_days") * usual).alias("lost_sales"))


def _at_least_zero(value: Column) -> Column:
    return F.when(value < ROUNDING, 0.0).otherwise(value)


def replenishment(cleaned_sales: DataFrame, cleaned_stock: DataFrame, stores: DataFrame, days: int = 28) -> DataFrame:
    """What each open store should order of every product it sells, to last for ``days`` days.

    ``cleaned_sales`` should hold each line once. Expected stock is the last count less what was sold
    after its day. Without a count it is unknown, and so is the order: the product must be counted first.
    """
    is_open = stores.where("closed_on is null").select("store_id").distinct()
    daily = cleaned_sales.where(not_null_keys(*PAIR)).groupBy(*PAIR, "sale_date").agg(F.sum("quantity").alias("units"))
    since = F.coalesce(F.sum(F.when(F.col("sale_date") > F.col("count_date"), F.col("units"))), F.lit(0.0))
    pairs = daily.join(is_open, "store_id").join(latest_stock_per_pair(cleaned_stock), PAIR, "left").groupBy(*PAIR, "count_date", "stock_on_hand")
    pairs = pairs.agg(F.sum("units").alias("units_sold"), since.alias("since"))
    pairs = pairs.withColumn("expected_stock", _at_least_zero(F.col("stock_on_hand") - F.col("since")))
    return pairs.select(
        *PAIR, "units_sold", "count_date", "expected_stock", (DAYS_PER_YEAR * F.col("expected_stock") / F.col("units_sold")).alias("days_of_stock"),
        _at_least_zero(days * F.col("units_sold") / DAYS_PER_YEAR - F.col("expected_stock")).alias("order_units"),
    )
