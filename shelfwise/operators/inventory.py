"""Stock time series per store and product: month-end stock, average inventory,
turnover, daily interpolation and stock-outs.

Counts are sparse (a handful per pair), while a daily grid has a row per pair and day.
The grid is therefore produced by exploding each interval between consecutive counts
into its days, which needs no sort or join over the grid. Per-pair windows only ever
see a pair's counts, bounded by the calendar, never a whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import month_start
from shelfwise.operators.sales_metrics import store_product_units, top_by_window

PAIR = ["store_id", "product_id"]
_DAY_SPAN = 1 << 21


def _date_then_batch(date: str = "date", batch: str = "batch_date") -> Column:
    """One long ordering rows by date, then batch date, so "latest count" is a plain
    ``max_by`` (a hash aggregate) rather than a maximum over a struct (a sort aggregate)."""
    return F.unix_date(F.col(date)).cast("long") * _DAY_SPAN + (F.unix_date(F.col(batch)) + _DAY_SPAN // 2)


YEAR_START = dt.date(2022, 1, 1)
YEAR_END = dt.date(2022, 12, 31)
DAYS_PER_YEAR = 365


def month_end_stock(cleaned_stock: DataFrame) -> DataFrame:
    """The last count of each calendar month per pair (latest date, then latest batch).

    Counts without a date belong to no month and are left out.
    """
    order = _date_then_batch()
    return cleaned_stock.where(F.col("date").isNotNull()).groupBy(*PAIR, month_start(F.col("date")).alias("month")).agg(
        F.max("date").alias("last_count_date"), F.max_by("stock_on_hand", order).alias("stock_on_hand")
    )


def _with_next_month(month_end: DataFrame) -> DataFrame:
    w = Window.partitionBy(*PAIR).orderBy("month")
    return month_end.withColumn("_next_month", F.lead("month").over(w))


def monthly_stock_series(month_end: DataFrame) -> DataFrame:
    """Month-end stock for every month from a pair's first to its last counted month.

    A month without counts carries the previous month's value and is flagged ``carried``.
    Month starts are generated (not month ends, which drift from 31 to 28 days).
    """
    spans = _with_next_month(month_end)
    until = F.coalesce(F.add_months(F.col("_next_month"), -1), F.col("month"))
    months = F.sequence(F.col("month"), until, F.expr("INTERVAL 1 MONTH"))
    return spans.select(*PAIR, F.col("month").alias("_counted"), "stock_on_hand", F.explode(months).alias("month")).select(
        *PAIR, "month", "stock_on_hand", (F.col("month") != F.col("_counted")).alias("carried")
    )


def average_inventory(month_end: DataFrame) -> DataFrame:
    """Mean of each pair's gap-filled month-end series, and its number of months.

    Each counted month stands for itself and the uncounted months after it, so the mean
    is a weighted mean over the counted months; no month rows are materialised.
    """
    spans = _with_next_month(month_end)
    weight = F.coalesce(F.months_between(F.col("_next_month"), F.col("month")), F.lit(1.0))
    return spans.groupBy(*PAIR).agg(
        (F.sum(F.col("stock_on_hand") * weight) / F.sum(weight)).alias("avg_inventory"),
        F.sum(weight).cast("int").alias("months"),
    )


def inventory_turnover(cleaned_sales: DataFrame, cleaned_stock: DataFrame) -> DataFrame:
    """Average month-end stock, units sold, turns and days of stock per pair.

    Only pairs both counted and sold appear. Units sold cover all dates; a year is 365
    days. Zero average stock gives infinite turns and 0 days.
    """
    avg = average_inventory(month_end_stock(cleaned_stock)).drop("months")
    sold = store_product_units(cleaned_sales).select(*PAIR, F.col("units").alias("annual_sales_qty"))
    both = avg.join(sold, PAIR, "inner")
    ratio = F.when(F.col("avg_inventory") == 0, F.lit(float("inf"))).otherwise(
        F.col("annual_sales_qty") / F.col("avg_inventory")
    )
    days = F.when(F.col("turnover_ratio") == float("inf"), F.lit(0.0)).otherwise(DAYS_PER_YEAR / F.col("turnover_ratio"))
    return both.withColumn("turnover_ratio", ratio).withColumn("turnover_days", days)


def slowest_turnover(turnover: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pairs with the most days of stock over all stores."""
    return turnover.orderBy(F.col("turnover_days").desc(), F.col("store_id").asc(), F.col("product_id").asc()).limit(n)


def slowest_turnover_by_store(turnover: DataFrame, n: int = 10) -> DataFrame:
    """For each store, the ``n`` products with the most days of stock, ranked from 1."""
    top = top_by_window(turnover, "store_id", [F.col("turnover_days").desc(), F.col("product_id").asc()], n)
    return top.select("store_id", "product_id", "rank", "avg_inventory", "annual_sales_qty", "turnover_days")


def latest_stock_per_pair(cleaned_stock: DataFrame) -> DataFrame:
    """The most recent count per pair; on its date, the latest batch's value."""
    return cleaned_stock.groupBy(*PAIR).agg(
        F.max("date").alias("count_date"), F.max_by("stock_on_hand", _date_then_batch()).alias("stock_on_hand")
    )


def unsold_stocked_pairs(cleaned_sales: DataFrame, cleaned_stock: DataFrame) -> DataFrame:
    """Pairs with counted stock but no cleaned sale, which turnover cannot rank."""
    avg = average_inventory(month_end_stock(cleaned_stock)).drop("months")
    last = cleaned_stock.groupBy(*PAIR).agg(F.max("date").alias("last_count_date"))
    sold = store_product_units(cleaned_sales).select(*PAIR)
    return avg.join(last, PAIR, "inner").join(sold, PAIR, "left_anti").select(*PAIR, "avg_inventory", "last_count_date")


def _daily_segments(cleaned_stock: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row per pair and count date: the observation, the next observation in range,
    and flags for the pair's first in-range count and for pairs with none in range.

    The latest batch's value wins on a date. Counts outside [start, end] are not anchors
    but still make their pair part of the grid. Rows are hash-partitioned by pair once;
    the per-date aggregate and the pair window reuse that partitioning.
    """
    if start > end:
        raise ValueError("start must not be after end")
    lo, hi = F.lit(start), F.lit(end)
    per_date = (
        cleaned_stock.select(*PAIR, "date", "batch_date", "stock_on_hand")
        .repartition(*PAIR)
        .groupBy(*PAIR, "date")
        .agg(F.max_by("stock_on_hand", "batch_date").alias("_v0"))
    )
    in_range = F.col("date").between(lo, hi)
    ordered = Window.partitionBy(*PAIR).orderBy("date")
    whole = Window.partitionBy(*PAIR)
    nxt = F.lead("date").over(ordered)
    prev = F.lag("date").over(ordered)
    return per_date.select(
        *PAIR,
        F.col("date").alias("_d0"),
        "_v0",
        in_range.alias("_in_range"),
        F.when(nxt <= hi, nxt).alias("_d1"),
        F.when(nxt <= hi, F.lead("_v0").over(ordered)).alias("_v1"),
        (prev.isNull() | (prev < lo)).alias("_first_in_range"),
        (F.count_if(in_range).over(whole) == 0).alias("_none_in_range"),
        (F.row_number().over(ordered) == 1).alias("_pair_first_row"),
    )


def _explode_days(segments: DataFrame, start: dt.date, end: dt.date, value: Column) -> DataFrame:
    """One row per pair and day from the segment rows, in a single generate step.

    An in-range count covers the days up to the next count (from the range start for a
    pair's first count, to the range end for its last); a pair without in-range counts
    gets the whole range from its first row. Days before the first count, and the days
    of pairs without in-range counts, have no value.
    """
    lo, hi = F.lit(start), F.lit(end)
    days = (
        F.when(
            F.col("_in_range"),
            F.sequence(
                F.when(F.col("_first_in_range"), lo).otherwise(F.col("_d0")),
                F.coalesce(F.date_sub(F.col("_d1"), 1), hi),
            ),
        )
        .when(F.col("_none_in_range") & F.col("_pair_first_row"), F.sequence(lo, hi))
        .otherwise(F.array().cast("array<date>"))
    )
    exploded = segments.select(*PAIR, "_d0", "_v0", "_d1", "_v1", "_in_range", F.explode(days).alias("date"))
    known = F.col("_in_range") & (F.col("date") >= F.col("_d0"))
    return exploded.select(*PAIR, "date", F.when(known, value).alias("stock_on_hand"))


def interpolate_daily_stock(cleaned_stock: DataFrame, start: dt.date = YEAR_START, end: dt.date = YEAR_END) -> DataFrame:
    """Daily stock per pair for every day of [start, end], linear between counts.

    Before a pair's first in-range count the value is NULL; after its last it repeats
    that count. Interior values are ``v0 + (v1 - v0) * (d - d0) / (d1 - d0)``, unrounded.
    Every pair with any cleaned count gets every day, even without in-range counts.
    """
    segments = _daily_segments(cleaned_stock, start, end)
    d0, v0, d1, v1 = (F.col(c) for c in ("_d0", "_v0", "_d1", "_v1"))
    linear = F.when(d1.isNull(), v0).otherwise(v0 + (v1 - v0) * F.datediff(F.col("date"), d0) / F.datediff(d1, d0))
    return _explode_days(segments, start, end, linear)


def first_daily_rows(cleaned_stock: DataFrame, n: int, start: dt.date = YEAR_START, end: dt.date = YEAR_END) -> DataFrame:
    """The first ``n`` rows of :func:`interpolate_daily_stock` by store, product and date.

    Every pair has a row for each day, so only the first few pairs are interpolated.
    """
    days = (end - start).days + 1
    first = cleaned_stock.select(*PAIR).distinct().orderBy(*PAIR).limit(-(-n // days))
    counts = cleaned_stock.join(F.broadcast(first), PAIR, "left_semi")
    return interpolate_daily_stock(counts, start, end).orderBy(*PAIR, "date").limit(n)


def daily_stock_grid(cleaned_stock: DataFrame, start: dt.date = YEAR_START, end: dt.date = YEAR_END) -> DataFrame:
    """Every counted pair times every day of [start, end], with the day's count or NULL."""
    segments = _daily_segments(cleaned_stock, start, end)
    observed = F.when(F.col("date") == F.col("_d0"), F.col("_v0"))
    return _explode_days(segments, start, end, observed)


def empty_spans(cleaned_stock: DataFrame, start: dt.date = YEAR_START, end: dt.date = YEAR_END) -> DataFrame:
    """Runs of days in [start, end] on which a pair's interpolated stock is exactly zero: ``first_day`` and ``days``.

    Taken from the intervals between counts without building the daily grid: stock
    is never negative, so an interval from a zero count is zero throughout if the next
    count is zero (or there is none), and zero only on its first day otherwise.
    """
    segments = _daily_segments(cleaned_stock, start, end).where(F.col("_in_range") & (F.col("_v0") == 0))
    length = F.when(F.col("_d1").isNull(), F.datediff(F.lit(end), F.col("_d0")) + 1).when(
        F.col("_v1") == 0, F.datediff(F.col("_d1"), F.col("_d0"))
    ).otherwise(F.lit(1))
    return segments.select(*PAIR, F.col("_d0").alias("first_day"), length.alias("days"))


def stockout_days(cleaned_stock: DataFrame, start: dt.date = YEAR_START, end: dt.date = YEAR_END) -> DataFrame:
    """Per pair, the days of [start, end] whose interpolated stock is exactly zero."""
    return empty_spans(cleaned_stock, start, end).groupBy(*PAIR).agg(
        F.sum("days").cast("int").alias("zero_days"), F.min("first_day").alias("first_zero_date")
    )
