"""Sales metrics over cleaned sale lines: daily net sales, promotion effect, ABC
classes, revenue and unit roll-ups.

Every grouping leaves out rows with a NULL key. Keys are compared exactly as stored, so
'ST007', 'st007' and 'ST007 ' are three stores. Aggregations run partially on each
input partition before the shuffle, so a hot key (the carrier bag is a tenth of all
lines) costs one partial row per partition, not a skewed task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import month_start, not_null_keys
from shelfwise.operators.ranking import running_totals

# Cumulative revenue shares bounding classes A and B.
ABC_THRESHOLDS = (0.7, 0.9)

#: The keys by which :func:`summed_sales` adds sales up.
SUM_KEYS = {
    "day": ("store_id", "sale_date"),
    "discount": ("store_id", "sale_date", "discount"),
    "product": ("product_id",),
}


def summed_sales(cleaned_sales: DataFrame, *apart: str) -> DataFrame:
    """``quantity`` and ``net_sales`` added up by each of :data:`SUM_KEYS`, in one pass over the lines.

    ``summed_by`` names the keys of a row; its other key columns are NULL. ``discount`` is only the
    sign of the discount. Metrics that add up amounts by these keys give the same for
    these few rows as for the lines. Lines that differ in the columns ``apart`` are not added together.
    """
    columns = ("store_id", "sale_date", "discount", "product_id")
    sums = cleaned_sales.withColumn("discount", F.signum("discount")).groupingSets(
        [[*apart, *keys] for keys in SUM_KEYS.values()], *apart, *columns
    ).agg(F.sum("quantity").alias("quantity"), F.sum("net_sales").alias("net_sales"), F.grouping_id().alias("_left_out"))
    # The grouping id has a bit for each column, the last one lowest, that is set if the column is left out.
    ids = {name: int("".join(str(int(c not in keys)) for c in columns), 2) for name, keys in SUM_KEYS.items()}
    name = F.coalesce(*[F.when(F.col("_left_out") == i, F.lit(name)) for name, i in ids.items()])
    return sums.select(*apart, *columns, "quantity", "net_sales", name.alias("summed_by"))


def daily_net_sales(cleaned_sales: DataFrame) -> DataFrame:
    """Net revenue after discount per store and sale date; days without sales and undated lines get no row."""
    return (
        cleaned_sales.where(not_null_keys("store_id", "sale_date"))
        .groupBy("store_id", "sale_date")
        .agg(F.sum("net_sales").alias("daily_net_sales"))
    )


def store_product_units(cleaned_sales: DataFrame) -> DataFrame:
    """Units, revenue and lines per store and product over all dates."""
    return (
        cleaned_sales.where(not_null_keys("store_id", "product_id"))
        .groupBy("store_id", "product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("net_sales").alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def revenue_by_product(cleaned_sales: DataFrame) -> DataFrame:
    """Revenue and units per product, with its share of the total (NULL if the total is 0)."""
    per_product = (
        cleaned_sales.where(not_null_keys("product_id"))
        .groupBy("product_id")
        .agg(F.sum("net_sales").alias("revenue"), F.sum("quantity").alias("units"))
    )
    total = per_product.agg(F.sum("revenue").alias("_total"))
    return per_product.crossJoin(F.broadcast(total)).select(
        "product_id", "revenue", "units", F.try_divide(F.col("revenue"), F.col("_total")).alias("share")
    )


def promotion_effect(cleaned_sales: DataFrame, key: str = "store_id") -> DataFrame:
    """Mean daily revenue of discounted lines against undiscounted lines, per ``key``.

    Lines, not days, are split: a day with both kinds of lines counts on both sides and
    negative discounts count on neither. Each mean covers only days having such lines; a
    side without days is 0. The verdict is 'effective' only when promotions earn strictly
    more. One scan computes both sides.
    """
    d = F.col("discount")
    daily = (
        cleaned_sales.where(not_null_keys(key, "sale_date"))
        .groupBy(key, "sale_date")
        .agg(
            F.sum(F.when(d > 0, F.col("net_sales"))).alias("_promo"),
            F.sum(F.when(d == 0, F.col("net_sales"))).alias("_plain"),
        )
    )
    means = daily.groupBy(key).agg(F.avg("_promo").alias("_promo_avg"), F.avg("_plain").alias("_plain_avg"))
    promo = F.coalesce(F.col("_promo_avg"), F.lit(0.0))
    plain = F.coalesce(F.col("_plain_avg"), F.lit(0.0))
    return means.where(F.col("_promo_avg").isNotNull() | F.col("_plain_avg").isNotNull()).select(
        key,
        promo.alias("promo_avg_daily_sales"),
        plain.alias("non_promo_avg_daily_sales"),
        F.when(promo > plain, F.lit("effective")).otherwise(F.lit("ineffective")).alias("verdict"),
    )


def cumulative_revenue_share(cleaned_sales: DataFrame, group_by: tuple[str, ...] = ()) -> DataFrame:
    """Products ranked by revenue (descending, then id) with running revenue and share.

    With ``group_by`` the ranking restarts in every group (for example per store).
    """
    keys = (*group_by, "product_id")
    revenue = (
        cleaned_sales.where(not_null_keys(*keys)).groupBy(*keys).agg(F.sum("net_sales").alias("revenue"))
    )
    ranked = running_totals(
        revenue, "revenue", [F.col("revenue").desc(), F.col("product_id").asc()], group_by=group_by
    )
    return ranked.select(
        *keys,
        "revenue",
        F.col("position").alias("rank"),
        F.col("running_total").alias("cumulative_revenue"),
        F.try_divide(F.col("running_total"), F.col("group_total")).alias("cumulative_share"),
        "group_total",
    )


def abc_classification(
    cleaned_sales: DataFrame, thresholds: tuple[float, float] = ABC_THRESHOLDS, group_by: tuple[str, ...] = ()
) -> DataFrame:
    """Class products A, B or C by cumulative revenue share, largest first.

    The share includes the product itself. Class B is the default; a share at or below
    the first threshold gives A and one above the second gives C. So a sole product is C,
    a leader holding 80% is B, and an all-zero total gives B everywhere. Equal revenues
    accumulate row by row and may fall in different classes.
    """
    a_max, b_max = thresholds
    shares = cumulative_revenue_share(cleaned_sales, group_by)
    share = F.col("cumulative_share")
    klass = (
        F.when((F.col("group_total") == 0) | share.isNull(), F.lit("B"))
        .when(share <= a_max, F.lit("A"))
        .when(share > b_max, F.lit("C"))
        .otherwise(F.lit("B"))
    )
    return shares.select(*group_by, "product_id", "revenue", klass.alias("abc_class"))


def store_daily_kpis(cleaned_sales: DataFrame) -> DataFrame:
    """Lines, units, revenue, promoted lines and distinct products per store and day."""
    return (
        cleaned_sales.where(not_null_keys("store_id"))
        .groupBy("store_id", "sale_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("net_sales").alias("net_sales"),
            F.count_if(F.col("discount") > 0).alias("promo_lines"),
            F.count_distinct("product_id").alias("products"),
        )
    )


def product_monthly_sales(cleaned_sales: DataFrame) -> DataFrame:
    """Units, revenue and lines per product and calendar month (first day of the month)."""
    return (
        cleaned_sales.where(not_null_keys("product_id"))
        .groupBy("product_id", month_start(F.col("sale_date")).alias("month"))
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("net_sales").alias("net_sales"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def smoothed_daily_sales(daily: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed daily net sales per store over a gap-free calendar.

    Days between a store's first and last sale date without sales count as 0. The
    recurrence runs per store on the already aggregated daily series, whose length is
    bounded by the calendar span, not by the data volume.
    """
    spans = daily.groupBy("store_id").agg(F.min("sale_date").alias("_first"), F.max("sale_date").alias("_last"))
    calendar = spans.select("store_id", F.explode(F.sequence("_first", "_last")).alias("sale_date"))
    series = calendar.join(daily, ["store_id", "sale_date"], "left").select(
        "store_id", "sale_date", F.coalesce(F.col("daily_net_sales"), F.lit(0.0)).alias("daily_net_sales")
    )

    def smooth(pdf):
        pdf = pdf.sort_values("sale_date")
        pdf["smoothed"] = pdf["daily_net_sales"].ewm(alpha=alpha, adjust=False).mean()
        return pdf

    return series.groupBy("store_id").applyInPandas(
        smooth, "store_id string, sale_date date, daily_net_sales double, smoothed double"
    )


def top_by_window(df: DataFrame, partition: str, order: list, n: int) -> DataFrame:
    """The first ``n`` rows of each ``partition`` group in ``order``, with a 1-based rank.

    Spark limits each group on the map side before the shuffle, so a large group never
    reaches one task whole.
    """
    w = Window.partitionBy(partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def late_sales_by_batch(cleaned_sales: DataFrame, allowance_days: int = 3, seen=None) -> DataFrame:
    """Daily net sales per store with rows later than a watermark counted aside.

    Upload batches are taken in ``batch_date`` order. Before a batch, the watermark is
    the latest sale date of all earlier batches (and ``seen``, the latest date of data
    already processed) minus ``allowance_days``; a row of the batch dated before it is
    late: it adds to ``late_rows`` instead of ``on_time_net_sales``. The per-batch table
    of watermarks has one row per upload date, so it is broadcast.
    """
    per_batch = cleaned_sales.groupBy("batch_date").agg(F.max("sale_date").alias("_batch_max"))
    earlier = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.max("_batch_max").over(earlier)
    if seen is not None:
        prior = F.greatest(prior, F.lit(seen))
    marks = per_batch.select("batch_date", F.date_sub(prior, allowance_days).alias("_watermark"))
    tagged = cleaned_sales.where(not_null_keys("store_id")).join(F.broadcast(marks), "batch_date", "left")
    late = F.coalesce(F.col("sale_date") < F.col("_watermark"), F.lit(False))
    return tagged.groupBy("store_id", "sale_date").agg(
        F.coalesce(F.sum(F.when(~late, F.col("net_sales"))), F.lit(0.0)).alias("on_time_net_sales"),
        F.count_if(late).alias("late_rows"),
    )


def store_week_over_week_sales(cleaned_sales: DataFrame) -> DataFrame:
    """Net sales per store and calendar week (weeks start on Monday), with the previous
    calendar week's net sales (NULL when the store sold nothing that week) and the
    relative change in percent (NULL without a previous week or when it was 0).

    The previous week is found by an equi-join on the week start shifted by seven days,
    so a week without sales is never mistaken for the one before.
    """
    weekly = (
        cleaned_sales.where(not_null_keys("store_id"))
        .groupBy("store_id", F.date_trunc("week", F.col("sale_date")).cast("date").alias("week_start"))
        .agg(F.sum("net_sales").alias("net_sales"))
    )
    previous = weekly.select(
        "store_id",
        F.date_add(F.col("week_start"), 7).alias("week_start"),
        F.col("net_sales").alias("previous_week_net_sales"),
    )
    joined = weekly.join(previous, ["store_id", "week_start"], "left")
    change = F.try_divide(F.col("net_sales") - F.col("previous_week_net_sales"), F.col("previous_week_net_sales")) * 100
    return joined.select(
        "store_id", "week_start", "net_sales", "previous_week_net_sales", change.alias("change_pct")
    )


def month_close_restatement(cleaned_sales: DataFrame) -> DataFrame:
    """Net sales per store and month as known at the month's end, and what later uploads added.

    ``cleaned_sales`` should hold each line once, with the first ``batch_date`` it came in.
    """
    late = F.col("batch_date") > F.last_day("sale_date")

    def amount(of: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, F.col("net_sales"))), F.lit(0.0))

    closed = cleaned_sales.where(not_null_keys("store_id", "sale_date")).groupBy("store_id", month_start(F.col("sale_date")).alias("month")).agg(
        amount(~late).alias("closed_net_sales"), amount(late).alias("late_net_sales"), F.count_if(late).alias("late_lines")
    )
    return closed.withColumn("restated_pct", F.try_divide("late_net_sales", "closed_net_sales") * 100)


def promotion_lift_by_code(cleaned_sales: DataFrame) -> DataFrame:
    """Mean daily revenue of each promotion code against what its products usually earn undiscounted.

    A product's usual revenue is its mean over the days on which it sold without a discount. For each
    day of a code, the usual revenues of the products it sold that day are added up, each once.
    Lines are summed by product and day before any join, so a product that is in most lines
    costs no more than others.
    """
    sales = cleaned_sales.where(not_null_keys("product_id", "sale_date"))
    usual = sales.where("discount = 0").groupBy("product_id", "sale_date").agg(F.sum("net_sales").alias("net_sales"))
    usual = usual.groupBy("product_id").agg(F.avg("net_sales").alias("usual"))
    promoted = sales.where("discount > 0 and promo_code is not null").groupBy("promo_code", "sale_date", "product_id").agg(F.sum("net_sales").alias("net_sales"))
    days = promoted.join(usual, "product_id", "left").groupBy("promo_code", "sale_date").agg(
        F.sum("net_sales").alias("promoted"), F.sum(F.coalesce("usual", F.lit(0.0))).alias("plain")
    )
    means = days.groupBy("promo_code").agg(
        F.count(F.lit(1)).alias("days"), F.avg("promoted").alias("promo_avg_daily_sales"), F.avg("plain").alias("plain_avg_daily_sales")
    )
    return means.withColumn("lift", F.try_divide("promo_avg_daily_sales", "plain_avg_daily_sales"))
