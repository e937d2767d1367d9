"""Return metrics: return rates, refund sources, date anomalies and reason counts.

Sales and returns link by ``sale_id`` with NULL matching NULL, and a reused id links a
return to every sale carrying it. Where only counts are needed, both sides are first
collapsed to distinct (id, date) rows with multiplicities, so a hot id (NULL above all)
meets at most one row per date on each side instead of every line.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfwise.functions.columns import in_chunks, month_start, not_null_keys, percent_rounded, percent_text, times
from shelfwise.operators.cleaning import clean_sales, refunds_with_source, sales_linked_to_returns, valid_returns
from shelfwise.operators.merging import current_returns
from shelfwise.operators.quality import SALE_VALUE_COLUMNS

#: Tasks for each core that expand counted pairs into rows, so that no core waits long for another.
TASKS_PER_CORE = 4


def product_return_rates(cleaned_sales: DataFrame, capped_returns: DataFrame) -> DataFrame:
    """Units sold, units returned and the unrounded return rate per product.

    Returns count under their own product id, unmatched returns included, so rates above
    100% occur. Only products both sold and returned appear.
    """
    sold = (
        cleaned_sales.where(not_null_keys("product_id"))
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("total_sales_qty"))
    )
    returned = (
        capped_returns.where(not_null_keys("product_id"))
        .groupBy("product_id")
        .agg(F.sum("return_quantity").alias("total_return_qty"))
    )
    return sold.join(returned, "product_id", "inner").select(
        "product_id",
        "total_sales_qty",
        "total_return_qty",
        (F.try_divide(F.col("total_return_qty"), F.col("total_sales_qty")) * 100).alias("return_rate_pct"),
    )


def top_return_rates(rates: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products with the highest rounded return rate, rate as text ('15.62%')."""
    rounded = rates.withColumn("_rate", percent_rounded(F.col("total_return_qty"), F.col("total_sales_qty")))
    top = rounded.orderBy(F.col("_rate").desc(), F.col("product_id").asc()).limit(n)
    return top.select("product_id", "total_sales_qty", "total_return_qty", percent_text(F.col("_rate")).alias("return_rate"))


def refund_imputation_tiers(cleaned_sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Cleaned returns counted by how their refund was set, with the refund total."""
    return (
        refunds_with_source(cleaned_sales, returns)
        .groupBy(F.col("refund_source").alias("source"))
        .agg(F.count(F.lit(1)).alias("returns"), F.sum("refund_amount").alias("refund_total"))
    )


def _sales_by_id_date(cleaned_sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Distinct (sale_id, sale_date) with line counts, plus the id's total line count,
    for the sale lines linked to ``returns`` only."""
    linked = sales_linked_to_returns(cleaned_sales, returns)
    per_date = linked.groupBy("sale_id", "sale_date").agg(F.count(F.lit(1)).alias("_sales"))
    id_total = F.sum("_sales").over(Window.partitionBy("sale_id"))
    return per_date.select(F.col("sale_id").alias("_s_id"), "sale_date", "_sales", id_total.alias("_id_sales"))


def return_date_anomaly_pairs(cleaned_sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Linked sale and capped-return pairs whose return is dated before the sale.

    ``returns`` are the valid (cleaned) returns. Capping turns a return into one row per
    sale carrying its id without changing id or date, so each (sale line, return line)
    pair appears once per sale line of the id; the multiplicities are applied with an
    explode after the join instead of joining every copy.
    """
    sales = _sales_by_id_date(cleaned_sales, returns)
    rets = returns.groupBy("sale_id", "return_id", "return_date").agg(F.count(F.lit(1)).alias("_returns"))
    pairs = rets.join(sales.hint("merge"), rets["sale_id"].eqNullSafe(sales["_s_id"]), "inner").where(
        F.col("return_date") < F.col("sale_date")
    )
    # The joined rows are few (distinct id, date and return combinations), but a hot id
    # expands one of them into many pairs. Its counts are cut into parts first, and the parts
    # dealt over tasks; only there are they expanded, one factor at a time. The number of tasks is
    # given, as Spark would merge them by the size of the few rows they read. The id's lines
    # come last: they are the largest factor, and each step costs something for every row it gets.
    parts, spread = [], pairs.withColumn("days_early", F.datediff("sale_date", "return_date"))
    for factor in ("_sales", "_id_sales"):
        spread = spread.select("*", F.posexplode(in_chunks(F.col(factor), 1000)).alias(f"_part{factor}", f"_some{factor}"))
        parts.append(f"_part{factor}")
    tasks = TASKS_PER_CORE * returns.sparkSession.sparkContext.defaultParallelism
    spread = spread.repartition(tasks, "sale_id", "return_id", "sale_date", "return_date", *parts)
    columns = ["sale_id", "return_id", "sale_date", "return_date", "days_early"]
    factors = ["_returns", "_some_sales", "_some_id_sales"]
    for i, factor in enumerate(factors):
        spread = spread.select(*columns, *factors[i + 1:], F.explode(times(F.col(factor))).alias("_copy"))
    return spread.select(*columns)


def return_date_anomaly_count(cleaned_sales: DataFrame, returns: DataFrame) -> DataFrame:
    """One row: the number of pairs counted by :func:`return_date_anomaly_pairs`."""
    sales = _sales_by_id_date(cleaned_sales, returns)
    rets = returns.groupBy("sale_id", "return_date").agg(F.count(F.lit(1)).alias("_returns"))
    pairs = rets.join(sales.hint("merge"), rets["sale_id"].eqNullSafe(sales["_s_id"]), "inner").where(
        F.col("return_date") < F.col("sale_date")
    )
    total = F.sum(F.col("_sales") * F.col("_id_sales") * F.col("_returns"))
    return pairs.agg(F.coalesce(total, F.lit(0)).cast("bigint").alias("anomaly_count"))


def return_rate_by_store(cleaned_sales: DataFrame, imputed_returns: DataFrame) -> DataFrame:
    """Units sold and returned per store, each return attributed to one linked sale.

    A return's sale is the earliest line with its id (then lowest price, then smallest
    store); its quantity counts at most that sale's quantity. Only sale lines whose id
    occurs among the returns are aggregated for that lookup (a semi-join first).
    """
    sold = (
        cleaned_sales.where(not_null_keys("store_id"))
        .groupBy("store_id")
        .agg(F.sum("quantity").alias("units_sold"))
    )
    first = F.min(F.struct("sale_date", "unit_price", "store_id", "quantity"))
    returned_ids = imputed_returns.where(not_null_keys("sale_id")).select(F.col("sale_id").alias("_rid")).distinct()
    candidates = cleaned_sales.where(not_null_keys("sale_id")).join(
        returned_ids, F.col("sale_id") == F.col("_rid"), "left_semi"
    )
    linked = (
        candidates.groupBy("sale_id")
        .agg(first.alias("_first"))
        .select(
            F.col("sale_id").alias("_link_id"),
            F.col("_first.store_id").alias("_store"),
            F.col("_first.quantity").alias("_qty"),
        )
    )
    returned = (
        imputed_returns.where(not_null_keys("sale_id"))
        .join(linked.hint("merge"), F.col("sale_id") == F.col("_link_id"), "inner")
        .groupBy(F.col("_store").alias("store_id"))
        .agg(F.sum(F.least(F.col("return_quantity"), F.col("_qty"))).alias("units_returned"))
    )
    out = sold.join(returned, "store_id", "left")
    units_returned = F.coalesce(F.col("units_returned"), F.lit(0.0))
    return out.select(
        "store_id",
        "units_sold",
        units_returned.alias("units_returned"),
        (F.try_divide(units_returned, F.col("units_sold")) * 100).alias("return_rate_pct"),
    )


def net_revenue_after_refunds(cleaned_sales: DataFrame, capped_returns: DataFrame) -> DataFrame:
    """Revenue less refunds per product and month; a side missing in a month is 0."""
    revenue = (
        cleaned_sales.where(not_null_keys("product_id"))
        .groupBy("product_id", month_start(F.col("sale_date")).alias("month"))
        .agg(F.sum("net_sales").alias("net_sales"))
    )
    refunds = (
        capped_returns.where(not_null_keys("product_id"))
        .groupBy("product_id", month_start(F.col("return_date")).alias("month"))
        .agg(F.sum("refund_amount").alias("refunds"))
    )
    both = revenue.join(refunds, ["product_id", "month"], "full")
    net = F.coalesce(F.col("net_sales"), F.lit(0.0))
    ref = F.coalesce(F.col("refunds"), F.lit(0.0))
    return both.select("product_id", "month", net.alias("net_sales"), ref.alias("refunds"), (net - ref).alias("net_after_refunds"))


def normalize_reason(text: str | None) -> str:
    """Reason key: Unicode compatibility form (full-width to plain), lower case, trimmed,
    inner white space collapsed; missing or empty becomes 'unknown'."""
    if text is None:
        return "unknown"
    key = " ".join(unicodedata.normalize("NFKC", text).lower().split())
    return key or "unknown"


@F.pandas_udf(StringType())
def _reason_key(reasons: pd.Series) -> pd.Series:
    return reasons.map(lambda r: normalize_reason(None if pd.isna(r) else r))


def returns_by_reason(imputed_returns: DataFrame) -> DataFrame:
    """Lines and units per normalised return reason.

    Lines are first counted per raw reason text, so the normalisation (a vectorised
    Python function, since Spark has no Unicode normalisation) runs once per distinct
    text rather than once per line.
    """
    raw = imputed_returns.groupBy("reason").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("return_quantity").alias("_units")
    )
    return (
        raw.withColumn("reason_key", _reason_key(F.col("reason")))
        .groupBy("reason_key")
        .agg(F.sum("_lines").alias("lines"), F.sum("_units").alias("units"))
    )


def return_reason_by_product(imputed_returns: DataFrame) -> DataFrame:
    """Lines and units per product and normalised return reason.

    Lines are counted per product and raw reason text first; the distinct texts get
    their key once (see :func:`returns_by_reason`) and are joined back, so the Python
    normalisation never runs per line.
    """
    raw = (
        imputed_returns.where(not_null_keys("product_id"))
        .groupBy("product_id", "reason")
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("return_quantity").alias("_units"))
    )
    keys = raw.select(F.col("reason").alias("_text")).distinct().withColumn("reason_key", _reason_key(F.col("_text")))
    keyed = raw.join(keys, raw["reason"].eqNullSafe(keys["_text"]), "inner")
    return keyed.groupBy("product_id", "reason_key").agg(F.sum("_lines").alias("lines"), F.sum("_units").alias("units"))


def refund_leakage(cleaned_sales: DataFrame, imputed_returns: DataFrame) -> DataFrame:
    """Refunds of capped returns above what customers paid after discount, per selling store and month.

    Every return meets every sale with its id, as in capping; missing ids link nothing. What a
    refund falls short of the paid value never makes up for another's excess, so the excess
    is taken pair by pair. Equal returns and equal sales are counted first, and two such
    groups stand for all their pairs: an id that many lines share costs its distinct values.
    """
    sales = cleaned_sales.where("sale_id is not null").groupBy("sale_id", "store_id", "quantity", "unit_price", "discount").agg(F.count(F.lit(1)).alias("_sales"))
    returns = imputed_returns.where(not_null_keys("sale_id", "return_date")).groupBy(
        "sale_id", month_start(F.col("return_date")).alias("month"), "return_quantity", "refund_amount"
    ).agg(F.count(F.lit(1)).alias("_returns"))
    capped = F.col("return_quantity") > F.col("quantity")
    refund = F.when(capped, F.col("quantity") * F.col("unit_price")).otherwise(F.col("refund_amount"))
    paid = F.least("return_quantity", "quantity") * F.col("unit_price") * (1 - F.col("discount"))
    pairs = returns.join(sales.where("store_id is not null"), "sale_id").select(
        "store_id", "month", (F.col("_sales") * F.col("_returns")).alias("n"), refund.alias("refund"), paid.alias("paid")
    )
    excess = F.col("refund") - F.col("paid")
    return pairs.groupBy("store_id", "month").agg(
        F.sum("n").alias("returns"), F.sum(F.col("refund") * F.col("n")).alias("refunds"), F.sum(F.col("paid") * F.col("n")).alias("paid_value"),
        F.sum(F.when(excess > 0.000001, excess * F.col("n")).otherwise(0.0)).alias("leakage"),
    )


def over_returned_sales(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Sales whose returns together exceed the quantity sold, from landed lines.

    Re-sent and repeated lines count once on both sides. Only sales with a returned id are merged;
    they are shuffled by id, which serves the merge and the sums as well.
    """
    returned = valid_returns(current_returns(returns)).where("sale_id is not null").groupBy("sale_id").agg(
        F.sum("return_quantity").alias("returned_quantity"), F.count(F.lit(1)).alias("return_lines")
    )
    lines = clean_sales(sales).join(returned.select("sale_id").hint("merge"), "sale_id", "left_semi")
    sold = lines.groupBy(*SALE_VALUE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).groupBy("sale_id").agg(F.sum("quantity").alias("sold_quantity"))
    excess = F.col("returned_quantity") - F.col("sold_quantity")
    return sold.join(returned, "sale_id").where(excess > 0.0005).select(
        "sale_id", "sold_quantity", "returned_quantity", excess.alias("excess_quantity"), "return_lines"
    )
