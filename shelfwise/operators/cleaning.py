"""Cleaning of the three landed tables.

The rules, including the ones that surprise at first sight:

* NaN counts as missing everywhere, so a missing quantity, price or stock fails every
  range test and its row is dropped.
* A missing discount becomes 0; discounts are not range-checked, so one above 1 gives
  negative revenue. Net sales are net of discount only, never of returns.
* A missing refund is imputed from the linked sale's unit price, else the product's
  mean price on the return date across all stores, else the mean price of all cleaned
  lines (0 without sales). No discount applies to imputed refunds.
* Returns link to sales by ``sale_id`` with NULL matching NULL. Capping pairs a return
  with every cleaned sale carrying its id, so a reused id yields several capped rows;
  the cap is tested row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import in_chunks, measure, times

#: Equal sale lines that one row stands for while returns are linked to them.
LINES_AT_ONCE = 64

# How a cleaned return's refund was set, in order of preference.
SUPPLIED = "supplied"
SALE_PRICE = "sale_price"
DAY_MEAN = "day_mean"
OVERALL_MEAN = "overall_mean"


def _positive(name: str) -> Column:
    """``name > 0`` with NULL and NaN failing; the plain comparison reaches the Parquet reader."""
    c = F.col(name)
    return (c > 0) & ~F.isnan(c)


def clean_sales(sales: DataFrame) -> DataFrame:
    """Sale lines with positive quantity and unit price, a filled discount and ``net_sales``.

    Every other column passes through unchanged; repeated lines and reused ids stay.
    """
    discount = F.coalesce(measure("discount"), F.lit(0.0))
    return (
        sales.where(_positive("quantity") & _positive("unit_price"))
        .withColumn("discount", discount)
        .withColumn("net_sales", F.col("quantity") * F.col("unit_price") * (1 - F.col("discount")))
    )


def clean_stock(stock: DataFrame) -> DataFrame:
    """Stock counts that are present and not negative; zero stays."""
    c = F.col("stock_on_hand")
    return stock.where((c >= 0) & ~F.isnan(c))


def valid_returns(returns: DataFrame) -> DataFrame:
    """Return lines with a present, positive return quantity."""
    return returns.where(_positive("return_quantity"))


def first_price_per_sale(cleaned_sales: DataFrame) -> DataFrame:
    """One unit price per ``sale_id`` (NULL ids form one group).

    The price is that of the earliest line, ties broken by the lowest price, so the
    lookup does not depend on row order.
    """
    first = F.min(F.struct("sale_date", "unit_price"))
    return cleaned_sales.groupBy("sale_id").agg(first.getField("unit_price").alias("unit_price"))


def daily_avg_price(cleaned_sales: DataFrame) -> DataFrame:
    """Plain mean unit price per sale date and product, over all stores."""
    return (
        cleaned_sales.where(F.col("product_id").isNotNull())
        .groupBy("sale_date", "product_id")
        .agg(F.avg("unit_price").alias("avg_unit_price"), F.count(F.lit(1)).alias("lines"))
    )


def global_avg_price(cleaned_sales: DataFrame) -> DataFrame:
    """One row: the plain mean unit price of all cleaned lines (0 without lines)."""
    return cleaned_sales.agg(
        F.coalesce(F.avg("unit_price"), F.lit(0.0)).alias("avg_unit_price"),
        F.count(F.lit(1)).alias("lines"),
    )


def _sales_by_id(cleaned_sales: DataFrame) -> DataFrame:
    """The sale columns that returns link to. Both joins against returns use exactly this
    projection, so Spark can shuffle the sales by id once and reuse the exchange."""
    return cleaned_sales.select("sale_id", "sale_date", "quantity", "unit_price")


def sales_linked_to_returns(cleaned_sales: DataFrame, returns: DataFrame) -> DataFrame:
    """The cleaned sale lines whose ``sale_id`` (NULL included) occurs among ``returns``.

    Only these lines can ever meet a return, so every return-side join can use them in
    place of all sales: the sales are shuffled by id once, for this semi-join, and the
    later joins and aggregations work on a small share of them. Each task looks the ids up in
    a table of its share of returned ids, so the sales are never sorted. Adaptive execution
    splits the partition of a hot id on the sales side of the semi-join.
    """
    ids = returns.select(F.col("sale_id").alias("_returned_id")).distinct().hint("shuffle_hash")
    sales = _sales_by_id(cleaned_sales)
    return sales.join(ids, sales["sale_id"].eqNullSafe(ids["_returned_id"]), "left_semi")


def refunds_with_source(
    cleaned_sales: DataFrame, returns: DataFrame, linked_sales: DataFrame | None = None
) -> DataFrame:
    """Valid returns with the refund filled in and a ``refund_source`` column.

    Three lookups feed the imputation. The per-id price comes from the sale lines linked
    to the returns (see :func:`sales_linked_to_returns`; pass them in to share them with
    capping); joined back it never multiplies rows, having one row per id. The per-day
    product mean is a left join on two keys, and the overall mean is a one-row table,
    broadcast.
    """
    kept = valid_returns(returns)
    supplied = measure("refund_amount")
    linked = linked_sales if linked_sales is not None else sales_linked_to_returns(cleaned_sales, kept)
    prices = first_price_per_sale(linked).select(
        F.col("sale_id").alias("_lookup_sale_id"), F.col("unit_price").alias("_sale_price")
    )
    daily = daily_avg_price(cleaned_sales).select(
        F.col("sale_date").alias("_day"),
        F.col("product_id").alias("_day_product"),
        F.col("avg_unit_price").alias("_day_price"),
    )
    overall = global_avg_price(cleaned_sales).select(F.col("avg_unit_price").alias("_all_price"))

    joined = (
        kept.crossJoin(F.broadcast(overall))
        .join(prices, kept["sale_id"].eqNullSafe(prices["_lookup_sale_id"]), "left")
        .join(
            daily.hint("merge"),
            (F.col("return_date") == F.col("_day")) & (F.col("product_id") == F.col("_day_product")),
            "left",
        )
    )
    price = F.coalesce(F.col("_sale_price"), F.col("_day_price"), F.col("_all_price"))
    refund = F.coalesce(supplied, F.col("return_quantity") * price)
    source = (
        F.when(supplied.isNotNull(), F.lit(SUPPLIED))
        .when(F.col("_sale_price").isNotNull(), F.lit(SALE_PRICE))
        .when(F.col("_day_price").isNotNull(), F.lit(DAY_MEAN))
        .otherwise(F.lit(OVERALL_MEAN))
    )
    columns = [refund.alias("refund_amount") if c == "refund_amount" else F.col(c) for c in kept.columns]
    return joined.select(*columns, source.alias("refund_source"))


def impute_refunds(
    cleaned_sales: DataFrame, returns: DataFrame, linked_sales: DataFrame | None = None
) -> DataFrame:
    """Valid returns with missing refunds imputed and ``return_value`` equal to the refund."""
    filled = refunds_with_source(cleaned_sales, returns, linked_sales).drop("refund_source")
    return filled.withColumn("return_value", F.col("refund_amount"))


def link_to_sales(returns: DataFrame, sales: DataFrame, how: str, buckets: int | None = None) -> DataFrame:
    """Join return rows to every sale row with the same ``sale_id``, NULL matching NULL.

    ``sales`` carries ``_link_id`` (its sale id) and the sale columns to attach; ``how`` is
    'left' (returns without a match kept once, sale columns NULL) or 'inner'.

    NULL ids are the hot key: every NULL return pairs with every NULL sale. So the join key is
    the id plus a salt. Equal NULL-id sale lines are counted, and large counts cut into parts. The
    parts are dealt over the salts, and a NULL-id return is copied into each
    salt. There are never more salts than such parts, so the copies are fewer than the pairs
    that have to come out anyway. Other ids use salt 0 on both sides. For a left join, a
    NULL-id return without any NULL-id sale has one salt and stays as it is.
    """
    spark = returns.sparkSession
    most = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    attached = [c for c in sales.columns if c != "_link_id"]
    no_id = sales.where("_link_id is null").groupBy("_link_id", *attached).agg(F.count(F.lit(1)).alias("_lines"))
    total = F.broadcast(no_id.agg(F.sum(F.ceil(F.col("_lines") / LINES_AT_ONCE)).alias("_parts")))  # NULL without such sales
    salts = F.greatest(F.lit(1), F.least(F.lit(most), F.coalesce(F.col("_parts"), F.lit(1)))).cast("int")
    parts = no_id.select("_link_id", *attached, F.posexplode(in_chunks(F.col("_lines"), LINES_AT_ONCE)).alias("_part", "_copies"))
    dealt = F.pmod(F.xxhash64("_part", *attached), salts).cast("int").alias("_sale_salt")
    parts = parts.crossJoin(total).select("_link_id", *attached, "_copies", dealt)
    others = sales.where("_link_id is not null").select("_link_id", *attached, F.lit(1).cast("long").alias("_copies"), F.lit(0).alias("_sale_salt"))
    salted_sales = others.union(parts)
    every = F.when(F.col("sale_id").isNull(), F.sequence(F.lit(0), salts - 1)).otherwise(F.array(F.lit(0)))
    salted_returns = returns.crossJoin(total).withColumn("_salt", F.explode(every))
    key = salted_returns["sale_id"].eqNullSafe(salted_sales["_link_id"]) & (F.col("_salt") == F.col("_sale_salt"))
    joined = salted_returns.join(salted_sales.hint("merge"), key, how)
    if how == "left":
        # A salt that got no part would keep its copy of a NULL-id return as unmatched.
        joined = joined.where(F.col("sale_id").isNotNull() | F.col("_copies").isNotNull() | F.col("_parts").isNull())
    copies = F.explode(times(F.coalesce("_copies", F.lit(1)))).alias("_copy")
    return joined.select(*returns.columns, *attached, copies).drop("_copy")


def cap_returns(cleaned_sales: DataFrame, imputed_returns: DataFrame) -> DataFrame:
    """Cap each return at the quantity of every cleaned sale line carrying its id.

    ``cleaned_sales`` may be all cleaned lines or just those linked to the returns
    (:func:`sales_linked_to_returns`); the result is the same. One row per (return,
    matching sale) pair; a return without a match passes through
    once. Where the returned quantity exceeds the sale's, the quantity becomes the
    sale's and the refund and value become that quantity times the sale's undiscounted
    price. The output has exactly the input's columns.
    """
    sales = _sales_by_id(cleaned_sales).select(
        F.col("sale_id").alias("_link_id"),
        F.col("quantity").alias("_sold_qty"),
        F.col("unit_price").alias("_sold_price"),
    )
    joined = link_to_sales(imputed_returns, sales, "left")
    exceeds = F.col("_sold_qty").isNotNull() & (F.col("return_quantity") > F.col("_sold_qty"))
    capped_refund = F.col("_sold_qty") * F.col("_sold_price")
    replaced = {
        "return_quantity": F.when(exceeds, F.col("_sold_qty")).otherwise(F.col("return_quantity")),
        "refund_amount": F.when(exceeds, capped_refund).otherwise(F.col("refund_amount")),
        "return_value": F.when(exceeds, capped_refund).otherwise(F.col("return_value")),
    }
    return joined.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in imputed_returns.columns])


def capped_return_totals(cleaned_sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Sums over the rows of :func:`cap_returns`, without building them.

    Equal returns and equal sale lines of an id are counted first, and each pair of such
    groups stands for all its row pairs. So an id shared by many lines, NULL above all,
    costs its distinct quantities and not the product of its lines. ``return_quantity`` and
    ``refund_amount`` are totals to sum up further, by ``product_id`` and ``return_date``.
    ``returns`` need refunds filled in only where ``refund_amount`` is used.
    """
    sales = (
        _sales_by_id(cleaned_sales)
        .groupBy(F.col("sale_id").alias("_link_id"), F.col("quantity").alias("_sold_qty"))
        .agg(F.count(F.lit(1)).alias("_sales"), F.sum(F.col("quantity") * F.col("unit_price")).alias("_sold_value"))
    )
    grouped = returns.groupBy("sale_id", "product_id", "return_date", "return_quantity").agg(
        F.count(F.lit(1)).alias("_returns"), F.sum("refund_amount").alias("refund_amount")
    )
    joined = link_to_sales(grouped, sales, "left")
    exceeds = F.col("_sold_qty").isNotNull() & (F.col("return_quantity") > F.col("_sold_qty"))
    copies = F.coalesce(F.col("_sales"), F.lit(1))
    quantity = F.when(exceeds, F.col("_sold_qty")).otherwise(F.col("return_quantity"))
    refund = F.when(exceeds, F.col("_sold_value") * F.col("_returns")).otherwise(F.col("refund_amount") * copies)
    return joined.select(
        "product_id",
        "return_date",
        (quantity * copies * F.col("_returns")).alias("return_quantity"),
        refund.alias("refund_amount"),
    )


def excess_return_lines(cleaned_sales: DataFrame, imputed_returns: DataFrame) -> DataFrame:
    """Return and sale pairs where the return asked for more than the sale sold."""
    sales = _sales_by_id(cleaned_sales).select(
        F.col("sale_id").alias("_link_id"), F.col("quantity").alias("sold_quantity"), F.col("unit_price").alias("_p")
    )
    joined = link_to_sales(imputed_returns, sales, "inner")
    return joined.where(F.col("return_quantity") > F.col("sold_quantity")).select(
        "return_id",
        "sale_id",
        F.col("return_quantity").alias("requested_quantity"),
        "sold_quantity",
        (F.col("sold_quantity") * F.col("_p")).alias("capped_refund"),
    )


def preprocess(sales: DataFrame, returns: DataFrame, stock: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cleaned sales, capped returns (cleaned against the cleaned sales) and cleaned stock."""
    cleaned = clean_sales(sales)
    linked = sales_linked_to_returns(cleaned, valid_returns(returns))
    capped = cap_returns(linked, impute_refunds(cleaned, returns, linked))
    return cleaned, capped, clean_stock(stock)
