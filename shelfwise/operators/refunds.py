"""Refunds that need a second look: returns without a sale, and refunds still to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import measure, not_null_keys
from shelfwise.operators.cleaning import sales_linked_to_returns, valid_returns
from shelfwise.operators.inventory import YEAR_END
from shelfwise.operators.merging import current_returns
from shelfwise.operators.quality import together

#: Half a cent, with room for floating-point error.
REFUND_TOLERANCE = 0.00500001
LESS_IS_ZERO = 0.000001


def _offers(cleaned_sales: DataFrame) -> DataFrame:
    """The sale lines of each product, day and price that a return could name.

    A line with at least the quantity and a smaller id always wins over another, so only lines
    that none beats are kept. However many lines a product sells, few are left of each day.
    """
    price = ["product_id", "sale_date", "unit_price", "discount"]
    lines = together(cleaned_sales.where(not_null_keys("sale_id", "product_id")), ["product_id", "sale_date"]).groupBy(*price, "quantity").agg(F.min("sale_id").alias("likely_sale_id"))
    larger = Window.partitionBy(*price).orderBy(F.desc("quantity")).rowsBetween(Window.unboundedPreceding, -1)
    best = F.min("likely_sale_id").over(larger)
    return lines.withColumn("_best", best).where(F.col("_best").isNull() | (F.col("likely_sale_id") < F.col("_best"))).drop("_best")


def link_orphan_returns(sales: DataFrame, cleaned_sales: DataFrame, returns: DataFrame) -> DataFrame:
    """The most likely sale of each return whose sale id is missing or unknown.

    It is a sale of the product up to the return date, of at least the returned quantity. One whose
    paid value equals the refund comes first (``basis`` is 'refund', else 'date'), then the latest,
    then the smallest id. Returns without such a sale stay, with NULLs. Returns that ask for the
    same are looked up once, so the pairs compared per product grow with the calendar and its
    prices, not with its sales.
    """
    known = sales.where(not_null_keys("sale_id")).select("sale_id")
    orphans = valid_returns(current_returns(returns)).join(known.hint("merge"), "sale_id", "left_anti")
    orphans = orphans.select("return_id", "product_id", "return_date", "return_quantity", measure("refund_amount").alias("refund"))
    asked = ["product_id", "return_date", "return_quantity", "refund"]
    cases = orphans.select(*asked).distinct()
    pairs = cases.join(_offers(cleaned_sales), "product_id").where("sale_date <= return_date and quantity >= return_quantity")
    paid = F.col("return_quantity") * F.col("unit_price") * (1 - F.col("discount"))
    off = ~F.coalesce(F.abs(F.col("refund") - paid) <= REFUND_TOLERANCE, F.lit(False))
    best = F.min(F.struct(off.alias("off"), (-F.unix_date("sale_date")).alias("late"), "likely_sale_id", "sale_date")).alias("best")
    found = pairs.groupBy(*asked).agg(best).select("best", *[F.col(c).alias(f"_{c}") for c in asked])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) if c == "refund" else F.col(c) == F.col(f"_{c}") for c in asked]
    return orphans.join(found, same, "left").select(
        "return_id", "product_id", "return_date", "best.likely_sale_id", "best.sale_date",
        F.when(F.col("best.off"), "date").when(~F.col("best.off"), "refund").alias("basis"),
    )


def refund_provision(cleaned_sales: DataFrame, returns: DataFrame, closing: dt.date = YEAR_END) -> DataFrame:
    """Refunds known and expected for each sale month of the year that ends with ``closing``.

    Only rows uploaded by then count. Refunds of a month come in over the following ones. How much
    they grew from one age in months to the next is taken from all months old enough, and carries the
    younger ones forward (chain ladder). After the grouping by month and age, 144 cells are left.
    """
    merged = valid_returns(current_returns(returns.where(F.col("batch_date") <= F.lit(closing))))
    merged = merged.where("sale_id is not null")
    linked = sales_linked_to_returns(cleaned_sales.where((F.col("batch_date") <= F.lit(closing)) & F.col("sale_id").isNotNull()), merged)
    first = linked.groupBy("sale_id").agg(F.min(F.struct("sale_date", "unit_price")).alias("sale"))
    in_year = merged.join(first, "sale_id").where(F.year("sale.sale_date") == closing.year)
    age = 12 * (F.year("first_batch_date") - F.year("sale.sale_date")) + F.month("first_batch_date") - F.month("sale.sale_date")
    refund = F.coalesce(measure("refund_amount"), F.col("return_quantity") * F.col("sale.unit_price"))
    sums = in_year.groupBy(F.month("sale.sale_date").alias("m"), F.greatest(age, F.lit(0)).alias("age")).agg(F.sum(refund).alias("refunds"))

    spark = cleaned_sales.sparkSession
    cells = spark.range(1, 13).select(F.col("id").cast("int").alias("m"), F.explode(F.sequence(F.lit(0), F.lit(11))).alias("age"))
    by_age = Window.partitionBy("m").orderBy("age")
    known = cells.join(sums, ["m", "age"], "left").select("m", "age", F.coalesce(F.sum("refunds").over(by_age), F.lit(0.0)).alias("known"))
    steps = known.withColumn("next", F.lead("known").over(by_age)).where("m <= 11 - age")
    growth = steps.groupBy(F.col("age").alias("step")).agg(F.coalesce(F.try_divide(F.sum("next"), F.sum("known")), F.lit(1.0)).alias("growth"))
    now = known.where("age = 12 - m")
    ahead = now.join(growth, F.col("step").between(F.col("age"), F.lit(10)), "left").groupBy("m", "known")
    expected = ahead.agg(F.coalesce(F.product("growth"), F.lit(1.0)).alias("factor")).withColumn("expected", F.col("known") * F.col("factor"))
    provision = F.col("expected") - F.col("known")
    return expected.select(
        F.make_date(F.lit(closing.year), "m", F.lit(1)).alias("month"), F.col("known").alias("known_refunds"), F.col("expected").alias("expected_refunds"),
        F.when(F.abs(provision) < LESS_IS_ZERO, 0.0).otherwise(provision).alias("provision"),
    )
