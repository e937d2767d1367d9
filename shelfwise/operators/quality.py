"""Data-quality checks over the landed tables: orphan and mismatched returns, reused
sale ids, unknown stores, sales after closure, per-batch defect counts, arrival delay,
and table and column profiles.

These read the raw landed rows (not the cleaned ones) unless stated otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import is_missing, not_null_keys

SALE_VALUE_COLUMNS = [
    "sale_id", "store_id", "product_id", "sale_date", "quantity",
    "unit_price", "discount", "promo_code", "cashier_note",
]


#: Lines that one task groups at most, about. More lines make more tasks, not larger ones.
LINES_PER_TASK = 250_000


def dealt_by(df: DataFrame, columns: Sequence[str], lines: int) -> DataFrame:
    """The rows of ``df``, about ``lines`` of them, shuffled by ``columns`` into tasks of a bounded size.

    Up to ``spark.shuffle.sort.bypassMergeThreshold`` tasks, Spark writes each row straight to its
    task's file. For more, the writing tasks first hold their whole input split in memory, which
    takes more than larger groups do. So beyond that number, tasks first grow up to tenfold.
    """
    context = df.sparkSession.sparkContext
    tasks = math.ceil(lines / LINES_PER_TASK)
    direct = int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    if tasks > direct:
        tasks = max(direct, math.ceil(tasks / 10))
    few = tasks <= context.defaultParallelism
    return df.repartition(*columns) if few else df.repartition(tasks, *columns)


def together(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows of ``df`` shuffled so that rows equal in ``columns`` are in one task, for grouping by them.

    For keys that hardly repeat. Grouping before the shuffle would then combine nothing, and hold
    a whole input split of them in memory. Measures are left out of the shuffle's key. The rows are
    counted first, which for a landed table takes no more than its files' footers.
    """
    kinds = dict(df.dtypes)
    return dealt_by(df, [c for c in columns if kinds[c] not in ("double", "float")], df.count())


def _latest_return_rows(returns: DataFrame) -> DataFrame:
    """One row per return id: the values of its latest batch, and its first batch date."""
    latest = F.max(F.struct("batch_date", "sale_id", "product_id", "return_date"))
    return returns.groupBy("return_id").agg(latest.alias("_l"), F.min("batch_date").alias("first_batch_date")).select(
        "return_id",
        F.col("_l.sale_id").alias("sale_id"),
        F.col("_l.product_id").alias("product_id"),
        F.col("_l.return_date").alias("return_date"),
        "first_batch_date",
    )


def orphan_returns(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Returns whose sale id is missing or matches no sale line at all."""
    ids = sales.where(not_null_keys("sale_id")).select("sale_id")
    latest = _latest_return_rows(returns)
    return latest.join(ids.hint("merge"), "sale_id", "left_anti").select(
        "return_id", "sale_id", "product_id", "return_date", "first_batch_date"
    )


def reused_sale_ids(sales: DataFrame) -> DataFrame:
    """Sale ids carried by lines that differ in content (batch date aside).

    Identical lines are collapsed first, then variants are counted per id. Lines are shuffled by
    their content and counted before the shuffle by id, so a heavily reused id never sends
    all its lines to one task.
    """
    variants = (
        together(sales.where(not_null_keys("sale_id")), SALE_VALUE_COLUMNS)
        .groupBy(*SALE_VALUE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        variants.groupBy("sale_id")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_rows").alias("rows"))
        .where(F.col("variants") >= 2)
    )


def unknown_store_rows(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Store ids on sale lines that are missing or not a known store, with the known
    store they match after trimming white space and upper-casing."""
    per_value = sales.groupBy("store_id").agg(F.count(F.lit(1)).alias("rows"))
    known = stores.select("store_id")
    unknown = per_value.join(F.broadcast(known), "store_id", "left_anti")
    normalized = F.upper(F.regexp_replace(F.col("store_id"), r"(?U)^\s+|\s+$", ""))
    keyed = unknown.withColumn("_norm", normalized)
    match = known.select(F.col("store_id").alias("normalized_match"))
    return keyed.join(F.broadcast(match), keyed["_norm"] == match["normalized_match"], "left").select(
        "store_id", "rows", "normalized_match"
    )


def product_mismatch_returns(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Returns linked to existing sale lines none of which carries the return's product."""
    latest = _latest_return_rows(returns).where(not_null_keys("sale_id")).select("return_id", "sale_id", "product_id")
    sale_products = sales.where(not_null_keys("sale_id")).select(
        F.col("sale_id").alias("_sid"), F.col("product_id").alias("_sale_product")
    ).distinct()
    joined = latest.join(sale_products.hint("merge"), latest["sale_id"] == sale_products["_sid"], "inner")
    per_return = joined.groupBy("return_id", "sale_id", "product_id").agg(
        F.max((F.col("_sale_product") == F.col("product_id")).cast("int")).alias("_same"),
        F.count_distinct("_sale_product").alias("sale_products"),
    )
    return per_return.where(F.coalesce(F.col("_same"), F.lit(0)) == 0).select(
        "return_id", "sale_id", "product_id", "sale_products"
    )


def sales_after_closure(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Per closed store, the sale lines dated after its closure."""
    closed = stores.where(F.col("closed_on").isNotNull()).select("store_id", "closed_on")
    late = sales.join(F.broadcast(closed), "store_id", "inner").where(F.col("sale_date") > F.col("closed_on"))
    return late.groupBy("store_id", "closed_on").agg(
        F.count(F.lit(1)).alias("lines"), F.max("sale_date").alias("last_sale_date")
    )


def _batch_quality(df: DataFrame, table: str, invalid, missing_key) -> DataFrame:
    """Rows, invalid rows, rows with a missing key and exact repeats per upload batch.

    Identical rows are collapsed first (NaN equals NaN in grouping), so repeats are the
    group sizes beyond one; the second aggregation is per batch and tiny.
    """
    groups = together(df, df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    return groups.groupBy("batch_date").agg(
        F.lit(table).alias("table_name"),
        F.sum(n).alias("rows"),
        F.sum(F.when(invalid, n).otherwise(0)).alias("invalid_rows"),
        F.sum(F.when(missing_key, n).otherwise(0)).alias("missing_key_rows"),
        F.sum(n - 1).alias("repeat_rows"),
    ).select("table_name", "batch_date", "rows", "invalid_rows", "missing_key_rows", "repeat_rows")


def data_quality_summary(sales: DataFrame, returns: DataFrame, stock: DataFrame) -> DataFrame:
    def not_positive(c: str):
        return is_missing(c) | (F.col(c) <= 0)

    s = _batch_quality(
        sales,
        "sale_records",
        not_positive("quantity") | not_positive("unit_price"),
        F.col("store_id").isNull() | F.col("product_id").isNull(),
    )
    r = _batch_quality(returns, "return_records", not_positive("return_quantity"), F.col("sale_id").isNull())
    k = _batch_quality(
        stock, "stock_snapshots", is_missing("stock_on_hand") | (F.col("stock_on_hand") < 0), F.lit(False)
    )
    return s.unionByName(r).unionByName(k)


def late_arrival_profile(sales: DataFrame, returns: DataFrame, stock: DataFrame) -> DataFrame:
    """Rows per table and number of days between the event date and its upload batch."""
    parts = [
        sales.select(F.lit("sale_records").alias("table_name"), F.datediff("batch_date", "sale_date").alias("lag_days")),
        returns.select(F.lit("return_records").alias("table_name"), F.datediff("batch_date", "return_date").alias("lag_days")),
        stock.select(F.lit("stock_snapshots").alias("table_name"), F.datediff("batch_date", "date").alias("lag_days")),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.groupBy("table_name", "lag_days").agg(F.count(F.lit(1)).alias("rows"))


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: Spark type name, non-missing values (NULL and NaN are
    missing) and the table's row count. One aggregation pass per table."""
    out = None
    for name, df in tables.items():
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        counts = [F.count(F.lit(1)).alias("_rows")]
        for c, t in types.items():
            present = F.col(c).isNotNull()
            if t in ("double", "float"):
                present = present & ~F.isnan(F.col(c))
            counts.append(F.count_if(present).alias(f"_nn_{c}"))
        one = df.agg(*counts)
        stacked = one.select(
            F.lit(name).alias("table_name"),
            F.explode(
                F.array(*[
                    F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), F.col(f"_nn_{c}").alias("non_null"))
                    for c, t in types.items()
                ])
            ).alias("_c"),
            F.col("_rows").alias("row_count"),
        ).select("table_name", "_c.column_name", "_c.data_type", "_c.non_null", "row_count")
        out = stacked if out is None else out.unionByName(stacked)
    return out


def column_width_profile(tables: Mapping[str, DataFrame], cap: int = 30) -> DataFrame:
    """Display width per column: the longest rendered value or the header, plus two,
    capped. Missing values render as empty text. One aggregation pass per table."""
    out = None
    for name, df in tables.items():
        widths = [
            F.max(F.length(F.coalesce(F.col(c).cast("string"), F.lit("")))).alias(f"_w_{i}")
            for i, c in enumerate(df.columns)
        ]
        one = df.agg(*widths)
        stacked = one.select(
            F.lit(name).alias("table_name"),
            F.explode(
                F.array(*[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.least(F.greatest(F.coalesce(F.col(f"_w_{i}"), F.lit(0)), F.lit(len(c))) + 2, F.lit(cap)).alias("width"),
                    )
                    for i, c in enumerate(df.columns)
                ])
            ).alias("_c"),
        ).select("table_name", "_c.column_name", F.col("_c.width").cast("int").alias("width"))
        out = stacked if out is None else out.unionByName(stacked)
    return out
