"""The report job: clean the landed tables, compute the five report metrics and
publish them together as one run-dated bundle of tables.

The bundle is ``<out>/<prefix>_<yyyyMMdd>/<table>/`` with the run date, not a date
from the data. All tables are first written to a staging folder of the run; only when
every table is complete is the whole folder moved into place, and an earlier bundle of the
same day aside. So a bundle is always from one run, wherever a run is stopped.

The cleaned sales are written once and read back, which cuts the lineage and keeps an
executor loss from recomputing the cleaning. Most metrics start from sums of them, which are
made in one pass and written as well.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import format_measures
from shelfwise.operators import cleaning, inventory, returns_metrics, sales_metrics
from shelfwise.sources import storage

REPORT_PREFIX = "retail_report"
REPORT_TABLES = (
    "daily_net_sales",
    "product_return_rate_top",
    "slowest_turnover_top",
    "promotion_effect",
    "abc_classification",
)
TOP_RETURN_RATES = 5
TOP_SLOW_MOVERS = 10


def write_cleaned(
    spark: SparkSession, sales: DataFrame, returns: DataFrame, stock: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Write cleaned sales, capped returns (cleaned against the cleaned sales) and cleaned
    stock under ``folder`` and return them read back."""
    cleaned = cleaning.clean_sales(sales)
    cleaned.write.mode("overwrite").parquet(f"{folder}/sales")
    cleaned_back = spark.read.parquet(f"{folder}/sales")
    linked = cleaning.sales_linked_to_returns(cleaned_back, cleaning.valid_returns(returns))
    capped = cleaning.cap_returns(linked, cleaning.impute_refunds(cleaned_back, returns, linked))
    capped.write.mode("overwrite").parquet(f"{folder}/returns")
    cleaning.clean_stock(stock).write.mode("overwrite").parquet(f"{folder}/inventory")
    return {name: spark.read.parquet(f"{folder}/{name}") for name in ("sales", "returns", "inventory")}


def cleaned_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per cleaned table: row count and sum of its quantity column."""
    measure = {"sales": "quantity", "returns": "return_quantity", "inventory": "stock_on_hand"}
    out = None
    for name, df in tables.items():
        part = df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.sum(measure[name]).cast("double").alias("quantity_sum"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def report_tables(cleaned: DataFrame, capped: DataFrame, stock: DataFrame, sums: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five report metrics over cleaned tables; ``capped`` may hold totals of capped returns.

    With ``sums`` of the cleaned sales (see :func:`sales_metrics.summed_sales`), only the turnover reads
    the lines: by store and product, they hardly get fewer.
    """
    sales = {name: cleaned if sums is None else sums.where(F.col("summed_by") == name) for name in sales_metrics.SUM_KEYS}
    rates = returns_metrics.product_return_rates(sales["product"], capped)
    turnover = inventory.inventory_turnover(cleaned, stock)
    return {
        "daily_net_sales": sales_metrics.daily_net_sales(sales["day"]),
        "product_return_rate_top": returns_metrics.top_return_rates(rates, TOP_RETURN_RATES),
        "slowest_turnover_top": inventory.slowest_turnover(turnover, TOP_SLOW_MOVERS),
        "promotion_effect": sales_metrics.promotion_effect(sales["discount"], "store_id"),
        "abc_classification": sales_metrics.abc_classification(sales["product"]),
    }


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this run created."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def publish_bundle(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    out_dir: str,
    prefix: str = REPORT_PREFIX,
    run_date: dt.date | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write ``tables`` as one bundle under ``<out_dir>/<prefix>_<yyyyMMdd>/`` and
    return one row per table with its row count.

    ``file_format`` 'csv' writes text tables with a header and every measure rendered
    with two decimals; 'parquet' keeps the typed values."""
    day = run_date or dt.date.today()
    bundle = f"{out_dir.rstrip('/')}/{prefix}_{day:%Y%m%d}"
    staging = f"{out_dir.rstrip('/')}/_staging/{prefix}_{day:%Y%m%d}_{uuid.uuid4().hex}"
    counts = []
    for name, df in tables.items():
        if file_format == "csv":
            format_measures(df).write.option("header", True).csv(f"{staging}/{name}")
            written = spark.read.schema(format_measures(df).schema).option("header", True).option("multiLine", True).csv(f"{staging}/{name}")
        else:
            df.write.parquet(f"{staging}/{name}")
            written = spark.read.schema(df.schema).parquet(f"{staging}/{name}")
        counts.append((name, written.count()))
    storage.put_in_place(spark, staging, bundle)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def report_of(
    cleaned: DataFrame, returns: DataFrame, stock: DataFrame, linked: DataFrame | None = None, sums: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The five report metrics over cleaned sales and landed or merged returns and stock.

    ``linked`` may hold the cleaned sales that any of the returns name, and ``sums`` those of the
    cleaned sales, if they are known.
    """
    valid = cleaning.valid_returns(returns)
    linked = cleaning.sales_linked_to_returns(cleaned, valid) if linked is None else linked
    returned = cleaning.capped_return_totals(linked, valid)
    return report_tables(cleaned, returned, cleaning.clean_stock(stock), sums)


def clean_and_report(
    spark: SparkSession, sales: DataFrame, returns: DataFrame, stock: DataFrame, work: str, stored: bool = False
) -> dict[str, DataFrame]:
    """The five report metrics over landed or merged tables; sums of the cleaned sales are written under ``work``.

    So are the cleaned sales, unless ``sales`` are ``stored`` as a table, which is as quickly cleaned as read.
    """
    cleaned = cleaning.clean_sales(sales)
    if not stored:
        cleaned = storage.stored_rows(cleaned, f"{work}/sales")
    sums = storage.stored_rows(sales_metrics.summed_sales(cleaned), f"{work}/sums")
    return report_of(cleaned, returns, stock, sums=sums)


def run_report(
    spark: SparkSession,
    sales: DataFrame,
    returns: DataFrame,
    stock: DataFrame,
    out_dir: str,
    extra: Mapping[str, DataFrame] | None = None,
    run_date: dt.date | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Clean, compute the five metrics and publish them (plus ``extra`` tables)."""
    work = f"{out_dir.rstrip('/')}/_work/{uuid.uuid4().hex}"
    tables = clean_and_report(spark, sales, returns, stock, work)
    tables.update(extra or {})
    result = publish_bundle(spark, tables, out_dir, run_date=run_date, file_format=file_format)
    delete_own(spark, work)
    return result
