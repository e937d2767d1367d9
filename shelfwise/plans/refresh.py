"""The standing report: new upload batches go into lasting current tables, and the report is
published again from these.

Current tables, report tables and the last batch that they include change in one commit (see
:mod:`shelfwise.sources.snapshots`). A stopped run is repeated from the last commit, so no
batch is skipped or counted twice, and readers never see tables of two runs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import cleaning, merging, sales_metrics
from shelfwise.plans.batches import arrivals, merge_buckets, stored_rows
from shelfwise.plans.report import REPORT_PREFIX, REPORT_TABLES, clean_and_report, delete_own, report_of
from shelfwise.sources.snapshots import Commit, Snapshots, write_table

#: The column whose sum stands for each report table in the summary.
TOTALS = dict(zip(REPORT_TABLES, ("daily_net_sales", "total_return_qty", "avg_inventory", "promo_avg_daily_sales", "revenue")))

#: The columns that tell the rows of a report table apart, where it has them.
ROW_KEYS = {"store_id": "string", "product_id": "string", "sale_date": "date"}
SAME_NUMBER = 1e-9


def current_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The current tables ``sales``, ``returns`` and ``stock`` and the report tables, all of one run."""
    tables = Snapshots(spark, folder).latest().tables
    return {name.removesuffix(".current"): t.read(spark) for name, t in tables.items() if "." not in name or name.endswith(".current")}


def summary(spark: SparkSession, commit: Commit) -> DataFrame:
    """One row per report table: its number of rows and the sum of its main measure."""
    parts = [
        commit.tables[name].read(spark).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(total), F.lit(0.0)).cast("double").alias("total")
        )
        for name, total in TOTALS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def refresh_report(
    spark: SparkSession, sales: DataFrame, returns: DataFrame, stock: DataFrame, folder: str,
    run_date: dt.date | None = None, max_batches: int | None = None,
) -> DataFrame:
    """Add the batches after the last committed one to the tables under ``folder`` and renew the report.

    Batches are dates of upload, taken in order, at most ``max_batches`` of them. Each line counts
    once in the current tables, however often it was sent. The report's tables go to
    ``<folder>/retail_report_<yyyyMMdd>/<run>/<table>``. Without new batches the report stays,
    unless it is from another day. Returns :func:`summary`.
    """
    store, day = Snapshots(spark, folder), run_date or dt.date.today()
    last = store.latest()
    landed = {"sales": (sales, merging.sale_merge()), "returns": (returns, merging.return_merge()), "stock": (stock, merging.stock_merge())}
    since = F.lit(last.facts.get("last_batch")).cast("date")
    new = F.col("batch_date").isNotNull() & (since.isNull() | (F.col("batch_date") > since))
    arriving = {name: arrivals(df.where(new), rule) for name, (df, rule) in landed.items()}
    pending = sorted({r["batch_date"] for rows in arriving.values() for r in rows})[:max_batches]
    if last.tables and not pending and last.facts["run_date"] == day.isoformat():
        return summary(spark, last)

    run, tables = store.run_folder(), dict(last.tables)
    for name, (df, rule) in landed.items():
        if pending or f"{name}.current" not in tables:
            added = df.where(F.col("batch_date").between(pending[0], pending[-1]) if pending else F.lit(False))
            known = {part: tables[f"{name}.{part}"] for part in ("state", "current", "batches") if f"{name}.{part}" in tables}
            merged = merge_buckets(spark, added, known, rule, f"{run}/{name}", [r for r in arriving[name] if r["batch_date"] <= pending[-1]])
            tables |= {f"{name}.{part}": table for part, table in merged.items()}
    current = [tables[f"{name}.current"].read(spark) for name in landed]
    made, published = clean_and_report(spark, *current, f"{run}/work", stored=True), store.run_folder(f"{REPORT_PREFIX}_{day:%Y%m%d}")
    tables |= {name: write_table(df, f"{published}/{name}") for name, df in made.items()}
    delete_own(spark, f"{run}/work")
    upto = pending[-1].isoformat() if pending else last.facts.get("last_batch")
    return summary(spark, store.commit(last, tables, {"last_batch": upto, "run_date": day.isoformat()}))


def report_as_of(
    lines: DataFrame, linked: DataFrame, returns: DataFrame, stock: DataFrame, day: dt.date, work: str
) -> dict[str, DataFrame]:
    """The report tables as a refresh on ``day`` would have made them.

    ``lines`` are cleaned sales, each once with the first ``batch_date`` it came in: those known on
    ``day`` came by then, whatever was uploaded later. ``linked`` are those that returns name.
    Returns and stock are as landed. Sums of the lines are written under ``work``.
    """
    known = F.col("batch_date") <= F.lit(day)
    merged = [rule.to_current(rule.to_state(df.where(known))) for df, rule in ((returns, merging.return_merge()), (stock, merging.stock_merge()))]
    sums = stored_rows(sales_metrics.summed_sales(lines.where(known)), f"{work}/sums")
    return report_of(lines.where(known), *merged, linked.where(known), sums)


def changed_rows(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows of one report table that were added, removed or changed, with its main measure before and after."""
    keys = [c for c in ROW_KEYS if c in old.columns]
    sides = [df.select(F.struct(*[F.col(c) for c in df.columns]).alias(side), *[F.col(c).alias(f"{side}_{c}") for c in keys]) for df, side in ((old, "old"), (new, "new"))]
    same_key = reduce(lambda a, b: a & b, [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in keys])

    def same(column: str, kind: str):
        a, b = F.col("old")[column], F.col("new")[column]
        close = F.abs(a - b) <= SAME_NUMBER * F.least(F.abs(a), F.abs(b)) if kind == "double" else F.lit(False)
        return a.eqNullSafe(b) | F.coalesce(close, F.lit(False))

    alike = reduce(lambda a, b: a & b, [same(c, kind) for c, kind in old.dtypes if c not in keys])
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~alike, "changed")
    pick = [F.coalesce(f"new_{c}", f"old_{c}").alias(c) if c in keys else F.lit(None).cast(kind).alias(c) for c, kind in ROW_KEYS.items()]
    values = [F.col(side)[TOTALS[name]].cast("double").alias(f"{side}_value") for side in ("old", "new")]
    joined = sides[0].join(sides[1], same_key, "full")
    return joined.select(F.lit(name).alias("table_name"), *pick, change.alias("change"), *values).where("change is not null")


def compare_reports(
    spark: SparkSession, sales: DataFrame, returns: DataFrame, stock: DataFrame, folder: str,
    earlier: dt.date = dt.date(2022, 11, 30), later: dt.date = dt.date(2022, 12, 31),
) -> DataFrame:
    """Every row of the five report tables that differs between what was known on two dates.

    Explains why published figures moved: late, re-sent and corrected lines change past days. The
    result is written under ``folder``. Sales are merged and cleaned once for both dates, and deleted again.
    """
    work = f"{folder}/_work/{uuid.uuid4().hex}"
    uploaded = sales.where(F.col("batch_date") <= F.lit(max(earlier, later)))
    lines = stored_rows(cleaning.clean_sales(merging.merged_sales(uploaded)), work)
    named = returns.select(F.col("sale_id").alias("named")).distinct()
    by_id = lines.select("sale_id", "sale_date", "quantity", "unit_price", "batch_date")
    linked = stored_rows(by_id.join(named, F.col("sale_id").eqNullSafe(F.col("named")), "left_semi"), work)
    old, new = (report_as_of(lines, linked, returns, stock, day, work) for day in (earlier, later))
    found = stored_rows(reduce(DataFrame.unionByName, [changed_rows(name, old[name], new[name]) for name in REPORT_TABLES]), f"{folder}/changes")
    delete_own(spark, work)
    return found
