"""Persistent tables fed by upload batches: batch merges, incrementally maintained daily
net sales and loading the upload files of one date.

Every write goes to a folder given by the caller. Re-running any of these with the same
input leaves the same tables: merges replace whole batches and rewrite only the buckets these
touch, and tables advance only through commit files that are created once and never rewritten.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import merging
from shelfwise.operators.cleaning import clean_sales
from shelfwise.operators.sales_metrics import daily_net_sales
from shelfwise.sources import storage, uploads
from shelfwise.sources.snapshots import Snapshots, Table, write_table
from shelfwise.sources.storage import stored_rows


def arrivals(incoming: DataFrame, rule: merging.Merge) -> list[Row]:
    """The number of ``lines`` for each ``bucket`` and ``batch_date``, bounded by the calendar and the number of buckets."""
    return incoming.groupBy(rule.bucket.cast("string").alias("bucket"), "batch_date").agg(F.count(F.lit(1)).alias("lines")).collect()


def merge_buckets(
    spark: SparkSession, incoming: DataFrame, last: Mapping[str, Table], rule: merging.Merge, path: str, arriving: Sequence[Row] | None = None
) -> dict[str, Table]:
    """Merge upload batches into the tables ``state`` and ``current`` of ``last``, bucket by bucket.

    Both tables hold a row for each line. That of the state has the line's current values and
    what each batch says of it, so the current table is read off the state without another
    shuffle. A batch that was merged before is replaced. Only buckets that hold rows of the incoming
    batches, now or before, are read and written anew, under ``path``; a table of batch dates for each
    bucket tells which. ``arriving`` are the :func:`arrivals` of the incoming batches, if they are known.
    """
    arriving = arrivals(incoming, rule) if arriving is None else arriving
    lines, brought = sum(r["lines"] for r in arriving), {r["bucket"]: set() for r in arriving}
    for r in arriving:
        if r["batch_date"] is not None:
            brought[r["bucket"]].add(r["batch_date"].isoformat())
    dates = sorted(set().union(*brought.values()))
    state, held = last.get("state"), {}
    if state is not None:
        held = {r["bucket"]: set(r["dates"]) for r in last["batches"].read(spark).collect()}
    touched = set(brought) | {b for b, known in held.items() if known & set(dates)}
    within = ["bucket", "part"]
    # States were once kept with a row for each line and batch; such a state is written anew as a whole.
    flat = state is not None and "batches" not in state.read(spark).columns
    if flat:
        touched |= set(state.buckets)
    if state is not None and touched & set(state.buckets):
        kept = state.read(spark, touched)
        lines += kept.count()
        if not flat:
            kept = kept.select(*rule.key, F.inline("batches"))
        kept = kept.where(F.col("batch_date").isNull() | ~F.col("batch_date").cast("string").isin(dates))
        rows = rule.dealt(rule.to_state(incoming).unionByName(kept), lines)
    else:
        rows = rule.to_state(rule.dealt(incoming, lines), within)
    for b in touched:
        held[b] = held.get(b, set()) - set(dates) | brought.get(b, set())

    def write(df: DataFrame, name: str) -> Table:
        df.write.partitionBy("bucket").parquet(f"{path}/{name}")
        before = last[name].buckets if name in last else {}
        written = {n.removeprefix("bucket="): f"{path}/{name}/{n}" for n in storage.list_names(spark, f"{path}/{name}") if n.startswith("bucket=")}
        return Table(df.drop("bucket").schema.json(), {b: p for b, p in before.items() if b not in touched} | written)

    said = F.collect_list(F.struct(*[c for c in rows.columns if c not in (*within, *rule.key)])).alias("batches")
    state = write(rows.groupBy(*within, *rule.key).agg(F.struct(*rule.current).alias("current"), said).drop("part"), "state")
    merged = state.read(spark, touched)
    current = write(merged.select(*rule.key, "current.*", rule.bucket.cast("string").alias("bucket")), "current")
    known = spark.createDataFrame([(b, sorted(d)) for b, d in held.items()], "bucket string, dates array<string>")
    return {"state": state, "current": current, "batches": write_table(known.coalesce(1), f"{path}/batches")}


def merge_batches(spark: SparkSession, incoming: DataFrame, folder: str, rule: merging.Merge) -> DataFrame:
    """Merge ``incoming`` batches into the tables under ``folder`` and return the current table."""
    tables = Snapshots(spark, folder)
    last = tables.latest()
    return tables.commit(last, merge_buckets(spark, incoming, last.tables, rule, tables.run_folder())).tables["current"].read(spark)


def add_sale_batches(
    spark: SparkSession, sales: DataFrame, folder: str, max_batches: int | None = None
) -> DataFrame:
    """Fold the upload batches after the last committed one into the daily net sales table.

    Batches are taken in ``batch_date`` order, at most ``max_batches`` per run. A run
    writes a new version of the table to a fresh folder and then creates the commit
    marker naming it; a run stopped before its marker leaves the committed state as it
    was, so a restart neither skips nor double counts a batch.
    """
    commits = f"{folder}/_commits"
    markers = [n for n in storage.list_names(spark, commits) if n.endswith(".json")]
    last = json.loads(storage.read_text(spark, f"{commits}/{markers[-1]}")) if markers else None
    last_batch = dt.date.fromisoformat(last["last_batch"]) if last else None

    pending = sales.select("batch_date").distinct()
    if last_batch is not None:
        pending = pending.where(F.col("batch_date") > F.lit(last_batch))
    # One date per upload batch: bounded by the calendar, not by the data volume.
    dates = sorted(r[0] for r in pending.collect())
    if max_batches is not None:
        dates = dates[:max_batches]
    if not dates:
        if last is None:
            return daily_net_sales(clean_sales(sales.where(F.lit(False))))
        return spark.read.parquet(last["table"])

    upto = dates[-1]
    window = F.col("batch_date") <= F.lit(upto)
    if last_batch is not None:
        window = window & (F.col("batch_date") > F.lit(last_batch))
    added = daily_net_sales(clean_sales(sales.where(window)))
    if last is not None:
        added = (
            spark.read.parquet(last["table"])
            .unionByName(added)
            .groupBy("store_id", "sale_date")
            .agg(F.sum("daily_net_sales").alias("daily_net_sales"))
        )
    sequence = (last["sequence"] if last else 0) + 1
    table = f"{folder}/tables/{sequence:08d}-{uuid.uuid4().hex}"
    added.write.parquet(table)
    marker = {"sequence": sequence, "last_batch": upto.isoformat(), "table": table, "batches": len(dates)}
    storage.create_text(spark, f"{commits}/{sequence:08d}.json", json.dumps(marker))
    return spark.read.parquet(table)


def load_kind(spark: SparkSession, lines: DataFrame, kind: uploads.Kind, folder: str) -> DataFrame:
    """Write the typed rows of one kind of upload file to ``<folder>/<kind>`` and its rejected
    lines, with their reasons, to ``<folder>/quarantine``. A rerun replaces both. Returns the
    typed table. The lines are parsed once for both tables."""
    split = uploads.split_lines(lines).where(F.col("kind") == kind.name).persist()
    try:
        typed = uploads.load_split(split, kind)
        typed.write.mode("overwrite").parquet(f"{folder}/{kind.name}")
        rejected = uploads.reject_split(split).select("file_name", "line_no", "line", "reason")
        rejected.write.mode("overwrite").parquet(f"{folder}/quarantine")
    finally:
        split.unpersist()
    return spark.read.schema(typed.schema).parquet(f"{folder}/{kind.name}")


def replace_date(rows: DataFrame, path: str, day: dt.date | None) -> None:
    """Write ``rows`` as the partition of one batch date, also when there are none."""
    rows.drop("batch_date").write.mode("overwrite").parquet(f"{path}/batch_date={day or '__HIVE_DEFAULT_PARTITION__'}")


def latest_batch_date(lines: DataFrame) -> dt.date | None:
    """The latest YYYYMMDD found in any upload file name."""
    return uploads.with_file_info(lines.where(F.col("line_no") == 1)).agg(F.max("batch_date")).first()[0]


def load_dated_batch(
    spark: SparkSession, lines: DataFrame, folder: str, batch_date: dt.date | None = None
) -> DataFrame:
    """Load the sales, returns and inventory files of one upload date from every folder.

    Typed rows go to ``<folder>/<kind>`` and rejected lines to ``<folder>/quarantine``,
    each partitioned by batch date; a rerun of a date replaces that date's rows. Returns
    one row per kind with files, loaded rows and rejected rows of that date.
    """
    day = batch_date or latest_batch_date(lines)
    dated = uploads.with_file_info(lines).where(F.col("batch_date") == F.lit(day)).select("file_name", "line_no", "line")
    split = stored_rows(uploads.split_lines(dated), f"{folder}/_lines")
    schemas = {}
    for kind in uploads.KINDS.values():
        typed = uploads.load_split(split, kind)
        schemas[kind.name] = typed.schema
        replace_date(typed, f"{folder}/{kind.name}", day)
    rejected = uploads.with_file_info(uploads.reject_split(split).select("file_name", "line_no", "line", "reason"))
    schemas["quarantine"] = rejected.schema
    replace_date(rejected, f"{folder}/quarantine", day)

    files = uploads.headers(dated).groupBy("kind").agg(F.count(F.lit(1)).alias("files"))
    loaded = None
    for kind in uploads.KINDS.values():
        written = spark.read.schema(schemas[kind.name]).parquet(f"{folder}/{kind.name}").where(F.col("batch_date") == F.lit(day))
        part = written.agg(F.count(F.lit(1)).alias("rows_loaded")).select(F.lit(kind.name).alias("kind"), "rows_loaded")
        loaded = part if loaded is None else loaded.unionByName(part)
    quarantined = (
        spark.read.schema(schemas["quarantine"])
        .parquet(f"{folder}/quarantine")
        .where(F.col("batch_date") == F.lit(day))
        .groupBy("kind")
        .agg(F.count(F.lit(1)).alias("rows_rejected"))
    )
    return (
        loaded.join(files, "kind", "left")
        .join(quarantined, "kind", "left")
        .select(
            "kind",
            F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"),
            F.col("rows_loaded").cast("bigint").alias("rows_loaded"),
            F.coalesce(F.col("rows_rejected"), F.lit(0)).cast("bigint").alias("rows_rejected"),
        )
    )
