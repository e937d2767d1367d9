"""Structured Streaming jobs over landing folders of upload files.

Each upload batch lands as Parquet files in a folder; the streams read new files as
they arrive (``maxFilesPerTrigger`` files per micro-batch, oldest first). Progress and
operator state live in the checkpoint folder given by the caller, so a stopped job
restarts where it left off without counting anything twice.

* :func:`start_daily_net_sales`: running daily net sales per store (a streaming
  aggregate; late rows are never dropped).
* :func:`start_late_sales`: daily net sales with a lateness allowance; rows older than
  the watermark are counted aside instead of added.
* :func:`start_return_anomalies`: returns dated before the sale they point to, joined
  across two streams whichever side arrives first, each alert emitted once.
* :func:`start_stockout_alerts`: counts of exactly zero, withdrawn when a later batch
  corrects the count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from shelfwise.operators.cleaning import clean_sales, valid_returns
from shelfwise.operators.sales_metrics import daily_net_sales, late_sales_by_batch
from shelfwise.streaming.versioned import EpochLog, EpochTable

STOCK_KEY = ["store_id", "product_id", "date"]
LATE_SCHEMA = StructType([
    StructField("store_id", StringType()),
    StructField("sale_date", DateType()),
    StructField("on_time_net_sales", DoubleType()),
    StructField("late_rows", LongType()),
])
ALERT_SCHEMA = StructType([
    StructField("store_id", StringType()),
    StructField("product_id", StringType()),
    StructField("date", DateType()),
    StructField("alert_batch_date", DateType()),
])
FACT_SCHEMA = StructType([
    StructField("sale_id", StringType()),
    StructField("sale_date", DateType()),
    StructField("return_id", LongType()),
    StructField("return_date", DateType()),
])
ANOMALY_SCHEMA = StructType([
    StructField("return_id", LongType()),
    StructField("sale_id", StringType()),
    StructField("sale_date", DateType()),
    StructField("return_date", DateType()),
])


def landing_stream(spark: SparkSession, folder: str, schema: StructType, files_per_trigger: int = 1) -> DataFrame:
    """New Parquet files of a landing folder as a stream, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_daily_net_sales(sales: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain daily net sales per store from a stream of sale lines.

    The aggregate's state (one row per store and day) is kept in the checkpoint; each
    micro-batch publishes the whole result table, which is small (stores times days).
    """
    totals = daily_net_sales(clean_sales(sales))

    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return _start(totals.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now)


def start_late_sales(
    sales: DataFrame, state: str, checkpoint: str, allowance_days: int = 3, available_now: bool = True
) -> StreamingQuery:
    """Daily net sales where rows older than the watermark are counted aside.

    Before each upload batch the watermark is the latest cleaned sale date of all
    earlier batches minus ``allowance_days``; a row dated before it is late. A
    micro-batch holding several upload batches applies the rule batch by batch in
    ``batch_date`` order (see :func:`late_sales_by_batch`), so the result does not
    depend on how many files a trigger takes. The running table and the latest sale
    date seen are versioned per epoch under ``state``.
    """

    def process(batch: DataFrame, epoch: int) -> None:
        table = EpochTable(batch.sparkSession, state, LATE_SCHEMA)
        if table.committed(epoch):
            return
        last = table.latest()
        seen = dt.date.fromisoformat(last["max_sale_date"]) if last and last["max_sale_date"] else None
        cleaned = clean_sales(batch).persist()
        batch_max = cleaned.agg(F.max("sale_date")).first()[0]
        part = late_sales_by_batch(cleaned, allowance_days, seen)
        merged = (
            table.read()
            .unionByName(part)
            .groupBy("store_id", "sale_date")
            .agg(F.sum("on_time_net_sales").alias("on_time_net_sales"), F.sum("late_rows").alias("late_rows"))
        )
        known = [d for d in (seen, batch_max) if d is not None]
        table.commit(epoch, merged, max_sale_date=max(known).isoformat() if known else None)
        cleaned.unpersist()

    return _start(sales.writeStream.foreachBatch(process), checkpoint, available_now)


def late_sales_table(spark: SparkSession, state: str) -> DataFrame:
    return EpochTable(spark, state, LATE_SCHEMA).read()


def start_return_anomalies(
    sales: DataFrame, returns: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Alerts for returns dated before their sale, from two streams, whichever side arrives first.

    The join's state is the id and date of every sale and return so far, as files under
    ``checkpoint``, so it takes no memory between micro-batches. A micro-batch joins its sales with all
    returns, and its returns with those earlier sales that are dated late enough to matter: most
    sales are older than the returns that arrive, and their files are skipped. An alert that was raised
    before is not raised again. The alerts are read with :func:`return_anomalies_table`.
    """
    sale_facts = clean_sales(sales).select("sale_id", "sale_date")
    return_facts = valid_returns(returns).select("sale_id", "return_id", "return_date")
    facts = sale_facts.unionByName(return_facts, allowMissingColumns=True).where("sale_id is not null")

    def process(batch: DataFrame, epoch: int) -> None:
        known = EpochLog(batch.sparkSession, f"{checkpoint}/facts", FACT_SCHEMA)
        alerts = EpochLog(batch.sparkSession, output, ANOMALY_SCHEMA)
        if alerts.committed(epoch):
            return
        if not known.committed(epoch):
            known.commit(epoch, batch)
        *before, added = known.parts()
        sold = [known.rows(parts).where("sale_date is not null").select("sale_id", "sale_date") for parts in (before, [added])]
        returned = [
            known.rows(parts).where("return_date is not null").select("return_id", "sale_id", "return_date")
            for parts in ([added], [*before, added])
        ]
        earliest = returned[0].agg(F.min("return_date")).first()[0]
        sold[0] = sold[0].where(F.col("sale_date") > F.lit(earliest).cast("date"))
        found = [r.join(s, "sale_id").where("return_date < sale_date") for r, s in zip(returned, sold)]
        raised = found[0].unionByName(found[1]).select(*ANOMALY_SCHEMA.names).distinct()
        same = [raised[c].eqNullSafe(F.col(f"_{c}")) for c in ANOMALY_SCHEMA.names]
        old = alerts.read().toDF(*[f"_{c}" for c in ANOMALY_SCHEMA.names])
        alerts.commit(epoch, raised.join(old, same, "left_anti"))

    return _start(facts.writeStream.foreachBatch(process), checkpoint, available_now)


def return_anomalies_table(spark: SparkSession, output: str) -> DataFrame:
    return EpochLog(spark, output, ANOMALY_SCHEMA).read()


def start_stockout_alerts(stock: DataFrame, state: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Alerts for counts whose latest batch says exactly zero.

    A streaming aggregate keeps the latest batch's count per store, product and date;
    each micro-batch receives the keys it changed and upserts the alert table: a key now
    at zero gets (or keeps) an alert, any other changed key loses its alert.
    """
    latest = stock.groupBy(*STOCK_KEY).agg(F.max(F.struct("batch_date", "stock_on_hand")).alias("_latest"))

    def process(changed: DataFrame, epoch: int) -> None:
        table = EpochTable(changed.sparkSession, state, ALERT_SCHEMA)
        if table.committed(epoch):
            return
        updates = changed.select(
            *STOCK_KEY,
            F.col("_latest.batch_date").alias("alert_batch_date"),
            F.col("_latest.stock_on_hand").alias("_stock"),
        )
        kept = table.read().join(updates.select(*STOCK_KEY), STOCK_KEY, "left_anti")
        raised = updates.where(F.col("_stock") == 0).drop("_stock")
        table.commit(epoch, kept.unionByName(raised))

    return _start(latest.writeStream.outputMode("update").foreachBatch(process), checkpoint, available_now)


def stockout_alerts_table(spark: SparkSession, state: str) -> DataFrame:
    return EpochTable(spark, state, ALERT_SCHEMA).read()
