"""Jobs that keep state between runs: batch merges are idempotent and order-free, the
incremental table survives stops, and the report bundle is whole after every run."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from shelfwise.plans import batches, jobs, report
from shelfwise.sources import storage
from shelfwise.sources.snapshots import Snapshots


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_restart_matches_full(spark, odd_dir, scratch):
    sales = spark.read.parquet(f"{odd_dir}/sale_records.parquet")
    folder = f"{scratch}/inc"
    batches.add_sale_batches(spark, sales, folder, max_batches=3)
    batches.add_sale_batches(spark, sales, folder, max_batches=40)
    # a run that stopped after writing its table but before committing leaves only an
    # unreferenced folder; the next run starts from the last commit
    os.makedirs(f"{folder}/tables/99999999-stopped", exist_ok=True)
    final = batches.add_sale_batches(spark, sales, folder)
    assert batches.add_sale_batches(spark, sales, folder).count() == final.count()
    full = jobs.daily_net_sales(spark, odd_dir)
    joined = full.join(final, ["store_id", "sale_date"], "full").collect()
    assert len(joined) == full.count()
    for r in joined:
        assert abs(r[2] - r[3]) <= 1e-6 * max(1.0, abs(r[2]))
    assert len(storage.list_names(spark, f"{folder}/_commits")) >= 3


def test_report_bundle_rerun_replaces(spark, small_dir, scratch):
    landed = [spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("sale_records", "return_records", "stock_snapshots")]
    day = dt.date(2030, 1, 2)
    first = {r.table_name: r.row_count for r in report.run_report(spark, *landed, scratch, run_date=day).collect()}
    second = {r.table_name: r.row_count for r in report.run_report(spark, *landed, scratch, run_date=day).collect()}
    assert first == second and set(first) == set(report.REPORT_TABLES)
    bundle = f"{scratch}/retail_report_20300102"
    assert sorted(os.listdir(bundle)) == sorted(report.REPORT_TABLES)
    daily = spark.read.parquet(f"{bundle}/daily_net_sales")
    assert _same(daily, jobs.daily_net_sales(spark, small_dir))
    assert first["product_return_rate_top"] == 5 and first["slowest_turnover_top"] == 10


def test_dated_batch_rerun_replaces(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/batch_files.parquet")
    a = {r.kind: tuple(r) for r in batches.load_dated_batch(spark, lines, scratch).collect()}
    b = {r.kind: tuple(r) for r in batches.load_dated_batch(spark, lines, scratch).collect()}
    assert a == b and set(a) == {"sales", "returns", "inventory"}
    written = spark.read.parquet(f"{scratch}/sales").count()
    assert written == a["sales"][2]


def upload_lines(spark, *data_lines):
    """Lines of one made-up sales upload file."""
    header = "sale_id,store_id,product_id,sale_date,quantity,unit_price,discount"
    rows = [("dc01/20220103sales.csv", i + 1, line) for i, line in enumerate((header, *data_lines))]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_corrected_file_replaces_its_date(spark, scratch):
    bad, good = (upload_lines(spark, f"TX1,S1,P1,{day},2,3.5,0") for day in ("2022-13-03", "2022-01-03"))
    counts = []
    for lines in (bad, good, bad):
        row = batches.load_dated_batch(spark, lines, scratch).where("kind = 'sales'").first()
        counts.append((row.rows_loaded, row.rows_rejected))
    assert counts == [(0, 1), (1, 0), (0, 1)]


def made_up_sales(spark, *days, quantity=1.0):
    """Made-up sale lines, one for each (sale date, batch date)."""
    rows = [(f"TX{d}", "S1", "P1", dt.date.fromisoformat(d), quantity, 2.0, 0.0, None, None, dt.date.fromisoformat(b)) for d, b in days]
    schema = "sale_id string, store_id string, product_id string, sale_date date, quantity double, unit_price double, discount double"
    return spark.createDataFrame(rows, schema + ", promo_code string, cashier_note string, batch_date date")


def test_only_one_of_two_runs_commits(spark, scratch):
    tables = Snapshots(spark, scratch)
    start = tables.latest()
    tables.commit(start, {}, {"who": "first"})
    with pytest.raises(RuntimeError):
        tables.commit(start, {}, {"who": "second"})
    assert tables.latest().facts == {"who": "first"}


def test_stopped_report_leaves_the_old_bundle(spark, scratch):
    day, one = dt.date(2030, 1, 2), spark.range(3)
    report.publish_bundle(spark, {"a": one, "b": one}, scratch, run_date=day)
    broken = one.select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        report.publish_bundle(spark, {"a": spark.range(9), "b": broken}, scratch, run_date=day)
    bundle = f"{scratch}/retail_report_20300102"
    assert [spark.read.parquet(f"{bundle}/{t}").count() for t in "ab"] == [3, 3]
    assert report.publish_bundle(spark, {"a": spark.range(9)}, scratch, run_date=day).first().row_count == 9
    assert os.listdir(bundle) == ["a"]
