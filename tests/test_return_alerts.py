"""Alerts for returns dated before their sale, from streams of uploads. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from shelfwise.streaming import jobs as streams
from shelfwise.streaming.versioned import EpochLog

SALE = "sale_id string, sale_date date, quantity double, unit_price double, discount double"
RETURN = "return_id bigint, sale_id string, return_date date, return_quantity double"


def day(n: int) -> dt.date:
    return dt.date(2022, 3, n)


def test_alerts_come_once_and_keep_no_rows_in_memory(spark, scratch, monkeypatch):
    monkeypatch.setattr(EpochLog, "MANY_PARTS", 2)
    early, fine = (1, "a", day(5), 1.0), (2, "a", day(20), 1.0)
    uploads = [
        ([("a", day(9), 1.0, 2.0, None), (None, day(9), 1.0, 2.0, None)], [(3, "b", day(1), 1.0), (4, None, day(1), 1.0)]),
        ([("b", day(2), 1.0, 2.0, None), ("a", day(9), 0.0, 2.0, None)], [early, early, fine]),
        ([("a", day(9), 1.0, 2.0, None), ("a", day(7), 1.0, 2.0, None)], [early]),
        ([("b", day(2), 1.0, 2.0, None)], [(5, "a", day(8), 1.0), (6, "a", day(8), -1.0)]),
    ]
    seen = []
    for sold, returned in uploads:
        spark.createDataFrame(sold, SALE).coalesce(1).write.mode("append").parquet(f"{scratch}/sales")
        spark.createDataFrame(returned, RETURN).coalesce(1).write.mode("append").parquet(f"{scratch}/returns")
        sides = [streams.landing_stream(spark, f"{scratch}/{name}", spark.createDataFrame([], schema).schema) for name, schema in (("sales", SALE), ("returns", RETURN))]
        streams.start_return_anomalies(*sides, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
        seen.append(sorted(tuple(r) for r in streams.return_anomalies_table(spark, f"{scratch}/out").collect()))
    first = [(1, "a", day(9), day(5)), (3, "b", day(2), day(1))]
    assert seen == [[], first, sorted([*first, (1, "a", day(7), day(5))]), sorted([*first, (1, "a", day(7), day(5)), (5, "a", day(9), day(8))])]
    assert not os.path.exists(f"{scratch}/checkpoint/state")
