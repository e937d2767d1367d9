"""A small hand-checked data set: nine sale lines, nine returns, nine stock counts.

Ids, stores and products are made up for the tests. Expected values were worked out by
hand from the cleaning and metric rules.
"""

from __future__ import annotations

import datetime as dt

D = dt.date.fromisoformat

SALES_SCHEMA = (
    "sale_id string, store_id string, product_id string, sale_date date, "
    "quantity double, unit_price double, discount double, batch_date date"
)
RETURNS_SCHEMA = (
    "return_id bigint, sale_id string, product_id string, return_date date, "
    "return_quantity double, refund_amount double, reason string, batch_date date"
)
STOCK_SCHEMA = "store_id string, product_id string, date date, stock_on_hand double, batch_date date"

SALES = [
    ("1", "S1", "P1", D("2022-01-01"), 10.0, 10.0, None),
    ("2", "S1", "P1", D("2022-01-01"), 20.0, 20.0, 0.25),
    ("3", "S1", "P2", D("2022-01-02"), 8.0, 25.0, 0.0),
    ("4", "S2", "P1", D("2022-01-02"), 2.0, 300.0, 0.5),
    ("5", "S3", "P3", D("2022-01-03"), 4.0, 15.0, 0.0),
    ("6", "S3", "P4", D("2022-01-03"), 16.0, 2.0, -0.25),
    ("7", "S1", "P2", D("2022-01-02"), 0.0, 99.0, 0.0),
    ("8", "S1", "P3", D("2022-01-02"), 3.0, -1.0, 0.0),
    ("9", "S2", "P3", D("2022-01-03"), None, 5.0, 0.0),
]

RETURNS = [
    (1, "2", "P1", D("2022-01-05"), 1.0, None),
    (2, "99", "P1", D("2022-01-01"), 2.0, None),
    (3, "7", "P2", D("2022-01-09"), 1.0, None),
    (4, "3", "P2", D("2022-01-01"), 12.0, 5.0),
    (5, "5", "P3", D("2022-01-03"), 3.0, 7.0),
    (6, "5", "P3", D("2022-01-04"), 3.0, 0.0),
    (7, "1", "P1", D("2022-01-02"), 0.0, 1.0),
    (8, "1", "P1", D("2022-01-02"), None, 1.0),
    (9, "1", "P1", D("2022-01-02"), 2.0, None),
]

STOCK = [
    ("S1", "P1", D("2022-01-02"), 10.0),
    ("S1", "P1", D("2022-01-03"), -5.0),
    ("S1", "P1", D("2022-01-05"), 40.0),
    ("S1", "P1", D("2022-03-10"), 100.0),
    ("S1", "P2", D("2022-01-03"), 0.0),
    ("S2", "P1", D("2021-12-31"), 6.0),
    ("S2", "P1", D("2022-01-04"), 2.0),
    ("S2", "P1", D("2022-01-05"), None),
    ("S2", "P9", D("2022-02-01"), 50.0),
]

BATCH = D("2022-03-31")


def frames(spark):
    sales = spark.createDataFrame([r + (BATCH,) for r in SALES], SALES_SCHEMA)
    returns = spark.createDataFrame([r + (None, BATCH) for r in RETURNS], RETURNS_SCHEMA)
    stock = spark.createDataFrame([r + (BATCH,) for r in STOCK], STOCK_SCHEMA)
    return sales, returns, stock
