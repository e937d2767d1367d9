"""Landed tables: sale lines, return lines, stock counts, stores and raw upload lines.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reads are lazy; every
job selects only the columns it needs, so the scan reads only those (column pruning)
and filters reach the Parquet reader (predicate pushdown).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES = "sale_records"
RETURNS = "return_records"
STOCK = "stock_snapshots"
STORES = "stores"
UPLOADS = "batch_files"

# Columns every job may rely on, with their types.
SALES_COLUMNS = {
    "sale_id": "string",
    "store_id": "string",
    "product_id": "string",
    "sale_date": "date",
    "quantity": "double",
    "unit_price": "double",
    "discount": "double",
}
RETURNS_COLUMNS = {
    "sale_id": "string",
    "product_id": "string",
    "return_date": "date",
    "return_quantity": "double",
    "refund_amount": "double",
}
STOCK_COLUMNS = {
    "store_id": "string",
    "product_id": "string",
    "date": "date",
    "stock_on_hand": "double",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
