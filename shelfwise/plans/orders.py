"""The replenishment job: plan what every open store should order and write its order list."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.stock_accounts import replenishment
from shelfwise.plans.batches import stored_rows
from shelfwise.sources import storage

ORDER_LISTS = "order_lists"
FILES_PER_STORE = 8


def plan_replenishment(spark: SparkSession, merged_sales: DataFrame, cleaned_stock: DataFrame, stores: DataFrame, folder: str) -> DataFrame:
    """Write ``<folder>/order_lists/store_id=<store>`` for each open store with anything to order; return the whole plan.

    The lists are written aside and put in place together, so a rerun replaces all of them and a
    stopped one leaves the old lists.
    """
    plan = stored_rows(replenishment(merged_sales, cleaned_stock, stores), f"{folder}/plan")
    made = f"{folder}/_staging/{uuid.uuid4().hex}"
    part = F.pmod(F.xxhash64("product_id"), F.lit(FILES_PER_STORE))
    plan.where("order_units > 0").repartition("store_id", part).write.partitionBy("store_id").parquet(made)
    storage.put_in_place(spark, made, f"{folder}/{ORDER_LISTS}")
    return plan
