"""Running totals and positions over an ordered table, without a single-task window.

A window ordered over a whole table (or over one large group) runs in one task. Here
rows are range-partitioned on (group keys, order keys) into slices instead. Each slice
computes its own running sums; a small table of per-slice totals (one row per slice and
group touching it) gives every slice the sum and row count of all earlier slices of its
group, which are added back. The slice assignment is written to the checkpoint folder
first, so recomputation after a lost executor sees the same slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.runtime import checkpoint_root


def running_totals(
    df: DataFrame,
    value: str,
    order: Sequence[Column],
    group_by: Sequence[str] = (),
    slices: int | None = None,
) -> DataFrame:
    """Add ``position`` (1-based), ``running_total`` and ``group_total`` columns.

    ``order`` must make the row order total (end it with a unique key), so the result
    does not depend on how rows were partitioned.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in group_by] + list(order)
    ranged = df.repartitionByRange(n, *keys).withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)

    per_slice = ranged.groupBy(*group_by, "_slice").agg(
        F.sum(value).alias("_slice_sum"), F.count(F.lit(1)).alias("_slice_rows")
    )
    earlier = Window.partitionBy(*group_by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_by)
    offsets = per_slice.select(
        *group_by,
        "_slice",
        F.coalesce(F.sum("_slice_sum").over(earlier), F.lit(0.0)).alias("_sum_before"),
        F.coalesce(F.sum("_slice_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.sum("_slice_sum").over(whole).alias("group_total"),
    )

    in_slice = Window.partitionBy(*group_by, "_slice").orderBy(*order)
    local = ranged.withColumn("_pos", F.row_number().over(in_slice)).withColumn(
        "_run", F.sum(value).over(in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    joined = local.join(offsets, [*group_by, "_slice"], "inner")
    return joined.select(
        *df.columns,
        (F.col("_rows_before") + F.col("_pos")).alias("position"),
        (F.col("_sum_before") + F.col("_run")).alias("running_total"),
        "group_total",
    )
