"""Connected components of a table of links, by joins and minimums only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.documents import stored


def connected_components(links: DataFrame, name: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with a link.

    ``links`` has the ends ``a`` and ``b``, in any order; repeated links and links of a node to
    itself do no harm. Every round points each node's larger neighbours, then its smaller
    ones, at the smallest node known near it, until nothing changes. The number of rounds grows
    with the logarithm of the longest path. Minimums are combined before each shuffle, and
    each round's links are written to the shared checkpoint folder.
    """
    ends = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).where("node <> near").distinct()
    ends, before = stored(ends, name), None
    while True:
        size = ends.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near"))).first()
        if size == before or not size[0]:
            return ends.select("node", F.col("near").alias("component")).union(
                ends.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
            )
        before = size
        both = ends.union(ends.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
        larger = both.where("near > node").join(least, "node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("near").alias("least"))
        smaller = larger.join(least, "node")
        ends = smaller.select(F.explode(F.array(F.struct("node", F.col("least").alias("near")), F.struct(F.col("near").alias("node"), F.col("least").alias("near")))).alias("e"))
        ends = stored(ends.select("e.*").where("node <> near").distinct(), name)
