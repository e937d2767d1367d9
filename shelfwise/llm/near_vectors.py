"""Near-duplicate embeddings by lattice hashing.

Vectors are scaled to length one and projected to eight random dimensions, several times over.
Each projection is decoded to the nearest point of the E8 lattice, the densest packing of
balls there, so close vectors mostly land in one cell. A vector is filed in its own cell and looks
into the neighbouring cells that it is closest to. Pairs of one label that meet are verified by
their cosine in double precision. Equal vectors form a class that is filed once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.documents import stored

TABLES, PROBES = 12, 4
#: Size of a lattice cell for vectors of 64 numbers that are linked from a cosine of 0.98 on.
CELL = 0.13


def cell_size(size: int, least: float) -> float:
    """A cell in proportion to how far linked vectors can be apart once projected to eight dimensions."""
    return CELL * np.sqrt(64 / max(size, 8)) * np.sqrt(max(1 - least, 1e-6) / 0.02)


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Twice the coordinates of the nearest E8 lattice point of each row.

    E8 is all integer points of even sum and the same points moved by one half in every
    coordinate. For each half the nearest point is a rounding, with the worst coordinate rounded
    the other way if the sum is odd.
    """
    found = []
    for shift in (0.0, 0.5):
        moved = points - shift
        near = np.rint(moved)
        off = moved - near
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(off[odd]).argmax(axis=1)
        near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        found.append(near + shift)
    distances = [((points - f) ** 2).sum(axis=1) for f in found]
    return (2 * np.where((distances[0] <= distances[1])[:, None], *found)).astype(np.int64)


def projections(size: int) -> np.ndarray:
    """For each table an orthonormal basis of eight random dimensions (fewer columns stay free)."""
    rng = np.random.Generator(np.random.PCG64(8))
    return np.stack([np.linalg.qr(rng.standard_normal((max(size, 8), 8)))[0][:size] for _ in range(TABLES)])


def cell_keys(units: np.ndarray, least: float = 0.98) -> np.ndarray:
    """Keys of each vector's own cell and its ``PROBES`` nearest other cells, for each table.

    The other cells are those reached by going a little further from the own cell's centre,
    once along each coordinate pair in which the vector is furthest off.
    """
    mixer = np.random.Generator(np.random.PCG64(88)).integers(1, 2**62, 8) * 2 + 1
    keys = np.empty((len(units), TABLES, PROBES + 1), np.int64)
    rows = np.arange(len(units))
    for t, basis in enumerate(projections(units.shape[1])):
        points = units @ basis / cell_size(units.shape[1], least)
        own = nearest_e8(points)
        off = points - own / 2
        order = np.argsort(-np.abs(off), axis=1)
        keys[:, t, 0] = own @ mixer + t
        for p, (i, j) in enumerate([(0, 1), (0, 2), (1, 2), (None, None)][:PROBES]):
            if i is None:
                moved = points + 0.75 * np.where(off >= 0, 0.5, -0.5)
            else:
                moved = points.copy()
                for c in (order[:, i], order[:, j]):
                    moved[rows, c] += np.where(off[rows, c] >= 0, 0.5, -0.5)
            keys[:, t, p + 1] = nearest_e8(moved) @ mixer + t
    return keys


def filing(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in np.unique(batch.column("size").to_numpy()):
                part = batch.filter(pa.array(batch.column("size").to_numpy() == size))
                x = part.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)
                x /= np.abs(x).max(axis=1, keepdims=True)
                keys = cell_keys(x / np.linalg.norm(x, axis=1, keepdims=True), least)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, keys[0].size), pa.int32()), pa.array(keys.ravel()))
                yield pa.record_batch([part.column("class"), lists], names=["class", "cells"])

    return file


def verifying(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector_a").value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                a, b = (part.column(c).flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64) for c in ("vector_a", "vector_b"))
                a, b = (x / np.abs(x).max(axis=1, keepdims=True) for x in (a, b))
                cosine = (a * b).sum(axis=1) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))
                yield part.select(["a", "b"]).filter(pa.array(cosine >= least))

    return verify


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    ``vectors`` needs ``vec_id``, ``embedding`` (an array of numbers) and ``label``. Two rows are
    linked if their labels are equal and not null, their sizes are equal and their cosine is at
    least ``least``. Null, empty and zero vectors and those with null or non-finite components
    link with nothing. ``component_id`` is the smallest ``vec_id`` reachable over links, and
    ``kept`` tells that it is the row's own. Rows with one ``vec_id`` are linked like any others.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", "embedding").withColumn("usable", F.coalesce(usable, F.lit(False)))
    rows = rows.withColumn("class", F.when(F.col("usable"), F.xxhash64("label", "embedding")))
    classes = rows.where("usable").groupBy("class").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id")
    )
    distinct = rows.where("usable").select("class", "label", "embedding", F.size("embedding").alias("size")).dropDuplicates(["class"])
    distinct = stored(distinct, "vectors")

    filed = distinct.select("class", "embedding", "size").mapInArrow(filing(least), "class long, cells array<long>")
    filed = filed.join(distinct.select("class", "label", "size"), "class").select("class", "label", "size", F.posexplode("cells").alias("probe", "cell"))
    filed = stored(filed, "cells")
    own = filed.where(F.col("probe") % (PROBES + 1) == 0).select("label", "size", "cell", F.col("class").alias("b"))
    pairs = filed.select("label", "size", "cell", F.col("class").alias("a")).join(own, ["label", "size", "cell"]).where("a <> b")
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    for end in "ab":
        pairs = pairs.join(distinct.select(F.col("class").alias(end), F.col("embedding").alias(f"vector_{end}")), end)
    links = stored(pairs.mapInArrow(verifying(least), "a long, b long"), "links")

    both = links.union(links.select("b", "a")).toDF("class", "other")
    others = both.join(classes.select(F.col("class").alias("other"), "copies"), "other").groupBy("class").agg(F.sum("copies").alias("others"))
    joined = connected_components(links, "components").withColumnRenamed("node", "class")
    members = classes.join(joined, "class", "left").join(others, "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_class = members.join(smallest, "component").select("class", "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    found = rows.select("vec_id", "class").join(of_class, "class", "left")
    component = F.when(F.col("class").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
