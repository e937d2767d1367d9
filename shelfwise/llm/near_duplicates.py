"""Near-duplicate documents by an inverted join of MinHash signature coordinates.

A text's set is its distinct runs of five words. Texts with equal sets form a class, and only
classes are compared. Each class posts its signature under every pair of coordinate and
value. Two sets that are 75 % alike agree in 48 of 64 coordinates on average, and in fewer than
32 about once in 100,000 pairs, so pairs with 32 collisions are candidates.

Counting all collisions would read the longest posting lists most often. Instead each class
drops values that no other class has, orders the rest from rare to common and is merged only on
its prefix: all but the last 31. Two classes that agree 32 times must meet in a prefix; the
common values behind it are skipped and only counted for pairs that met.

Large groups of copies are never compared all with all. First each class is compared with
one leader, and confirmed links are joined into components. The leader is the most central class
that it meets: the one whose values are the most common, as those of an original are among its
edited copies. Then only pairs from different components are left to compare. Classes that met
a common leader are dealt to pairs of bounded blocks, where each task counts the collisions of two
blocks at once and then intersects the full sets of those that collide often enough. Only links
leave a task. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.documents import stored
from shelfwise.llm.text_arrays import mix, run_hashes, segment_reduce, slices, split_words, texts_of, word_hashes

SHINGLE_WORDS = 5
COORDINATES, MATCHES = 64, 32
PERCENT = 75
BLOCK_TEXTS, BLOCK_SHINGLES = 256, 1 << 18
BLOCK = ["leader", "left", "right"]

_mixers = np.random.Generator(np.random.PCG64(64)).integers(1, 2**63, (COORDINATES, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, and their bounds.

    The upper 12 bits of each value number the text within the batch.
    """
    texts = texts_of(column)
    words = split_words(texts)
    runs, _, bounds = run_hashes(word_hashes(texts.data, words), words.bounds, SHINGLE_WORDS)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(bounds))
    found = np.sort(text << np.uint64(52) | runs >> np.uint64(12))
    if len(found):
        found = found[np.concatenate([[True], found[1:] != found[:-1]])]
    return found, np.searchsorted(found, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(52))


def signing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found, bounds = shingles(batch.column("text"))
        values = mix(found & np.uint64((1 << 52) - 1))
        same = segment_reduce(np.add, values, bounds).view(np.int64)
        least = np.empty((len(same), COORDINATES), np.int32)
        for i, (flip, factor) in enumerate(_mixers):
            least[:, i] = (segment_reduce(np.minimum, (values ^ flip) * factor, bounds) >> np.uint64(32)).astype(np.uint32).view(np.int32)
        signature = pa.ListArray.from_arrays(pa.array(np.arange(0, least.size + 1, COORDINATES), pa.int32()), pa.array(least.ravel()))
        yield pa.record_batch(
            [batch.column("doc_id"), batch.column("row"), pa.array(np.diff(bounds)), pa.array(same), signature],
            names=["doc_id", "row", "n_shingles", "class", "signature"],
        )


def comparing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs whose full sets are alike enough."""
    for batch in slices(batches, "text_a", most=2 << 20):
        for part in slices(iter([batch]), "text_b", most=2 << 20):
            (left, left_bounds), (right, right_bounds) = shingles(part.column("text_a")), shingles(part.column("text_b"))
            both = np.sort(np.concatenate([left, right]))
            shared = both[1:][both[1:] == both[:-1]] >> np.uint64(52)
            common = np.bincount(shared.astype(np.int64), minlength=part.num_rows)
            union = np.diff(left_bounds) + np.diff(right_bounds) - common
            yield part.select(["a", "b"]).filter(pa.array(100 * common >= PERCENT * union))


def confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs of classes that collide often enough and whose full sets are alike enough."""
    for end in "ab":
        side = classes.select(F.col("class").alias(end), F.col("signature").alias(f"signature_{end}"))
        pairs = pairs.join(side, end)
    collisions = F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x == y), lambda same: same))
    pairs = pairs.where(collisions >= MATCHES).select("a", "b")
    for end in "ab":
        pairs = pairs.join(texts.select(F.col("class").alias(end), F.col("text").alias(f"text_{end}")), end)
    return pairs.mapInArrow(comparing, "a long, b long")


def dealt(placed: DataFrame) -> DataFrame:
    """Deals each leader's classes to pairs of blocks, so that any two of different components meet.

    ``placed`` has ``leader``, ``class``, ``component`` and ``n_shingles``. Most classes belong to the
    leader's own component, and are not compared with each other: blocks of the others, the
    strays, meet each other and those of the leader's component. Adds the block pair, ``left`` and
    ``right``, and ``first``, which says on what side of it the class stands.
    """
    own = F.max(F.col("class") == F.col("leader")).alias("own")
    parts = placed.groupBy("leader", "component").agg(own, F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"))
    sizes = [F.max(F.when(F.col("own"), F.col("component"))).alias("home")]
    for name, which in (("homes", F.col("own")), ("strays", ~F.col("own"))):
        texts, shingles = (F.sum(F.when(which, F.col(c)).otherwise(0)) for c in ("n", "shingles"))
        sizes.append(F.ceil(F.greatest(texts / BLOCK_TEXTS, shingles / BLOCK_SHINGLES)).cast("int").alias(name))
    # Stored, so that the join has its own shuffle and can split a leader with many classes.
    sized = placed.join(stored(parts.groupBy("leader").agg(*sizes).where("strays > 0"), "sizes"), "leader")
    stray = F.col("component") != F.col("home")
    sized = sized.withColumn("block", F.pmod(F.xxhash64("class"), F.when(stray, F.col("strays")).otherwise(F.col("homes"))).cast("int"))

    def place(left, right, first):
        return F.struct(left.cast("int").alias("left"), right.cast("int").alias("right"), F.lit(first).alias("first"))

    block, homes = F.col("block"), F.col("homes")
    others = F.transform(F.sequence(F.lit(0), F.col("strays") - 1), lambda i: F.when(i < block, place(i, homes + block, False)).otherwise(place(block, homes + i, True)))
    with_home = F.transform(F.sequence(F.lit(0), homes - 1), lambda i: place(block, i, True))
    from_home = F.transform(F.sequence(F.lit(0), F.col("strays") - 1), lambda i: place(i, block, False))
    places = F.when(stray, F.concat(others, with_home)).otherwise(from_home)
    return sized.select("leader", "class", "component", F.explode(places).alias("place")).select("leader", "class", "component", "place.*")


def sides(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows on either side of a block pair, and which of their pairs lie in different components.

    A block that meets itself has only a first side.
    """
    first, component = (block.column(c).to_numpy() for c in ("first", "component"))
    left, right = np.flatnonzero(first), np.flatnonzero(~first)
    if not len(right):
        right = left
    return left, right, component[left][:, None] != component[right]


def colliding(block: pa.Table) -> pa.Table:
    """Keeps the classes that collide often enough with one of another component."""
    left, right, apart = sides(block)
    signatures = block.column("signature").combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
    close = apart & (np.count_nonzero(signatures[left][:, None] == signatures[right], axis=2) >= MATCHES)
    keep = np.zeros(block.num_rows, bool)
    keep[left[close.any(axis=1)]] = True
    keep[right[close.any(axis=0)]] = True
    return block.drop_columns(["signature"]).filter(pa.array(keep))


def linking(block: pa.Table) -> pa.Table:
    """The pairs of different components whose full sets are alike enough."""
    left, right, apart = sides(block)
    found, bounds = shingles(block.column("text").combine_chunks())
    _, column, texts = np.unique(found & np.uint64((1 << 52) - 1), return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    order = order[texts[column[order]] > 1]
    text, column = (found[order] >> np.uint64(52)).astype(np.int64), (np.cumsum(texts > 1) - 1)[column[order]]
    common, width = np.zeros(apart.shape, np.float32), 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        holds = np.zeros((block.num_rows, width), np.float32)
        holds[text[low:high], column[low:high] - start] = 1
        common += holds[left] @ holds[right].T
    size = np.diff(bounds)
    a, b = np.nonzero(apart & (100 * common.astype(np.int64) >= PERCENT * (size[left][:, None] + size[right] - common.astype(np.int64))))
    classes = block.column("class").to_numpy()
    return pa.table({"a": classes[left[a]], "b": classes[right[b]]})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row``, ``n_shingles``, ``component`` and ``component_id`` for each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Words are what stands
    between ASCII white space, A-Z in lower case. A text with fewer than five words has them all
    as its one shingle. Null texts and texts without words have none and are linked with
    nothing. ``component_id`` is the smallest ``doc_id`` reachable over links. Different components
    share it if their rows share a ``doc_id`` or have none; ``component`` tells them apart, and is
    null for texts without words. ``row`` is a hash of ``doc_id`` and ``text``.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    signed = keyed.mapInArrow(signing, "doc_id long, row long, n_shingles long, class long, signature array<int>")
    signed = stored(signed, "signatures")
    filled = signed.where("n_shingles > 0")
    firsts = filled.groupBy("class").agg(F.min("row").alias("row"), F.min("doc_id").alias("first_doc"))
    classes = filled.join(firsts.select("class", "row"), ["class", "row"], "left_semi").dropDuplicates(["class"])
    classes = stored(classes.select("class", "row", "n_shingles", "signature"), "classes")

    postings = classes.select("class", F.posexplode("signature").alias("coordinate", "value"))
    key = F.shiftleft(F.col("coordinate").cast("long"), 32) + F.col("value").cast("long") + F.lit(1 << 31)
    postings = postings.select("class", key.alias("key"))
    shared = postings.groupBy("key").agg(F.count(F.lit(1)).alias("classes")).where("classes > 1")
    live = postings.join(shared, "key").groupBy("class").agg(F.array_sort(F.collect_list(F.struct("classes", "key"))).alias("keys"))
    live = live.where(F.size("keys") >= MATCHES)
    central = F.aggregate("keys", F.lit(0).cast("long"), lambda total, k: total + k["classes"])
    live = live.withColumn("central", F.struct(central.alias("sum"), "class"))
    prefix = live.select("class", "central", F.explode(F.slice("keys", F.lit(1), F.size("keys") - MATCHES + 1)).alias("k"))
    prefix = prefix.select("class", "central", "k.key").join(classes.select("class", "n_shingles"), "class")
    prefix = stored(prefix, "prefixes")

    wanted = classes.join(prefix.select("class").distinct(), "class").select("class", "row")
    texts = stored(keyed.select("row", "text").join(wanted, "row").dropDuplicates(["class"]).select("class", "text"), "texts")

    leaders = prefix.groupBy("key").agg(F.max("central").alias("most"))
    met = prefix.join(leaders, "key").select("class", "n_shingles", "most.sum", F.col("most.class").alias("leader")).distinct()
    met = stored(met, "leaders")
    best = met.where("class <> leader").groupBy("class").agg(F.max(F.struct("sum", "leader")).alias("best"))
    best = best.select(F.col("class").alias("a"), F.col("best.leader").alias("b"))
    links = stored(confirmed(best, classes, texts), "links")
    joined = connected_components(links, "components").withColumnRenamed("node", "class")

    placed = met.drop("sum").join(joined, "class", "left").withColumn("component", F.coalesce("component", "class"))
    blocks = dealt(stored(placed, "placed")).join(classes.select("class", "signature"), "class")
    columns = "leader long, left int, right int, class long, component long, first boolean"
    blocks = blocks.select(*BLOCK, "class", "component", "first", "signature").groupBy(*BLOCK).applyInArrow(colliding, columns)
    blocks = stored(blocks, "blocks").join(texts, "class").groupBy(*BLOCK)
    links = links.union(blocks.applyInArrow(linking, "a long, b long"))

    joined = connected_components(links, "components").select(F.col("node").alias("class"), "component")
    members = firsts.join(joined, "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = members.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    of_class = members.join(smallest, "component").select("class", "component", "component_id")
    found = signed.where("n_shingles > 0").join(of_class, "class").select("doc_id", "row", "n_shingles", "component", "component_id")
    alone = [F.lit(None).cast("long").alias("component"), F.col("doc_id").alias("component_id")]
    return found.union(signed.where("n_shingles = 0").select("doc_id", "row", "n_shingles", *alone))


def component_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (the component's smallest ``doc_id``)."""
    return near_duplicates(docs).select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that are the first of their component.

    Of a component's rows that share its smallest ``doc_id``, or all have none, one stays; of rows
    without text, all stay.
    """
    found = near_duplicates(docs)
    keep = found.where(F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("n_shingles") > 0))
    keep = keep.groupBy("component").agg(F.min("row").alias("row")).select("row")
    rows = docs.select(F.struct("*").alias("whole"), F.xxhash64("doc_id", "text").alias("row"))
    copies = rows.join(keep, "row").dropDuplicates(["row"])
    empty = found.where("n_shingles = 0").select("row").distinct()
    return copies.union(rows.join(empty, "row").select(copies.columns)).select("whole.*")
