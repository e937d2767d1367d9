"""SimHash fingerprints and all fingerprints within a Hamming radius, built-in functions only.

The terms of a text are its pairs of neighbouring words. Every occurrence votes with the 128
bits of the term's hash, so a term weighs as much as it occurs, and a fingerprint bit is set
where more than half the votes are. Texts that share most of their terms differ in few bits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 2
BITS = WORDS * 64

#: Two counters of 32 bits each in one long: bit j of the hash below, bit j + 32 above.
PAIR = 0x0000000100000001


def fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """The ``keys`` and ``bits``, an array of two longs, for each distinct value of the keys.

    ``texts`` needs column ``text``. Rows with equal keys vote together. White space and the
    case of letters do not matter. A text of one word has that word as its term; null and
    empty texts, and those of white space only, have the one term of an empty word.
    """
    words = F.split(F.btrim(F.lower(F.coalesce("text", F.lit(""))), F.lit(" \t\n\x0b\f\r")), r"\s+")
    pair = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1)))
    terms = F.when(F.size("words") > 1, F.slice(pair, 1, F.size("words") - 1)).otherwise(pair)
    votes = texts.select(*keys, words.alias("words")).select(*keys, F.explode(terms).alias("h0"))
    votes = votes.withColumn("h1", F.xxhash64("h0"))
    counters = [
        F.sum(F.shiftrightunsigned(f"h{w}", j).bitwiseAND(F.lit(PAIR))).alias(f"c{w}_{j}") for w in range(WORDS) for j in range(32)
    ]
    counted = votes.groupBy(*keys).agg(F.count(F.lit(1)).alias("terms"), *counters)

    def bit(votes_for: Column, place: int) -> Column:
        return F.when(2 * votes_for > F.col("terms"), F.shiftleft(F.lit(1).cast("long"), place)).otherwise(F.lit(0).cast("long"))

    def word(w: int) -> Column:
        low = [bit(F.col(f"c{w}_{j}").bitwiseAND(F.lit(0xFFFFFFFF)), j) for j in range(32)]
        high = [bit(F.shiftrightunsigned(f"c{w}_{j}", 32), j + 32) for j in range(32)]
        return reduce(Column.bitwiseOR, low + high)

    return counted.select(*keys, F.array(*[word(w) for w in range(WORDS)]).alias("bits"))


def hamming(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return sum((F.bit_count(a[w].bitwiseXOR(b[w])) for w in range(1, WORDS)), F.bit_count(a[0].bitwiseXOR(b[0])))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of the term counts behind two fingerprints, 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(hamming(a, b) * F.lit(3.141592653589793 / BITS)))


def as_text(bits: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(bits[w]), 16, "0") for w in range(WORDS)]))


BLOCK_BITS = 16
BLOCKS = BITS // BLOCK_BITS


def near_fingerprints(prints: DataFrame, queries: DataFrame | None = None, radius: int = 6) -> DataFrame:
    """All pairs of a fingerprint in ``queries`` and one in ``prints`` that differ in at most ``radius`` bits.

    Both need ``bits``; equal fingerprints count once, and null ones are left out. Returns ``bits_a``
    (of the queries), ``bits_b`` and ``distance``, equal fingerprints included. Without ``queries``,
    all of ``prints`` are compared with each other and each pair comes out once.

    The bits are cut into eight blocks. Two fingerprints within the radius agree in at least two of
    them, so one table for each two blocks, with these as its key, finds every pair. A pair that
    several tables find is taken from the first.
    """
    if not 0 <= radius <= BLOCKS - 2:
        raise ValueError(f"radius must be 0 to {BLOCKS - 2}")

    def block(bits: Column, b: int) -> Column:
        return F.shiftrightunsigned(bits[b // 4], b % 4 * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1).cast("long"))

    places = [(i, j) for j in range(BLOCKS) for i in range(j)]

    def tables(rows: DataFrame, name: str) -> DataFrame:
        keys = [
            F.shiftleft(F.lit(n).cast("long"), 2 * BLOCK_BITS) + F.shiftleft(block(F.col("bits"), i), BLOCK_BITS) + block(F.col("bits"), j)
            for n, (i, j) in enumerate(places)
        ]
        return rows.where("bits is not null").select("bits").distinct().select(F.col("bits").alias(name), F.explode(F.array(*keys)).alias("key"))

    a, b = F.col("bits_a"), F.col("bits_b")
    distance = hamming(a, b)
    same = [block(a, i) == block(b, i) for i in range(BLOCKS)]
    first = reduce(lambda chain, n: chain.when(same[places[n][0]] & same[places[n][1]], n), range(1, len(places)), F.when(same[0] & same[1], 0))
    pairs = tables(prints if queries is None else queries, "bits_a").join(tables(prints, "bits_b"), "key")
    once = (a[0] < b[0]) | ((a[0] == b[0]) & (a[1] < b[1])) if queries is None else F.lit(True)
    near = pairs.where(once & (distance <= radius)).where(F.shiftright("key", 2 * BLOCK_BITS) == first)
    return near.select("bits_a", "bits_b", distance.alias("distance"))


def count_near(prints: DataFrame, queries: DataFrame, radius: int = 6) -> DataFrame:
    """For each fingerprint in ``queries`` (``bits``), the number of rows of ``prints`` within ``radius`` as ``near``."""
    rows = prints.groupBy(F.col("bits").alias("bits_b")).agg(F.count(F.lit(1)).alias("rows"))
    pairs = near_fingerprints(prints, queries, radius).join(rows, "bits_b")
    return pairs.groupBy(F.col("bits_a").alias("bits")).agg(F.sum("rows").alias("near"))
