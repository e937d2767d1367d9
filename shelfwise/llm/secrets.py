"""Finding and masking secrets, built-in functions only.

Strong patterns (a value assigned to a secret's name, an access identifier, a long run of
hexadecimal digits) count by themselves. Bare values and endpoints are weak: text is full of
them. They count only if a complementary part of a credential, an assigned value or an access
identifier, stands within ``reach`` characters. A run of hexadecimal digits completes nothing: it
may be a checksum beside a web address. That is an interval join: parts are put into bins of ``reach`` characters, and a
weak part meets the strong ones that start or end in its own or the neighbouring bins. A bin
holds few parts, as each takes 16 characters or so, however often a document repeats them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.documents import row_key, stored, with_text

#: Strong kinds in the order in which spans with one start are listed.
ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex")

#: Strong kinds that make a weak part near them count.
COMPLETING = ("assign", "access")

#: Weak kinds: a value of mixed letters and digits, and the address of a service.
VALUE = r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{32,}={0,2}"
ENDPOINT = r"""https?://[A-Za-z0-9.-]+(?::[0-9]+)?(?:/[^\s"'<>]*)?"""

SPAN = "struct<start:bigint,rank:int,kind:string,end:bigint>"


def matches(text: Column, pattern: str, rank: int, kind: str, value_group: int | None = None, least: int = 0) -> Column:
    """Spans of a pattern's leftmost, non-overlapping matches, in code points.

    Positions follow from the lengths of the matches and of the text between them. With
    ``value_group``, a match is dropped unless that group has ``least`` characters.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        keep = F.lit(True)
        if value_group is not None:
            keep = F.length(F.regexp_extract(pair["match"], pattern, value_group)) >= least
        spans = F.when(keep, F.concat(state["spans"], F.array(span.cast(SPAN)))).otherwise(state["spans"])
        return F.struct(end.cast("long").alias("at"), spans.alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    pairs = F.arrays_zip(found.alias("match"), F.slice(between, 1, F.size(found)).alias("gap"))
    spans = F.aggregate(pairs, F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(F.coalesce(text.rlike(pattern), F.lit(False)), spans).otherwise(none)


def secret_spans(docs: DataFrame, reach: int = 200) -> DataFrame:
    """``key_a``, ``key_b`` and all ``spans`` of each distinct row of ``docs`` that has secrets.

    ``docs`` needs ``doc_id`` and ``text``. A span has ``kind``, ``start`` and ``end`` (code
    points, end exclusive); spans are ordered by start, then kind. Kinds are ``assign``,
    ``access`` and ``hex``, and, only near one of the first two, ``value`` and ``endpoint``. The
    parts are stored, so that the patterns run over each text once.
    """
    text, none = F.col("text"), F.array().cast(f"array<{SPAN}>")
    weak = F.concat(matches(text, VALUE, 3, "value"), matches(text, ENDPOINT, 4, "endpoint"))
    completing = F.concat(matches(text, ASSIGNED, 0, "assign", value_group=2, least=12), matches(text, ACCESS, 1, "access"))
    parts = docs.select("text", *row_key(), completing.alias("completing"), matches(text, HEX, 2, "hex").alias("others"))
    parts = parts.select("key_a", "key_b", "completing", "others", F.when(F.size("completing") > 0, weak).otherwise(none).alias("weak"))
    parts = stored(parts, "secret_parts").where((F.size("completing") > 0) | (F.size("others") > 0)).dropDuplicates(["key_a", "key_b"])

    def bin_of(at: Column) -> Column:
        return F.floor(at / F.lit(reach))

    weak_parts = parts.select("key_a", "key_b", F.explode("weak").alias("part"))
    weak_parts = weak_parts.withColumn("bin", F.explode(F.sequence(bin_of(F.col("part.start")) - 1, bin_of(F.col("part.end")) + 1)))
    strong_parts = parts.where(F.size("weak") > 0).select("key_a", "key_b", F.explode("completing").alias("other"))
    strong_parts = strong_parts.withColumn("bin", F.explode(F.array_distinct(F.array(bin_of(F.col("other.start")), bin_of(F.col("other.end"))))))
    near = (F.col("other.start") - F.col("part.end") <= reach) & (F.col("part.start") - F.col("other.end") <= reach)
    apart = (F.col("other.end") <= F.col("part.start")) | (F.col("part.end") <= F.col("other.start"))
    linked = weak_parts.join(strong_parts, ["key_a", "key_b", "bin"]).where(near & apart)
    linked = linked.groupBy("key_a", "key_b").agg(F.collect_set("part").alias("linked"))

    spans = F.array_sort(F.concat("completing", "others", F.coalesce("linked", none)))
    return parts.join(linked, ["key_a", "key_b"], "left").select("key_a", "key_b", spans.alias("spans"))


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per document: strong spans by kind, a digest of them, and all spans as text.

    Spans are written ``kind:start:end`` and joined by commas, by start, then kind.
    """

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.filter("spans", lambda s: s["kind"] == kind)

    base = F.filter("spans", lambda s: s["rank"] < len(KINDS))
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    found = docs.select("doc_id", *row_key()).join(secret_spans(docs), ["key_a", "key_b"], "left")
    found = found.select("doc_id", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans"))
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced, and ``n_chars`` brought up to date if present.

    Overlapping spans are replaced once. Rows without secrets, null texts included, stay as
    they are; no row is dropped, and all columns are kept.
    """
    text = F.col("row.text")

    def replace(state: Column, span: Column) -> Column:
        kept = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        new = span["start"] >= state["at"]
        out = F.when(new, F.concat(state["out"], kept, F.lit(mask))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    def finish(state: Column) -> Column:
        return F.concat(state["out"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    masked = F.when(F.size("spans") > 0, F.aggregate("spans", start, replace, finish)).otherwise(text)
    rows = docs.select(F.struct("*").alias("row"), *row_key()).join(secret_spans(docs), ["key_a", "key_b"], "left")
    return with_text(rows.select("row", masked.alias("new_text")), docs)
