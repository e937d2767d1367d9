"""Fill-in-the-middle training texts: a text's middle part moved to its end, between marks.

A model trained on such texts learns to write what is missing between a given start and end.
Each text is cut into its characters as an Arrow list, the flat list is dealt to the prefix, the
middle and the suffix by each character's ordinal in its text, and the parts are joined again
in their new order. All of it works on whole batches; a long text goes through in parts of
bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text_arrays import slices, spans_as_strings, texts_of

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
PART_BYTES = 1 << 19


def characters(column: pa.Array) -> pa.ListArray:
    """Each text as the list of its characters (Unicode code points)."""
    texts = texts_of(column)
    starts = np.flatnonzero((texts.data & 0xC0) != 0x80)
    flat = spans_as_strings(texts.data, np.append(starts, len(texts.data))).cast(pa.string())
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, texts.bounds), pa.int32()), flat)


def cut(column: pa.Array, first: pa.Array, second: pa.Array) -> list[pa.Array]:
    """The characters of each text before ordinal ``first``, from there to ``second``, and from there on."""
    units = characters(column)
    parents = pc.list_parent_indices(units)
    ordinals = pc.subtract(pa.array(np.arange(len(parents))), pc.take(units.offsets, parents))
    before_first = pc.less(ordinals, pc.take(first, parents))
    before_second = pc.less(ordinals, pc.take(second, parents))
    flat, out = pc.list_flatten(units), []
    for role in (before_first, pc.and_not(before_second, before_first), pc.invert(before_second)):
        counts = np.bincount(pc.filter(parents, role).to_numpy(), minlength=len(units))
        rebuilt = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pc.filter(flat, role))
        out.append(pc.binary_join(rebuilt, ""))
    return out


def cut_long(text: str, first: int, second: int) -> list[pa.Array]:
    """:func:`cut` for one text of any length, by parts of ``PART_BYTES`` characters."""
    parts = [text[i : i + PART_BYTES] for i in range(0, len(text), PART_BYTES)]
    found = [
        cut(pa.array([part]), pa.array([first - i * PART_BYTES]), pa.array([second - i * PART_BYTES])) for i, part in enumerate(parts)
    ]
    return [pa.array(["".join(part[role][0].as_py() for part in found)], pa.string()) for role in range(3)]


def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with ``doc_id``, ``text``, ``n``, ``form`` and the cuts ``first`` and ``second``, as documents in their forms."""
    for batch in slices(batches, most=PART_BYTES):
        text, form, first, second = (batch.column(name) for name in ("text", "form", "first", "second"))
        text = text.cast(pa.string()).fill_null("")
        long = batch.num_rows == 1 and batch.column("n")[0].as_py() > PART_BYTES
        prefix, middle, suffix = cut_long(text[0].as_py(), first[0].as_py(), second[0].as_py()) if long else cut(text, first, second)
        mark = {m: pa.scalar(m, pa.string()) for m in (PREFIX, SUFFIX, MIDDLE, "")}
        psm = pc.binary_join_element_wise(mark[PREFIX], prefix, mark[SUFFIX], suffix, mark[MIDDLE], middle, mark[""])
        spm = pc.binary_join_element_wise(mark[SUFFIX], suffix, mark[PREFIX], prefix, mark[MIDDLE], middle, mark[""])
        plain = pc.equal(form, PLAIN)
        output = pc.if_else(plain, text, pc.if_else(pc.equal(form, PREFIX_FIRST), psm, spm))
        cuts = [pc.if_else(plain, pa.scalar(None, pa.int64()), c) for c in (first, pc.subtract(second, first))]
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
        yield pa.record_batch([batch.column("doc_id"), batch.column("n"), form, *cuts, output], names=names)


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Each document's ``output``, its ``form`` and the lengths of its parts.

    ``docs`` needs ``doc_id`` and ``text``; other columns do no harm. Of the texts, ``percent``
    are rearranged, and of those ``suffix_first_percent`` begin with the suffix ("spm") instead
    of the prefix ("psm"). Both cuts fall on any character border with equal chance. The draws
    come from a hash of ``seed`` and ``doc_id``, so a rerun gives the same texts. A text stays
    ``plain``, with null lengths, if it is not drawn, null or empty, or holds a mark already, so
    :func:`restored` can always undo the change. ``n`` counts the text's characters. Rows with
    equal or null ``doc_id`` share their draws.
    """
    text, digest = F.coalesce("text", F.lit("")), F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = F.when((F.col("n") == 0) | marked | (draw[2] % 100 >= percent), PLAIN)
    form = form.when(draw[3] % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    a, b = (draw[i] % (F.col("n") + 1) for i in range(2))
    rows = docs.select("doc_id", text.alias("text"), F.length(text).cast("long").alias("n"), digest.alias("digest"))
    rows = rows.select("doc_id", "text", "n", form.alias("form"), F.least(a, b).alias("first"), F.greatest(a, b).alias("second"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(rearrange, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text of an ``output`` in a ``form``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    order = F.when(form == PREFIX_FIRST, F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
    return order.when(form == SUFFIX_FIRST, F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1)))).otherwise(output)


def infilling_digests(docs: DataFrame) -> DataFrame:
    """:func:`fill_in_middle` with SHA-256 digests in place of each output and the text restored from it."""
    return fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
