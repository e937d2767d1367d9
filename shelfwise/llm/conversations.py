"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Every turn is kept, given another role or deleted, and empty turns are
inserted, at the least total cost. That is a shortest path (Viterbi) through four states, and
a conversation can be too long for one task. So it is cut into pieces that run in parallel:

1. Each piece runs backwards from speculative cost vectors, one for each state it may end in.
   After a few turns they tend to differ by constants only, and one of them goes on for all.
2. Going backwards over the pieces' results, which are a few numbers each, the vectors that
   were only assumed at the borders are replaced by the true ones, up to a constant.
3. With its true vector, each piece traces its cheapest edits forwards, once for each state it
   may begin in, and the pieces' exits tell which of them holds. A constant changes no choice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.documents import stored

SPACES = " \t\n\x0b\f\r"
KEEP_TRUNCATED, REROLE, DELETE, INSERT = 1, 2, 3, 2
#: Bits of a turn's place in its range that number the turns of a piece.
PIECE_BITS = 16
NO_TURN = -(1 << 63)

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn. For each,
#: the role to come (u or a) and the state behind it.
COMING = [("u", 2), ("u", 2), ("a", 3), ("u", 2)]
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
AT_END = (0, 4, 2, 0)
#: More than the costs of two states can ever differ by.
FAR = 8
SPECULATIVE = [tuple(FAR * (s != end) for s in range(4)) for end in range(4)]
ROLE = {"u": "user", "a": "assistant"}


def options(code: str, state: int, after: tuple[int, ...]) -> Iterator[tuple[int, str, int]]:
    """Cost to the end, edit and next state of each way to deal with a turn.

    ``code`` is the turn's role initial, in capitals if the turn is truncated, or x if it has to
    go. Edits are D, K, and U or A for another role, in the order of their letters in an audit.
    """
    yield DELETE + after[state], "D", state
    if code != "x":
        extra, kept, (role, coming) = KEEP_TRUNCATED * code.isupper(), KEPT.get((state, code.lower())), COMING[state]
        if kept is not None:
            yield extra + after[kept], "K", kept
        yield extra + REROLE + after[coming], role.upper(), coming


@lru_cache(1 << 14)
def step(code: str, after: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """The least cost before a turn and by how much each state exceeds it, given those after it."""
    costs = [min(cost for cost, _, _ in options(code, state, after)) for state in range(4)]
    for _ in range(3):
        costs = [min(cost, INSERT + costs[COMING[state][1]]) for state, cost in enumerate(costs)]
    return min(costs), tuple(cost - min(costs) for cost in costs)


@lru_cache(1 << 14)
def cheapest(code: str, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The first in alphabetical order of the cheapest edits up to and with a turn, and the next state.

    An insertion (u or a) counts as I in the order: behind D and before K and R.
    """
    least, here = step(code, after)
    found = {edit: following for cost, edit, following in options(code, state, after) if cost == least + here[state]}
    if "D" not in found and here[COMING[state][1]] + INSERT == here[state]:
        edits, following = cheapest(code, COMING[state][1], after)
        return COMING[state][0] + edits, following
    edit = next(iter(found))
    return edit, found[edit]


def speculate(codes: str) -> list[int]:
    """Costs before a piece for each state (inner) and each state it may end in (outer)."""
    vectors, base = list(SPECULATIVE), [0] * 4
    for code in reversed(codes):
        if vectors.count(vectors[0]) == 4:  # they differ by constants only
            more, vector = step(code, vectors[0])
            vectors, base = [vector] * 4, [b + more for b in base]
        else:
            steps = [step(code, vector) for vector in vectors]
            vectors, base = [vector for _, vector in steps], [b + more for b, (more, _) in zip(base, steps)]
    return [b - min(base) + cost for b, vector in zip(base, vectors) for cost in vector]


def trace(codes: str, end: tuple[int, ...], last: bool, starts: range) -> tuple[list[str], list[int]]:
    """For each state before a piece, the edits of its turns, parted by commas, and the state behind it."""
    after = [end]
    for code in reversed(codes):
        after.append(step(code, after[-1])[1])
    ways, exits = [], []
    for state in starts:
        edits = []
        for i, code in enumerate(codes):
            edit, state = cheapest(code, state, after[len(codes) - 1 - i])
            edits.append(edit)
        while last and AT_END[state]:
            role, state = COMING[state]
            edits[-1] += role
        ways.append(",".join(edits))
        exits.append(state)
    return ways, exits


def by_conversation[Value: (int, list[int])](
    pieces: DataFrame, order: Column, carry: Callable[[Value, list[int]], Value], start: Value
) -> DataFrame:
    """Pass a value along the pieces of each conversation; each piece gets what reaches it as ``value``.

    ``carry`` takes the value and a piece's ``numbers`` and gives the next value.
    """

    value_type, kind = (pa.int32(), "int") if isinstance(start, int) else (pa.list_(pa.int32()), "array<int>")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, value = None, start
        for batch in batches:
            out = []
            for conversation, numbers in zip(batch.column("conv_id").to_pylist(), batch.column("numbers").to_pylist()):
                now, value = conversation, value if conversation == now else start
                out.append(value)
                value = carry(value, numbers)
            yield pa.record_batch([batch.column("conv_id"), batch.column("piece"), pa.array(out, value_type)], names=["conv_id", "piece", "value"])

    ordered = pieces.select("conv_id", "piece", "numbers").repartition("conv_id").sortWithinPartitions("conv_id", order)
    return ordered.mapInArrow(walk, f"conv_id {pieces.schema['conv_id'].dataType.simpleString()}, piece long, value {kind}")


def stitch(vector: list[int], costs: list[int]) -> list[int]:
    """The true cost vector before a piece, up to a constant, from the one behind it and its speculative costs."""
    before = [min(vector[end] + costs[4 * end + state] for end in range(4)) for state in range(4)]
    return [cost - min(before) for cost in before]


def turn_keys(rows: DataFrame) -> DataFrame:
    """Role and text of every turn (null counts as empty), its number ``at`` and two hashes of its content."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    named = rows.where("conv_id is not null").select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(NO_TURN)).alias("at"), role.alias("role"), text.alias("text"))
    return named.select("*", F.xxhash64("role", "text").alias("h1"), F.xxhash64("text", F.lit(1), "role").alias("h2"))


def pieces_of(turns: DataFrame) -> DataFrame:
    """Conversations as ordered ``turns`` (arrays) in pieces of bounded length.

    Texts stay behind: a turn is its hashes, role initial and fault. Equal turns are counted
    before any shuffle. A conversation's turns are dealt by range, so a very long one is spread.
    """
    ending = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    fault = F.when(ending == "", "b").when(~ending.isin(*".!?"), "t").otherwise("-")
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    keys = ["conv_id", "at", "h1", "h2"]
    counted = turns.select(*keys, initial.alias("initial"), fault.alias("fault")).groupBy(*keys, "initial", "fault").agg(F.count(F.lit(1)).alias("copies"))
    first = counted.groupBy("conv_id", "h1", "h2").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1").drop("times")
    again = F.coalesce(F.col("at") > F.col("first"), F.lit(False)) & (F.col("fault") != "b")
    flagged = counted.join(first, ["conv_id", "h1", "h2"], "left").withColumn("fault", F.when(again, "d").otherwise(F.col("fault"))).drop("first")
    ranges = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = flagged.repartitionByRange(ranges, *keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id())
    turn = F.struct("place", "at", "h1", "h2", "initial", "fault", "copies")
    grouped = placed.groupBy("conv_id", F.shiftright("place", PIECE_BITS).alias("piece")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    code = F.transform("turns", lambda t: F.when(t["fault"].isin("b", "d"), "x").when(t["fault"] == "t", F.upper(t["initial"])).otherwise(t["initial"]))
    return stored(grouped.withColumn("codes", F.array_join(code, "")), "conversation-pieces")


def cheapest_edits(turns: DataFrame) -> DataFrame:
    """Every distinct turn of every conversation at its ``place``, with its ``edits``."""
    pieces = pieces_of(turns)

    @F.arrow_udf("array<int>")
    def speculative(codes: pa.Array) -> pa.Array:
        return pa.array([speculate(c) for c in codes.to_pylist()], pa.list_(pa.int32()))

    @F.arrow_udf("struct<ways: array<string>, exits: array<int>>")
    def traced(codes: pa.Array, end: pa.Array, whole: pa.Array, last: pa.Array) -> pa.Array:
        rows = zip(codes.to_pylist(), end.to_pylist(), whole.to_pylist(), last.to_pylist())
        found = [trace(c, tuple(e), la, range(1 if w else 4)) for c, e, w, la in rows]
        kinds = pa.list_(pa.string()), pa.list_(pa.int32())
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)], ["ways", "exits"])

    several = pieces.groupBy("conv_id").agg(F.count(F.lit(1)).alias("pieces"), F.max("piece").alias("last")).where("pieces > 1")
    parts = pieces.select("conv_id", "piece", "codes").join(several.select("conv_id"), "conv_id", "left_semi")
    ends = by_conversation(parts.withColumn("numbers", speculative("codes")), F.desc("piece"), stitch, list(AT_END))
    known = pieces.join(several.select("conv_id", "last"), "conv_id", "left").join(ends, ["conv_id", "piece"], "left")
    whole = F.col("last").isNull()
    end = F.coalesce("value", F.array(*[F.lit(c) for c in AT_END]))
    found = traced("codes", end, whole, whole | (F.col("piece") == F.col("last")))
    ways = stored(known.select("conv_id", "piece", "turns", whole.alias("whole"), found.alias("found")).select("conv_id", "piece", "turns", "whole", "found.*"), "conversation-edits")
    spread = ways.where("not whole").select("conv_id", "piece", F.col("exits").alias("numbers"))
    starts = by_conversation(spread, F.asc("piece"), lambda state, exits: exits[state], 0)
    chosen = F.get("ways", F.coalesce("value", F.lit(0)))
    both = ways.join(starts, ["conv_id", "piece"], "left").select("conv_id", F.explode(F.arrays_zip("turns", F.split(chosen, ",").alias("edits"))).alias("t"))
    return both.select("conv_id", "t.turns.*", "t.edits")


def edited_turns(rows: DataFrame) -> DataFrame:
    """Every turn with the edits that repair its conversation at the least cost.

    ``rows`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns do no harm. Rows
    without ``conv_id`` belong to no conversation and are left out, null roles and texts count as
    empty, and turns are taken in the order of ``turn``, nulls first. Equal turns give one row
    with their ``copies``. Returns the order of turns as ``place``, the turn as ``at``, the
    role's ``initial`` (s, u, a, or o for others), the first ``fault`` (b blank, d seen before, t
    without a closing mark, or -), and the turn's ``role`` and ``text``, null if it is deleted.

    ``edits`` has one letter for each step: u and a insert an empty user or assistant turn, K keeps
    the turn, U and A make it a user or assistant turn, D deletes it. All further copies go.
    Keeping costs nothing, another role or an insertion 2, a deletion 3, a truncated turn that
    stays 1 more. Of equally cheap repairs, the first in the order D, insertion, K, other role counts.
    """
    turns = turn_keys(rows)
    keys = ["conv_id", "at", "h1", "h2"]
    edits = cheapest_edits(turns)
    return edits.join(turns.dropDuplicates(keys), keys, "left").drop("h1", "h2").withColumn("text", F.when(~F.col("edits").contains("D"), F.col("text")))


def repaired_turns(edited: DataFrame) -> DataFrame:
    """The sound conversations behind :func:`edited_turns`: ``conv_id``, ``place``, ``step``, ``role`` and ``text``.

    ``place`` and ``step`` give the order. Inserted turns have an empty text.
    """
    steps = edited.select("conv_id", "place", "role", "text", F.posexplode(F.split("edits", "")).alias("step", "edit")).where("edit not in ('D', '')")
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.lower("edit") == "u", ROLE["u"]).otherwise(ROLE["a"])
    return steps.select("conv_id", "place", "step", role.alias("role"), F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text")).alias("text"))


class Summary:
    """Counts and digest of one conversation, turn by turn."""

    def __init__(self, conversation: object):
        self.conversation, self.low, self.high, self.turns, self.at = conversation, None, None, 0, None
        self.faults, self.illegal, self.cost, self.before = {"b": 0, "d": 0, "t": 0, "-": 0}, 0, 0, ""
        self.audit, self.digest, self.empty = [], hashlib.sha256(), True

    def add(self, at: int, initial: str, fault: str, copies: int, edits: str, role: str, text: str) -> None:
        if at != NO_TURN and at != self.at:
            self.low, self.high, self.at, self.turns = at if self.low is None else self.low, at, at, self.turns + 1
        self.faults[fault] += copies if fault in "bd" else 1
        self.faults["d"] += 0 if fault in "bd" else copies - 1
        self.illegal += copies - 1 + (self.before != "" and self.before + initial not in ("su", "ua", "au"))
        self.before = initial
        for edit in edits:
            if edit in "ua":
                self.audit.append("I")
                self.cost += INSERT
            else:
                self.audit.append(("R" if edit in "UA" else edit) + "D" * (copies - 1))
                self.cost += (DELETE if edit == "D" else REROLE * (edit != "K") + KEEP_TRUNCATED * (fault == "t")) + DELETE * (copies - 1)
            if edit != "D":
                line = f"{role if edit == 'K' else ROLE[edit.lower()]}:{'' if edit in 'ua' else text}"
                self.digest.update(("" if self.empty else "\n").encode() + line.encode())
                self.empty = False

    def row(self) -> tuple:
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.turns
        return (self.conversation, gaps, *(self.faults[f] for f in "bdt"), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def repair_report(rows: DataFrame) -> DataFrame:
    """One row for each conversation of ``rows`` (see :func:`edited_turns`): its faults and its repair.

    ``gaps`` counts the numbers missing between the first and the last turn, ``blank``,
    ``duplicate`` and ``truncated`` the turns with these faults, ``illegal`` neighbours whose roles
    don't follow each other. ``cost`` is the repair's, ``audit`` its steps (K keep, R other role, D delete,
    I insert), and ``repaired_sha256`` the digest of its ``role:text`` lines. As a digest needs its
    text in order, each conversation streams through one task, which holds one batch of turns at a time.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    edited = edited_turns(rows).select("conv_id", "place", "at", "initial", "fault", "copies", "edits", "role", "text")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_one = None
        for batch in batches:
            done = []
            for conversation, _, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if open_one is None or conversation != open_one.conversation:
                    done += [open_one.row()] if open_one else []
                    open_one = Summary(conversation)
                open_one.add(*turn)
            yield as_batch(done, batch.column(0).type)
        if open_one:
            yield as_batch([open_one.row()], batch.column(0).type)

    def as_batch(found: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[]] * len(names)
        kinds = [id_type, *[pa.int64()] * 6, *[pa.string()] * 2]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    id_type = edited.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, " + ", ".join(f"{n} {'string' if n in names[-2:] else 'long'}" for n in names[1:])
    return edited.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(summarise, schema)
