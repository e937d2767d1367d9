"""Repairs of conversations against an exhaustive search, in one piece and in many.

All chat turns are made up for the tests.
"""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, edits int"


def faults_of(rows):
    seen, out = set(), []
    for role, text in rows:
        ending = text.strip(" \t\n\x0b\f\r")[-1:]
        out.append("b" if not ending else "d" if (role, text) in seen else "t" if ending not in ".!?" else "-")
        seen.add((role, text))
    return out


def by_search(rows):
    """Cost, audit and lines of the best repair: all sequences of edits by rising cost."""
    faults, paths, best = faults_of(rows), defaultdict(list), None
    paths[0] = [(0, "", "", ())]  # row, audit, role initials, lines
    for cost in range(200):
        for at, audit, roles, lines in (queue := paths.pop(cost, [])):
            if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
                best = min(best or (audit, lines), (audit, lines))
            coming = "a" if roles[-1:] == "u" else "u"
            name = {"u": "user", "a": "assistant"}[coming]
            if len(audit) < 3 * len(rows) + 2:
                paths[cost + 2].append((at, audit + "I", roles + coming, (*lines, name + ":")))
            if at == len(rows):
                continue
            paths[cost + 3].append((at + 1, audit + "D", roles, lines))
            if faults[at] in "bd":
                continue
            (role, text), extra = rows[at], faults[at] == "t"
            if role[:1] == coming or (role[:1] == "s" and not roles):
                if extra:
                    paths[cost + 1].append((at + 1, audit + "K", roles + role[0], (*lines, f"{role}:{text}")))
                else:
                    queue.append((at + 1, audit + "K", roles + role[0], (*lines, f"{role}:{text}")))
            paths[cost + 2 + extra].append((at + 1, audit + "R", roles + coming, (*lines, f"{name}:{text}")))
        if best:
            return cost, *best


def made_up(rng, size):
    """Turns of one conversation with all kinds of faults, sorted as the library takes them."""
    roles = ["system"] * (rng.random() < 0.4) + ["user", "assistant"] * size
    texts = ["Hello.", "Yes!", "Why?", "cut off", "", " \n", "ok.\n"]
    return [(rng.choice(roles) if rng.random() < 0.3 else role, rng.choice([f"Turn {i}."] * 8 + texts)) for i, role in enumerate(roles[:size])]


def expected(rows, turns):
    faults, initials = faults_of(rows), [role[:1] for role, _ in rows]
    known = sorted({t for t in turns if t is not None})
    cost, audit, lines = by_search(rows)
    return (
        known[-1] - known[0] + 1 - len(known) if known else 0, *(faults.count(f) for f in "bdt"),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(8)
    rows = {i: made_up(rng, i % 8 + 1) for i in range(120)}
    turns = {i: [None] * (i % 11 == 0) + sorted(rng.sample(range(20), len(r) - (i % 11 == 0))) for i, r in rows.items()}
    for i in range(0, 120, 6):  # one turn twice, under the same number
        rows[i].append(rows[i][-1])
        turns[i].append(turns[i][-1])
    return rows, turns


@pytest.fixture(scope="module")
def table(spark, talks):
    rows, turns = talks
    flat = [(i, t, role, text, "clash", 1) for i in rows for t, (role, text) in zip(turns[i], rows[i])]
    return spark.createDataFrame(random.Random(1).sample(flat, len(flat)) + [(None, 1, "user", "Hi.", None, None)], SCHEMA).repartition(4)


@pytest.mark.parametrize("bits", [16, 1])
def test_reports_match_search(table, talks, monkeypatch, bits):
    monkeypatch.setattr(conversations, "PIECE_BITS", bits)
    rows, turns = talks
    found = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(table).collect()}
    assert found == {i: expected(rows[i], turns[i]) for i in rows}


def test_pieces_join_to_the_whole():
    rng = random.Random(2)
    for _ in range(300):
        codes = "".join(rng.choices("suaoSUAOx", k=rng.randint(2, 40)))
        cuts = sorted({0, len(codes), *rng.choices(range(1, len(codes)), k=3)})
        pieces = [codes[a:b] for a, b in zip(cuts, cuts[1:])]
        vectors = [list(conversations.AT_END)]
        for piece in reversed(pieces[1:]):
            vectors.append(conversations.stitch(vectors[-1], conversations.speculate(piece)))
        state, edits = 0, []
        for piece, vector in zip(pieces, reversed(vectors)):
            ways, exits = conversations.trace(piece, tuple(vector), piece is pieces[-1] and vector == list(conversations.AT_END), range(4))
            edits.append(ways[state])
            state = exits[state]
        whole = conversations.trace(codes, conversations.AT_END, True, range(1))
        assert ",".join(edits) == whole[0][0]


def test_repaired_turns_are_sound(table):
    edited = conversations.edited_turns(table)
    lines = defaultdict(list)
    for r in conversations.repaired_turns(edited).orderBy("conv_id", "place", "step").collect():
        lines[r.conv_id].append(f"{r.role}:{r.text}")
        assert r.role in ("system", "user", "assistant")
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.repair_report(table).collect()}
    assert all(hashlib.sha256("\n".join(lines[i]).encode()).hexdigest() == d for i, d in digests.items())


def test_empty_table_and_null_texts(spark, table):
    assert conversations.repair_report(table.where(F.lit(False))).count() == 0
    row = conversations.repair_report(spark.createDataFrame([(1, None, None, None)], "conv_id long, turn long, role string, text string")).first()
    assert tuple(row)[1:8] == (0, 1, 0, 0, 0, 3, "D")
