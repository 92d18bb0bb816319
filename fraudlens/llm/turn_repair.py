"""Repair of conversations whose turns don't alternate, at the least cost.

A repaired conversation has an optional system turn, then user and assistant turns in
pairs, or no turns at all. Turns are kept, given another role, deleted or inserted; each
edit has a cost. The edits form a lattice of (turns read, last role written). Dijkstra's
search runs over it from both ends at once: the two heaps meet, all crossings of equal
cost are finished, and the one whose edits read least in ASCII order wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RULE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: What was written last: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Which role may follow which state, by its initial.
NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
LEGAL_PAIRS = ("su", "ua", "au")
WORD = r"[^\x20\x09-\x0D]"
#: Turns that one search covers; longer conversations are searched piece by piece.
PIECE = 64
NEVER = float("inf")

PLAN = "conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


@lru_cache(maxsize=None)
def _row_edits(code: str) -> list[tuple[int, int, int, str]]:
    """(state before, state after, cost, edit) of a turn.

    ``code`` is the initial of its role, a capital if its text is truncated, or ``-`` if it
    must be deleted.
    """
    edits = [(state, state, DELETE, "D") for state in range(4)]
    if code != "-":
        extra = TRUNCATED * code.isupper()
        edits += [(a, b, extra, "K") for (a, role), b in NEXT.items() if role == code.lower()]
        edits += [(a, b, extra + RULE, "R") for (a, role), b in NEXT.items() if role in "ua"]
    return edits


INSERTS = [(a, b, INSERT, "I") for (a, role), b in NEXT.items() if role in "ua"]


@lru_cache(maxsize=1 << 16)
def cheapest_edits(codes: str, start: int, goal: int) -> tuple[float, str]:
    """Least cost, and the ASCII-least edits of that cost, from one state to another over the turns ``codes``.

    Infinite cost if there is no way. Equal edits lead to equal places, so of two ways to
    one place neither begins with the other, and the lesser one stays the lesser however
    both go on.
    """
    size = len(codes)
    ahead: dict = {}
    back: dict = {}
    for at in range(size + 1):
        for a, b, cost, edit in INSERTS:
            ahead.setdefault((at, a), []).append(((at, b), cost, edit))
            back.setdefault((at, b), []).append(((at, a), cost, edit))
        for a, b, cost, edit in _row_edits(codes[at]) if at < size else ():
            ahead.setdefault((at, a), []).append(((at + 1, b), cost, edit))
            back.setdefault((at + 1, b), []).append(((at, a), cost, edit))

    first, last = (0, start), (size, goal)
    # Free edits always lead to the next turn, so places of equal cost are finished in that order.
    sides = (
        (ahead, {first: (0, "")}, {}, [(0, 0, first)], 1),
        (back, {last: (0, "")}, {}, [(0, -size, last)], -1),
    )
    best = 0 if first == last else NEVER
    while sides[0][3] and sides[1][3] and sides[0][3][0][0] + sides[1][3][0][0] <= best:
        mine = 0 if sides[0][3][0][0] <= sides[1][3][0][0] else 1
        edges, known, done, heap, way = sides[mine]
        cost, _, place = heappop(heap)
        if place in done:
            continue
        done[place] = known[place]
        text, other = known[place][1], sides[1 - mine][1]
        for to, more, edit in edges.get(place, ()):
            found = (cost + more, text + edit if way > 0 else edit + text)
            if to not in done and found < known.get(to, (NEVER, "")):
                known[to] = found
                heappush(heap, (found[0], way * to[0], to))
                if to in other:
                    best = min(best, found[0] + other[to][0])
    forward, backward = sides[0][2], sides[1][2]
    ways = [forward[last][1]] if last in forward and forward[last][0] == best else []
    for place, (cost, text) in forward.items():
        for to, more, edit in ahead.get(place, ()):
            if to in backward and cost + more + backward[to][0] == best:
                ways.append(text + edit + backward[to][1])
    return (best, min(ways)) if ways else (NEVER, "")


def _onwards(ways: dict[int, tuple[float, str]], codes: str, goals: range | tuple[int, ...]) -> dict[int, tuple[float, str]]:
    """The cheapest edits up to each state after further turns."""
    found = {}
    for goal in goals:
        steps = [(cost + more, text + edits) for state, (cost, text) in ways.items() for more, edits in [cheapest_edits(codes, state, goal)]]
        least = min(steps)
        if least[0] < NEVER:
            found[goal] = least
    return found


def _values(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[c] for c in batch))


def _plans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row of ``PLAN`` for each conversation, from its sorted turns."""
    rows: list[tuple] = []
    conv, open_ = None, False
    ways, codes, counts, role, turn, low, turns = {}, [], {}, "", None, None, 0

    def finish() -> None:
        cost, audit = min(_onwards(ways, "".join(codes), (NOTHING, ASSISTANT)).values())
        gaps = int(turn - low + 1 - turns) if turns else 0
        rows.append((conv, gaps, counts["blank"], counts["duplicate"], counts["truncated"], counts["illegal"], int(cost), audit))

    for now, at, initial, fault in _values(batches):
        if not open_ or now != conv:
            if open_:
                finish()
            if len(rows) >= 10_000:
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in PLAN.split(", ")])
                rows.clear()
            conv, open_, ways, codes = now, True, {NOTHING: (0, "")}, []
            counts, role, turn, low, turns = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", ""), 0), None, None, None, 0
        if len(codes) == PIECE:
            ways, codes = _onwards(ways, "".join(codes), range(4)), []
        counts[fault] += 1
        counts["illegal"] += role is not None and role + initial not in LEGAL_PAIRS
        role = initial
        if at is not None:
            at = int(at)
            low, turns, turn = at if low is None else low, turns + (at != turn), at
        known = initial if initial in ("s", "u", "a") else "x"
        codes.append("-" if fault in ("blank", "duplicate") else known.upper() if fault else known)
    if open_:
        finish()
    yield pd.DataFrame(rows, columns=[c.split()[0] for c in PLAN.split(", ")])


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """A conversation's rows one after another, by turn, in one partition."""
    return turns.repartition("conv").sortWithinPartitions("conv", *first, F.asc_nulls_first("turn"), "role", "digest")


def _turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = turns.select(
        F.col(conv_col).cast("string").alias("conv"), F.col(turn_col).cast("long").alias("turn"),
        filled(role_col).alias("role"), filled(text_col).alias("text"),
    )
    return rows.withColumn("digest", F.md5("text"))


def repair_plans(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row of ``PLAN`` per conversation: its faults, and the edits that repair it at the least cost.

    ``audit`` has the initial of each edit: Keep, Rerole, Delete or Insert. A turn's first
    fault counts: ``blank`` (no characters but white space), ``duplicate`` (role and text
    seen earlier) or ``truncated`` (doesn't end in ``.``, ``!`` or ``?``). Blank and
    duplicate turns are always deleted. ``gaps`` counts missing turn numbers, ``illegal``
    the neighbours whose roles don't follow each other.

    Null roles and texts are read as one space. Null turns come first; rows with the same
    turn are taken by role, then by the MD5 of their text. Null ids are one conversation.
    No text is moved for this: only its digest, and what its ends tell.
    """
    rows = _turns(turns, conv_col, turn_col, role_col, text_col)
    seen = Window.partitionBy("conv", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    last = F.regexp_extract("text", f"({WORD})[\\x20\\x09-\\x0D]*\\z", 1)
    facts = rows.select("conv", "turn", "role", "digest", last.alias("last")).withColumn("copy", F.row_number().over(seen))
    fault = (
        F.when(F.col("last") == "", "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated").otherwise("")
    )
    ordered = _in_order(facts.withColumn("fault", fault).drop("last", "copy"))
    # Turns travel as text, as pandas has no whole numbers with nulls.
    return ordered.select("conv", F.col("turn").cast("string"), F.substring("role", 1, 1), "fault").mapInPandas(_plans, PLAN)


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of the repaired conversations; each one's plan comes before its turns."""
    columns = ["conv", "place", "edit", "role", "text"]
    rows: list[tuple] = []
    size = 0
    conv, audit, at, state = None, "", 0, NOTHING

    def inserted() -> None:
        nonlocal at, state
        while audit[at : at + 1] == "I":
            state = ASSISTANT if state == USER else USER
            rows.append((conv, at, "I", NAMES[state], ""))
            at += 1

    for now, plan, role, text in _values(batches):
        if plan is not None:
            conv, audit, at, state = now, plan, 0, NOTHING
            inserted()
            continue
        edit = audit[at]
        if edit == "R":
            state = ASSISTANT if state == USER else USER
            role = NAMES[state]
        elif edit == "K":
            state = NEXT[state, role[:1]]
        rows.append((conv, at, edit, role, text))
        at += 1
        inserted()
        size += len(text)
        if len(rows) >= 10_000 or size > 1 << 22:
            yield pd.DataFrame(rows, columns=columns)
            rows, size = [], 0
    yield pd.DataFrame(rows, columns=columns)


def repaired(turns: DataFrame, plans: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conv, place, edit, role, text) of every turn after ``plans`` from ``repair_plans``.

    Deleted turns are listed with the edit ``D`` and aren't part of the result; inserted
    ones have an empty text. The rows of a conversation lie in one partition, in order.
    """
    rows = _turns(turns, conv_col, turn_col, role_col, text_col).withColumn("audit", F.lit(None).cast("string"))
    nothing = F.lit("")
    heads = plans.select("conv", F.lit(None).cast("long").alias("turn"), nothing.alias("role"), nothing.alias("text"), nothing.alias("digest"), "audit")
    ordered = _in_order(heads.unionByName(rows).withColumn("body", F.col("audit").isNull()), "body")
    return ordered.select("conv", "audit", "role", "text").mapInPandas(_apply, "conv string, place long, edit string, role string, text string")


def line_digests(repaired_turns: DataFrame) -> DataFrame:
    """(conv, repaired_sha256): SHA-256 of each repaired conversation as lines ``role:text``.

    Reads the output of ``repaired`` where it lies, one row at a time.
    """
    import hashlib

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, open_, sha, lines = None, False, None, 0
        done: list[tuple] = []
        for now, _, edit, role, text in _values(batches):
            if not open_ or now != conv:
                if open_:
                    done.append((conv, sha.hexdigest()))
                if len(done) >= 10_000:
                    yield pd.DataFrame(done, columns=["conv", "repaired_sha256"])
                    done = []
                conv, open_, sha, lines = now, True, hashlib.sha256(), 0
            if edit != "D":
                sha.update(f"{chr(10) * (lines > 0)}{role}:{text}".encode("utf-8", "surrogatepass"))
                lines += 1
        if open_:
            done.append((conv, sha.hexdigest()))
        yield pd.DataFrame(done, columns=["conv", "repaired_sha256"])

    return repaired_turns.mapInPandas(digests, "conv string, repaired_sha256 string")


def repair_report(turns: DataFrame, every_id: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Faults, cost, edits and digest of each conversation of ``every_id``, those without turns included."""
    plans = repair_plans(turns, id_col)
    digests = line_digests(repaired(turns, plans, id_col))
    ids = every_id.select(F.col(id_col), F.col(id_col).cast("string").alias("conv")).distinct()
    found = ids.join(plans, ids["conv"].eqNullSafe(plans["conv"]), "left").drop(plans["conv"])
    found = found.join(digests, found["conv"].eqNullSafe(digests["conv"]), "left")
    count = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    counts: list[Column] = [count(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select(
        id_col, *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
