"""Repair of conversations whose turns were lost, repeated, cut off or given a wrong role.

A sound conversation is an optional system turn and then pairs of a user's and an assistant's turn.  A generalised LR
parser reads each conversation over this grammar and tries every edit of each turn at once: keep, change the role,
delete, or insert an empty turn before it.  Its parses share one graph-structured stack.  Since a finished pair leaves
the same state whatever lies below it, stacks with equal tops have the same future, and only the cheapest of them
goes on; of equally cheap ones, the one whose list of edits comes first.

Turns are read in order, so a conversation of any length takes no more memory than its list of edits.  Its
digest is a chain over all its text, which only a single task can compute.  Equal turns are counted before they meet.

* Turns without a number come first; equal numbers are ordered by role and text.  Missing roles and texts are empty.
* A turn without text is blank, one whose role and text came before is a duplicate, and one that doesn't end a
  sentence is truncated; the first of these counts.  Blank turns and duplicates have to go.
* Turns without a conversation's id form one conversation.  An empty table gives no rows, and other columns are ignored.
"""

from __future__ import annotations

import hashlib
import os.path
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from gridpulse.llm.common import batches_of, rows_of

USER, ASSISTANT = "user", "assistant"
WHITE = " \t\n\v\f\r"
# The cost of each edit, and of a truncated turn that stays.
KEEP, REROLE, DELETE, INSERT, STAYS_TRUNCATED = 0, 1, 2, 5, 5
# The parser's table: the state that a role's initial leads to.  An assistant's turn completes its pair.
START, SYSTEM, ASKED, PAIRED = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): ASKED, (SYSTEM, "u"): ASKED, (PAIRED, "u"): ASKED, (ASKED, "a"): PAIRED}
SOUND = {START, PAIRED}
INSERTS = [("I", INSERT, USER, ""), ("I", INSERT, ASSISTANT, "")]
FOLLOWS = {"su", "ua", "au"}
ORDER = ["conv_id", "turn", "role", "text"]
# Edits after which the part that all stacks share is put aside.
LONG_AUDIT = 1000

SUMMARY = {"gaps": "bigint", "blank": "bigint", "duplicate": "bigint", "truncated": "bigint", "illegal": "bigint",
           "cost": "bigint", "audit": "string", "repaired_sha256": "string"}

Tops = dict[int, tuple]          # state -> cost, edits, digest of the repaired text


def _advance(tops: Tops, edits: list[tuple], known: Tops) -> Tops:
    """The stack tops after one of ``edits``, each the cheapest way there, where that beats ``known``."""
    best: dict[int, tuple] = {s: (*known[s][:2], None) for s in known}
    for state, (cost, audit, _) in tops.items():
        for letter, price, role, text in edits:
            to = state if role is None else NEXT.get((state, role[:1]))
            if to is not None and (to not in best or (cost + price, audit + letter) < best[to][:2]):
                best[to] = cost + price, audit + letter, (state, role, text)
    out = {}
    for to, (cost, audit, way) in best.items():
        if way:
            state, role, text = way
            digest = tops[state][2]
            if role is not None:
                digest = digest.copy()
                digest.update(f"{'' if state == START else chr(10)}{role}:{text}".encode())
            out[to] = cost, audit, digest
    return out


def _inserted(tops: Tops) -> Tops:
    """The stack tops with every useful run of inserted turns."""
    new = tops
    while new := _advance(new, INSERTS, tops):
        tops = tops | new
    return tops


def repair(turns: Iterator[tuple]) -> tuple:
    """Faults and cheapest repair of one conversation, from ``(turn, role, text, copies, fresh)`` in order."""
    tops: Tops = {START: (0, "", hashlib.sha256())}
    faults, settled = {"blank": 0, "duplicate": 0, "truncated": 0}, []
    illegal, before, first, last, numbers = 0, None, None, None, 0
    for turn, role, text, copies, fresh in turns:
        if turn is not None:
            first = turn if first is None else first
            numbers += turn != last
            last = turn
        shown = text.rstrip(WHITE)
        for copy in range(copies):
            fault = ("blank" if not shown else "duplicate" if copy or not fresh
                     else "truncated" if shown[-1] not in ".!?" else None)
            if fault:
                faults[fault] += 1
            illegal += before is not None and before + role[:1] not in FOLLOWS
            before = role[:1]
            edits = [("D", DELETE, None, None)]
            if fault in (None, "truncated"):
                more = STAYS_TRUNCATED if fault else 0
                edits += [("K", KEEP + more, role, text), ("R", REROLE + more, USER, text), ("R", REROLE + more, ASSISTANT, text)]
            tops = _advance(_inserted(tops), edits, {})
            if len(tops[START][1]) > LONG_AUDIT:
                shared = len(os.path.commonprefix([t[1] for t in tops.values()]))
                settled.append(tops[START][1][:shared])
                tops = {s: (cost, audit[shared:], digest) for s, (cost, audit, digest) in tops.items()}
    cost, audit, digest = min((t for s, t in _inserted(tops).items() if s in SOUND), key=itemgetter(0, 1))
    gaps = 0 if first is None else last - first + 1 - numbers
    return gaps, *faults.values(), illegal, cost, "".join([*settled, audit]), digest.hexdigest()


def _in_order(turns: DataFrame) -> DataFrame:
    """Distinct turns with their number of copies; ``fresh`` if no earlier turn has the same role and text."""
    known = turns.select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return (known.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
            .repartition("conv_id").withColumn("fresh", F.row_number().over(same) == 1))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``conv_id, turn, role, text``: its faults, and its cheapest repair.

    ``audit`` lists the edits in order (K keep, R change the role, D delete, I insert); ``repaired_turns`` carries them out.
    ``repaired_sha256`` is the digest of the repaired turns as lines ``role:text``.
    """
    rows, key = _in_order(turns).sortWithinPartitions(*ORDER), turns.schema["conv_id"].dataType
    types = [to_arrow_type(key), *[pa.int64()] * 6, pa.string(), pa.string()]

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conv, *repair(r[1:] for r in group)) for conv, group in groupby(rows_of(batches), itemgetter(0)))
        yield from batches_of(found, ["conv_id", *SUMMARY], types)

    return rows.mapInArrow(summaries, ", ".join(f"{c} {t}" for c, t in {"conv_id": key.simpleString(), **SUMMARY}.items()))


def edited(turns: Iterator[tuple], audit: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn that a repair leaves, from ``(turn, role, text, copies, ...)`` in order."""
    edits, last = iter(audit), None
    for _, role, text, copies, *_ in turns:
        for _ in range(copies):
            for edit in edits:
                if edit == "D":
                    break
                turn = role if edit == "K" else ASSISTANT if last == "u" else USER, "" if edit == "I" else text
                last = turn[0][:1]
                yield turn
                if edit != "I":
                    break
    for _ in edits:
        last = "a" if last == "u" else "u"
        yield ASSISTANT if last == "a" else USER, ""


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns that ``repairs`` of the same conversations leave: ``conv_id, turn, role, text``, numbered from 0."""
    rows, key = _in_order(turns), turns.schema["conv_id"].dataType
    plans = repairs.select("conv_id", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns[1:]], "audit")
    both = (rows.withColumn("audit", F.lit(None).cast("string")).unionByName(plans).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER[1:]))          # a conversation's repair comes first
    types = [to_arrow_type(key), pa.int64(), pa.string(), pa.string()]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conv, turn, *row) for conv, group in groupby(rows_of(batches), itemgetter(0))
                 for turn, row in enumerate(edited((r[1:] for r in group), next(group)[-1])))
        yield from batches_of(found, ["conv_id", "turn", "role", "text"], types)

    return both.mapInArrow(apply, f"conv_id {key.simpleString()}, turn bigint, role string, text string")
