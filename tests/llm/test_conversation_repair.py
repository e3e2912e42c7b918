"""Conversation repair against a search over every list of edits, and by carrying the repairs out."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from itertools import product

from gridpulse.llm.conversation_repair import repair, repair_conversations, repaired_turns

TURNS = "conv_id long, turn long, role string, text string, score string"
SOUND = re.compile("(s?(ua)+)?")


def _cheapest(turns: list[tuple[str, str]], inserts: int = 2) -> tuple:
    """The cheapest repair by trying every edit of every turn, with up to ``inserts`` new turns before each and at the end."""
    new = [("", 0, [])] + [("I" * n, 5 * n, [(r, "") for r in roles]) for n in range(1, inserts + 1)
                           for roles in product(("user", "assistant"), repeat=n)]
    steps, seen = [], set()
    for role, text in turns:
        shown = text.strip(" \t\n\v\f\r")
        bad = not shown or (role, text) in seen
        seen.add((role, text))
        late = 0 if bad or shown[-1] in ".!?" else 5
        edits = [("D", 2, [])] + ([] if bad else [("K", late, [(role, text)]), ("R", 1 + late, [("user", text)]),
                                                  ("R", 1 + late, [("assistant", text)])])
        steps += [new, edits]
    best = None
    for way in product(*steps, new):
        rows = [row for _, _, kept in way for row in kept]
        if SOUND.fullmatch("".join(r[:1] for r, _ in rows)):
            found = sum(c for _, c, _ in way), "".join(a for a, _, _ in way), "\n".join(f"{r}:{t}" for r, t in rows)
            best = min(best or found, found)
    return best


def test_repairs_equal_a_search_over_all_edits():
    # Roles and texts are made up for the test.
    parts = [("user", "Hi."), ("assistant", "Yes."), ("system", "Be brief."), ("assistant", "cut off"), ("user", " "), ("tool", "Ran.")]
    for number, turns in enumerate([t for n in range(4) for t in product(parts, repeat=n)]):
        if len(turns) == 3 and number % 5:
            continue
        seen: set = set()
        rows = []
        for i, turn in enumerate(turns):
            rows.append((i, *turn, 1, turn not in seen))
            seen.add(turn)
        cost, audit, text = _cheapest(list(turns), 2 if len(turns) < 3 else 1)
        assert repair(iter(rows))[-3:] == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), turns


def test_repaired_turns_are_sound_and_match_their_digest(spark):
    # Conversations are made up for the test: sound, damaged, without numbers, without ids, and one very long.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."), (1, 2, "assistant", "So."),
            (2, 5, "assistant", "First."), (2, 9, "user", None), (2, None, None, "x"), (3, 1, "user", ""),
            (None, 1, "user", "A?"), (None, 2, "user", "B.")] + [(4, n, "user", f"Text {n}.") for n in range(3001)]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], TURNS)
    repairs = repair_conversations(turns)
    found = {r["conv_id"]: r for r in repairs.collect()}
    assert set(found) == {1, 2, 3, 4, None}
    assert found[1][1:8] == (0, 0, 1, 0, 1, 2, "KKKD") and found[3]["audit"] == "D" and found[3]["blank"] == 1
    assert (found[2]["gaps"], found[2]["blank"], found[2]["truncated"]) == (3, 1, 1)
    assert found[4]["cost"] == 1502 and found[4]["audit"] == "D" + "KR" * 1500
    kept = defaultdict(list)
    for r in repaired_turns(turns, repairs).orderBy("conv_id", "turn").collect():
        assert r["turn"] == len(kept[r["conv_id"]])
        kept[r["conv_id"]].append((r["role"], r["text"]))
    for conv, row in found.items():
        assert SOUND.fullmatch("".join(r[:1] for r, _ in kept[conv]))
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept[conv]).encode()).hexdigest()
    assert repair_conversations(turns.limit(0)).count() == 0
