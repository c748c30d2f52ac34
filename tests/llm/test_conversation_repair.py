"""Repairs against a search of all edits. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random

from estatelens.llm.conversation_repair import AFTER, cheapest_edits, comes_first, repair_conversations

ROLES = {"u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn int, role string, text string, place string"


def searched(turns: list[tuple[str, str, str]]) -> tuple[int, str, str]:
    """Cost, edits and digest of the best repair of ``role, text, fault``, by trying edits in order of cost."""
    waiting = [(0, "", 0, 0, ())]
    while True:
        cost, edits, at, state, out = heapq.heappop(waiting)
        if at == len(turns) and state in (0, 3):
            return cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest()
        wanted = "a" if state == 2 else "u"
        if not edits.endswith("III"):
            heapq.heappush(waiting, (cost + 5, edits + "I", at, AFTER[state, wanted], (*out, ROLES[wanted] + ":")))
        if at == len(turns):
            continue
        role, text, fault = turns[at]
        heapq.heappush(waiting, (cost + 2, edits + "D", at + 1, state, out))
        if fault not in ("blank", "duplicate"):
            late = 5 * (fault == "truncated")
            if (state, role[:1]) in AFTER:
                heapq.heappush(waiting, (cost + late, edits + "K", at + 1, AFTER[state, role[:1]], (*out, f"{role}:{text}")))
            heapq.heappush(waiting, (cost + late + 1, edits + "R", at + 1, AFTER[state, wanted], (*out, f"{ROLES[wanted]}:{text}")))


def with_faults(turns: list[tuple[str, str]]) -> list[tuple[str, str, str]]:
    seen, out = set(), []
    for role, text in turns:
        plain = text.strip(" \t\n\r\v\f")
        fault = "blank" if not plain else "duplicate" if (role, text) in seen else "" if plain[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def test_equals_a_search_of_all_edits(spark):
    draw = random.Random(4)
    talks = {
        k: [(draw.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), draw.choice(["Yes.", "No!", "Well", " \n", "Why? ", "Été 😀."])) for _ in range(draw.randrange(1, 9))]
        for k in range(150)
    }
    rows = [(k, turn, *x, "clash") for k, turns in talks.items() for turn, x in enumerate(turns)]
    draw.shuffle(rows)
    found = {x.conv_id: x for x in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(talks)
    for k, turns in talks.items():
        known, pairs = with_faults(turns), [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        assert (found[k].cost, found[k].audit, found[k].repaired_sha256) == searched(known), turns
        faults = [x[2] for x in known]
        assert [found[k].blank, found[k].duplicate, found[k].truncated] == [faults.count(x) for x in ("blank", "duplicate", "truncated")]
        assert found[k].illegal == sum(x not in ("su", "ua", "au") for x in pairs) and found[k].gaps == 0


def test_odd_conversations(spark):
    rows = [
        (1, 3, "user", "Hi.", ""), (1, 9, "assistant", "Hello.", ""), (1, None, "system", "Be kind.", ""),
        (2, None, None, None, ""), (2, None, "user", None, ""),
        (None, 1, "user", "Who?", ""),
        *((4, turn, ("user", "assistant")[turn % 2], f"Turn {turn}.", "") for turn in range(20_001)),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {x.conv_id: tuple(x)[1:8] for x in repair_conversations(turns, spark.createDataFrame([(1,), (7,), (None,)], "conv_id long").union(turns.select("conv_id"))).collect()}
    empty = (0, 0, 0, 0, 0, 0, "")
    assert found[1] == (5, 0, 0, 0, 0, 0, "KKK") and found[2] == (0, 2, 0, 0, 1, 4, "DD") and found[7] == empty
    assert found[None] == (0, 0, 0, 0, 0, 2, "D")
    assert found[4] == (0, 0, 0, 0, 0, 2, "K" * 20_000 + "D")
    assert repair_conversations(turns.limit(0)).count() == 0


def test_long_sequences_share_their_parts():
    sequences = ["ua" * 30_000 + "u", "x" * 9_000, "UaSd" * 5_000, ""]
    found = cheapest_edits(sequences)
    assert found["ua" * 30_000 + "u"][0] == 2 and found[""] == (0, "")
    assert found["x" * 9_000] == (9_000, "R" * 9_000)
    assert comes_first("AB", ("A", "C")) and not comes_first(("A", "C"), "AB") and comes_first("A", ("A", "C"))
