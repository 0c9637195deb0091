"""Conversation repair against a search through all edits."""

from __future__ import annotations

import hashlib
import itertools
import re

import pytest

from railyard.llm.conversation_repair import Repair, repair_all, repair_conversations

TURNS = "conv_id long, turn long, role string, text string, fault string, id string"
WHOLE = re.compile("(s?(ua)+)?")
FAULTS = (None, "blank", "truncated")


def every_repair(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cheapest and then ASCII-least edits among all with up to three turns put in at a time."""
    added = ["".join(x) for n in range(4) for x in itertools.product("ua", repeat=n)]
    paths = {("", ""): 0}
    for speaker, fault in turns:
        ways = [("D", "", 3)]
        if fault != "blank":
            late = fault == "truncated"
            ways += [("K", speaker, late), ("R", "u", 2 + late), ("R", "a", 2 + late)]
        new: dict = {}
        for ((said, letters), cost), more, (letter, s, price) in itertools.product(paths.items(), added, ways):
            if "aa" in said + more + s or "uu" in said + more + s or "s" in (said + more + s)[1:]:
                continue
            key = said + more + s, letters + "I" * len(more) + letter
            new[key] = min(new.get(key, 99), cost + 2 * len(more) + price)
        least = min(new.values())
        paths = {k: c for k, c in new.items() if c <= least + 8}
    return min((cost + 2 * len(more), letters + "I" * len(more)) for ((said, letters), cost), more
               in itertools.product(paths.items(), added) if WHOLE.fullmatch(said + more))


@pytest.mark.parametrize("n", range(4))
def test_cheapest_edits_of_all_short_conversations(n):
    for turns in itertools.product(itertools.product("sua ", FAULTS), repeat=n):
        search = Repair()
        edits = [e for turn in turns for e in search.turn(*turn)] + list(search.end())
        letters = "".join(e[0] for e in edits)
        assert letters == every_repair(list(turns))[1], turns


def test_settled_edits_are_handed_on():
    search, left = Repair(), 0
    for i in range(5000):
        left += 1 - len(list(search.turn("ua"[i % 2] if i % 7 else "s", None)))
        assert left < 12


# Invented chat turns, for these tests only.
def test_reports_of_damaged_conversations(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 4, "user", "Bye"), (2, None, None, None),
            (3, 1, "system", "Be kind."), (3, 2, "assistant", "Yes."), (3, 2, "assistant", "Yes."),
            (None, 1, "user", "Lost?"), (4, 0, "user", " \n"), (5, 0, "user", "long. " * 100_000), (5, 1, "assistant", "ok!\n")]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS).repartition(3)
    ids = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 5, 6, None)], "conv_id long")

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    got = {r[0]: tuple(r[1:]) for r in repair_all(turns, ids).collect()}
    assert got == {
        1: (2, 0, 0, 1, 0, 3, "KKD", digest("user:Hi.", "assistant:Hello.")),
        2: (0, 1, 0, 0, 0, 3, "D", digest()),
        3: (0, 0, 1, 0, 2, 5, "KIKD", digest("system:Be kind.", "user:", "assistant:Yes.")),
        4: (0, 1, 0, 0, 0, 3, "D", digest()),
        5: (0, 0, 0, 0, 0, 0, "KK", digest("user:" + "long. " * 100_000, "assistant:ok!\n")),
        6: (0, 0, 0, 0, 0, 0, "", digest()),
        None: (0, 0, 0, 0, 0, 2, "KI", digest("user:Lost?", "assistant:")),
    }
    edited = [tuple(r)[1:] for r in repair_conversations(turns).where("conv_id = 3").collect()]
    assert edited == [(1, "system", "Be kind.", None, "K", "system"), (None, None, "", None, "I", "user"),
                      (2, "assistant", "Yes.", None, "K", "assistant"), (2, "assistant", "Yes.", "duplicate", "D", None)]
    assert repair_all(turns.limit(0), ids.limit(0)).collect() == []
