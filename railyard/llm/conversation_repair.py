"""Repair of chat transcripts: the cheapest edits that make speakers take turns.

A whole conversation is an optional system turn and then at least one pair of
a user's and an assistant's turn; an empty one is whole too.  Blank and
repeated turns must go.  A Viterbi search over the turns finds the cheapest
edits.  It keeps one surviving path for each state of the grammar in a tree of
back pointers, and hands edits on as soon as all survivors share them, so a
conversation of any length passes through a task in little memory.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: States: nothing said yet, and the last speaker.  Speakers that may follow each, with the state they lead to.
START, SYSTEM, USER, ASSISTANT = range(4)
SPEAKERS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: A path that costs this much more than another can't win: the other may follow it at that price.
HOPELESS = 5
#: Turns handed on together.
TOGETHER = 10_000

TURNS = "turn long, role string, text string, fault string, edit string, new_role string"
REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


@lru_cache(maxsize=None)
def insertions(state: int) -> tuple[tuple[str, int], ...]:
    """Speakers that may be put in after ``state``, shortest first, and the states they lead to."""
    ways, said = [("", state)], ""
    for _ in range(2):
        speaker, state = next((s, t) for s, t in SPEAKERS[state].items() if s != "s")
        said += speaker
        ways.append((said, state))
    return tuple(ways)


@lru_cache(maxsize=None)
def moves(speaker: str, fault: str | None) -> tuple[tuple[int, int, int, str, str, str], ...]:
    """Best ways past a turn between each two states: from, to, cost, letters, speakers put in before, new speaker."""
    best: dict[tuple[int, int], tuple] = {}
    late = TRUNCATED if fault == "truncated" else 0
    for state in range(4):
        for said, here in insertions(state):
            ways = [(DELETE, "D", "", here)]
            if fault not in ("blank", "duplicate"):
                ways += [(KEEP + late, "K", speaker, SPEAKERS[here][speaker])] if speaker in SPEAKERS[here] else []
                ways += [(REROLE + late, "R", s, t) for s, t in SPEAKERS[here].items() if s in ROLES]
            for cost, letter, new, to in ways:
                way = (cost + INSERT * len(said), "I" * len(said) + letter, said, new)
                best[state, to] = min(best.get((state, to), way), way)
    return tuple((*ends, *way) for ends, way in best.items())


class Step:
    """A node of the tree: the edits at one turn, the step before and the steps that build on it."""

    __slots__ = ("after", "edits", "before")

    def __init__(self, before: Step | None, edits: tuple[str, str, str] | None):
        self.before, self.edits, self.after = before, edits, []
        if before is not None:
            before.after.append(self)


class Repair:
    """The search through one conversation."""

    def __init__(self):
        self.root = Step(None, None)
        #: Per state: cost, place of the path's letters in the order of all survivors' letters, last step.
        self.survivors: dict[int, tuple[int, int, Step]] = {START: (0, 0, self.root)}

    def turn(self, speaker: str, fault: str | None) -> Iterator[tuple[str, str, str]]:
        """Go past a turn; yields the edits of all turns that are settled by now.

        Of equally cheap paths the one with the least letters survives.  All
        paths end in the letter of the same turn, so none is the beginning of
        another, and their order stays the same whatever follows.
        """
        best: dict[int, tuple] = {}
        for start, to, cost, letters, said, new in moves(speaker, fault):
            if start in self.survivors:
                before, order, _ = self.survivors[start]
                way = (before + cost, order, letters, said, new, start)
                if to not in best or way < best[to]:
                    best[to] = way
        bound = min(way[0] for way in best.values()) + HOPELESS
        ranked = sorted((way[1:3], state) for state, way in best.items() if way[0] <= bound)
        old = [step for _, _, step in self.survivors.values()]
        places = {key: i for i, key in enumerate(sorted({key for key, _ in ranked}))}
        self.survivors = {state: (best[state][0], places[key], Step(self.survivors[best[state][5]][2], best[state][2:5]))
                          for key, state in ranked}
        for step in old:
            self.drop(step)
        yield from self.settled()

    def drop(self, step: Step) -> None:
        """Forget a path back to the last step that others share."""
        while not step.after and step.before is not None:
            step.before.after.remove(step)
            step = step.before

    def settled(self) -> Iterator[tuple[str, str, str]]:
        """Edits before the first step on which survivors differ."""
        while len(self.root.after) == 1:
            self.root = self.root.after[0]
            self.root.before = None
            yield self.root.edits

    def end(self) -> Iterator[tuple[str, str, str]]:
        """The edits that are left, and the speakers put in at the end."""
        ways = []
        for state, (cost, order, step) in self.survivors.items():
            said = next(s for s, to in insertions(state) if to in (START, ASSISTANT))
            ways.append((cost + INSERT * len(said), order, "I" * len(said), said, state))
        *_, letters, said, state = min(ways)
        chosen = self.survivors[state][2]
        for _, _, step in self.survivors.values():
            if step is not chosen:
                self.drop(step)
        yield from self.settled()
        if said:
            yield letters, said, ""


def with_faults(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Turns in order within their conversation, with the first fault of each.

    Turns go by ``turn`` (nulls first), then role and text.  A null role or
    text is taken as one space.  ``fault`` is ``blank``, ``duplicate`` (role
    and text came before), ``truncated`` (no full stop, exclamation or question
    mark at the end) or null.  A conversation is in one partition, its turns
    in a row.
    """
    space = "\\x20\\x09-\\x0D"
    dealt = turns.select(F.col(id_col).cast("long").alias("id"), F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text")).repartition("id")
    seen = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(~F.col("text").rlike(f"[^{space}]"), "blank").when(F.col("seen"), "duplicate")
             .when(~F.col("text").rlike(f"[.!?][{space}]*\\z"), "truncated"))
    return dealt.withColumn("seen", seen).withColumn("fault", fault).drop("seen").sortWithinPartitions(
        "id", "turn", "role", "text")


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Find the cheapest edits that make every conversation whole.

    Keeping a turn costs nothing, giving it to the user or the assistant 2,
    deleting it 3, putting in an empty turn of either 2, and each truncated
    turn that stays 1.  Of equally cheap edits those with the least letters
    in ASCII order are taken.

    Returns all turns in order with their ``fault``, ``edit`` (K kept,
    R other role, D deleted, I put in) and ``new_role`` (null where deleted).
    Turns that were put in have a null ``turn`` and ``role`` and an empty text.
    Repeated rows are duplicates of the first; rows with a null id are one
    conversation; other columns are ignored.
    """
    columns = ["id", *[f.split()[0] for f in TURNS.split(", ")]]
    schema = pa.schema([(c, pa.int64() if c in ("id", "turn") else pa.string()) for c in columns])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, now, done = None, None, []
        waiting: deque[tuple] = deque()

        def edited(settled: Iterator[tuple[str, str, str]]) -> None:
            for letters, said, new in settled:
                done.extend((now, None, None, "", None, "I", ROLES[s]) for s in said)
                if letters[-1] != "I":
                    turn, role, text, fault = waiting.popleft()
                    kept = None if letters[-1] == "D" else role if letters[-1] == "K" else ROLES[new]
                    done.append((now, turn, role, text, fault, letters[-1], kept))

        def handed_on() -> pa.RecordBatch:
            arrays = [pa.array(c, f.type) for c, f in zip(zip(*done), schema)]
            done.clear()
            return pa.RecordBatch.from_arrays(arrays, schema=schema)

        for batch in batches:
            for key, *row in zip(*[c.to_pylist() for c in batch.columns]):
                if search is None or key != now:
                    if search is not None:
                        edited(search.end())
                    search, now = Repair(), key
                waiting.append(tuple(row))
                edited(search.turn(row[1][:1], row[3]))
                if len(done) >= TOGETHER:
                    yield handed_on()
        if search is not None:
            edited(search.end())
        if done:
            yield handed_on()

    found = with_faults(turns, id_col).select("id", "turn", "role", "text", "fault")
    return found.mapInArrow(repair, f"id long, {TURNS}").withColumnRenamed("id", id_col)


def repair_report(repaired: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation of :func:`repair_conversations`' result.

    Holds the numbers missing between the least and the greatest ``turn``, the
    turns of each fault, neighbouring turns whose speakers may not follow each
    other, the cost and letters of all edits, and a digest of the repaired
    turns as lines ``role:text``.
    """
    names = [f.split()[0] for f in REPORT.split(", ")]
    prices = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, counts, done = None, None, []

        def closed() -> tuple:
            gaps = counts["last"] - counts["first"] + 1 - counts["distinct"] if counts["distinct"] else 0
            return (now, gaps, *[counts[n] for n in names[1:6]], "".join(counts["audit"]), counts["digest"].hexdigest())

        def rows() -> pa.RecordBatch:
            types = [pa.int64()] * 7 + [pa.string()] * 2
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], ["id", *names])

        for batch in batches:
            for key, turn, role, text, fault, edit, new_role in zip(*[c.to_pylist() for c in batch.columns]):
                if counts is None or key != now:
                    if counts is not None:
                        done.append(closed())
                    counts = dict.fromkeys(["distinct", *names[1:6]], 0) | {
                        "audit": [], "digest": hashlib.sha256(), "speaker": None, "last": None, "lines": 0}
                    now = key
                counts["audit"].append(edit)
                counts["cost"] += prices[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
                if new_role is not None:
                    counts["digest"].update(f"{'\n' if counts['lines'] else ''}{new_role}:{text}".encode())
                    counts["lines"] += 1
                if edit == "I":
                    continue
                if fault:
                    counts[fault] += 1
                if counts["speaker"] is not None and counts["speaker"] + role[:1] not in ("su", "ua", "au"):
                    counts["illegal"] += 1
                counts["speaker"] = role[:1]
                if turn is not None and turn != counts["last"]:
                    counts.setdefault("first", turn)
                    counts["last"], counts["distinct"] = turn, counts["distinct"] + 1
            if len(done) >= TOGETHER:
                yield rows()
                done = []
        if counts is not None:
            done.append(closed())
            yield rows()

    rows = repaired.select(F.col(id_col).alias("id"), *[f.split()[0] for f in TURNS.split(", ")])
    return rows.mapInArrow(report, f"id long, {REPORT}").withColumnRenamed("id", id_col)


def repair_all(turns: DataFrame, conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The report for every id in ``conversations``; one without turns has zeros, no edits and the digest of no text."""
    nothing = hashlib.sha256().hexdigest()
    report = repair_report(repair_conversations(turns, id_col), id_col).withColumnRenamed(id_col, "id")
    every = conversations.select(F.col(id_col).cast("long").alias(id_col)).distinct()
    names = [f.split()[0] for f in REPORT.split(", ")]
    return every.join(report, every[id_col].eqNullSafe(report["id"]), "left").select(
        id_col, *names).na.fill(0, names[:6]).na.fill({"audit": "", "repaired_sha256": nothing})
