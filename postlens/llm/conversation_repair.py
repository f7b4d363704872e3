"""Repairing the structure of conversations at the lowest cost.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn, none of them blank or repeated.
Every repair is a sequence of edits: keep, delete or rerole a turn, or insert an empty one.  An item ``(i, state)`` stands for the turns
from ``i`` on, entered in that state of a conversation; an edit and the item behind it deduce the item before it.  All these
deductions form a weighted hypergraph, and Knuth's agenda finds its lightest derivations: it pops the item with the smallest cost and
audit, which no later one can undercut, until the goals are final.

Conversations are cut into blocks of bounded length, each solved for every state that it may be entered and left in.  An agenda
over these few solutions joins the blocks, so even a conversation that holds a third of all turns is repaired by many tasks.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postlens.llm.storage import settle

#: Which turn may follow in which state.  A state is the initial of the last turn's role; '-' is the start.
FOLLOWS = {("-", "s"): "s", ("-", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
STATES = "-sua"
#: Edits that complete a conversation which ends in a state.
ENDINGS = {"-": "", "s": "II", "u": "I", "a": ""}
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Turns of a conversation solved together, as a power of two.
BLOCK_BITS = 9

STEPS = "array<struct<nth: int, step: int, edit: string, role: string, cost: int>>"
SUMMARY = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in
                                               ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                     ("audit", pa.string()), ("repaired_sha256", pa.string())])
LEGAL = {"su", "ua", "au"}


def edits_of(turn: str) -> Iterator[tuple[str, str, str, int]]:
    """Edits of a turn, given as its role's initial and its fault's: ``(letter, state before, state after, cost)``."""
    role, fault = turn
    yield from (("D", state, state, DELETE) for state in STATES)
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        for (before, taken), after in FOLLOWS.items():
            if taken == role:
                yield "K", before, after, extra
            elif taken in ROLES:
                yield "R", before, after, REROLE + extra


@functools.lru_cache(maxsize=50_000)
def lightest(turns: str, leaving: str) -> dict[str, tuple[int, str]]:
    """Cost and audit of the cheapest edits of ``turns`` that end in the state ``leaving``, by the state before them.

    ``turns`` has two letters per turn.  Inserted turns belong to the turn behind them, so all audits of a block cover equally many
    turns and none begins another.  Of equally cheap ones, the least in ASCII order wins.
    """
    size = len(turns) // 2
    final: dict[tuple[int, str], tuple[int, str]] = {}
    # of equal costs, items with fewer turns come first: each deduction then gives a larger value than it starts from
    agenda = [(0, 0, "", leaving)]
    while agenda and not all((size, state) in final for state in STATES):
        cost, covered, audit, state = heapq.heappop(agenda)
        if (covered, state) in final:
            continue
        final[covered, state] = cost, audit
        if covered < size:
            at = 2 * (size - covered - 1)
            for letter, before, after, price in edits_of(turns[at:at + 2]):
                if after == state and (covered + 1, before) not in final:
                    heapq.heappush(agenda, (cost + price, covered + 1, letter + audit, before))
        if covered:
            for (before, taken), after in FOLLOWS.items():
                if after == state and taken in ROLES and (covered, before) not in final:
                    heapq.heappush(agenda, (cost + INSERT, covered, "I" + audit, before))
    return {state: final[size, state] for state in STATES if (size, state) in final}


def solve(turns: str) -> tuple[list[int], list[int]]:
    """For each state before and after a block: its cost (-1: impossible) and the place of its audit in ASCII order."""
    by_exit = [lightest(turns, leaving) for leaving in STATES]
    found = [solved.get(entering, (-1, "")) for entering in STATES for solved in by_exit]
    order = {audit: i for i, audit in enumerate(sorted({audit for _, audit in found}))}
    return [cost for cost, _ in found], [order[audit] for _, audit in found]


def join_blocks(costs: list[list[int]], orders: list[list[int]]) -> list[str]:
    """The states before and after each block of a conversation on its cheapest way, as two letters each."""
    ways = []
    tail = {state: (INSERT * len(ending), len(ending)) for state, ending in ENDINGS.items()}  # cost, order of the audit
    for cost, order in zip(reversed(costs), reversed(orders)):
        best = {}
        for i, entering in enumerate(STATES):
            options = [(cost[4 * i + j] + tail[leaving][0], order[4 * i + j], tail[leaving][1], leaving)
                       for j, leaving in enumerate(STATES) if cost[4 * i + j] >= 0 and leaving in tail]
            if options:
                best[entering] = min(options)
        places = {key: i for i, key in enumerate(sorted({way[1:3] for way in best.values()}))}
        tail = {entering: (way[0], places[way[1:3]]) for entering, way in best.items()}
        ways.append({entering: way[3] for entering, way in best.items()})
    state, path = "-", []
    for way in reversed(ways):
        path.append(state + way[state])
        state = way[state]
    return path


def steps_of(turns: str, way: str, last: bool) -> list[tuple[int, int, str, str | None, int]]:
    """The edits of a block: the turn they belong to, their order there, letter, new role and cost."""
    state, leaving = way
    steps, nth, step = [], 0, 0
    for letter in lightest(turns, leaving)[state][1] + (ENDINGS[leaving] if last else ""):
        if letter == "I":
            state = "a" if state == "u" else "u"
            at = min(nth, len(turns) // 2 - 1)  # behind the last turn if none follows
            steps.append((at, step + (at < nth), letter, ROLES[state], INSERT))
            step += 1
            continue
        role, fault = turns[2 * nth:2 * nth + 2]
        cost = DELETE if letter == "D" else TRUNCATED * (fault == "t") + REROLE * (letter == "R")
        if letter != "D":
            state = role if letter == "K" else "a" if state == "u" else "u"
        steps.append((nth, step, letter, ROLES[state] if letter == "R" else None, cost))
        nth, step = nth + 1, step if nth + 1 == len(turns) // 2 else 0
    return steps


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) sound.

    One row per edit, ordered by ``place`` and ``step``: ``conv_id``, ``edit`` (K keep, R rerole, D delete, I insert), ``cost``, ``fault`` of the
    turn (blank, duplicate, truncated or null), ``turn``, ``old_role``, ``role`` and ``text``.  Inserted turns have neither number, fault nor
    old role, and an empty text.  Deleted ones keep their role and text, so that nothing is lost.

    Turns are taken by ``turn``, nulls first, then by role and text.  Only white space is blank, and so is a null text.  A turn is a
    duplicate if role and text occurred before in the conversation, and truncated if it doesn't end with ``.``, ``!`` or ``?``.  A role
    counts by its initial; a null or unknown one can't be kept.  Turns without ``conv_id`` form one conversation.  An empty table gives no
    rows, and other columns are not used.
    """
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    ordered = settle(
        turns.select("conv_id", "turn", "role", "text").repartitionByRange("conv_id", F.asc_nulls_first("turn"))
        .sortWithinPartitions(*order).select(
            F.monotonically_increasing_id().alias("place"), "conv_id", "turn", "role", "text",
            F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256).alias("content"),
            F.when(F.coalesce(trimmed, F.lit("")) == "", "blank").when(~F.substring(trimmed, -1, 1).isin(*".!?"), "truncated").alias("flaw")),
        "ordered-turns")
    repeated = ordered.groupBy("content").agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1")
    known = F.when(F.col("flaw") == "blank", "blank").when(F.col("place") > F.col("first"), "duplicate").otherwise(F.col("flaw"))
    faults = ordered.join(repeated, "content", "left").select("conv_id", "place", "role", known.alias("fault"))

    initial = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    letters = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("x"), F.coalesce(F.substring("fault", 1, 1), F.lit("-")))
    in_order = F.array_sort(F.collect_list(F.struct("place", letters.alias("letters"))))  # 2 to the power of BLOCK_BITS at most
    blocks = settle(faults.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(
        F.min("place").alias("from"), F.array_join(F.transform(in_order, lambda t: t["letters"]), "").alias("turns")), "turn-blocks")

    @F.pandas_udf("costs array<int>, orders array<int>")
    def solved(blocks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([solve(turns) for turns in blocks], columns=["costs", "orders"])

    @F.pandas_udf("array<string>")
    def joined(costs: pd.Series, orders: pd.Series) -> pd.Series:
        return pd.Series([join_blocks(list(c), list(o)) for c, o in zip(costs, orders)], dtype=object)

    @F.pandas_udf(STEPS)
    def steps(turns: pd.Series, ways: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([steps_of(*block) for block in zip(turns, ways, last)], dtype=object)

    # a conversation's blocks come together as a few numbers each, without their turns
    solutions = F.array_sort(F.collect_list(F.struct("block", "solved.costs", "solved.orders")))
    ways = blocks.select("conv_id", "block", solved("turns").alias("solved")).groupBy("conv_id").agg(solutions.alias("blocks"))
    ways = ways.select("conv_id", "blocks.block", joined("blocks.costs", "blocks.orders").alias("way")).select(
        "conv_id", F.size("block").alias("count"), F.posexplode(F.arrays_zip("block", "way")).alias("nth", "found")).select(
        F.col("conv_id").alias("of"), F.col("found.block").alias("number"), "found.way", (F.col("nth") + 1 == F.col("count")).alias("last"))
    mine = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("number"))
    edits = blocks.join(ways, mine).select("conv_id", "from", F.explode(steps("turns", "way", "last")).alias("e")).select(
        "conv_id", (F.col("from") + F.col("e.nth")).alias("place"), "e.step", "e.edit", "e.cost", F.col("e.role").alias("new_role"))

    own = F.col("edit") != "I"
    texts = ordered.select("place", "turn", F.col("role").alias("old_role"), "text").join(faults.select("place", "fault"), "place")
    return edits.join(texts, "place").select(
        "conv_id", "place", "step", "edit", "cost", *(F.when(own, F.col(c)).alias(c) for c in ("fault", "turn", "old_role")),
        F.coalesce("new_role", "old_role").alias("role"), F.when(own, F.col("text")).otherwise("").alias("text"))


class Summary:
    """Running figures of one conversation, whose edits come in order."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id = conv_id
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.audit, self.digest, self.role_before, self.separator = [], hashlib.sha256(), None, ""
        self.first_turn = self.last_turn = None
        self.different_turns = 0

    def add(self, turn: int | None, fault: str | None, edit: str, cost: int, old_role: str | None, role: str | None, text: str | None) -> None:
        self.audit.append(edit)
        self.counts["cost"] += cost
        if fault:
            self.counts[fault] += 1
        if edit != "I":
            initial = (old_role or "")[:1]
            self.counts["illegal"] += self.role_before is not None and self.role_before + initial not in LEGAL
            self.role_before = initial
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.different_turns += 1
        if edit != "D":
            self.digest.update(f"{self.separator}{role}:{text}".encode())
            self.separator = "\n"

    def row(self) -> dict:
        gaps = self.last_turn - self.first_turn + 1 - self.different_turns if self.different_turns else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: its faults, the cost, the audit and a checksum of the repaired text.

    ``gaps`` counts turn numbers left out, ``illegal`` the neighbours whose roles can't follow each other before the repair, and ``audit`` has the
    letter of every edit.  ``repaired_sha256`` is that of all ``role:text`` that remain, joined by newlines.  Each conversation streams through one
    task in order, as its checksum demands, but is never held there as a whole.
    """
    columns = ["conv_id", "turn", "fault", "edit", "cost", "old_role", "role", "text"]

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, *edit in zip(*(batch.column(name).to_pylist() for name in columns)):
                if current is None or current.conv_id != conv_id:
                    if current:
                        done.append(current.row())
                    current = Summary(conv_id)
                current.add(*edit)
            yield from pa.Table.from_pylist(done, SUMMARY).to_batches()
        if current:
            yield from pa.Table.from_pylist([current.row()], SUMMARY).to_batches()

    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select(columns)
    return ordered.mapInArrow(summarize, from_arrow_schema(SUMMARY))
