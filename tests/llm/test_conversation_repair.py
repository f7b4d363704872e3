"""Repairs of conversations against a search of all edits.  The turns are made up for the test."""

import hashlib
import random
import re

from postlens.llm import conversation_repair
from postlens.llm.conversation_repair import repair_conversations, summarize_repairs

SPACE = " \t\n\x0b\x0c\r"


def cheapest(turns):
    """Cost, audit and remaining turns: every sequence of edits of ``(role, text, fault)`` is tried that isn't dearer than deleting all."""
    best = (4 * len(turns), "D" * len(turns), [])

    def edit(i, kept, cost, audit):
        nonlocal best
        initials = "".join(role[:1] for role, _ in kept)
        if cost > best[0] or not re.fullmatch(r"s?(ua)*u?", initials):
            return
        if i == len(turns) and re.fullmatch(r"(s?(ua)+)?", initials):
            best = min(best, (cost, audit, kept))
        for role in ("user", "assistant"):
            edit(i, [*kept, (role, "")], cost + 3, audit + "I")
        if i < len(turns):
            role, text, fault = turns[i]
            edit(i + 1, kept, cost + 4, audit + "D")
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                if role[:1] in ("s", "u", "a"):
                    edit(i + 1, [*kept, (role, text)], cost + extra, audit + "K")
                for new in ("user", "assistant"):
                    edit(i + 1, [*kept, (new, text)], cost + 3 + extra, audit + "R")

    edit(0, [], 0, "")
    return best


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] is not None, r[2] or ""))
    seen, turns = set(), []
    for _, role, text in rows:
        bare = (text or "").strip(SPACE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        turns.append((role or "", text, fault))
    cost, audit, kept = cheapest(turns)
    numbers = {turn for turn, *_ in rows if turn is not None}
    faults = [fault for *_, fault in turns]
    initials = [role[:1] for role, *_ in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest())


def test_repairs_are_the_cheapest(spark, monkeypatch):
    draw = random.Random(11)
    conversations = {}
    for conv_id in range(150):
        roles = draw.choice([["user", "assistant"], ["user", "assistant", "system", None, "tool", "user", ""]])
        texts = ["Hello.", "Well?", "cut", "no end ", " ", "", None, "Fine!\n", *(f"{i}." for i in range(6))]
        conversations[conv_id] = [(draw.choice([None, *range(6), *range(6)]), draw.choice(roles), draw.choice(texts))
                                  for _ in range(draw.randint(1, 5))]
    rows = [(conv_id, *turn, "clash") for conv_id, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(4)
    for bits in (1, 9):  # blocks of two turns, and of whole conversations
        monkeypatch.setattr(conversation_repair, "BLOCK_BITS", bits)
        found = {row[0]: tuple(row)[1:] for row in summarize_repairs(repair_conversations(turns)).collect()}
        assert found == {conv_id: expected(turns) for conv_id, turns in conversations.items()}
    assert summarize_repairs(repair_conversations(turns.where("false"))).count() == 0


def test_long_conversation_is_repaired_in_blocks(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", f"Turn {i}." if i % 1000 else "") for i in range(20_000)]
    rows.append((2, 0, "user", "word " * 300_000))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    long, cut = summarize_repairs(repair_conversations(turns)).orderBy("conv_id").collect()
    assert (long["blank"], long["illegal"], long["gaps"]) == (20, 0, 0)
    assert long["cost"] == 20 * 7 and len(long["audit"]) == 20_020  # delete the blank turn, insert another
    assert (cut["truncated"], cut["cost"], cut["audit"]) == (1, 4, "D")
