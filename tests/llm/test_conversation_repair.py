"""Conversation repair against a plain search over all edits."""

import hashlib
import heapq
import random

import pytest

from gridflow.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, conv int, letter string, audit string"
NOTHING = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def cheapest(turns):
    """The result row of one conversation, by searching edits in order of (cost, audit)."""
    turns = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    turns.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
    faults, seen = "", set()
    for _, role, text in turns:
        end = text.strip(" \t\n\x0b\f\r")[-1:]
        faults += "b" if not end else "d" if (role, text) in seen else "-" if end in ".!?" else "t"
        seen.add((role, text))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, lines = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            counts = (faults.count("b"), faults.count("d"), faults.count("t"))
            return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        due = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 5, audit + "I", at, due[0], (*lines, f"{due}:")))
        if at == len(turns):
            continue
        _, role, text = turns[at]
        heapq.heappush(heap, (cost + 2, audit + "D", at + 1, last, lines))
        if faults[at] in "-t":
            more = 5 * (faults[at] == "t")
            heapq.heappush(heap, (cost + 1 + more, audit + "R", at + 1, due[0], (*lines, f"{due}:{text}")))
            if role[:1] == due[0] or role[:1] == "s" and last == "":
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, role[0], (*lines, f"{role}:{text}")))


def made_up_turns():
    """Invented turns: every kind of fault, null and repeated turns, and one long conversation."""
    rnd = random.Random(5)
    roles = ["user", "assistant"] * 6 + ["system", "tool", "", None, "User"]
    texts = ["Yes.", "No!", "Why?", "Well. ", "cut off", "", "  \n", None, "é ü?", "\x0b.\t"]
    rows = []
    for conv in [*range(300), None]:
        for _ in range(rnd.randint(1, 9)):
            text = rnd.choice(texts) if rnd.random() < 0.5 else f"{rnd.random()} {rnd.choice(texts)}"
            rows.append((conv, rnd.choice([None, *range(12)]), rnd.choice(roles), text))
    rows += [(1000, i, ("user", "assistant")[i % 2], f"{i}." if i % 7 else f"{i}") for i in range(3000)]
    rows += [(1001, None, "user", "Same.")] * 500
    return rows


def results(frame):
    return {r.conv_id: tuple(r)[1:] for r in frame.collect()}


def test_repair_equals_a_search_over_all_edits(spark):
    rows = made_up_turns()
    turns = {}
    for conv, *turn in rows:
        turns.setdefault(conv, []).append(turn)
    frame = spark.createDataFrame([(*r, 1, "u", "K") for r in rows], SCHEMA).repartition(7)
    also = spark.createDataFrame([(5,), (5,), (2000,)], "conv_id long")
    out = repair_conversations(frame, also)
    assert out.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    assert results(out) == {conv: cheapest(t) for conv, t in turns.items()} | {2000: NOTHING}


@pytest.mark.parametrize(
    "turns, cost, audit",
    [
        ([("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello!")], 0, "KKK"),
        ([("user", "Hi."), ("user", "Hi there.")], 1, "KR"),
        ([("user", "Hi.")], 2, "D"),
        ([("user", "Hi."), ("assistant", "Hello!"), ("user", "Hi."), ("assistant", "Bye.")], 4, "KDDK"),
    ],
)
def test_small_repairs(spark, turns, cost, audit):
    frame = spark.createDataFrame([("c", i, *t) for i, t in enumerate(turns)], "conv_id string, turn int, role string, text string")
    row = repair_conversations(frame).first()
    assert (row.conv_id, row.cost, row.audit) == ("c", cost, audit)


def test_no_turns(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
