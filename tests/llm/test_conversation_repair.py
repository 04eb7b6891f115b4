"""Conversation repair against a search over all edits."""

import hashlib
import heapq
import random
import re

import pytest

from tableflow.llm import conversation_repair as repair

# Made up for these tests, faults included.
TEXTS = ["Yes.", "No!", "Well", " ", "", "Why? ", "a\nb."]
LAWFUL = re.compile(r"(s?(ua)+)?")


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        if not text.strip(" \t\n\x0b\x0c\r"):
            out.append("blank")
        elif (role, text) in seen:
            out.append("duplicate")
        else:
            out.append(None if text.strip(" \t\n\x0b\x0c\r")[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def brute_force(turns):
    """The cheapest edits in order of cost, then ASCII, without any pruning."""
    marks = faults(turns)
    heap = [(0, "", 0, ())]
    while heap:
        cost, edits, at, out = heapq.heappop(heap)
        if at == len(turns) and LAWFUL.fullmatch("".join(role[:1] or "-" for role, _ in out)):
            return cost, edits, "\n".join(f"{r}:{t}" for r, t in out)
        if len(out) < len(turns) + 2:
            for role in ("user", "assistant"):
                heapq.heappush(heap, (cost + 3, edits + "I", at, (*out, (role, ""))))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, out))
            if marks[at] not in ("blank", "duplicate"):
                more = 3 * (marks[at] == "truncated")
                heapq.heappush(heap, (cost + more, edits + "K", at + 1, (*out, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 3 + more, edits + "R", at + 1, (*out, (other, text))))


def search(turns, marks):
    found = repair.Survivors(repair.NOBODY)
    for (role, _), mark in zip(turns, marks):
        found.step(*repair.advance_turn(found.front, role[:1], mark))
    found.finish()
    return found


def test_search_finds_the_cheapest_and_first_edits():
    rng = random.Random(5)
    for _ in range(1500):
        turns = [(rng.choice(["user", "assistant", "system", "tool"]), rng.choice(TEXTS)) for _ in range(rng.randint(0, 4))]
        found = search(turns, faults(turns))
        assert (found.cost, "".join(e for _, e in found.agreed)) == brute_force(turns)[:2], turns


def test_agreed_edits_leave_the_tree():
    found, most = repair.Survivors(repair.NOBODY), 0
    for at in range(20_000):
        found.step(*repair.advance_turn(found.front, "ua"[at % 2] if at % 7 else "u", None))
        most = max(most, len(found._levels))
    assert most < 50 and len(found.agreed) > 19_900


@pytest.mark.parametrize("bits", [0, 1, 9])
def test_conversations_match_brute_force(spark, monkeypatch, bits):
    """Also if each segment holds one or two turn numbers only."""
    monkeypatch.setattr(repair, "SEGMENT_BITS", bits)
    rng = random.Random(bits)
    rows, want = [], {}
    for conv in range(40):
        numbers = sorted(rng.sample(range(12), rng.randint(1, 5)))
        turns = [(rng.choice(["user", "assistant", "system"]), rng.choice(TEXTS)) for _ in numbers]
        rows += [(conv, n, r, t, "x") for n, (r, t) in zip(numbers, turns)]
        marks, heads = faults(turns), [r[0] for r, _ in turns]
        cost, audit, text = brute_force(turns)
        counts = [marks.count(m) for m in ("blank", "duplicate", "truncated")]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(heads, heads[1:]))
        want[conv] = (numbers[-1] - numbers[0] + 1 - len(numbers), *counts, illegal, cost, audit), text
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, segment string")
    summary, repaired = repair.repair_conversations(turns)
    assert {r[0]: tuple(r[1:]) for r in summary.collect()} == {c: w for c, (w, _) in want.items()}
    digests = {r[0]: r[1] for r in repair.conversation_digests(repaired).collect()}
    assert digests == {c: hashlib.sha256(t.encode()).hexdigest() for c, (_, t) in want.items() if t}


def test_nulls_ties_and_an_empty_table(spark):
    schema = "conv_id string, turn bigint, role string, text string"
    rows = [
        ("a", None, "user", "Hi."), ("a", None, "user", "Hi."), ("a", 3, None, None), ("a", 5, "assistant", "Yes."),
        (None, 1, "user", "So?"), (None, 1, "assistant", "So."), ("long", 0, "user", "word " * 400_000 + "."),
    ]
    summary, repaired = repair.repair_conversations(spark.createDataFrame(rows, schema))
    got = {r[0]: tuple(r[1:]) for r in summary.collect()}
    assert got["a"] == (1, 1, 1, 0, 3, 8, "KDDK")
    assert got[None] == (0, 0, 0, 0, 0, 6, "IKKI")
    assert got["long"] == (0, 0, 0, 0, 0, 3, "KI")
    assert repaired.where("conv_id = 'long'").count() == 2
    empty = repair.repair_conversations(spark.createDataFrame([], schema))
    assert [t.count() for t in empty] == [0, 0]
