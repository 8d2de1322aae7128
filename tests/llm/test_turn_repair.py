"""Repaired conversations against a uniform-cost search, on turns made up for these tests."""

import collections
import heapq
import random

import pytest

from shopflow.llm import turn_repair

WANTED = {"": "us", "s": "u", "u": "a", "a": "u"}


def cheapest_edits(rows):
    """Cost and audit by trying all edits in order of cost, over ``(initial, fault)`` of each turn."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, last = heapq.heappop(queue)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(rows) and last in ("", "a"):
            return cost, audit
        for role in set(WANTED[last]) - {"s"}:
            heapq.heappush(queue, (cost + 5, audit + "I", at, role))
        if at < len(rows):
            initial, fault = rows[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                stays = cost + 5 * (fault == "truncated")
                if initial in WANTED[last]:
                    heapq.heappush(queue, (stays, audit + "K", at + 1, initial))
                for role in set(WANTED[last]) - {"s"}:
                    heapq.heappush(queue, (stays + 1, audit + "R", at + 1, role))


def expected(rows):
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))
    seen, marked = set(), []
    for _, role, text in rows:
        role, text = role or " ", text or " "
        shown = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
        seen.add((role, text))
        marked.append((role[0], fault))
    turns, faults = [row[0] for row in rows if row[0] is not None], collections.Counter(fault for _, fault in marked)
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    cost, audit = cheapest_edits(marked)
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit


@pytest.fixture(scope="module")
def made_up():
    draw, found = random.Random(4), {}
    for conv_id in range(120):
        size = 150 if conv_id == 7 else draw.randrange(1, 12)
        rows = []
        for turn in range(size):
            role = draw.choice(["user", "assistant", "assistant", "system", "tool", ""]) if draw.random() < 0.4 else ("user", "assistant")[turn % 2]
            text = draw.choice(["Yes.", "No!", "What then?", "well", "", None, " \n", f"Turn {turn}. ", f"{turn}?"])
            rows.append((turn + draw.choice([0, 0, 0, 300]), role, text))
        found[conv_id] = list({row[0]: row for row in rows}.values())
    found[200] = [(None, None, None)]
    found[201] = [(5, "user", "Same."), (6, "user", "Same."), (7, "assistant", "x" * 50_000 + ".")]
    return found


def test_repairs_are_the_cheapest(spark, made_up):
    rows = [(conv_id, *row, "other") for conv_id, turns in made_up.items() for row in turns]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string").repartition(5)
    for stretch in (3, turn_repair.STRETCH):
        repairs = turn_repair.plan_repairs(table, stretch)
        found = {row[0]: tuple(row[1:]) for row in repairs.collect()}
        assert found == {conv_id: expected(turns) for conv_id, turns in made_up.items()}
    after = collections.defaultdict(list)
    for row in turn_repair.repaired_turns(table, repairs).orderBy("conv_id", "place").collect():
        after[row["conv_id"]].append((row["role"], row["text"]))
    for conv_id, turns in made_up.items():
        initials = "".join(role[0] for role, _ in after[conv_id])
        assert initials.removeprefix("s") == "ua" * (len(initials) // 2) and initials != "s"
        audit = found[conv_id][-1]
        assert len(initials) == len(audit) - audit.count("D")
        kept = [text or " " for (_, _, text), edit in zip(sorted(turns, key=lambda row: row[0] or -1), audit.replace("I", "")) if edit != "D"]
        assert [text for _, text in after[conv_id] if text] == [text for text in kept if text]


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert turn_repair.repaired_turns(empty, turn_repair.plan_repairs(empty)).count() == 0
