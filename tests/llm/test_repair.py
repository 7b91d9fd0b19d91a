"""Conversation repair against a search over all edits.  All turns are made up and
deliberately broken."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from quarry.llm import repair
from quarry.llm.queries import repair_digests

SPACE = "\x20\x09-\x0D"


def faults_of(turns):
    """Turns in order, each with its first fault."""
    seen, out = set(), []
    for turn, role, text in turns:
        visible = re.findall(f"[^{SPACE}]", text)
        fault = ("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
        out.append((turn, role, text, fault))
    return out


def plain_repair(turns):
    """Cheapest edits, then the alphabetically first: a best-first search over
    (cost, edits) through every allowed sequence of roles."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(lines)
        if not re.fullmatch("s?(ua)*u?", roles) or (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", at, roles + role[0], (*lines, f"{role}:")))
        if at < len(turns):
            _, own, text, fault = turns[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, roles, lines))
            if fault in ("", "truncated"):
                extra = 5 * (fault == "truncated")
                if own:
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, roles + own[0], (*lines, f"{own}:{text}")))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + extra + 1, audit + "R", at + 1, roles + role[0], (*lines, f"{role}:{text}")))


def plain_digest(turns):
    turns = faults_of(sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t)))
    numbers = {t[0] for t in turns} - {None}
    count = lambda kind: sum(t[3] == kind for t in turns)
    cost, audit, text = plain_repair(turns)
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, "blank": count("blank"), "duplicate": count("duplicate"),
            "truncated": count("truncated"), "illegal": sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
            "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256(text.encode()).hexdigest()}


def broken_conversations(seed):
    chance = random.Random(seed)
    rows = [(c if c else None, chance.choice([None, *range(25)]) if chance.random() < 0.1 else t,
             chance.choice(["user", "assistant", "system", "user", "assistant", "tool", None]) if chance.random() < 0.4 else ("assistant" if t % 2 else "user"),
             chance.choice(["", "  \n", "Yes.", "No", "Why?", "étoile!", None, "1. ", f"So it is, {t}."]))
            for c in range(40) for t in range(chance.choice([1, 2, 3, 5, 9, 30]))]
    return rows + rows[:9]


@pytest.mark.parametrize("part_turns", [4096, 3])
def test_repairs_equal_a_full_search(spark, monkeypatch, part_turns):
    rows = broken_conversations(part_turns)
    frame = spark.createDataFrame([(*r, 1) for r in rows], "conv_id int, turn int, role string, text string, part int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*range(1, 40), None, 99]], "conv_id int")
    monkeypatch.setattr(repair.repair_conversations, "__defaults__", (part_turns,))
    found = {r.conv_id: r.asDict() for r in repair_digests(frame, ids).collect()}
    held = defaultdict(list)
    for conversation, *turn in rows:
        held[conversation].append(tuple(turn))
    assert found.keys() == held.keys() | {99}
    for name, row in found.items():
        assert row == {"conv_id": name, **plain_digest(held[name])}, held[name]


def test_costs_do_not_depend_on_the_guess():
    chance = random.Random(5)
    for _ in range(300):
        codes = [chance.choice([1, 2, 3, 2, 3, 4, 8, 14, 15, 0]) for _ in range(chance.randrange(1, 40))]
        end = [chance.randrange(9) for _ in range(4)]
        right = repair.costs_at_start(codes, end)
        assert repair.mended_start(codes, [0] * 4, repair.costs_at_start(codes, [0] * 4), end) == right


def test_no_turns_give_no_parts(spark):
    assert repair.repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
