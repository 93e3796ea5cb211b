"""Conversation repair against a plain search over all edits. All turns are made up for these tests."""

from __future__ import annotations

import random
import re
from functools import lru_cache

from accessflow.llm import conversations

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(turns):
    """Cost, audit and turns of the cheapest repair of ``(role, text)`` turns in order."""
    seen, faults = set(), []
    for role, text in turns:
        body = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen
                      else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(i, last, inserted):
        answer = "a" if last == "u" else "u"
        name = {"a": "assistant", "u": "user"}[answer]
        ways = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        if inserted < 2:
            cost, audit, rest = best(i, answer, inserted + 1)
            ways.append((cost + 5, "I" + audit, ((name, ""),) + rest))
        if i < len(turns):
            cost, audit, rest = best(i + 1, last, 0)
            ways.append((cost + 2, "D" + audit, rest))
            role, text = turns[i]
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 * (faults[i] == "truncated")
                if role[0] in NEXT[last]:
                    cost, audit, rest = best(i + 1, role[0], 0)
                    ways.append((cost + extra, "K" + audit, ((role, text),) + rest))
                cost, audit, rest = best(i + 1, answer, 0)
                ways.append((cost + extra + 1, "R" + audit, ((name, text),) + rest))
        return min(ways, default=(10 ** 9, "", ()))

    pairs = [a[0][0] + b[0][0] for a, b in zip(turns, turns[1:])]
    counts = tuple(faults.count(kind) for kind in ("blank", "duplicate", "truncated"))
    return (*counts, sum(pair not in ("su", "ua", "au") for pair in pairs), *best(0, "", 0))


def random_turns(rng, size):
    texts = ["Yes.", "No!", "and then", "", " \t", "Why?", "Fine. \n"] + [f"Point {i}." for i in range(30)]
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", " ", "tool"]), rng.choice(texts))
            for _ in range(size)]


def test_repairs_equal_a_plain_search(spark):
    rng = random.Random(8)
    talks = {i: random_turns(rng, rng.randrange(1, 12)) for i in range(150)}
    talks[500] = random_turns(rng, 300)
    rows = [(talk, turn, role, text, "q") for talk, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, block string").repartition(4)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    try:
        report, repaired = conversations.repair_conversations(table)
        counts = {row["conv_id"]: tuple(row)[1:] for row in report.collect()}
        parts = repaired.orderBy("conv_id", "block").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sum(part["conv_id"] == 500 for part in parts) > 5
    for talk, turns in talks.items():
        *want, audit, result = plain_repair(turns)
        assert counts[talk] == tuple(want)
        own = [part for part in parts if part["conv_id"] == talk]
        assert "".join(part["audit"] for part in own) == audit
        assert tuple(tuple(turn) for part in own for turn in part["turns"]) == result
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in result))


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),
            (None, 3, "assistant", "Late."), (None, None, "user", "Early."), (2, 5, "", "Who?")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report, repaired = conversations.repair_conversations(table)
    assert {tuple(row) for row in report.collect()} == {
        (1, 1, 1, 0, 1 + 1, 4), (None, 0, 0, 0, 0, 0), (2, 0, 0, 0, 0, 2)}
    assert {row["conv_id"]: row["audit"] for row in repaired.collect()} == {1: "DKDK", None: "KK", 2: "D"}
    report, repaired = conversations.repair_conversations(table.limit(0))
    assert report.count() == repaired.count() == 0
